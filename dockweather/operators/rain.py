"""What rain does to rides: each dock against its own dry days, and each route on dry and rainy days.

Both work on the dock-day panel, in which days without rides count too. A day is
dry if its precipitation is exactly 0; a missing reading counts as rain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockweather.functions import is_precipitation, ride_date
from dockweather.operators.rides import dedupe_trips


def matched_rain_effect(panel: DataFrame, weeks: int = 4) -> DataFrame:
    """Rides on rainy days against the same dock's dry days of the same weekday, at most ``weeks`` weeks away.

    Returns (ride_station_id, n_rainy_days, n_compared, n_rides, expected_rides,
    rate_ratio) for each dock with a rainy day, and one row with a NULL dock for
    all of them. A rainy day's expected rides are the mean over its dry days;
    without any it isn't compared. No rainy day gives no rows.
    """
    rainy = is_precipitation("prcp")
    near = (
        Window.partitionBy("ride_station_id", F.weekday("date"))
        .orderBy(F.unix_date("date"))
        .rangeBetween(-7 * weeks, 7 * weeks)
    )
    expected = F.avg(F.when(~rainy, F.col("n_rides"))).over(near)
    days = panel.select("ride_station_id", "n_rides", rainy.alias("rainy"), expected.alias("expected")).where("rainy")
    compared = F.col("expected").isNotNull()
    return (
        days.rollup("ride_station_id")
        .agg(
            F.count(F.lit(1)).alias("n_rainy_days"),
            F.count("expected").alias("n_compared"),
            F.coalesce(F.sum(F.when(compared, F.col("n_rides"))), F.lit(0)).alias("n_rides"),
            F.coalesce(F.sum("expected"), F.lit(0.0)).alias("expected_rides"),
        )
        .withColumn("rate_ratio", F.try_divide("n_rides", "expected_rides"))
    )


def routes_in_rain(trips: DataFrame, panel: DataFrame) -> DataFrame:
    """Rides per day and their median duration on dry and on rainy days, for each pair of start and end dock.

    Repeated lines count once; trips without a dock or a valid start time are
    left out. Returns (start_station_id, end_station_id, n_dry, n_rainy,
    dry_per_day, rainy_per_day, median_dry, median_rainy). The days are those of
    the start dock in ``panel``, which is read twice.

    Rides are first counted per duration, so a busy route reaches its median as
    one row per duration, not one per ride.
    """
    rainy = is_precipitation("prcp")
    days = panel.groupBy(F.col("ride_station_id").alias("start_station_id")).agg(
        F.count_if(~rainy).alias("dry_days"), F.count_if(rainy).alias("rainy_days")
    )
    weather = panel.select(F.col("ride_station_id").alias("start_station_id"), "date", rainy.alias("rainy"))
    rides = dedupe_trips(
        trips.select("trip_id", "start_station_id", "end_station_id", ride_date("starttime").alias("date"), "tripduration")
    ).where("start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND date IS NOT NULL")
    route = ["start_station_id", "end_station_id"]
    counted = rides.join(weather, ["start_station_id", "date"]).groupBy(*route, "rainy", "tripduration").agg(F.count(F.lit(1)).alias("n"))
    dry, wet = ~F.col("rainy"), F.col("rainy")
    routes = counted.groupBy(*route).agg(
        *(F.coalesce(F.sum(F.when(kind, F.col("n"))), F.lit(0)).alias(name) for name, kind in (("n_dry", dry), ("n_rainy", wet))),
        *(F.percentile(F.when(kind, F.col("tripduration")), 0.5, F.col("n")).alias(name) for name, kind in (("median_dry", dry), ("median_rainy", wet))),
    )
    return routes.join(days, "start_station_id").select(
        *route,
        "n_dry",
        "n_rainy",
        F.try_divide("n_dry", "dry_days").alias("dry_per_day"),
        F.try_divide("n_rainy", "rainy_days").alias("rainy_per_day"),
        "median_dry",
        "median_rainy",
    )
