"""Daily demand series and the two follow-up studies over dock-days and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockweather.functions import ride_date
from dockweather.operators.enrich import neighbour_weather
from dockweather.operators.spatial import nearest_within_radius


def daily_demand_series(station_day: DataFrame) -> DataFrame:
    """Per date: total rides, unweighted mean tmax and mean prcp over active docks.

    Rows with a NULL date are left out; rides do not weight the means.
    """
    return (
        station_day.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.sum("n_rides").cast("bigint").alias("n_rides"),
            F.avg("tmax").alias("tmax"),
            F.avg("prcp").alias("prcp"),
        )
    )


def demand_by_temperature_bin(station_day: DataFrame, width: float = 5.0) -> DataFrame:
    """Dock-day rides summarised per maximum-temperature band.

    ``tmax_bin`` is the band's lower edge ``width * floor(tmax / width)``; a
    NULL tmax forms one NULL band.
    """
    w = float(width)
    band = (F.floor(F.col("tmax") / F.lit(w)) * F.lit(w)).cast("double")
    return (
        station_day.groupBy(band.alias("tmax_bin"))
        .agg(F.count(F.lit(1)).alias("n_station_days"), F.sum("n_rides").cast("bigint").alias("n_rides"))
        .withColumn("mean_rides", F.col("n_rides") / F.col("n_station_days"))
    )


def trip_duration_vs_weather(enriched: DataFrame) -> DataFrame:
    """Per ride date: line count, mean duration and trip-weighted mean weather."""
    return (
        enriched.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.avg("tripduration").alias("mean_duration"),
            F.avg("prcp").alias("prcp"),
            F.avg("tmax").alias("tmax"),
        )
    )


def demand_by_precipitation_band(station_day: DataFrame) -> DataFrame:
    """Dock-day rides summarised per daily precipitation band.

    Bands: 'none' for prcp <= 0 (negative readings included), 'light' above
    0 and below 2.5 mm, 'moderate' from 2.5 below 10 mm, 'heavy' from 10 mm;
    a NULL prcp forms one NULL band.
    """
    p = F.col("prcp")
    band = (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p <= 0, F.lit("none"))
        .when(p < 2.5, F.lit("light"))
        .when(p < 10.0, F.lit("moderate"))
        .otherwise(F.lit("heavy"))
    )
    return (
        station_day.groupBy(band.alias("prcp_band"))
        .agg(F.count(F.lit(1)).alias("n_station_days"), F.sum("n_rides").cast("bigint").alias("n_rides"))
        .withColumn("mean_rides", F.col("n_rides") / F.col("n_station_days"))
    )


def neighbour_coverage(station_day: DataFrame, bridge: DataFrame, daily: DataFrame) -> DataFrame:
    """How far neighbour averaging fills a dock's weather gaps.

    Per dock with a bridge, over its ride days with a date: ``n_days``, the
    share of days on which its single nearest station reports each measure
    (``nearest_*_share``), and the share on which the neighbour average has
    it (``average_*_share``). The gap between the two is why several
    stations are averaged.
    """
    days = station_day.where(F.col("date").isNotNull()).select("date", "ride_station_id", "prcp", "tmin", "tmax")
    nearest = bridge.where(F.col("rank") == 1).select("ride_station_id", "weather_station_id")
    readings = daily.select(
        F.col("station_id").alias("weather_station_id"),
        F.col("obs_date").alias("date"),
        F.col("prcp").alias("np"),
        F.col("tmin").alias("nn"),
        F.col("tmax").alias("nx"),
    )
    joined = days.join(nearest, "ride_station_id").join(readings, ["weather_station_id", "date"], "left")

    def share(c: str) -> F.Column:
        return F.avg(F.col(c).isNotNull().cast("double"))

    return joined.groupBy("ride_station_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        share("np").alias("nearest_prcp_share"),
        share("nn").alias("nearest_tmin_share"),
        share("nx").alias("nearest_tmax_share"),
        share("prcp").alias("average_prcp_share"),
        share("tmin").alias("average_tmin_share"),
        share("tmax").alias("average_tmax_share"),
    )


def dock_moves(trips: DataFrame) -> DataFrame:
    """Docks delivered at more than one position, one row per position.

    Over lines with a valid start time and both coordinates: per (dock,
    latitude, longitude) the first and last ride date at that position and
    the number of lines, kept only for docks with two or more distinct
    positions. A moved dock matches neighbours from the position of its
    earliest line, so this lists what that choice leaves aside.
    """
    from dockweather.functions import epoch_seconds, ride_date
    from pyspark.sql import Window

    lat, lon = F.col("start_station_latitude"), F.col("start_station_longitude")
    usable = epoch_seconds("starttime").isNotNull() & lat.isNotNull() & lon.isNotNull()
    per_position = (
        trips.where(usable & F.col("start_station_id").isNotNull())
        .groupBy(
            F.col("start_station_id").alias("ride_station_id"),
            lat.alias("start_latitude"),
            lon.alias("start_longitude"),
        )
        .agg(
            F.min(ride_date("starttime")).alias("first_date"),
            F.max(ride_date("starttime")).alias("last_date"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    positions = F.count(F.lit(1)).over(Window.partitionBy("ride_station_id"))
    return per_position.withColumn("_n", positions).where(F.col("_n") > 1).drop("_n")


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Lines per user type, weekday flag and start hour, in total and per day.

    ``mean_per_day`` divides by the number of ride dates with that flag among
    all lines with a valid start time. Holidays count as ordinary days.
    """
    started = trips.select("usertype", ride_date("starttime").alias("date"), F.substring("starttime", 12, 2).cast("int").alias("start_hour"))
    started = started.where("date IS NOT NULL").withColumn("is_weekday", F.weekday("date") < 5)
    days = started.groupBy("is_weekday").agg(F.count_distinct("date").alias("days"))
    lines = started.groupBy("usertype", "is_weekday", "start_hour").agg(F.count("*").alias("n_lines"))
    return lines.join(days, "is_weekday").select(
        "usertype", "is_weekday", "start_hour", "n_lines", (F.col("n_lines") / F.col("days")).alias("mean_per_day")
    )


def weather_station_crosscheck(stations: DataFrame, daily: DataFrame, radius: float = 0.2, k: int = 20) -> DataFrame:
    """Each weather station's readings against the mean of its ``k`` nearest other stations within ``radius``.

    Returns (station_id, measure, n_readings, n_compared, mean_abs_error), one row
    for each measure that the station reports. A reading is compared if any
    neighbour has one that day; the error is in mm or degrees and NULL if none
    is compared. A station without a position has no neighbours. ``stations``
    and ``daily`` have one row per station, and per station and date.
    """
    measures = ["prcp", "tmin", "tmax"]
    places = stations.select(
        F.col("station_id").alias("ride_station_id"), F.col("latitude").alias("start_latitude"), F.col("longitude").alias("start_longitude")
    )
    bridge = nearest_within_radius(places, stations, radius, k, places=10, others_only=True)
    keys = daily.select(F.col("obs_date").alias("date"), F.col("station_id").alias("ride_station_id"))
    estimates = neighbour_weather(keys, bridge, daily).select(
        F.col("date").alias("obs_date"), F.col("ride_station_id").alias("station_id"), *(F.col(m).alias(f"near_{m}") for m in measures)
    )
    pairs = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("own"), F.col(f"near_{m}").alias("near")) for m in measures))
    return (
        daily.join(estimates, ["station_id", "obs_date"])
        .select("station_id", F.inline(pairs))
        .where(F.col("own").isNotNull())
        .groupBy("station_id", "measure")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count("near").alias("n_compared"),
            F.round(F.avg(F.abs(F.col("own") - F.col("near"))), 9).alias("mean_abs_error"),
        )
    )
