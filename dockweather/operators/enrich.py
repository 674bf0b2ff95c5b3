"""Neighbour weather per dock and day, and its attachment to trips.

Two shapes are offered. The scaffold shape (``cross_join_dates`` ->
``attach_daily_weather`` -> ``average_neighbour_weather``) lists every
bridge pair on every ride date, idle dock-days included, which is what the
weather profile of averaged readings describes. The demand shape
(``neighbour_weather`` and ``station_day``) only visits dock-days that have
trips: counts are aggregated first, then joined to the bridge and the daily
weather, so no trip row is ever fanned out to its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockweather.functions import mean_of_tenths
from dockweather.operators.rides import station_day_counts, with_ride_times

_MEASURES = ["prcp", "tmin", "tmax"]


def _daily_keyed(daily: DataFrame) -> DataFrame:
    return daily.select(
        F.col("station_id").alias("weather_station_id"),
        F.col("obs_date").alias("date"),
        *_MEASURES,
    )


def cross_join_dates(bridge: DataFrame, dates: DataFrame) -> DataFrame:
    """Every bridge pair on every ride date, the NULL date included.

    Ride dates have four-digit years, so there are at most a few million.
    They are gathered into one array by a scalar subquery (evaluated once per
    query), and each bridge row expands over that array.
    So the scaffold is built by a local expansion of each bridge row, with
    no join.
    """
    calendar = dates.select(F.collect_list(F.struct("date")).alias("days")).scalar()
    return bridge.select("ride_station_id", "weather_station_id", F.explode(calendar).alias("_day")).select(
        F.col("_day.date").alias("date"), "ride_station_id", "weather_station_id"
    )


def attach_daily_weather(scaffold: DataFrame, daily: DataFrame) -> DataFrame:
    """Each scaffold row with its station's readings that day, NULL if none."""
    return scaffold.join(_daily_keyed(daily), ["weather_station_id", "date"], "left").select(
        "date", "ride_station_id", "weather_station_id", *_MEASURES
    )


def average_neighbour_weather(attached: DataFrame) -> DataFrame:
    """Unweighted mean of each measure over a dock's neighbours per day.

    Each measure skips its own NULLs; all NULL gives NULL. Means are exact
    (see ``mean_of_tenths``).
    """
    return attached.groupBy("date", "ride_station_id").agg(*[mean_of_tenths(m).alias(m) for m in _MEASURES])


def neighbour_weather(keys: DataFrame, bridge: DataFrame, daily: DataFrame) -> DataFrame:
    """Neighbour-averaged weather for the given (date, ride_station_id) keys.

    Keys without neighbours or readings come back with NULL measures; NULL
    dates or docks never match.
    """
    return (
        keys.select("date", "ride_station_id")
        .join(bridge.select("ride_station_id", "weather_station_id"), "ride_station_id", "left")
        .join(_daily_keyed(daily), ["weather_station_id", "date"], "left")
        .groupBy("date", "ride_station_id")
        .agg(*[mean_of_tenths(m).alias(m) for m in _MEASURES])
    )


def station_day(trips: DataFrame, bridge: DataFrame, daily: DataFrame, count_col: str | None = "gender") -> DataFrame:
    """Rides per (date, start dock) with the neighbours' mean daily weather.

    Trip lines are first counted per dock-day (a partial aggregate that
    collapses a hub dock's lines on the map side), then the dock-days alone
    are joined to their neighbours and those neighbours' daily readings.
    """
    return station_day_from_counts(station_day_counts(trips, count_col), bridge, daily)


def station_day_from_counts(counts: DataFrame, bridge: DataFrame, daily: DataFrame) -> DataFrame:
    """``station_day`` from precomputed (date, ride_station_id, n_rides) counts."""
    return (
        counts.join(bridge.select("ride_station_id", "weather_station_id"), "ride_station_id", "left")
        .join(_daily_keyed(daily), ["weather_station_id", "date"], "left")
        .groupBy("date", "ride_station_id")
        .agg(F.max("n_rides").alias("n_rides"), *[mean_of_tenths(m).alias(m) for m in _MEASURES])
    )


def dock_day_panel(counts: DataFrame, bridge: DataFrame, daily: DataFrame) -> DataFrame:
    """Every dock on every ride date from its first to its last, idle ones with 0 lines and rides.

    ``counts`` is that of ``station_day_counts``; rows without a dock or date are
    left out. A ride date is one on which any trip started, at whichever dock.
    Each dock's idle days come from expanding its row over the calendar, and all
    days get the neighbours' mean weather like active ones.
    """
    active = counts.where(F.col("date").isNotNull() & F.col("ride_station_id").isNotNull())
    calendar = counts.where(F.col("date").isNotNull()).select(F.collect_set("date")).scalar()
    spans = active.groupBy("ride_station_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    days = F.explode(F.filter("_calendar", lambda day: day.between(F.col("_first"), F.col("_last"))))
    panel = spans.withColumn("_calendar", calendar).select(days.alias("date"), "ride_station_id")
    return (
        panel.join(active, ["date", "ride_station_id"], "left")
        .join(bridge.select("ride_station_id", "weather_station_id"), "ride_station_id", "left")
        .join(_daily_keyed(daily), ["weather_station_id", "date"], "left")
        .groupBy("date", "ride_station_id")
        .agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("n_lines", "n_rides")], *[mean_of_tenths(m).alias(m) for m in _MEASURES])
    )


def enrich_trips(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every trip line with parsed times, ride date and its dock-day weather.

    ``lookup`` holds one row per (date, ride_station_id) with the three
    measures. The left join keeps every line exactly once; NULL dates or
    docks never match.

    The lookup has one row per dock-day, far fewer than trip lines. Spark
    picks the join from measured sizes: it broadcasts a lookup that is small,
    and otherwise adaptive execution splits the skewed hub-dock partitions of
    a sort-merge join.
    """
    keyed = lookup.select(
        F.col("date").alias("_d"), F.col("ride_station_id").alias("_s"), *_MEASURES
    )
    t = with_ride_times(trips)
    cond = (t["date"] == keyed["_d"]) & (t["start_station_id"] == keyed["_s"])
    return t.join(keyed, cond, "left").drop("_d", "_s")
