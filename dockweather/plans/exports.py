"""CSV exports of the study's tables and a seeded sample of enriched trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dockweather import schemas
from dockweather.operators.enrich import enrich_trips
from dockweather.operators.rides import sample_trips
from dockweather.plans.concurrent import run_together
from dockweather.sinks.csv import read_csv_export, write_csv

ENRICHED = T.StructType(
    schemas.TRIPS.fields
    + [
        T.StructField("starttime_ts", T.LongType()),
        T.StructField("stoptime_ts", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("prcp", T.DoubleType()),
        T.StructField("tmin", T.DoubleType()),
        T.StructField("tmax", T.DoubleType()),
    ]
)

BRIDGE = T.StructType(
    [
        T.StructField("ride_station_id", T.LongType()),
        T.StructField("weather_station_id", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

COEFFICIENTS = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("coef", T.DoubleType()), T.StructField("exp", T.DoubleType())]
)


def export_csv_tables(
    spark: SparkSession,
    out: str,
    regional_stations: DataFrame,
    daily: DataFrame,
    bridge: DataFrame,
    station_day: DataFrame,
    coefficients: DataFrame,
) -> DataFrame:
    """Write the five study tables as header-first CSV folders under ``out``.

    Each export replaces any earlier one in full; the five writes run as
    concurrent jobs. Returns the station-day export read back with its
    declared types.
    """
    run_together(
        lambda: write_csv(regional_stations, f"{out}/stations_roi"),
        lambda: write_csv(daily, f"{out}/weather_daily"),
        lambda: write_csv(bridge, f"{out}/bridge"),
        lambda: write_csv(station_day, f"{out}/station_day"),
        lambda: write_csv(coefficients, f"{out}/coefficients"),
    )
    return read_csv_export(spark, f"{out}/station_day", schemas.STATION_DAY)


def export_enriched_sample(spark: SparkSession, trips: DataFrame, lookup: DataFrame, out: str, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Write a seeded Bernoulli sample of enriched trip lines as CSV.

    Each line of ``trips`` is kept independently with ``fraction`` and then
    enriched from ``lookup``; the sample is read back from the CSV export with
    the enriched-trip types.
    """
    write_csv(enrich_trips(sample_trips(trips, fraction, seed), lookup), out)
    return read_csv_export(spark, out, ENRICHED)
