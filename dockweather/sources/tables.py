"""Parquet readers for the three raw tables.

Readers cast to the declared schema by name, so extra or reordered columns in
the files do no harm, and every later filter and projection reaches the
Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockweather import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as it is stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip lines with the declared trip schema."""
    return conform(read_table(spark, folder, "trips"), schemas.TRIPS)


def read_weather_stations(spark: SparkSession, folder: str, with_position: bool = False) -> DataFrame:
    """The weather-station catalogue with typed coordinates.

    With ``with_position`` the rows also carry their storage position,
    ``catalog_file`` and ``catalog_row`` (row index within the file), read
    from the scan's file metadata rather than from a global sort.
    """
    raw = read_table(spark, folder, "weather_stations")
    out = conform(raw, schemas.WEATHER_STATIONS)
    if with_position:
        out = raw.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.WEATHER_STATIONS.fields],
            F.col("_metadata.file_path").alias("catalog_file"),
            F.col("_metadata.row_index").alias("catalog_row"),
        )
    return out


def read_station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalogue, every column, no filter (elevation -999.9 kept)."""
    return read_weather_stations(spark, folder)


def read_weather_obs(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form daily observations with the declared schema."""
    return conform(read_table(spark, folder, "weather_obs"), schemas.WEATHER_OBS)


def years_predicate(date_col: str, years) -> F.Column:
    """``date_col`` lies in one of the calendar ``years``.

    Expressed as closed-open date ranges rather than ``year(date)``, so the
    predicate is pushed to the Parquet scan and prunes row groups.
    """
    ranges = [
        (F.col(date_col) >= F.lit(dt.date(y, 1, 1))) & (F.col(date_col) < F.lit(dt.date(y + 1, 1, 1)))
        for y in sorted(set(int(y) for y in years))
    ]
    if not ranges:
        return F.lit(False)
    return reduce(lambda a, b: a | b, ranges)


def observation_years(obs: DataFrame, years) -> DataFrame:
    """Observations whose ``obs_date`` falls in one of ``years``."""
    return obs.where(years_predicate("obs_date", years))


def read_observation_years(spark: SparkSession, folder: str, years) -> DataFrame:
    """Read only the observations of the chosen calendar years."""
    return observation_years(read_weather_obs(spark, folder), years)
