"""Stacking trip shards whose column order differs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dockweather import schemas
from dockweather.sources.tables import conform


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames binding columns by name; repeats are kept."""
    return conform(reduce(lambda a, b: a.unionByName(b), frames), schemas.TRIPS)


def read_trip_shards(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read Parquet shards in one scan; Parquet resolves columns by name."""
    return conform(spark.read.parquet(*paths), schemas.TRIPS)
