"""Trips that fail a quality check, kept apart from clean ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockweather.operators.quality import ride_rules


def quarantine_trips(trips: DataFrame, out: str) -> DataFrame:
    """Save each trip once under ``out``, clean and quarantined ones apart.

    The checks are those of the ride-quality report; a missing value fails none.
    Copies of a trip are equal lines, so they fail the same checks and collapse
    before the shuffle. Both tables come from one pass and one write;
    ``clean_trips`` and ``quarantined_trips`` read them.

    Returns (trip_id, failed_check, n_lines), a row per trip and check it fails,
    with the number of its copies.
    """
    counted = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("n_lines"))
    failed = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in ride_rules().items())))
    checked = counted.withColumn("failed_checks", failed).withColumn("clean", F.size("failed_checks") == 0)
    checked.write.partitionBy("clean").parquet(out)
    return quarantined_trips(trips.sparkSession, out, trips).select("trip_id", F.explode("failed_checks").alias("failed_check"), "n_lines")


def _saved(spark: SparkSession, out: str, trips: DataFrame, clean: bool) -> DataFrame:
    notes = T.StructType.fromDDL("n_lines long, failed_checks array<string>, clean boolean")
    schema = T.StructType([*trips.schema, *notes])
    return spark.read.schema(schema).parquet(out).where(F.col("clean") == clean).drop("clean")


def clean_trips(spark: SparkSession, out: str, trips: DataFrame) -> DataFrame:
    """The saved trips without a failed check, with the columns of ``trips``."""
    return _saved(spark, out, trips, clean=True).select(trips.columns)


def quarantined_trips(spark: SparkSession, out: str, trips: DataFrame) -> DataFrame:
    """The other trips, with their copies' number and all failed checks."""
    return _saved(spark, out, trips, clean=False)
