"""Merge landed trip files into a trip table keyed by trip_id."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockweather import schemas
from dockweather.sources.tables import conform
from dockweather.streaming.landed import trip_stream


def _existing_ids(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.parquet(target).select("trip_id")
    except AnalysisException:
        return spark.createDataFrame([], "trip_id bigint")


def merge_trip_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Append the batch's trip lines whose trip_id the target lacks.

    Lines sharing a trip_id are copies, so one per id is kept. The anti
    join against the target reads only its ``trip_id`` column, and only ids
    within the batch's own id range (a filter pushed to the Parquet scan, so
    row groups outside it are skipped); it makes the append idempotent:
    replaying a batch or a file inserts nothing. The batch is read twice, for
    its id range and for its lines, so that no landed month is held in memory.
    """
    landed = conform(batch, schemas.TRIPS)
    lo, hi = landed.agg(F.min("trip_id"), F.max("trip_id")).first()
    if lo is None:
        return
    existing = _existing_ids(spark, target).where(F.col("trip_id").between(lo, hi))
    new = landed.join(existing, "trip_id", "left_anti").dropDuplicates(["trip_id"])
    new.select(*schemas.TRIP_COLUMNS).write.mode("append").parquet(target)


def trips_incremental_merge(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Insert each landed file's unseen trip_ids into ``target``; return the table."""
    query = (
        trip_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(lambda batch, _: merge_trip_batch(spark, batch, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(target)
