"""Attach neighbour-averaged weather to trip lines as their files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockweather.operators.enrich import enrich_trips
from dockweather.streaming.landed import trip_stream


def enrich_trips_stream(
    spark: SparkSession, landing: str, lookup: DataFrame, out: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Append enriched trip lines to ``out`` per landed file.

    ``lookup`` is the static (date, ride_station_id) weather table of the
    demand job, written beforehand so every micro-batch joins against the
    same stored rows; within its size bound it is broadcast. The
    stream-static left join keeps every line once;
    the Parquet file sink and the checkpoint together make each landed file
    appear exactly once in ``out``, across stops and restarts.
    """
    enriched = enrich_trips(trip_stream(spark, landing, files_per_batch), lookup)
    query = (
        enriched.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)
