"""Running per-dock, per-day trip counts over landed trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockweather.functions import ride_date
from dockweather.streaming.landed import VersionedTables, trip_stream


def station_day_counts_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep (date, dock) line and ride counts current as trip files land.

    A streaming aggregation holds the counts in its state store, with no
    watermark, so a late trip in a later file still updates its earlier day
    and nothing is dropped for lateness. After each file the complete count
    table is written as a new version of ``<out>/station_day``; the query's
    checkpoint makes a restart resume without losing or double-counting a
    file. Runs until every landed file is processed and returns the final
    table.
    """
    counts = (
        trip_stream(spark, landing, files_per_batch)
        .groupBy(ride_date("starttime").alias("date"), F.col("start_station_id").alias("ride_station_id"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count("gender").alias("n_rides"))
    )
    tables = VersionedTables(spark, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        previous = tables.base_version(batch_id)
        tables.write("station_day", batch, batch_id)
        tables.commit(batch_id, previous)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read("station_day", tables.current_version(), "date date, ride_station_id bigint, n_lines bigint, n_rides bigint")
