"""Fold landed trip files into the saved station-day table incrementally.

State kept between files (each a versioned table, see ``VersionedTables``):

- ``ledger``: row count and summed row hashes of each landed file already
  merged, so a replayed file is a no-op under any name, while a month may
  land in several files;
- ``counts``: rides per (date, dock), merged by adding the new file's counts;
- ``positions``: each dock's position key (earliest valid line), merged by
  taking the smaller key, so a late trip with an earlier start moves a dock;
- ``bridge``: each dock's nearest stations, recomputed only for docks whose
  position changed (``moved``), and carried over when none did;
- ``station_day``: the published table. Only dock-days the new file touches
  and every day of a moved dock are recomputed; all other rows are carried
  over unchanged.

After every merge ``station_day`` equals the demand job run over all lines
landed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockweather.operators.enrich import neighbour_weather
from dockweather.operators.rides import split_trip_summary, trip_summary
from dockweather.operators.spatial import nearest_within_radius
from dockweather.params import DemandParams
from dockweather.plans.concurrent import run_together
from dockweather.streaming.landed import VersionedTables, trip_stream

_KEY = ["date", "ride_station_id"]
_SCHEMAS = {
    "ledger": "n_rows bigint, digest decimal(38,0)",
    "counts": "date date, ride_station_id bigint, n_rides bigint",
    "positions": "ride_station_id bigint, k struct<t: bigint, a: double, o: double>",
    "bridge": "ride_station_id bigint, weather_station_id string, rank int",
    "station_day": "date date, ride_station_id bigint, n_rides bigint, prcp double, tmin double, tmax double",
}


def _same_key(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def merge_station_day(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    tables: VersionedTables,
    regional_stations: DataFrame,
    daily: DataFrame,
    params: DemandParams,
) -> None:
    """Merge one landed batch of trip lines into the versioned state.

    ``landed_file`` names the file that each line landed in. The lines are read
    twice, for the files' digests and for the dock-days and positions of those
    that are new; only these summaries are kept between the steps.
    """
    base = tables.base_version(batch_id)
    old = {name: tables.read(name, base, schema) for name, schema in _SCHEMAS.items()}
    line = F.xxhash64(*[c for c in batch.columns if c != "landed_file"]).cast("decimal(38,0)")
    landed = batch.groupBy("landed_file").agg(F.count("*").alias("n_rows"), F.sum(line).cast("decimal(38,0)").alias("digest"))
    fresh = landed.groupBy("n_rows", "digest").agg(F.min("landed_file").alias("landed_file"))
    fresh = fresh.join(old["ledger"], ["n_rows", "digest"], "left_anti").persist()
    rows = batch.join(fresh, "landed_file", "left_semi").drop("landed_file")
    ledger = old["ledger"].unionByName(fresh.drop("landed_file"))

    summary = trip_summary(rows, params.count_col).persist()
    new_counts, new_positions = split_trip_summary(summary)
    delta = new_counts.select(*_KEY, "n_rides")
    counts, positions, _ = run_together(
        lambda: tables.write(
            "counts",
            old["counts"].unionByName(delta).groupBy(*_KEY).agg(F.sum("n_rides").cast("bigint").alias("n_rides")),
            batch_id,
        ),
        lambda: tables.write(
            "positions",
            old["positions"].unionByName(new_positions).groupBy("ride_station_id").agg(F.min("k").alias("k")),
            batch_id,
        ),
        lambda: tables.write("ledger", ledger, batch_id),
    )
    # Neighbours depend on coordinates only: an earlier line at the same
    # position changes the key's time but moves nothing.
    now = positions.select("ride_station_id", F.col("k.a").alias("a"), F.col("k.o").alias("o"))
    before = old["positions"].select("ride_station_id", F.col("k.a").alias("a"), F.col("k.o").alias("o"))
    moved = now.join(before, _same_key(now, before, ["ride_station_id", "a", "o"]), "left_anti")
    moved = tables.write("moved", moved, batch_id)
    if moved.isEmpty():
        bridge = tables.write("bridge", old["bridge"], batch_id)
    else:
        docks = moved.select("ride_station_id", F.col("a").alias("start_latitude"), F.col("o").alias("start_longitude"))
        fresh_bridge = nearest_within_radius(docks, regional_stations, params.radius, params.cap).select(
            "ride_station_id", "weather_station_id", "rank"
        )
        bridge = tables.write(
            "bridge",
            old["bridge"].join(moved.select("ride_station_id"), "ride_station_id", "left_anti").unionByName(fresh_bridge),
            batch_id,
        )
    touched = delta.select(*_KEY).unionByName(
        counts.join(moved.select("ride_station_id"), "ride_station_id", "left_semi").select(*_KEY)
    ).distinct()
    weather = neighbour_weather(touched, bridge, daily)
    totals = counts.select(F.col("date").alias("_d"), F.col("ride_station_id").alias("_s"), "n_rides")
    redone = (
        touched.join(totals, touched["date"].eqNullSafe(totals["_d"]) & touched["ride_station_id"].eqNullSafe(totals["_s"]))
        .select(*_KEY, "n_rides")
        .join(weather, _KEY, "left")
    )
    kept = old["station_day"].join(touched, _same_key(old["station_day"], touched, _KEY), "left_anti")
    tables.write("station_day", kept.unionByName(redone.select(*old["station_day"].columns)), batch_id)
    tables.commit(batch_id, base)
    summary.unpersist()
    fresh.unpersist()


def station_day_upsert(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    regional_stations: DataFrame,
    daily: DataFrame,
    params: DemandParams = DemandParams(),
    files_per_batch: int = 1,
) -> DataFrame:
    """Merge each landed trip file into the saved station-day table.

    ``regional_stations`` and ``daily`` are the saved regional station list
    and daily weather. Runs until every landed file is merged and returns
    the current table.
    """
    tables = VersionedTables(spark, out)
    query = (
        trip_stream(spark, landing, files_per_batch)
        .withColumn("landed_file", F.input_file_name())
        .writeStream.foreachBatch(
            lambda batch, batch_id: merge_station_day(spark, batch, batch_id, tables, regional_stations, daily, params)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read("station_day", tables.current_version(), _SCHEMAS["station_day"])
