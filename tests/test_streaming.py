"""Streaming jobs over landing folders the tests fill file by file."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from dockweather.operators.rides import dedupe_trips, station_day_counts
from dockweather.operators.weather import filter_region
from dockweather.plans.demand import weather_demand
from dockweather.plans.regional import regional_weather
from dockweather.operators.enrich import enrich_trips
from dockweather.sources import tables
from dockweather.streaming.enrich import enrich_trips_stream
from dockweather.streaming.merge import trips_incremental_merge
from dockweather.streaming.station_day import station_day_counts_stream
from dockweather.streaming.upsert import station_day_upsert
from tests.helpers import assert_same_rows


def stage_files(spark, trips, staging):
    """One Parquet file per source file, in landing (loaded_at) order."""
    order = trips.groupBy("source_file").agg(F.min("loaded_at").alias("t")).orderBy("t", "source_file").collect()
    files = []
    for i, row in enumerate(order):
        part = os.path.join(staging, str(i))
        trips.where(F.col("source_file") == row["source_file"]).coalesce(1).write.parquet(part)
        files.append(glob.glob(f"{part}/part-*.parquet")[0])
    return files


def land(files, landing, start, stop, replay_of=None):
    os.makedirs(landing, exist_ok=True)
    for i in range(start, stop):
        dst = os.path.join(landing, f"{i:04d}.parquet")
        shutil.copy(files[i], dst)
        os.utime(dst, (1_000_000_000 + i * 60,) * 2)
    if replay_of is not None:
        dst = os.path.join(landing, f"{stop:04d}_replay.parquet")
        shutil.copy(files[replay_of], dst)
        os.utime(dst, (1_000_000_000 + stop * 60,) * 2)


@pytest.fixture()
def staged(spark, sf0001, scratch):
    trips = tables.read_trips(spark, sf0001)
    return trips, stage_files(spark, trips, os.path.join(scratch, "staging"))


def test_counts_stream_resumes_without_double_counting(spark, staged, scratch):
    trips, files = staged
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    half = len(files) // 2
    land(files, landing, 0, half)
    first = station_day_counts_stream(spark, landing, out, ckpt)
    landed = trips.where(F.col("source_file").isin([r[0] for r in spark.read.parquet(*files[:half]).select("source_file").distinct().collect()]))
    assert_same_rows(first.collect(), station_day_counts(landed).collect())
    land(files, landing, half, len(files))
    final = station_day_counts_stream(spark, landing, out, ckpt)
    assert_same_rows(final.collect(), station_day_counts(trips).collect())


def test_enrich_stream_equals_batch(spark, staged, scratch, sf0001):
    trips, files = staged
    stations, obs = tables.read_weather_stations(spark, sf0001), tables.read_weather_obs(spark, sf0001)
    weather_demand(trips, stations, obs).write.parquet(os.path.join(scratch, "lookup"))
    lookup = spark.read.parquet(os.path.join(scratch, "lookup"))
    landing = os.path.join(scratch, "landing")
    land(files, landing, 0, 3)
    enrich_trips_stream(spark, landing, lookup, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    land(files, landing, 3, len(files))
    got = enrich_trips_stream(spark, landing, lookup, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    assert_same_rows(got.collect(), enrich_trips(trips, lookup).collect())


def test_merge_inserts_only_unseen_ids(spark, staged, scratch):
    trips, files = staged
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("landing", "target", "ckpt"))
    land(files, landing, 0, 2)
    trips_incremental_merge(spark, landing, target, ckpt)
    land(files, landing, 2, len(files), replay_of=1)
    got = trips_incremental_merge(spark, landing, target, ckpt)
    assert_same_rows(got.collect(), dedupe_trips(trips).collect())


def test_upsert_tracks_demand_after_each_merge(spark, staged, scratch, sf0001):
    trips, files = staged
    stations, obs = tables.read_weather_stations(spark, sf0001), tables.read_weather_obs(spark, sf0001)
    regional = filter_region(stations)
    daily = regional_weather(stations, obs)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    land(files, landing, 0, 1)
    first = station_day_upsert(spark, landing, out, ckpt, regional, daily)
    landed = spark.read.parquet(files[0])
    assert_same_rows(first.collect(), weather_demand(landed, stations, obs).collect())
    land(files, landing, 1, len(files), replay_of=2)
    final = station_day_upsert(spark, landing, out, ckpt, regional, daily)
    assert_same_rows(final.collect(), weather_demand(trips, stations, obs).collect())


def test_replayed_upsert_batch_gives_the_same_table(spark, staged, scratch, sf0001):
    """A batch whose work finished but whose commit was lost is replayed."""
    from dockweather.params import DemandParams
    from dockweather.streaming.landed import VersionedTables
    from dockweather.streaming.upsert import merge_station_day

    trips, files = staged
    stations, obs = tables.read_weather_stations(spark, sf0001), tables.read_weather_obs(spark, sf0001)
    regional = filter_region(stations)
    daily = regional_weather(stations, obs)
    out = os.path.join(scratch, "state")
    state = VersionedTables(spark, out)
    first, second = (spark.read.parquet(f).withColumn("landed_file", F.input_file_name()) for f in files[:2])
    merge_station_day(spark, first, 0, state, regional, daily, DemandParams())
    merge_station_day(spark, second, 1, state, regional, daily, DemandParams())
    merge_station_day(spark, second, 1, state, regional, daily, DemandParams())
    got = state.read("station_day", state.current_version(), "date date")
    assert_same_rows(got.collect(), weather_demand(first.unionByName(second).drop("landed_file"), stations, obs).collect())


def test_replayed_merge_batch_inserts_nothing(spark, staged, scratch):
    from dockweather.streaming.merge import merge_trip_batch

    trips, files = staged
    target = os.path.join(scratch, "target")
    batch = spark.read.parquet(files[0])
    merge_trip_batch(spark, batch, target)
    merge_trip_batch(spark, batch, target)
    assert_same_rows(spark.read.parquet(target).collect(), dedupe_trips(batch).collect())


def test_upsert_takes_a_month_in_two_files_and_a_renamed_replay_once(spark, staged, scratch, sf0001):
    from dockweather.params import DemandParams
    from dockweather.streaming.landed import VersionedTables
    from dockweather.streaming.upsert import merge_station_day

    _, files = staged
    stations, obs = tables.read_weather_stations(spark, sf0001), tables.read_weather_obs(spark, sf0001)
    regional, daily = filter_region(stations), regional_weather(stations, obs)
    state = VersionedTables(spark, os.path.join(scratch, "split"))
    month = spark.read.parquet(files[0])
    halves = [month.where(F.pmod("trip_id", F.lit(2)) == part) for part in (0, 1)]
    for batch, (rows, name) in enumerate([(halves[0], "a"), (halves[1], "b"), (halves[0], "renamed")]):
        merge_station_day(spark, rows.withColumn("landed_file", F.lit(name)), batch, state, regional, daily, DemandParams())
    got = state.read("station_day", state.current_version(), "date date")
    assert_same_rows(got.collect(), weather_demand(month, stations, obs).collect())


def test_merge_holds_no_batch_in_memory(spark, scratch, monkeypatch):
    from dockweather import schemas
    from dockweather.streaming.merge import merge_trip_batch

    def batch(ids):
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TRIPS.fields if f.name != "trip_id"]
        return spark.createDataFrame([(i,) for i in ids], "trip_id long").select("trip_id", *empty)

    first, second = batch([1, 2, 2, 5]), batch([2, 3, 3, 5, 9])
    monkeypatch.setattr(type(first), "persist", lambda *_: pytest.fail("the batch is cached"))
    target = os.path.join(scratch, "target")
    for landed in (first, second, second):
        merge_trip_batch(spark, landed, target)
    assert sorted(row["trip_id"] for row in spark.read.parquet(target).collect()) == [1, 2, 3, 5, 9]
