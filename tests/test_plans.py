"""Saved-result jobs: year refresh, reuse, end-to-end restart, exports, JSON."""

import json
import os

import pytest

from dockweather import jobs
from dockweather import sql_definitions as q
from dockweather.operators import enrich
from dockweather.params import RegionParams
from dockweather.plans import analysis, end_to_end, exports, regional, reuse
from dockweather.plans.demand import run_weather_demand, weather_demand
from dockweather.session import saved_dir
from dockweather.sinks.csv import read_csv_export, write_csv
from dockweather.sinks.manifest import PENDING, read_manifest, write_manifest
from dockweather.sinks.quality_json import write_quality_json
from dockweather.sources import tables
from dockweather import schemas
from tests.helpers import assert_same_rows, sql_rows


def _inputs(spark, folder):
    return tables.read_trips(spark, folder), tables.read_weather_stations(spark, folder), tables.read_weather_obs(spark, folder)


def _mtimes(root):
    out = {}
    for dirpath, _, files in os.walk(root):
        for f in files:
            p = os.path.join(dirpath, f)
            out[p] = os.path.getmtime(p)
    return out


def test_refresh_weather_years_only_builds_missing_years(spark, sf0001, scratch):
    _, stations, obs = _inputs(spark, sf0001)
    only_2013 = RegionParams(years=(2013,))
    both = RegionParams()
    regional.refresh_weather_years(spark, stations, obs, scratch, only_2013).collect()
    first = _mtimes(os.path.join(scratch, "daily", "year=2013"))
    got = regional.refresh_weather_years(spark, stations, obs, scratch, both).collect()
    assert _mtimes(os.path.join(scratch, "daily", "year=2013")) == first
    assert_same_rows(got, sql_rows(sf0001, q.REGIONAL_WEATHER))
    before = _mtimes(scratch)
    regional.refresh_weather_years(spark, stations, obs, scratch, both).collect()
    assert _mtimes(scratch) == before
    regional.refresh_weather_years(spark, stations, obs, scratch, both, fresh=True).collect()
    assert _mtimes(os.path.join(scratch, "daily", "year=2013")) != first


def test_refresh_recovers_from_a_stopped_year(spark, sf0001, scratch):
    _, stations, obs = _inputs(spark, sf0001)
    regional.refresh_weather_years(spark, stations, obs, scratch).collect()
    write_manifest(spark, f"{scratch}/manifests/2014", PENDING)
    kept = _mtimes(os.path.join(scratch, "daily", "year=2013"))
    got = regional.refresh_weather_years(spark, stations, obs, scratch).collect()
    assert _mtimes(os.path.join(scratch, "daily", "year=2013")) == kept
    assert read_manifest(spark, f"{scratch}/manifests/2014") != PENDING
    assert_same_rows(got, sql_rows(sf0001, q.REGIONAL_WEATHER))


def test_materialize_or_reuse(spark, sf0001, scratch):
    trips, stations, obs = _inputs(spark, sf0001)
    sd, enriched, reused = reuse.materialize_or_reuse(spark, trips, stations, obs, scratch)
    assert not reused
    assert enriched.count() == trips.count()
    assert_same_rows(sd.collect(), sql_rows(sf0001, q.WEATHER_DEMAND))
    sd2, _, reused = reuse.materialize_or_reuse(spark, trips, stations, obs, scratch)
    assert reused
    assert_same_rows(sd2.collect(), sql_rows(sf0001, q.WEATHER_DEMAND))
    write_manifest(spark, f"{scratch}/manifest", PENDING)
    _, _, reused = reuse.materialize_or_reuse(spark, trips, stations, obs, scratch)
    assert not reused
    _, _, reused = reuse.materialize_or_reuse(spark, trips, stations, obs, scratch, fresh=True)
    assert not reused


def test_end_to_end_second_run_recomputes_nothing(spark, sf0001, scratch):
    trips, stations, obs = _inputs(spark, sf0001)
    first = sorted(end_to_end.end_to_end(spark, trips, stations, obs, scratch).collect())
    assert [r.feature for r in first] == ["is_weekday", "precipitation"]
    before = _mtimes(scratch)
    second = sorted(end_to_end.end_to_end(spark, trips, stations, obs, scratch).collect())
    assert second == first
    assert _mtimes(scratch) == before
    assert_same_rows(
        spark.read.parquet(f"{scratch}/engineered/station_day").collect(), sql_rows(sf0001, q.WEATHER_DEMAND)
    )
    assert_same_rows(spark.read.parquet(f"{scratch}/engineered/bridge").collect(), sql_rows(sf0001, q.CAP_NEIGHBOURS))


def test_demand_job_writes_every_output(spark, sf0001, scratch):
    trips, stations, obs = _inputs(spark, sf0001)
    out = run_weather_demand(spark, trips, stations, obs, scratch)
    assert_same_rows(out.station_day.collect(), sql_rows(sf0001, q.WEATHER_DEMAND))
    assert_same_rows(out.enriched_trips.collect(), sql_rows(sf0001, q.ENRICH_TRIPS))
    report = json.loads(spark.read.text(f"{scratch}/quality_report.json").first()[0])
    rows = sql_rows(sf0001, q.QUALITY_REPORT)
    assert sum(len(v) for v in report.values()) == len(rows)
    for dataset, metric, value in rows:
        got = report[dataset][metric]
        assert (got is None and value is None) or abs(got - value) <= 1e-9 * max(1.0, abs(value))


def test_csv_exports_round_trip(spark, sf0001, scratch):
    trips, stations, obs = _inputs(spark, sf0001)
    sd = weather_demand(trips, stations, obs)
    coefs = spark.createDataFrame([("is_weekday", 0.1, 1.11)], "feature string, coef double, exp double")
    from dockweather.plans.demand import demand_frames

    f = demand_frames(trips, stations, obs)
    back = exports.export_csv_tables(spark, scratch, f.regional_stations, f.daily, f.bridge, sd, coefs)
    assert_same_rows(back.collect(), sql_rows(sf0001, q.WEATHER_DEMAND))
    assert_same_rows(
        read_csv_export(spark, f"{scratch}/stations_roi", schemas.WEATHER_STATIONS).collect(), sql_rows(sf0001, q.FILTER_REGION)
    )
    assert_same_rows(
        read_csv_export(spark, f"{scratch}/weather_daily", schemas.WEATHER_DAILY).collect(), sql_rows(sf0001, q.REGIONAL_WEATHER)
    )
    assert_same_rows(read_csv_export(spark, f"{scratch}/bridge", exports.BRIDGE).collect(), sql_rows(sf0001, q.CAP_NEIGHBOURS))
    for part in os.listdir(f"{scratch}/station_day"):
        if part.endswith(".csv"):
            with open(f"{scratch}/station_day/{part}") as fh:
                assert fh.readline().strip() == "date,ride_station_id,n_rides,prcp,tmin,tmax"


def test_enriched_sample(spark, sf001, scratch):
    enriched = jobs.enrich_trips(spark, sf001)
    n = enriched.count()
    trips = tables.read_trips(spark, sf001)
    lookup = jobs.weather_demand_table(spark, sf001).drop("n_rides").checkpoint()
    got = exports.export_enriched_sample(spark, trips, lookup, scratch, 0.05, 11)
    k = got.count()
    assert abs(k - 0.05 * n) <= 4 * (n * 0.05 * 0.95) ** 0.5
    assert got.exceptAll(enriched).count() == 0
    again = exports.export_enriched_sample(spark, trips, lookup, scratch + "_again", 0.05, 11)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))


def test_sample_bounds_and_subset(spark, sf001):
    trips = tables.read_trips(spark, sf001)
    n = trips.count()
    s = jobs.sample_trips(spark, sf001)
    k = s.count()
    assert abs(k - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5
    assert s.exceptAll(trips).count() == 0
    assert sorted(map(tuple, jobs.sample_trips(spark, sf001).collect())) == sorted(map(tuple, s.collect()))


def test_sampled_demand_is_within_full_demand(spark, sf001):
    full = {(r.date, r.ride_station_id): r.n_rides for r in jobs.weather_demand_table(spark, sf001).collect()}
    part = jobs.weather_demand_sampled(spark, sf001).collect()
    total = sum(full.values())
    got = sum(r.n_rides for r in part)
    assert abs(got - 0.1 * total) <= 4 * (total * 0.1 * 0.9) ** 0.5
    assert all((r.date, r.ride_station_id) in full and r.n_rides <= full[(r.date, r.ride_station_id)] for r in part)


def test_quality_json_object(spark, sf0001, scratch):
    report = jobs.quality_report(spark, sf0001)
    text = write_quality_json(report, scratch).first()[0]
    obj = json.loads(text)
    rows = report.collect()
    assert sum(len(v) for v in obj.values()) == len(rows)
    for r in rows:
        assert obj[r.dataset][r.metric] == pytest.approx(r.value, rel=1e-9) if r.value is not None else obj[r.dataset][r.metric] is None


def test_demand_analysis_writes_coefficients(spark, sf0001, scratch):
    sd = jobs.weather_demand_table(spark, sf0001)
    got = analysis.demand_analysis(spark, sd, scratch).collect()
    assert sorted(r.feature for r in got) == ["is_weekday", "precipitation"]
    with open([os.path.join(f"{scratch}/coefficients", p) for p in os.listdir(f"{scratch}/coefficients") if p.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "feature,coef,exp"


def test_refresh_drops_rows_of_a_year_rebuilt_empty(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    _, stations, obs = _inputs(spark, sf0001)
    regional.refresh_weather_years(spark, stations, obs, scratch).collect()
    only_2013 = obs.where(F.year("obs_date") == 2013)
    got = regional.refresh_weather_years(spark, stations, only_2013, scratch, fresh=True).collect()
    assert got and all(r.obs_date.year == 2013 for r in got)


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    before = sorted(map(tuple, jobs.sample_trips(spark, sf001).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sorted(map(tuple, jobs.sample_trips(spark, sf001).collect())) == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_export_returns_text_unchanged(spark, scratch):
    texts = ["a,b", 'W 5 "A"', "back\\slash", "two\nlines", "", None, " outer ", '"']
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    write_csv(df, scratch + "/text")
    got = read_csv_export(spark, scratch + "/text", df.schema)
    assert {r.n: r.text for r in got.collect()} == dict(enumerate(texts))


def test_scaffold_takes_any_number_of_dates(spark):
    bridge = spark.createDataFrame([(1, "a")], "ride_station_id long, weather_station_id string")
    dates = spark.range(36_601).selectExpr("date_add(date'1900-01-01', cast(id as int)) as date")
    assert enrich.cross_join_dates(bridge, dates).count() == 36_601


def test_saved_results_are_reused(spark, sf0001):
    jobs.refresh_weather_years(spark, sf0001).count()
    folder = saved_dir(spark, "weather_years", sf0001).removeprefix("file:")
    files = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}
    jobs.refresh_weather_years(spark, sf0001).count()
    assert files and all(os.path.getmtime(f) == t for f, t in files.items())
