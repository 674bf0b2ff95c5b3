"""The command line lists jobs and saves a job's result."""

import pytest

from dockweather.__main__ import available, main
from dockweather.params import DemandParams, RegionParams
from dockweather.plans.demand import weather_demand
from dockweather.sources.tables import read_trips, read_weather_obs, read_weather_stations


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "weather_demand_table" in out and "end_to_end_run" in out
    assert len(available()) >= 60


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    assert main(["station_day_demand", sf0001, f"{scratch}/out"]) == 0
    back = spark.read.parquet(f"{scratch}/out")
    assert back.columns == ["date", "ride_station_id", "n_lines", "n_rides"]
    assert back.count() > 0


def test_study_uses_its_settings(spark, sf0001, scratch):
    out = f"{scratch}/study"
    assert main(["study", sf0001, out, "--years", "2014", "--cap", "3", "--radius", "0.4"]) == 0
    assert [row[0] for row in spark.read.parquet(f"{out}/weather/daily").select("year").distinct().collect()] == [2014]
    tables = (read(spark, sf0001) for read in (read_trips, read_weather_stations, read_weather_obs))
    expected = weather_demand(*tables, DemandParams(region=RegionParams(years=(2014,)), radius=0.4, cap=3))
    saved = spark.read.parquet(f"{out}/engineered/station_day")
    assert {row[0] for row in saved.filter("prcp IS NOT NULL").selectExpr("year(date)").collect()} == {2014}
    assert saved.exceptAll(expected).isEmpty() and expected.exceptAll(saved).isEmpty()


def test_demand_is_reused_only_for_the_same_settings(spark, sf0001, scratch):
    out = f"{scratch}/demand"

    def run(*settings):
        assert main(["demand", sf0001, out, *settings]) == 0
        saved = spark.read.parquet(f"{out}/station_day")
        return saved.inputFiles(), {(row["date"], row["ride_station_id"]): row for row in saved.collect()}

    inner = ["--years", "2013", "--half-width", "0.15", "--radius", "0.1", "--cap", "5"]
    first, rows = run(*inner)
    everything = {(row["date"], row["ride_station_id"]): row for row in weather_demand(*(read(spark, sf0001) for read in (read_trips, read_weather_stations, read_weather_obs))).collect()}
    assert {key: row["n_rides"] for key, row in rows.items()} == {key: row["n_rides"] for key, row in everything.items()}
    assert {key[0].year for key, row in rows.items() if row["prcp"] is not None} == {2013}
    assert run(*inner)[0] == first
    assert run(*inner, "--fresh")[0] != first
    assert run()[1] == everything
    sampled = run("--ride-fraction", "0.3")[1]
    assert 0 < sum(row["n_rides"] for row in sampled.values()) < 0.5 * sum(row["n_rides"] for row in everything.values())


@pytest.mark.parametrize("job, setting", [("station_day_demand", "--cap"), ("study", "--ride-seed"), ("demand", "--sample-seed")])
def test_jobs_refuse_foreign_settings(job, setting):
    with pytest.raises(SystemExit):
        main([job, "in", "out", setting, "1"])
