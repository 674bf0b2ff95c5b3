"""Dock-day panel, station cross-check and quarantine against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dockweather import jobs, schemas
from dockweather.operators.rides import dedupe_trips
from dockweather.operators.studies import weather_station_crosscheck
from dockweather.plans.quarantine import clean_trips, quarantine_trips, quarantined_trips
from dockweather.sources.tables import read_trips
from tests.helpers import assert_same_rows


def test_crosscheck_equals_brute_force(spark):
    random.seed(1)
    # Few distinct coordinates give many equal distances and shared positions.
    stations = [(f"S{n:02d}", 40 + random.randrange(6) / 20, -74 + random.randrange(6) / 20) for n in range(60)] + [("S98", None, 1.0), ("S99", 10.0, 10.0)]
    days = [dt.date(2013, 1, d) for d in (1, 2, 3)]
    daily = [(s[0], day, *(random.choice([None, random.randrange(-50, 300) / 10]) for _ in range(3))) for s in stations for day in days if random.random() < 0.7]
    held = {(row[0], row[1]): row[2:] for row in daily}
    want = []
    for name, lat, lon in stations:
        near = sorted((round((lat - a) ** 2 + (lon - o) ** 2, 10), other) for other, a, o in stations if other != name and None not in (lat, a))
        near = [other for d, other in near if d <= 0.04][:5]
        for place, measure in enumerate(("prcp", "tmin", "tmax")):
            own = {day: held[name, day][place] for day in days if (name, day) in held and held[name, day][place] is not None}
            errors = []
            for day, value in own.items():
                others = [held[o, day][place] for o in near if (o, day) in held and held[o, day][place] is not None]
                errors += [abs(value - sum(others) / len(others))] if others else []
            if own:
                want.append((name, measure, len(own), len(errors), sum(errors) / len(errors) if errors else None))
    got = weather_station_crosscheck(
        spark.createDataFrame(stations, "station_id string, latitude double, longitude double"),
        spark.createDataFrame(daily, schemas.WEATHER_DAILY),
        k=5,
    )
    assert_same_rows([tuple(row) for row in got.collect()], want, places=8)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_panel_adds_idle_days_only(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    panel = jobs.dock_day_panel(spark, folder).checkpoint()
    demand = jobs.weather_demand_table(spark, folder).where("date IS NOT NULL AND ride_station_id IS NOT NULL").checkpoint()
    assert_same_rows(panel.where("n_lines > 0").select(demand.columns).collect(), demand.collect())
    dates = {row[0] for row in jobs.distinct_ride_dates(spark, folder).collect()} - {None}
    held = defaultdict(set)
    for row in demand.collect():
        held[row["ride_station_id"]].add(row["date"])
    want = {(dock, day) for dock, days in held.items() for day in dates if min(days) <= day <= max(days)}
    rows = panel.collect()
    assert {(row["ride_station_id"], row["date"]) for row in rows} == want and len(rows) == len(want)
    idle = [row for row in rows if not row["n_lines"]]
    assert idle and all(row["n_rides"] == 0 for row in idle)
    average = {(r["ride_station_id"], r["date"]): r for r in jobs.average_neighbour_weather(spark, folder).collect()}
    for row in idle:
        near = average.get((row["ride_station_id"], row["date"]))
        for measure in ("prcp", "tmin", "tmax"):
            assert row[measure] == (near[measure] if near else None) or math.isclose(row[measure], near[measure])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_splits_the_distinct_trips(spark, data_root, scratch, folder):
    trips = read_trips(spark, f"{data_root}/{folder}")
    failed = quarantine_trips(trips, f"{scratch}/trips").collect()
    clean, kept_apart = clean_trips(spark, f"{scratch}/trips", trips), quarantined_trips(spark, f"{scratch}/trips", trips)
    assert_same_rows(clean.union(kept_apart.select(trips.columns)).collect(), dedupe_trips(trips).collect())
    assert {row["trip_id"] for row in failed} == {row["trip_id"] for row in kept_apart.select("trip_id").collect()}
    lines = defaultdict(int)
    for row in failed:
        lines[row["failed_check"]] += row["n_lines"]
    shares = {row["metric"]: row["value"] for row in jobs.ride_quality(spark, f"{data_root}/{folder}").collect()}
    assert {name: lines[name] / trips.count() for name in shares} == pytest.approx(shares)
    assert quarantine_trips(trips.where(F.lit(False)), f"{scratch}/none").collect() == []
