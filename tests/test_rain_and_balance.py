"""Rain comparisons, dock balance and unexplained days against plain Python."""

import datetime as dt
from collections import defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from dockweather import jobs
from dockweather.operators.balance import dock_balance
from dockweather.operators.effects import unexplained_days
from dockweather.operators.rain import matched_rain_effect, routes_in_rain
from dockweather.sources.tables import read_trips
from tests.helpers import assert_same_rows

FOLDERS = ["sf0.001", "odd"]


def second(text):
    """A valid trip time, else None."""
    try:
        time = dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return time if str(time) == text else None


def distinct_trips(spark, folder):
    return {row["trip_id"]: row for row in read_trips(spark, folder).collect()}.values()


@pytest.mark.parametrize("folder", FOLDERS)
def test_rain_comparisons_equal_brute_force(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    panel = jobs.dock_day_panel(spark, folder).checkpoint()
    held = {(row["ride_station_id"], row["date"]): row for row in panel.collect()}
    docks = defaultdict(lambda: [0, 0, 0, 0.0])
    for (dock, day), row in held.items():
        if row["prcp"] == 0:
            continue
        near = [held.get((dock, day + dt.timedelta(7 * week))) for week in (-4, -3, -2, -1, 1, 2, 3, 4)]
        dry = [other["n_rides"] for other in near if other and other["prcp"] == 0]
        for key in (dock, None):
            docks[key][0] += 1
            if dry:
                docks[key][1:] = [docks[key][1] + 1, docks[key][2] + row["n_rides"], docks[key][3] + mean(dry)]
    assert sum(found[1] for found in docks.values())
    want = [(dock, *found, found[2] / found[3] if found[3] else None) for dock, found in docks.items()]
    assert_same_rows(matched_rain_effect(panel).collect(), want, places=7)

    routes = defaultdict(lambda: ([], []))
    for trip in distinct_trips(spark, folder):
        start = second(trip["starttime"])
        if start and trip["start_station_id"] is not None and trip["end_station_id"] is not None:
            rainy = held[trip["start_station_id"], start.date()]["prcp"] != 0
            routes[trip["start_station_id"], trip["end_station_id"]][rainy].append(trip["tripduration"])
    days = defaultdict(lambda: [0, 0])
    for (dock, _), row in held.items():
        days[dock][row["prcp"] != 0] += 1
    want = []
    for (start, end), both in routes.items():
        per_day = [len(rides) / n if n else None for rides, n in zip(both, days[start])]
        want.append((start, end, *map(len, both), *per_day, *(median(rides) if rides else None for rides in both)))
    assert_same_rows(routes_in_rain(read_trips(spark, folder), panel).collect(), want)


def test_rain_comparisons_of_nothing(spark, sf0001):
    panel = jobs.dock_day_panel(spark, sf0001).where(F.lit(False)).checkpoint()
    trips = read_trips(spark, sf0001).where(F.lit(False))
    assert matched_rain_effect(panel).collect() == routes_in_rain(trips, panel).collect() == dock_balance(trips).collect() == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_dock_balance_equals_brute_force(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    moves = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for trip in distinct_trips(spark, folder):
        for kind, (dock, time) in enumerate((("start_station_id", "starttime"), ("end_station_id", "stoptime"))):
            time = second(trip[time])
            if time and trip[dock] is not None:
                moves[time.date(), trip[dock]][time][kind] += 1
    want = []
    for (day, dock), times in moves.items():
        balance, lowest, highest = 0, 0, 0
        for _, (left, came) in sorted(times.items()):
            balance += came - left
            lowest, highest = min(lowest, balance), max(highest, balance)
        want.append((day, dock, *map(sum, zip(*times.values())), -lowest, highest))
    assert_same_rows(jobs.dock_balance(spark, folder).collect(), want)


def test_moves_of_one_second_count_together(spark):
    rows = [
        (1, 7, "2014-01-01 08:00:00", 8, "2014-01-02 00:00:00"),
        (1, 7, "2014-01-01 08:00:00", 8, "2014-01-02 00:00:00"),
        (2, 9, "2014-01-01 07:00:00", 7, "2014-01-01 08:00:00"),
        (3, 7, None, None, "2014-01-01 08:00:00"),
    ]
    trips = spark.createDataFrame(rows, "trip_id long, start_station_id long, starttime string, end_station_id long, stoptime string")
    first, later = dt.date(2014, 1, 1), dt.date(2014, 1, 2)
    assert_same_rows(dock_balance(trips).collect(), [(first, 7, 1, 1, 0, 0), (first, 9, 1, 0, 1, 0), (later, 8, 0, 1, 0, 1)])


def test_unexplained_days_show_a_holiday(spark):
    # Ten docks with 20 rides a day, 40 at weekends, all without rain; on one Wednesday hardly anybody rides.
    holiday = dt.date(2013, 12, 25)
    rows = []
    for number in range(56):
        day = dt.date(2013, 12, 1) + dt.timedelta(number)
        rides = 2 if day == holiday else 20 if day.weekday() < 5 else 40
        rows += [(day, dock, rides, 0.0, 1.0, 12.0) for dock in range(10)]
    station_day = spark.createDataFrame(rows + [(None, 1, 5, 0.0, 1.0, 2.0)], "date date, ride_station_id long, n_rides long, prcp double, tmin double, tmax double")
    days = {row["date"]: row for row in unexplained_days(station_day).collect()}
    assert len(days) == 56 and all(row["n_station_days"] == 10 for row in days.values())
    assert sum(row["expected_rides"] for row in days.values()) == pytest.approx(sum(row["n_rides"] for row in days.values()), rel=1e-6)
    assert min(days.values(), key=lambda row: row["ratio"])["date"] == holiday and days[holiday]["ratio"] < 0.2
    idle = unexplained_days(station_day.withColumn("n_rides", F.lit(0).cast("long"))).collect()
    assert len(idle) == 56 and {(row["n_rides"], row["expected_rides"], row["ratio"]) for row in idle} == {(0, None, None)}
    assert unexplained_days(station_day.where(F.lit(False))).collect() == []
