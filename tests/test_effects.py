"""Indicator fits against a dense NumPy solver, on dock-days made up for the tests."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockweather.operators import effects

SCHEMA = "date date, ride_station_id long, n_rides long, prcp double, tmin double, tmax double"


@pytest.fixture(scope="module")
def dock_days():
    rng = np.random.default_rng(5)
    rows = []
    for day in range(50):
        when, wet, heat = date(2014, 1, 3) + timedelta(day), rng.random() < 0.4, float(rng.integers(-80, 330)) / 10
        for dock in [None, *range(9)]:
            if rng.random() < 0.8:
                rides = rng.poisson(np.exp(2 + (dock or 3) / 5 - 0.3 * wet + 0.02 * heat))
                known = rng.random() < 0.9
                rows.append((when, dock, int(rides), 1.5 if wet else 0.0 if known else None, None, heat if known else None))
    return [*rows, (None, 4, 9, 0.0, None, 3.0), (date(2014, 2, 20), 77, 0, 0.0, None, 999.9)]


def dense_fit(rows, bands):
    """Features per row as names, and the optimum with every dock as a column of the design."""
    named = []
    for when, dock, _, prcp, _, tmax in rows:
        named.append(["intercept", f"dock_{dock}"] + ["is_weekday"] * (when.weekday() < 5) + ["precipitation"] * (prcp != 0.0))
        if bands:
            named[-1].append("tmax_null" if tmax is None else f"tmax_{int(5 * np.floor(round(tmax, 6) / 5))}")
    names = ["intercept", *sorted({name for row in named for name in row} - {"intercept"})]
    design = np.array([[name in row for name in names] for row in named], float)
    y, weights = np.array([row[2] for row in rows], float), np.zeros(len(names))
    penalty = np.array([0.0] + [1.0] * (len(names) - 1))
    weights[0] = np.log(y.mean())
    for _ in range(100):
        mu = np.exp(design @ weights)
        curvature = (design.T * mu) @ design / len(y) + np.diag(penalty)
        weights -= np.linalg.solve(curvature, design.T @ (mu - y) / len(y) + penalty * weights)
    return names, design, y, weights, curvature


def test_temperature_effects_equal_the_dense_optimum(spark, dock_days):
    frame = spark.createDataFrame(dock_days, SCHEMA).repartition(3)
    names, design, _, weights, _ = dense_fit(dock_days[:-2] + dock_days[-1:], bands=True)
    want = {n: (int(d), w) for n, d, w in zip(names, design.sum(axis=0), np.exp(weights)) if n != "intercept" and not n.startswith("dock")}
    got = {row["feature"]: (row["n_station_days"], row["rate_ratio"]) for row in effects.temperature_effects(frame).collect()}
    assert set(got) == set(want) and {"tmax_null", "tmax_995", "tmax_-5"} <= set(got)
    assert all(got[name][0] == want[name][0] and abs(got[name][1] - want[name][1]) < 1e-8 for name in want)


def test_standard_errors_equal_the_dense_sandwich(spark, dock_days):
    rows = dock_days[:-2] + dock_days[-1:]
    names, design, y, weights, curvature = dense_fit(rows, bands=False)
    parts = design * (np.exp(design @ weights) - y)[:, None] / len(y)
    days = np.array([row[0].toordinal() for row in rows])
    middle = sum(np.outer(g, g) for g in (parts[days == day].sum(axis=0) for day in set(days.tolist())))
    inverse = np.linalg.inv(curvature)
    errors = np.sqrt(np.diag(inverse @ middle @ inverse))
    for row in effects.effect_confidence(spark.createDataFrame(dock_days, SCHEMA)).collect():
        weight, error = weights[names.index(row["feature"])], errors[names.index(row["feature"])]
        assert np.allclose(tuple(row)[1:], [np.exp(weight), error, np.exp(weight - 1.96 * error), np.exp(weight + 1.96 * error)], rtol=1e-8)


def test_backtest_predicts_from_earlier_days_alone(spark, dock_days):
    frame = spark.createDataFrame(dock_days, SCHEMA)
    before, after = [[row for row in dock_days if row[0] and (row[0] < date(2014, 2, 10)) == early] for early in (True, False)]
    got = {(row["date"], row["ride_station_id"]): tuple(row)[2:] for row in effects.demand_backtest(frame, "2014-02-10").collect()}
    assert len(got) == len(after)
    for number, bands in enumerate((False, True)):
        names, _, _, weights, _ = dense_fit(before, bands)
        known = dict(zip(names, weights))
        for when, dock, rides, prcp, _, tmax in after:
            total = known["intercept"] + known.get(f"dock_{dock}", 0) + known["is_weekday"] * (when.weekday() < 5) + known["precipitation"] * (prcp != 0.0)
            if bands:
                total += known.get("tmax_null" if tmax is None else f"tmax_{int(5 * np.floor(round(tmax, 6) / 5))}", 0)
            assert got[when, dock][0] == rides and np.isclose(got[when, dock][1 + number], np.exp(total), rtol=1e-8)


def test_fits_without_rides_or_rows(spark):
    quiet = spark.createDataFrame([(date(2014, 1, 4), 1, 0, 0.0, None, None), (date(2014, 1, 5), 2, 0, 0.0, None, None)], SCHEMA)
    with pytest.raises(ValueError, match="no training rows"):
        effects.temperature_effects(quiet.where(F.lit(False)))
    with pytest.raises(ValueError, match="alpha"):
        effects.fit_indicators(effects.weather_features(quiet), alpha=0)
