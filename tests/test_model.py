"""The Poisson fit against MLlib and an independent NumPy Newton solver."""

import numpy as np
import pytest

from dockweather.operators import model
from dockweather.plans.analysis import fit_weather_effects


def planted(rng_seed=0, n_docks=12, n_days=60):
    """Made-up counts with a weekday and a rain effect, 12 docks x 60 days."""
    rng = np.random.default_rng(rng_seed)
    wet = rng.random(n_days) < 0.4
    effect = rng.normal(0, 0.5, n_docks)
    rows = []
    for s in range(n_docks):
        for d in range(n_days):
            wd = 1 if d % 7 < 5 else 0
            pr = 1 if wet[d] else 0
            rows.append((s, wd, pr))
    lam = np.exp([3.5 + effect[s] + 0.12 * wd - 0.25 * pr for s, wd, pr in rows])
    y = rng.poisson(lam)
    return [(s, wd, pr, float(c)) for (s, wd, pr), c in zip(rows, y)]


def numpy_newton(rows, alpha=1.0):
    docks = sorted({r[0] for r in rows}, key=lambda v: (v is None, str(v)))
    col = {d: i for i, d in enumerate(docks)}
    n = len(rows)
    X = np.zeros((n, 3 + len(docks)))
    y = np.array([r[3] for r in rows])
    for i, (s, wd, pr, _) in enumerate(rows):
        X[i, 0], X[i, 1], X[i, 2], X[i, 3 + col[s]] = 1.0, wd, pr, 1.0
    beta = np.zeros(X.shape[1])
    beta[0] = np.log(y.mean())
    pen = np.full(X.shape[1], alpha)
    pen[0] = 0.0
    for _ in range(100):
        mu = np.exp(X @ beta)
        g = X.T @ (mu - y) / n + pen * beta
        H = (X.T * mu) @ X / n + np.diag(pen)
        step = np.linalg.solve(H, g)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    out = {"intercept": beta[0], "is_weekday": beta[1], "precipitation": beta[2]}
    out.update({f"station_{'null' if d is None else d}": beta[3 + i] for i, d in enumerate(docks)})
    return out


@pytest.fixture(scope="module")
def planted_rows():
    return planted()


def test_newton_fit_matches_numpy_and_known_values(spark, planted_rows):
    df = spark.createDataFrame(planted_rows, "ride_station_id long, is_weekday int, precipitation int, n_rides double")
    got = {r.feature: r.coef for r in model.fit_poisson(df).collect()}
    want = numpy_newton(planted_rows)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
    assert round(got["intercept"], 6) == 3.653361
    assert round(got["is_weekday"], 6) == 0.091056
    assert round(got["precipitation"], 6) == -0.227621


def test_mllib_fit_agrees(spark, planted_rows):
    df = spark.createDataFrame(planted_rows, "ride_station_id long, is_weekday int, precipitation int, n_rides double")
    a = {r.feature: r.coef for r in model.fit_poisson(df).collect()}
    b = {r.feature: r.coef for r in model.fit_poisson_mllib(df).collect()}
    assert max(abs(a[k] - b[k]) for k in a) < 1e-6


def test_null_dock_and_zero_counts(spark):
    rows = [(None, 1, 0, 3.0), (None, 0, 1, 0.0), (7, 1, 1, 0.0), (7, 0, 0, 0.0), (40, 1, 0, 9.0), (100, 0, 1, 4.0)]
    df = spark.createDataFrame(rows, "ride_station_id long, is_weekday int, precipitation int, n_rides double")
    got = {r.feature: r.coef for r in model.fit_poisson(df).collect()}
    want = numpy_newton(rows)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
    assert "station_null" in got


def test_one_hot_order_and_design_matrix(spark):
    sd = spark.createDataFrame(
        [
            ("2024-01-05", 40, 3, 0.0),
            ("2024-01-06", 100, 2, None),
            ("2024-01-06", None, 1, 1.5),
            (None, 5, 1, 0.0),
        ],
        "d string, ride_station_id long, n_rides long, prcp double",
    ).selectExpr("CAST(d AS DATE) AS date", "ride_station_id", "n_rides", "prcp")
    idx = {r.ride_station_id: r.idx for r in model.one_hot_stations(sd).collect()}
    assert idx == {100: 0, 40: 1, None: 2}
    entries = sorted(
        (str(r.date), r.ride_station_id if r.ride_station_id is not None else -1, r.feature_index)
        for r in model.assemble_features(sd).collect()
    )
    assert entries == [
        ("2024-01-05", 40, 0),
        ("2024-01-05", 40, 3),
        ("2024-01-06", -1, 1),
        ("2024-01-06", -1, 4),
        ("2024-01-06", 100, 1),
        ("2024-01-06", 100, 2),
    ]


def test_rate_ratios_round_half_even(spark):
    coefs = spark.createDataFrame(
        [("precipitation", -0.2276), ("is_weekday", 0.125), ("intercept", 3.0)], "feature string, coef double"
    )
    got = {r.feature: (r.coef, r.exp) for r in model.rate_ratio_report(coefs).collect()}
    assert got == {"precipitation": (-0.23, 0.8), "is_weekday": (0.12, 1.13)}


def test_fit_on_real_dock_days_matches_numpy(spark, sf0001):
    from dockweather import jobs

    sd = jobs.weather_demand_table(spark, sf0001)
    rows = [(r.ride_station_id, r.is_weekday, r.precipitation, r.n_rides) for r in model.training_rows(sd).collect()]
    got = {r.feature: r.coef for r in fit_weather_effects(sd).collect()}
    want = numpy_newton(rows)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-6


def test_penalty_strength_is_a_parameter(spark, planted_rows):
    df = spark.createDataFrame(planted_rows, "ride_station_id long, is_weekday int, precipitation int, n_rides double")
    got = {r.feature: r.coef for r in model.fit_poisson(df, alpha=0.25).collect()}
    want = numpy_newton(planted_rows, alpha=0.25)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
    b = {r.feature: r.coef for r in model.fit_poisson_mllib(df, alpha=0.25).collect()}
    assert max(abs(got[k] - b[k]) for k in got) < 1e-6
    with pytest.raises(ValueError):
        model.fit_poisson(df, alpha=0.0)
    with pytest.raises(RuntimeError, match="converge"):
        model.fit_poisson(df, max_iter=1)
