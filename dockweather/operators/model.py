"""Dock indicators, the sparse design matrix and the penalised Poisson fit.

The model: n_rides ~ Poisson(mu), mu = exp(b + w_wd * is_weekday +
w_pr * precipitation + w_dock), fitted by minimising
(1/n) * sum(mu - y * ln mu) + 1/2 * ||w||^2 with the intercept b unpenalised.

``fit_poisson`` solves it with Newton's method run as Spark aggregations.
Because every row has exactly one dock indicator and two binary flags, rows
collapse to at most four cells per dock, and the Hessian splits into a 3 x 3
block for (b, w_wd, w_pr), a diagonal block for the docks and the coupling
between them. Eliminating the diagonal block (a Schur complement) leaves a
3 x 3 system per step, so each Newton step is one pass over a one-row-per-
dock table, whatever the number of docks. Nothing per dock is collected to
the driver; only the 3 x 3 system is.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockweather.functions import is_precipitation, is_weekday
from dockweather.operators.indexing import dense_index
from dockweather.session import checkpoint_dir

_CELLS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def training_rows(station_day: DataFrame) -> DataFrame:
    """Dock-day rows with a date, with 0/1 flags and the label.

    ``is_weekday`` marks Monday to Friday; ``precipitation`` is 1 unless the
    mean prcp is exactly 0 (a missing reading counts as rain).
    """
    return station_day.where(F.col("date").isNotNull()).select(
        "date",
        "ride_station_id",
        is_weekday("date").cast("int").alias("is_weekday"),
        is_precipitation("prcp").cast("int").alias("precipitation"),
        F.col("n_rides").cast("double").alias("n_rides"),
    )


def one_hot_stations(station_day: DataFrame) -> DataFrame:
    """Number each dock for its indicator column, sorted, none dropped.

    Docks are ordered by their id written as decimal text, in code point
    order (so 100 precedes 40), with a NULL id last.
    """
    docks = station_day.where(F.col("date").isNotNull()).select("ride_station_id").distinct()
    key = F.col("ride_station_id").cast("string")
    return dense_index(docks, [key.asc_nulls_last()], "idx").select("ride_station_id", "idx")


def assemble_features(station_day: DataFrame) -> DataFrame:
    """Sparse design matrix as (date, ride_station_id, feature_index, value) entries.

    Column 0 is the weekday flag, 1 the precipitation flag and 2 + idx the
    dock indicator; only non-zero entries appear, each with value 1.0.
    """
    rows = training_rows(station_day)
    index = one_hot_stations(station_day)
    joined = rows.join(index, rows["ride_station_id"].eqNullSafe(index["ride_station_id"])).select(
        rows["date"], rows["ride_station_id"], rows["is_weekday"], rows["precipitation"], index["idx"]
    )
    entries = F.array_compact(
        F.array(
            F.when(F.col("is_weekday") == 1, F.lit(0)),
            F.when(F.col("precipitation") == 1, F.lit(1)),
            F.col("idx") + 2,
        )
    )
    return joined.select("date", "ride_station_id", F.explode(entries).alias("feature_index")).select(
        "date", "ride_station_id", F.col("feature_index").cast("int").alias("feature_index"), F.lit(1.0).alias("value")
    )


def _cell_col(prefix: str, wd: int, pr: int) -> str:
    return f"{prefix}{wd}{pr}"


def dock_cells(rows: DataFrame) -> DataFrame:
    """One row per dock with counts and label sums of its four flag cells."""
    aggs = []
    for wd, pr in _CELLS:
        hit = (F.col("is_weekday") == wd) & (F.col("precipitation") == pr)
        aggs.append(F.count_if(hit).cast("double").alias(_cell_col("n", wd, pr)))
        aggs.append(F.sum(F.when(hit, F.col("n_rides")).otherwise(0.0)).alias(_cell_col("y", wd, pr)))
    return rows.groupBy("ride_station_id").agg(*aggs)


def _step_terms(a: np.ndarray, n_rows: float, alpha: float = 1.0) -> dict[str, Column]:
    """Per-dock Newton quantities as column expressions at intercept/flags ``a``."""
    b, w_wd, w_pr = (float(x) for x in a)
    w = F.col("w")
    inv_n = 1.0 / n_rows
    mu_n, y = {}, {}
    for wd, pr in _CELLS:
        eta = F.lit(b + w_wd * wd + w_pr * pr) + w
        mu_n[(wd, pr)] = F.col(_cell_col("n", wd, pr)) * F.exp(eta)
        y[(wd, pr)] = F.col(_cell_col("y", wd, pr))
    s_mu = sum(mu_n.values()) * inv_n
    s_mu_wd = (mu_n[(1, 0)] + mu_n[(1, 1)]) * inv_n
    s_mu_pr = (mu_n[(0, 1)] + mu_n[(1, 1)]) * inv_n
    s_mu_both = mu_n[(1, 1)] * inv_n
    s_y = sum(y.values()) * inv_n
    s_y_wd = (y[(1, 0)] + y[(1, 1)]) * inv_n
    s_y_pr = (y[(0, 1)] + y[(1, 1)]) * inv_n
    loss = sum(
        mu_n[c] * inv_n - y[c] * inv_n * (F.lit(b + w_wd * c[0] + w_pr * c[1]) + w) for c in _CELLS
    ) + w * w * (alpha / 2.0)
    terms = {
        "d": s_mu + alpha,
        "g_s": s_mu - s_y + w * alpha,
        "b0": s_mu,
        "b1": s_mu_wd,
        "b2": s_mu_pr,
        "a01": s_mu_wd,
        "a02": s_mu_pr,
        "a12": s_mu_both,
        "ga0": s_mu - s_y,
        "ga1": s_mu_wd - s_y_wd,
        "ga2": s_mu_pr - s_y_pr,
        "loss": loss,
    }
    return terms


def _solve_terms(state: DataFrame, a: np.ndarray, n_rows: float, alpha: float = 1.0):
    """One aggregate pass: loss, gradient and the Schur-reduced 3 x 3 system."""
    t = _step_terms(a, n_rows, alpha)
    d, g = t["d"], t["g_s"]
    bvec = [t["b0"], t["b1"], t["b2"]]
    aggs = [
        F.sum(t["loss"]).alias("loss"),
        F.sum(t["ga0"]).alias("ga0"),
        F.sum(t["ga1"]).alias("ga1"),
        F.sum(t["ga2"]).alias("ga2"),
        F.sum(t["b0"]).alias("a00"),
        F.sum(t["a01"]).alias("a01"),
        F.sum(t["a02"]).alias("a02"),
        F.sum(t["a12"]).alias("a12"),
        F.max(F.abs(g)).alias("gmax"),
        F.max(F.abs(F.col("step"))).alias("smax"),
    ]
    for i in range(3):
        aggs.append(F.sum(bvec[i] * g / d).alias(f"r{i}"))
        for j in range(i, 3):
            aggs.append(F.sum(bvec[i] * bvec[j] / d).alias(f"m{i}{j}"))
    return state.agg(*aggs).first()


def _reduced_system(row, a: np.ndarray, alpha: float = 1.0):
    b, w_wd, w_pr = (float(x) for x in a)
    A = np.array(
        [
            [row["a00"], row["a01"], row["a02"]],
            [row["a01"], row["a01"] + alpha, row["a12"]],
            [row["a02"], row["a12"], row["a02"] + alpha],
        ]
    )
    ga = np.array([row["ga0"], row["ga1"] + alpha * w_wd, row["ga2"] + alpha * w_pr])
    BB = np.array([[row[f"m{min(i, j)}{max(i, j)}"] for j in range(3)] for i in range(3)])
    r = np.array([row["r0"], row["r1"], row["r2"]])
    loss = row["loss"] + alpha * (w_wd * w_wd + w_pr * w_pr) / 2.0
    grad_max = max(float(np.max(np.abs(ga))), float(row["gmax"] or 0.0))
    return A - BB, ga - r, loss, grad_max, ga


def fit_poisson(rows: DataFrame, alpha: float = 1.0, tol: float = 1e-6, max_iter: int = 100) -> DataFrame:
    """Fit the penalised Poisson model; returns (feature, coef) rows.

    The penalty is ``alpha / 2 * ||w||^2`` (``alpha`` > 0; every dock keeps
    its indicator, which only a penalised fit can identify).

    ``rows`` has ``ride_station_id``, 0/1 ``is_weekday`` and
    ``precipitation`` and the label ``n_rides``. Features are 'intercept',
    'is_weekday', 'precipitation' and 'station_<id>' ('station_null' for a
    NULL dock). Each Newton step is damped by halving until the objective
    does not increase; iteration stops once both the largest applied step
    and the largest gradient entry are below ``tol``. Newton steps shrink
    quadratically near the optimum, so the weights are then within about
    ``tol ** 2`` of it. A fit that doesn't get there in ``max_iter`` steps
    raises an error.
    """
    if alpha <= 0:
        raise ValueError("alpha must be positive: with every dock indicator kept, alpha = 0 has no unique fit")
    spark = rows.sparkSession
    checkpoint_dir(spark)
    cells = dock_cells(rows)
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("n_rides").alias("y")).first()
    n_rows, y_sum = float(totals["n"]), float(totals["y"] or 0.0)
    if n_rows == 0:
        raise ValueError("no training rows")
    a = np.array([math.log(max(y_sum / n_rows, 1e-12)), 0.0, 0.0])
    state = cells.withColumn("w", F.lit(0.0)).withColumn("step", F.lit(0.0)).checkpoint(eager=True)
    row = _solve_terms(state, a, n_rows, alpha)
    for _ in range(max_iter):
        M, rhs, loss, _, _ = _reduced_system(row, a, alpha)
        delta_a = np.linalg.solve(M, rhs)
        t = _step_terms(a, n_rows, alpha)
        delta_s = (t["g_s"] - (t["b0"] * float(delta_a[0]) + t["b1"] * float(delta_a[1]) + t["b2"] * float(delta_a[2]))) / t["d"]
        step = 1.0
        while True:
            cand = state.select(
                *[c for c in state.columns if c not in ("w", "step")],
                (F.col("w") - F.lit(step) * delta_s).alias("w"),
                (F.lit(step) * delta_s).alias("step"),
            ).checkpoint(eager=True)
            cand_a = a - step * delta_a
            cand_row = _solve_terms(cand, cand_a, n_rows, alpha)
            _, _, cand_loss, _, _ = _reduced_system(cand_row, cand_a, alpha)
            if cand_loss <= loss + 1e-12 * max(1.0, abs(loss)) or step < 1e-8:
                break
            step /= 2.0
        state, a, row = cand, cand_a, cand_row
        largest = max(float(np.max(np.abs(step * delta_a))), float(row["smax"] or 0.0))
        _, _, _, grad_max, _ = _reduced_system(row, a, alpha)
        if largest < tol and grad_max < tol:
            break
    else:
        raise RuntimeError(f"the fit did not converge within {max_iter} steps")
    names = ["intercept", "is_weekday", "precipitation"]
    head = spark.createDataFrame([(n, float(v)) for n, v in zip(names, a)], "feature string, coef double")
    docks = state.select(
        F.concat(F.lit("station_"), F.coalesce(F.col("ride_station_id").cast("string"), F.lit("null"))).alias("feature"),
        F.col("w").alias("coef"),
    )
    return head.unionByName(docks)


def rate_ratio_report(coefficients: DataFrame) -> DataFrame:
    """Precipitation and weekday weights with their rate ratios.

    ``coef`` is the weight and ``exp`` the exponential of the unrounded
    weight, both rounded half-even to 2 places.
    """
    return coefficients.where(F.col("feature").isin("precipitation", "is_weekday")).select(
        "feature", F.bround("coef", 2).alias("coef"), F.bround(F.exp("coef"), 2).alias("exp")
    )


def fit_poisson_mllib(rows: DataFrame, alpha: float = 1.0, tol: float = 1e-12, max_iter: int = 100) -> DataFrame:
    """The same fit with MLlib's GeneralizedLinearRegression (docks < 4095).

    Spark scales its L2 term by the sum of the working weights, which equals
    the label sum at the optimum, so ``regParam = alpha / mean(label)``
    reproduces the (1/n)-scaled objective.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    data = rows.withColumn(
        "dock", F.coalesce(F.col("ride_station_id").cast("string"), F.lit("￿null"))
    )
    mean_y = data.agg(F.avg("n_rides")).first()[0]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="dock", outputCol="dock_idx", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCol="dock_idx", outputCol="dock_vec", dropLast=False),
            VectorAssembler(inputCols=["is_weekday", "precipitation", "dock_vec"], outputCol="features"),
            GeneralizedLinearRegression(
                family="poisson", link="log", labelCol="n_rides", regParam=alpha / mean_y, tol=tol, maxIter=max_iter
            ),
        ]
    )
    model = pipeline.fit(data)
    labels = model.stages[0].labels
    glr = model.stages[-1]
    coefs = glr.coefficients.toArray().tolist()
    names = ["is_weekday", "precipitation"] + [
        "station_null" if lab == "￿null" else f"station_{lab}" for lab in labels
    ]
    out = [("intercept", float(glr.intercept))] + list(zip(names, [float(c) for c in coefs]))
    return rows.sparkSession.createDataFrame(out, "feature string, coef double")
