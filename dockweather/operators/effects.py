"""Penalised Poisson fit of dock-day rides on any small set of indicators plus one per dock.

mu = exp(b + sum of the row's indicator weights + dock weight), fitted by
minimising (1/n) * sum(mu - y * ln mu) + alpha/2 * ||w||^2 over all weights but
the intercept b.

Rows with the same dock and indicators add up to one cell. For given weights of
the indicators each dock's best weight follows from its own cells alone, so the
tasks solve for it where the cells lie, and what remains is a small problem in
the indicators. Every Newton step for it is one pass over the cells, which
returns sums as large as the number of indicators squared. Nothing per dock
reaches the driver or is kept between steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockweather.functions import is_precipitation, is_weekday
from dockweather.session import checkpoint_dir

FLAGS = ("is_weekday", "precipitation")
DOCKS_AT_ONCE = 500


def weather_features(station_day: DataFrame, band_width: int | None = None) -> DataFrame:
    """Dock-days with a date, each with the names of the indicators that are 1.

    These are 'is_weekday', 'precipitation' and, with ``band_width``, the band
    of the maximum temperature by its lower edge, such as 'tmax_20'; a missing
    one gives 'tmax_null'. Temperatures are first rounded to 6 places, so that
    the order in which neighbours were averaged can't move a row.
    """
    features = [F.when(is_weekday("date"), F.lit("is_weekday")), F.when(is_precipitation("prcp"), F.lit("precipitation"))]
    if band_width:
        edge = band_width * F.floor(F.round("tmax", 6) / band_width)
        features.append(F.concat(F.lit("tmax_"), F.coalesce(edge.cast("string"), F.lit("null"))))
    return station_day.where(F.col("date").isNotNull()).select(
        "date", "ride_station_id", "n_rides", F.array_compact(F.array(*features)).alias("features")
    )


@dataclass
class IndicatorFit:
    """The optimum: weights of the intercept and each indicator, and what dock weights follow from."""

    n_rows: int
    counts: dict[str, int]  # fit rows in which each indicator is 1
    intercept: float
    weights: dict[str, float]
    curvature: np.ndarray  # second derivatives in intercept and indicators, docks following
    alpha: float
    cells: DataFrame

    def docks(self, directions: np.ndarray | None = None) -> DataFrame:
        """(ride_station_id, weight, along): each dock's weight and how it follows moves of intercept and indicators.

        ``along`` has one number for each row of ``directions``.
        """
        theta = np.array([self.intercept, *self.weights.values()])
        directions = np.zeros((0, len(theta))) if directions is None else directions
        scale, alpha = self.n_rows, self.alpha

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for docks, owners, rows, n, y in _cells_of(batches, len(theta)):
                weight, mu = _dock_weights(owners, rows @ theta, n, y, scale, alpha)
                coupling = _by_dock(owners, mu[:, None] * rows)
                along = -(coupling @ directions.T) / (coupling[:, :1] + alpha * scale)
                yield pa.RecordBatch.from_arrays([docks, pa.array(weight), pa.array(along.tolist(), pa.list_(pa.float64()))], names=["ride_station_id", "weight", "along"])

        return self.cells.mapInArrow(solve, "ride_station_id long, weight double, along array<double>")

    def expected(self, rows: DataFrame, docks: DataFrame | None = None) -> DataFrame:
        """``rows`` with mu, the rides the model expects, and the dock's ``along``.

        An indicator or dock that the fit hasn't seen adds nothing.
        """
        docks = (docks or self.docks()).withColumnRenamed("ride_station_id", "_dock")
        total = F.lit(self.intercept) + F.coalesce("weight", F.lit(0.0)) + self.combined("features", self.weights)
        joined = rows.join(docks, F.col("ride_station_id").eqNullSafe(F.col("_dock")), "left")
        return joined.withColumn("mu", F.exp(total)).drop("_dock", "weight")

    @staticmethod
    def combined(features: str, values: dict[str, float]) -> Column:
        """The sum of ``values`` over a row's features."""
        if not values:
            return F.lit(0.0)
        known = F.create_map(*(F.lit(part) for pair in values.items() for part in pair))
        return F.aggregate(features, F.lit(0.0), lambda total, name: total + F.coalesce(F.try_element_at(known, name), F.lit(0.0)))


def fit_indicators(rows: DataFrame, alpha: float = 1.0, tol: float = 1e-9, max_iter: int = 100) -> IndicatorFit:
    """Fit the model to ``rows`` (ride_station_id, n_rides, features).

    Every dock and every feature that occurs has its indicator, a NULL dock too;
    the weekday and rain flags are there in any case. Raises an error without
    rows, or if the fit doesn't converge.
    """
    if alpha <= 0:
        raise ValueError("alpha must be positive: with every dock indicator kept, alpha = 0 has no unique fit")
    checkpoint_dir(rows.sparkSession)
    cells = rows.groupBy("ride_station_id", "features").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("n_rides").cast("double").alias("y")
    )
    cells = cells.groupBy("ride_station_id").agg(F.collect_list(F.struct("features", "n", "y")).alias("cells")).checkpoint()
    seen = cells.select(F.inline("cells"))
    totals = seen.agg(F.sum("n"), F.sum("y")).first()
    if not totals[0]:
        raise ValueError("no training rows")
    counts = dict.fromkeys(FLAGS, 0)
    for name, n in sorted(seen.select(F.explode("features").alias("name"), "n").groupBy("name").agg(F.sum("n")).collect()):
        counts[name] = int(n)
    place = F.create_map(*(F.lit(part) for number, name in enumerate(counts, 1) for part in (name, number)))
    numbered = F.transform(
        "cells", lambda cell: F.struct(F.transform(cell["features"], lambda name: place[name]).alias("places"), cell["n"].alias("n"), cell["y"].alias("y"))
    )
    cells = cells.select("ride_station_id", numbered.alias("cells"))

    size, n_rows = len(counts) + 1, int(totals[0])
    penalty = np.array([0.0] + [alpha] * len(counts))
    theta = np.zeros(size)
    theta[0] = np.log(max(totals[1] / n_rows, 1e-12))
    loss, gradient, curvature = _pass(cells, theta, n_rows, alpha, penalty)
    for _ in range(max_iter):
        step = np.linalg.solve(curvature, gradient)
        while True:
            found = _pass(cells, theta - step, n_rows, alpha, penalty)
            if found[0] <= loss + 1e-12 * max(1.0, abs(loss)) or np.abs(step).max() < tol:
                break
            step /= 2
        theta, (loss, gradient, curvature) = theta - step, found
        if np.abs(step).max() < tol:
            weights = dict(zip(counts, theta[1:].tolist()))
            return IndicatorFit(n_rows, counts, float(theta[0]), weights, curvature, alpha, cells)
    raise RuntimeError(f"the fit did not converge within {max_iter} steps")


def _cells_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Docks, and for each of their cells the dock's place, the design row, the number of dock-days and the rides."""
    for batch in batches:
        for at in range(0, len(batch), DOCKS_AT_ONCE):
            docks, held = batch.slice(at, DOCKS_AT_ONCE).columns
            owners = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
            places, n, y = held.flatten().flatten()
            rows = np.zeros((len(owners), size))
            rows[:, 0] = 1
            rows[np.repeat(np.arange(len(owners)), places.value_lengths().to_numpy()), places.flatten().to_numpy()] = 1
            yield docks, owners, rows, n.to_numpy(), y.to_numpy()


def _by_dock(owners: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums over each dock's cells, which lie together."""
    return np.add.reduceat(values, np.flatnonzero(np.diff(owners, prepend=-1)))


def _dock_weights(owners: np.ndarray, eta: np.ndarray, n: np.ndarray, y: np.ndarray, scale: float, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Each dock's best weight w, where exp(w) * S + alpha * scale * w = Y, and the cells' expected rides at it."""
    expected, rides = _by_dock(owners, n * np.exp(eta)), _by_dock(owners, y)
    weight = np.zeros(len(rides))
    for _ in range(200):
        mu = expected * np.exp(weight)
        step = np.clip((rides - mu - alpha * scale * weight) / (mu + alpha * scale), -5, 5)
        weight += step
        if np.abs(step).max() < 1e-15 * max(1.0, np.abs(weight).max()):
            break
    return weight, n * np.exp(eta + weight[owners])


def _pass(cells: DataFrame, theta: np.ndarray, n_rows: int, alpha: float, penalty: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and second derivatives at ``theta``, with all docks at their best weights."""
    size = len(theta)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for _, owners, rows, n, y in _cells_of(batches, size):
            eta = rows @ theta
            weight, mu = _dock_weights(owners, eta, n, y, n_rows, alpha)
            coupling = _by_dock(owners, mu[:, None] * rows)
            curvature = (rows * mu[:, None]).T @ rows - (coupling / (coupling[:, :1] + alpha * n_rows)).T @ coupling
            total[0] += (mu - y * (eta + weight[owners])).sum() + alpha * n_rows / 2 * (weight**2).sum()
            total[1 : size + 1] += (mu - y) @ rows
            total[size + 1 :] += curvature.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    found = np.zeros(1 + size + size * size)
    for place, value in cells.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        found[place] = value / n_rows
    loss = found[0] + (penalty * theta**2).sum() / 2
    return loss, found[1 : size + 1] + penalty * theta, found[size + 1 :].reshape(size, size) + np.diag(penalty)


def temperature_effects(station_day: DataFrame, band_width: int = 5) -> DataFrame:
    """Rate ratios of weekday, rain and each band of maximum temperature: (feature, n_station_days, rate_ratio)."""
    fit = fit_indicators(weather_features(station_day, band_width))
    rows = [(name, n, float(np.exp(fit.weights[name]))) for name, n in fit.counts.items()]
    return station_day.sparkSession.createDataFrame(rows, "feature string, n_station_days long, rate_ratio double")


def effect_confidence(station_day: DataFrame) -> DataFrame:
    """Rate ratios of weekday and rain with standard errors and 95% limits.

    All docks share a day's weather, so errors are clustered by date: the
    variance is H^-1 * sum(g_d * g_d') * H^-1, with H the second derivatives of
    the whole objective and g_d a date's part of its gradient. For one flag only
    a row of H^-1 counts. Its part for intercept and flags comes from the small
    system without docks, and each dock's part follows from that, so a date's
    contribution is a plain sum over its rows. ``std_error`` is on the scale of
    the weight.
    """
    rows = weather_features(station_day).checkpoint()
    fit = fit_indicators(rows)
    inverse = np.linalg.inv(fit.curvature)
    names = list(fit.weights)
    directions = np.array([inverse[1 + names.index(flag)] for flag in FLAGS])
    expected = fit.expected(rows, fit.docks(directions))
    parts = []
    for number, (flag, direction) in enumerate(zip(FLAGS, directions)):
        along = F.lit(float(direction[0])) + fit.combined("features", dict(zip(names, direction[1:].tolist()))) + F.get("along", F.lit(number))
        parts.append(F.sum((F.col("mu") - F.col("n_rides")) * along / fit.n_rows).alias(flag))
    variances = expected.groupBy("date").agg(*parts).agg(*(F.sum(F.col(flag) ** 2).alias(flag) for flag in FLAGS)).first()
    found = []
    for flag in FLAGS:
        weight, error = fit.weights[flag], variances[flag] ** 0.5
        found.append((flag, *(float(x) for x in (np.exp(weight), error, np.exp(weight - 1.96 * error), np.exp(weight + 1.96 * error)))))
    return rows.sparkSession.createDataFrame(
        found, "feature string, rate_ratio double, std_error double, rate_ratio_low double, rate_ratio_high double"
    )


def demand_backtest(station_day: DataFrame, cutoff: str, band_width: int = 5) -> DataFrame:
    """Predict the dock-days from ``cutoff`` on with models fitted to the days before.

    Returns (date, ride_station_id, n_rides, predicted,
    predicted_with_temperature): the second model also knows bands of maximum
    temperature. Docks and bands that don't occur before the cutoff add nothing.
    Dock-days without a date belong to neither side. Raises an error if there
    are none before the cutoff.
    """
    rows = weather_features(station_day, band_width).checkpoint()
    before, after = rows.where(F.col("date") < F.lit(cutoff).cast("date")), rows.where(F.col("date") >= F.lit(cutoff).cast("date"))
    flags = F.filter("features", lambda name: name.isin(*FLAGS))
    plain = fit_indicators(before.withColumn("features", flags))
    warm = fit_indicators(before)
    predicted = plain.expected(after).drop("along").withColumnRenamed("mu", "predicted")
    return warm.expected(predicted).select("date", "ride_station_id", "n_rides", "predicted", F.col("mu").alias("predicted_with_temperature"))


def unexplained_days(station_day: DataFrame, band_width: int = 5) -> DataFrame:
    """Each day's rides against those that weekday, rain, temperature and docks lead one to expect.

    Returns (date, n_station_days, n_rides, expected_rides, ratio). Days far from 1
    are those that the model's flags don't know, such as holidays and storms.
    Without a single ride there is nothing to fit, and both are NULL.
    """
    rows = weather_features(station_day, band_width).checkpoint()
    if rows.agg(F.sum("n_rides")).first()[0]:
        expected = fit_indicators(rows).expected(rows)
    else:
        expected = rows.withColumn("mu", F.lit(None).cast("double"))
    days = expected.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_station_days"), F.sum("n_rides").alias("n_rides"), F.sum("mu").alias("expected_rides")
    )
    return days.withColumn("ratio", F.try_divide("n_rides", "expected_rides"))
