"""Data-quality profiles computed in one aggregate pass per table.

Every metric is a share of all rows: a row whose operands are NULL counts in
the denominator but never as a violation, and an empty table gives NULL.
The checks only report; they drop no rows. Each profile is a single
``agg`` over the table followed by an unpivot to ``(metric, value)`` rows,
so one scan answers every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockweather.functions import (
    epoch_seconds,
    mean_of_tenths,
    text_day_above_31,
    text_month_above_12,
    unparseable_timestamp,
)

_FLOATING = (T.DoubleType, T.FloatType)


def _share(condition: Column, n: Column) -> Column:
    return F.try_divide(F.count_if(condition).cast("double"), n.cast("double"))


def _unpivot(row: DataFrame, names: list[str]) -> DataFrame:
    """One-row frame of metrics -> rows (metric, value)."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias("metric"), F.col(f"`{n}`").cast("double").alias("value")) for n in names]
    )
    return row.select(F.inline(pairs))


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(f"`{column}`")
    dtype = df.schema[column].dataType
    if isinstance(dtype, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_ratios(df: DataFrame) -> DataFrame:
    """Share of NULL (or NaN, for floating columns) per column.

    Metrics are named ``<column>_missing_values``; empty text and 0.0 are not
    missing.
    """
    n = F.count(F.lit(1))
    names = [f"{c}_missing_values" for c in df.columns]
    row = df.agg(*[_share(_missing(df, c), n).alias(m) for c, m in zip(df.columns, names)])
    return _unpivot(row, names)


def _duration_mismatch(tolerance: int) -> Column:
    start, stop = epoch_seconds("starttime"), epoch_seconds("stoptime")
    return F.abs(F.col("tripduration") - (stop - start)) > F.lit(int(tolerance))


def ride_rules(tolerance: int = 0) -> dict[str, Column]:
    """The trip-line rules as conditions over the raw trip columns."""
    return {
        "Inconsistent tripduration": F.coalesce(_duration_mismatch(tolerance), F.lit(False)),
        "invalid_month": F.coalesce(text_month_above_12("starttime"), F.lit(False)),
        "invalid_days": F.coalesce(text_day_above_31("starttime"), F.lit(False)),
        "unparseable_date": unparseable_timestamp("starttime"),
    }


def ride_quality(trips: DataFrame, tolerance: int = 0) -> DataFrame:
    """Duration mismatches, impossible months and days, unparseable starts.

    One pass over the trip lines; values are shares of all lines.
    """
    rules = ride_rules(tolerance)
    n = F.count(F.lit(1))
    row = trips.agg(*[_share(cond, n).alias(name) for name, cond in rules.items()])
    return _unpivot(row, list(rules))


def ride_quality_from_counts(rule_counts: DataFrame, tolerance: int = 0) -> DataFrame:
    """``ride_quality`` from precomputed counts (see ``summary_rule_counts``)."""
    names = list(ride_rules(tolerance))
    n = F.col("n_lines").cast("double")
    row = rule_counts.select(
        *[F.try_divide(F.col(f"_rule{i}").cast("double"), n).alias(name) for i, name in enumerate(names)]
    )
    return _unpivot(row, names)


def ride_metric(trips: DataFrame, rule: str, alias: str, tolerance: int = 0) -> DataFrame:
    """A single trip-line rule as a one-row, one-column frame."""
    return trips.agg(_share(ride_rules(tolerance)[rule], F.count(F.lit(1))).alias(alias))


def _weather_rules(date_col: str) -> dict[str, Column]:
    d = F.col(date_col)
    return {
        "neg_prec": F.coalesce(F.col("prcp") < 0, F.lit(False)),
        "tmax<tmin": F.coalesce(F.col("tmin") > F.col("tmax"), F.lit(False)),
        "invalid_month": F.coalesce(F.month(d) > 12, F.lit(False)),
        "invalid_days": F.coalesce(F.dayofmonth(d) > 31, F.lit(False)),
        "unparseable_date": d.isNull(),
    }


def weather_quality(daily: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Missing shares per column, negative rain, inverted temperatures, bad dates.

    Month and day checks on a typed date can never fire; they are kept so
    reports over typed and text dates share one layout.
    """
    rules = _weather_rules(date_col)
    n = F.count(F.lit(1))
    names = [f"{c}_missing_values" for c in daily.columns]
    aggs = [_share(_missing(daily, c), n).alias(m) for c, m in zip(daily.columns, names)]
    aggs += [_share(cond, n).alias(name) for name, cond in rules.items()]
    return _unpivot(daily.agg(*aggs), names + list(rules))


def negative_prcp_ratio(daily: DataFrame) -> DataFrame:
    """Share of rows reporting negative precipitation, as ``neg_prec``."""
    return daily.agg(_share(F.coalesce(F.col("prcp") < 0, F.lit(False)), F.count(F.lit(1))).alias("neg_prec"))


def inverted_temp_ratio(daily: DataFrame) -> DataFrame:
    """Share of rows whose ``tmin`` lies above ``tmax``, as ``tmax_below_tmin``."""
    return daily.agg(_share(F.coalesce(F.col("tmin") > F.col("tmax"), F.lit(False)), F.count(F.lit(1))).alias("tmax_below_tmin"))


def averaged_weather_quality(bridge: DataFrame, dates: DataFrame, daily: DataFrame) -> DataFrame:
    """The weather profile of the dock x ride-date averaged table, without building it.

    The averaged table has one row per (bridge dock, ride date); a row has
    readings only where some neighbour reported that day. So every count
    follows from the dock-days with readings plus the numbers of docks and
    dates, and the profile needs no dock x date product. Metrics match
    ``weather_quality`` over columns ``date, ride_station_id, prcp, tmin,
    tmax``.
    """
    docks = bridge.select("ride_station_id").distinct()
    readings = (
        bridge.select("ride_station_id", "weather_station_id")
        .join(
            daily.select(F.col("station_id").alias("weather_station_id"), F.col("obs_date").alias("date"), "prcp", "tmin", "tmax"),
            "weather_station_id",
        )
        .join(dates.where(F.col("date").isNotNull()), "date", "left_semi")
        .groupBy("date", "ride_station_id")
        .agg(*[mean_of_tenths(m).alias(m) for m in ("prcp", "tmin", "tmax")])
    )
    kind = F.col("kind")
    parts = (
        readings.select(F.lit(1).alias("kind"), "prcp", "tmin", "tmax", F.lit(None).cast("boolean").alias("null_date"))
        .unionByName(docks.select(F.lit(2).alias("kind"), *[F.lit(None).cast("double").alias(m) for m in ("prcp", "tmin", "tmax")], F.lit(None).cast("boolean").alias("null_date")))
        .unionByName(dates.select(F.lit(3).alias("kind"), *[F.lit(None).cast("double").alias(m) for m in ("prcp", "tmin", "tmax")], F.col("date").isNull().alias("null_date")))
    )
    n_docks = F.count_if(kind == 2)
    n_dates = F.count_if(kind == 3)
    null_dates = F.count_if((kind == 3) & F.col("null_date"))
    n = (n_docks * n_dates).cast("double")
    rd = kind == 1

    def share(count: Column) -> Column:
        return F.try_divide(count.cast("double"), n)

    metrics = {
        "date_missing_values": share(n_docks * null_dates),
        "ride_station_id_missing_values": share(F.lit(0)),
        "prcp_missing_values": share(n_docks * n_dates - F.count_if(rd & F.col("prcp").isNotNull() & ~F.isnan("prcp"))),
        "tmin_missing_values": share(n_docks * n_dates - F.count_if(rd & F.col("tmin").isNotNull() & ~F.isnan("tmin"))),
        "tmax_missing_values": share(n_docks * n_dates - F.count_if(rd & F.col("tmax").isNotNull() & ~F.isnan("tmax"))),
        "neg_prec": share(F.count_if(rd & (F.col("prcp") < 0))),
        "tmax<tmin": share(F.count_if(rd & (F.col("tmin") > F.col("tmax")))),
        "invalid_month": share(F.lit(0)),
        "invalid_days": share(F.lit(0)),
        "unparseable_date": share(n_docks * null_dates),
    }
    row = parts.agg(*[v.alias(k) for k, v in metrics.items()])
    return _unpivot(row, list(metrics))


def quality_report(sections: dict[str, DataFrame]) -> DataFrame:
    """Stack ``(metric, value)`` sections under a ``dataset`` column."""
    frames = [df.select(F.lit(name).alias("dataset"), "metric", "value") for name, df in sections.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    frames = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n") for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def full_report(
    trips: DataFrame,
    daily: DataFrame,
    docks: DataFrame,
    bridge: DataFrame,
    dates: DataFrame | None = None,
    ride_profile: DataFrame | None = None,
) -> DataFrame:
    """The three-section report: raw regional weather, trips, averaged weather.

    The trip section adds ``unmatched_ride_stations``, the number of docks
    with no station within the radius (no bridge entry), whose trips get no
    weather. ``dates`` (distinct ride dates, NULL included) may come from an
    existing dock-day summary; otherwise they are taken from the trips.
    ``ride_profile`` may likewise carry the trip rules' (metric, value) rows
    already computed in a summary pass.
    """
    from dockweather.functions import ride_date

    unmatched = (
        docks.join(bridge.select("ride_station_id"), "ride_station_id", "left_anti")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit("unmatched_ride_stations").alias("metric"), "value")
    )
    if dates is None:
        dates = trips.select(ride_date("starttime").alias("date")).distinct()
    return quality_report(
        {
            "weather_data": weather_quality(daily),
            "ride_data": (ride_profile if ride_profile is not None else ride_quality(trips)).unionByName(unmatched),
            "weather_per_station_and_day": averaged_weather_quality(bridge, dates, daily),
        }
    )
