"""Trip-side operators: projection, dedupe, sampling, docks, dates, counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockweather.functions import epoch_seconds, ride_date


def with_ride_times(trips: DataFrame) -> DataFrame:
    """Add ``starttime_ts``, ``stoptime_ts`` (epoch seconds) and ``date``.

    The ride date is the calendar day of the start time; a trip across
    midnight belongs to the day it started.
    """
    return trips.withColumns(
        {
            "starttime_ts": epoch_seconds("starttime"),
            "stoptime_ts": epoch_seconds("stoptime"),
            "date": ride_date("starttime"),
        }
    )


def parse_ride_times(trips: DataFrame) -> DataFrame:
    """Trip id with start and stop times as epoch seconds."""
    return trips.select(
        "trip_id",
        epoch_seconds("starttime").alias("starttime_ts"),
        epoch_seconds("stoptime").alias("stoptime_ts"),
    )


def derive_ride_date(trips: DataFrame) -> DataFrame:
    """Trip id with the calendar day on which the trip started."""
    return trips.select("trip_id", ride_date("starttime").alias("date"))


def project_columns(trips: DataFrame) -> DataFrame:
    """The trip columns the demand work needs, under canonical names."""
    return trips.select(
        "trip_id",
        "tripduration",
        "starttime",
        "stoptime",
        F.col("start_station_id").alias("ride_station_id"),
        F.col("start_station_latitude").alias("start_latitude"),
        F.col("start_station_longitude").alias("start_longitude"),
        "gender",
    )


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per trip line delivered more than once.

    Lines that share a ``trip_id`` are exact copies, and whole rows are
    compared. The lines are dealt out by ``trip_id`` first, so a task holds the
    rows of one shuffle partition, and never those of a whole file split, which
    may unpack to gigabytes.
    """
    return trips.repartition("trip_id").distinct()


def sample_trips(trips: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each line kept independently with ``fraction``.

    ``trips`` must come straight from files. A line is drawn by the hash of its
    file's name, its place there and the seed, so the same input and seed give
    the same rows however the files are split, and repeated lines are drawn
    independently of each other.
    """
    drawn = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(int(seed))), F.lit(1_000_000))
    return trips.where(drawn < round(fraction * 1_000_000))


def dock_positions(trips: DataFrame) -> DataFrame:
    """Per non-NULL start dock, the key of its earliest usable line.

    ``k`` is the struct (t, a, o) of start epoch seconds, latitude and
    longitude of the dock's earliest line among lines with a valid start
    time and both coordinates (ties by smaller latitude, then longitude);
    NULL when the dock has no usable line. The lines are first hash-
    aggregated per (dock, latitude, longitude) keeping the earliest time:
    a dock has only a handful of delivered positions, so this map-side
    aggregate collapses even a hub dock's lines to a few rows before the
    struct minimum, which Spark evaluates with a sort-based aggregate, runs
    over that small table.
    """
    lat, lon = F.col("start_station_latitude"), F.col("start_station_longitude")
    ts = epoch_seconds("starttime")
    usable = ts.isNotNull() & lat.isNotNull() & lon.isNotNull()
    per_position = (
        trips.where(F.col("start_station_id").isNotNull())
        .groupBy(
            F.col("start_station_id").alias("ride_station_id"),
            F.when(usable, lat).alias("a"),
            F.when(usable, lon).alias("o"),
        )
        .agg(F.min(F.when(usable, ts)).alias("t"))
    )
    key = F.when(F.col("t").isNotNull(), F.struct("t", "a", "o"))
    return per_position.groupBy("ride_station_id").agg(F.min(key).alias("k"))


def distinct_ride_stations(trips: DataFrame) -> DataFrame:
    """One row per non-NULL start dock with one position from its trips.

    The position is taken from the dock's earliest line by start time among
    lines with a valid start time and both coordinates; ties go to the smaller
    latitude, then longitude, and both coordinates come from the same line.
    A dock without such a line keeps NULL coordinates (see ``dock_positions``).
    """
    return dock_positions(trips).select(
        "ride_station_id",
        F.col("k.a").alias("start_latitude"),
        F.col("k.o").alias("start_longitude"),
    )


def distinct_ride_dates(trips: DataFrame) -> DataFrame:
    """The days on which any trip started; NULL forms one row if present."""
    return trips.select(ride_date("starttime").alias("date")).distinct()


def station_day_counts(trips: DataFrame, count_col: str | None = "gender") -> DataFrame:
    """Lines and rides per (date, start dock); NULL keys group as values.

    ``n_lines`` counts every line, repeats included; ``n_rides`` counts lines
    whose ``count_col`` is not NULL (all lines when ``count_col`` is None).
    Idle dock-days are absent.
    """
    rides = F.count(F.col(count_col)) if count_col else F.count(F.lit(1))
    return trips.groupBy(
        ride_date("starttime").alias("date"),
        F.col("start_station_id").alias("ride_station_id"),
    ).agg(F.count(F.lit(1)).alias("n_lines"), rides.alias("n_rides"))


def trip_summary(
    trips: DataFrame, count_col: str | None = "gender", rules: dict[str, Column] | None = None
) -> DataFrame:
    """Dock-day counts and per-position earliest times from one scan of the trips.

    A single grouping-sets aggregate computes both groupings, (date, dock)
    with line and ride counts, and (dock, latitude, longitude) with the
    earliest usable start time per delivered position, so the trip table is
    read and shuffled once, with map-side partial aggregation. With
    ``rules`` (named boolean conditions over trip lines) an empty grouping
    set adds one row counting the lines that meet each rule, in the same
    pass. The result is small (dock-days plus dock positions);
    ``split_trip_summary`` separates the parts. Column ``_g`` is the
    grouping id.
    """
    lat, lon = F.col("start_station_latitude"), F.col("start_station_longitude")
    ts = epoch_seconds("starttime")
    usable = ts.isNotNull() & lat.isNotNull() & lon.isNotNull()
    counted = F.col(count_col) if count_col else F.lit(1)
    rules = rules or {}
    base = trips.select(
        ride_date("starttime").alias("date"),
        F.col("start_station_id").alias("ride_station_id"),
        F.when(usable, lat).alias("a"),
        F.when(usable, lon).alias("o"),
        F.when(usable, ts).alias("t"),
        counted.alias("c"),
        *[cond.alias(f"_rule{i}") for i, cond in enumerate(rules.values())],
    )
    keys = ["date", "ride_station_id", "a", "o"]
    sets = [["date", "ride_station_id"], ["ride_station_id", "a", "o"]] + ([[]] if rules else [])
    return base.groupingSets(sets, *keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("c").alias("n_rides"),
        F.min("t").alias("t"),
        *[F.count_if(F.col(f"_rule{i}")).alias(f"_rule{i}") for i in range(len(rules))],
        F.grouping_id().alias("_g"),
    )


def split_trip_summary(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(counts, positions)`` shaped like ``station_day_counts`` and ``dock_positions``."""
    # grouping_id bits follow the key order (date, dock, a, o): the set
    # (date, dock) leaves a and o out (0b0011); (dock, a, o) leaves date out (0b1000).
    counts = summary.where(F.col("_g") == 3).select("date", "ride_station_id", "n_lines", "n_rides")
    per_position = summary.where((F.col("_g") == 8) & F.col("ride_station_id").isNotNull())
    key = F.when(F.col("t").isNotNull(), F.struct("t", "a", "o"))
    positions = per_position.groupBy("ride_station_id").agg(F.min(key).alias("k"))
    return counts, positions


def summary_rule_counts(summary: DataFrame, n_rules: int) -> DataFrame:
    """One row: the line count and per-rule counts of a summary built with rules.

    A global aggregate over the summary's empty-grouping-set row, so an
    empty trip table still yields one row (with NULL counts).
    """
    total = summary.where(F.col("_g") == 15)
    return total.agg(
        F.sum("n_lines").alias("n_lines"), *[F.sum(f"_rule{i}").alias(f"_rule{i}") for i in range(n_rules)]
    )
