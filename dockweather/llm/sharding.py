"""Shards of nearly equal bytes by a k-d tree over document metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockweather.llm.storage import checkpointed

# A cut is found digit by digit in keys of four 12-bit digits: two for the
# position along the chosen dimension, two that put rows at one position in a
# fixed order.
DIGIT_BITS = 12
DIGITS = 4
HALF_KEY = 1 << (2 * DIGIT_BITS)


def alphabetical_position(text: Column) -> Column:
    """A number that grows with the alphabetical order of a text's first six bytes; 0 if missing."""
    start = F.rpad(F.hex(F.substring(F.coalesce(text, F.lit("")).cast("binary"), 1, 6)), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def kd_shards(rows: DataFrame, id_column: str, size_column: str, dimensions: dict[str, Column], target_bytes: int) -> DataFrame:
    """Add ``shard`` (0 upward) and ``slot`` (gapless within a shard) to ``rows``.

    The table is cut at the weighted median of its widest dimension, then each
    part likewise, until a part holds at most ``target_bytes`` on average; parts
    that must yield an odd number of shards are cut in proportion. Widths are
    relative to the dimension's extent over the whole table, and a missing
    position counts as 0. Rows at one position are told apart by a hash of the
    id, so a value that most rows share doesn't unbalance the shards; only rows
    that repeat an id and its positions stay together. A missing size counts
    as 0. An empty table gives an empty result.

    Each level reads the narrow table five times and sends the driver a few
    numbers per part; the tree's size is bounded by the number of shards.
    """
    names = [f"_dim{place}" for place in range(len(dimensions))]
    points = rows.select(
        "*",
        F.coalesce(F.col(size_column), F.lit(0)).cast("long").alias("_weight"),
        (F.xxhash64(id_column).bitwiseAND(HALF_KEY - 1)).alias("_tie"),
        *(F.coalesce(position.cast("double"), F.lit(0.0)).alias(name) for name, position in zip(names, dimensions.values())),
        F.lit(0).alias("_part"),
    )
    points = checkpointed(points)
    total, *extents = points.agg(F.sum("_weight"), *(F.max(n) - F.min(n) for n in names)).first()
    parts = {0: (0, max(1, -(-(total or 0) // max(1, target_bytes))))}  # part: first shard, shards
    while any(shards > 1 for _, shards in parts.values()):
        parts, points = _cut(points, names, extents, parts)
    first = F.lit([parts[part][0] for part in range(len(parts))])
    sharded = points.withColumn("shard", F.get(first, F.col("_part"))).drop("_weight", "_tie", "_part", *names)
    return _with_slots(sharded, id_column)


def _cut(points: DataFrame, names: list[str], extents: list, parts: dict) -> tuple[dict, DataFrame]:
    """Cut every part that must yield more than one shard in two."""
    ranges = {
        row["_part"]: row
        for row in points.groupBy("_part")
        .agg(F.sum("_weight").alias("weight"), *(f(n).alias(f"{f.__name__}{n}") for n in names for f in (F.min, F.max)))
        .collect()
    }
    axis, low, width, goal = [], [], [], []
    for part in range(len(parts)):
        row, shards = ranges.get(part), parts[part][1]
        spans = [(row[f"max{n}"] - row[f"min{n}"]) / extent if row and extent else 0.0 for n, extent in zip(names, extents)]
        widest = spans.index(max(spans))
        axis.append(widest)
        low.append(row[f"min{names[widest]}"] if row else 0.0)
        width.append((row[f"max{names[widest]}"] - low[-1]) or 1.0 if row else 1.0)
        goal.append((row["weight"] if row else 0) * (shards // 2) / shards)
    part = F.col("_part")
    position = F.get(F.array(*names), F.get(F.lit(axis), part))
    place = F.floor((position - F.get(F.lit(low), part)) / F.get(F.lit(width), part) * (HALF_KEY - 1)).cast("long")
    keyed = points.withColumn("_key", place * HALF_KEY + F.col("_tie"))
    cuts = _weighted_medians(keyed, goal)
    after = {}
    for old, (first, shards) in parts.items():
        left = shards // 2
        after[2 * old] = (first, max(1, left))
        after[2 * old + 1] = (first + left, shards - left)
    upper = F.col("_key") >= F.get(F.lit(cuts), part)
    alone = F.get(F.lit([shards == 1 for _, shards in (parts[p] for p in range(len(parts)))]), part)
    moved = keyed.withColumn("_part", 2 * part + F.when(alone | upper, 1).otherwise(0)).drop("_key")
    return after, checkpointed(moved)


def _weighted_medians(keyed: DataFrame, goal: list[float]) -> list[int]:
    """For each part the key below which about ``goal`` of its weight lies."""
    start, below = [0] * len(goal), [0] * len(goal)
    for digit in reversed(range(DIGITS)):
        step = 1 << (digit * DIGIT_BITS)
        part = F.col("_part")
        offset = F.col("_key") - F.get(F.lit(start), part)
        weights = (
            keyed.filter((offset >= 0) & (offset < step << DIGIT_BITS))
            .groupBy("_part", F.floor(offset / step).cast("long").alias("digit"))
            .agg(F.sum("_weight").alias("weight"))
        )
        reached = F.sum("weight").over(Window.partitionBy("_part").orderBy("digit")) + F.get(F.lit(below), part)
        crossing = (
            weights.withColumn("reached", reached)
            .filter(F.col("reached") >= F.get(F.lit(goal), part))
            .groupBy("_part")
            .agg(F.min(F.struct("digit", "reached", "weight")).alias("at"))
        )
        for row in crossing.collect():
            place, at = row["_part"], row["at"]
            start[place] += at["digit"] * step
            below[place] = at["reached"] - at["weight"]
    return start


def _with_slots(sharded: DataFrame, id_column: str, rows_per_bucket: int = 20_000) -> DataFrame:
    """Number each shard's rows from 0 without bringing a shard into one task."""
    buckets = max(1, -(-sharded.count() // rows_per_bucket))
    spread = sharded.withColumn("_bucket", F.pmod(F.xxhash64(id_column), F.lit(buckets)))
    counts = spread.groupBy("shard", "_bucket").count()
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("count")
    starts = counts.select("shard", "_bucket", earlier.alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(id_column)) - 1
    return (
        spread.withColumn("_within", within)
        .join(starts, ["shard", "_bucket"])
        .withColumn("slot", F.col("_start") + F.col("_within"))
        .drop("_bucket", "_start", "_within")
    )
