"""Distributed dense numbering of sorted keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockweather.session import checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def dense_index(keys: DataFrame, order: list[Column], name: str = "idx") -> DataFrame:
    """Number the rows of ``keys`` 0, 1, ... in ``order`` without one-task sorting.

    The keys are range-partitioned and sorted, each row takes its position
    within its partition, and a table of per-partition counts (one row per
    partition) supplies the offsets. The sorted frame is checkpointed to the
    shared checkpoint folder first, so both uses see the same partitions.
    """
    checkpoint_dir(keys.sparkSession)
    ranked = (
        keys.orderBy(*order)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_m", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranked.groupBy("_p")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o"))
    )
    pos = F.col("_o") + F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), _PARTITION_SHIFT)
    return ranked.join(F.broadcast(offsets), "_p").withColumn(name, pos.cast("int")).drop("_p", "_m", "_o")
