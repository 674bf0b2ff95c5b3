"""Exact duplicates by content hash, with the bytes compared inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockweather.llm.storage import checkpointed

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def content_hash(body: Column) -> Column:
    """The 128-bit hash that groups texts."""
    return F.unhex(F.md5(body))


def exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Say for each row which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; a missing text
    counts as empty. Groups form on a 128-bit content hash. The smallest and the
    largest text of a group are then compared byte by byte: if they agree, all
    of the group's texts do. A group that mixes texts is split by the texts
    themselves. ``keep`` names the id that stays, ``smallest`` or ``largest``;
    a missing id stays only if its group has no other. Rows that repeat both id
    and text get the same answer.

    Returns ``id_column``, keep_id, group_size, kept and text_sha256 for every
    row. Counts and extremes combine before the shuffle, so a text that a third
    of all rows share is no burden to one task.
    """
    choose = {"smallest": F.min, "largest": F.max}[keep]
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.translate(F.coalesce(F.col(text_column), F.lit("")), UPPER, UPPER.lower()).alias("body"),
    ).withColumn("hash", hash_of(F.col("body")))
    groups = checkpointed(
        rows.groupBy("hash")
        .agg(
            choose("id").alias("keep_id"),
            F.count("*").alias("group_size"),
            (F.min("body") != F.max("body")).alias("mixed"),
        )
    )
    prints = rows.withColumn("text_sha256", F.sha2("body", 256))
    answer = _answers(prints.drop("body"), groups.filter(~F.col("mixed")).drop("mixed"), ["hash"])
    collisions = groups.filter("mixed").select("hash")
    if not collisions.isEmpty():
        apart = checkpointed(prints.join(collisions, "hash", "left_semi"))
        by_text = apart.groupBy("hash", "body").agg(choose("id").alias("keep_id"), F.count("*").alias("group_size"))
        answer = answer.unionByName(_answers(apart, by_text, ["hash", "body"]))
    return answer.withColumnRenamed("id", id_column)


def _answers(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(groups, keys).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
