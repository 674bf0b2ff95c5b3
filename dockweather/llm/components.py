"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockweather.llm.storage import checkpointed


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id over the undirected ``links`` (a, b).

    Returns (id, component) for every id that has a link to another. Each round
    ties the neighbours of an id to the smallest among them, first the larger
    ones, then the smaller ones, until nothing changes; the number of rounds
    grows with the logarithm of the longest path. Minima combine before the
    shuffle and joins may split, so an id with very many links is no burden to
    one task.
    """
    edges = _down(links)
    before = None
    while True:
        edges = checkpointed(_tied(_tied(edges, larger=True), larger=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state


def _down(links: DataFrame) -> DataFrame:
    """Distinct links with a > b."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _tied(edges: DataFrame, larger: bool) -> DataFrame:
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        tied = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
        tied = edges.join(smallest, "a").select("b", "root").union(smallest.select("a", "root")).toDF("a", "b")
    return _down(tied)
