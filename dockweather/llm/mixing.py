"""Mixing documents of weighted, possibly overlapping sources, by a min-cost flow."""

from __future__ import annotations

from collections import defaultdict, deque
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockweather.llm.storage import checkpointed

CUTS_APART = 32  # cuts considered for each power of e in the distance from a goal
SLICE_BITS = 16  # the seeded order falls into 2^16 slices

Pattern = tuple[str | None, ...]


def mix_sources(
    documents: DataFrame,
    size: Column,
    sources: Column,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 11,
    id_column: str = "doc_id",
) -> DataFrame:
    """Choose documents, and how often each is used, so that sources reach their target sizes.

    ``sources`` is an array: a document may belong to several sources, and
    serves one of them each time it is used. A NULL in it is a source of its
    own; a document with an empty or missing array belongs to none and isn't
    used. All sources share ``share`` times the documents' size by weight
    (``source_targets``). A missing size counts as 0.

    Documents are added up by their set of sources. A min-cost flow routes each
    set's size to the sources' targets (``routed``): every further repetition of
    a document costs more than the one before, so no set is repeated while
    another one can serve. Whole documents then meet the routed amounts: all of
    a set are used equally often and some once more. Those come in an order that
    depends on seed and id alone, the same share from each class of sizes; what
    a class misses because documents aren't cut, the next smaller one makes up.
    So reruns agree, and a set misses its amount by half a small document.

    The driver holds one row per set of sources and class of sizes, and at most
    some hundred places where each may be cut. Rows that share an id are used alike if
    their sizes are of one class. An empty table gives an empty result.

    Returns id, size, sources, the sources' sizes and targets in the same order,
    and taken (the size used, repeats counted).
    """
    named = F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))
    counted = F.coalesce(size.cast("long"), F.lit(0).cast("long"))
    rows = documents.select(F.col(id_column).alias("id"), counted.alias("size"), named.alias("sources")).select(
        "id",
        "size",
        "sources",
        F.to_json("sources").alias("pattern"),
        F.length(F.bin("size")).alias("stratum"),
        F.xxhash64(F.lit(seed), "id").alias("place"),
    )
    rows = checkpointed(rows)
    held = rows.groupBy("pattern", "stratum").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    capacities: dict[Pattern, int] = defaultdict(int)
    for row in held:
        capacities[tuple(row["sources"])] += row["size"]
    sizes = source_sizes(capacities)
    targets = source_targets(sizes, weights, share * sum(capacities.values()), most_repeats)
    amounts = routed(capacities, {source: round(target) for source, target in targets.items()}, most_repeats)

    strata = []
    for row in held:
        of = tuple(row["sources"])
        every, rest = divmod(amounts[of], capacities[of] or 1)
        goal = round(rest * row["size"] / (capacities[of] or 1))
        strata.append(Stratum(row["pattern"], row["stratum"], every, goal, [sizes[s] for s in of], [targets[s] for s in of]))
    cuts = rows.sparkSession.createDataFrame(
        [(*stratum, cut) for stratum, cut in zip(strata, _cuts(rows, strata))],
        "pattern string, stratum int, every long, goal long, source_sizes array<long>, targets array<double>, cut long",
    )
    once_more = F.coalesce(F.col("place") <= F.col("cut"), F.lit(False)).cast("long")
    return rows.join(F.broadcast(cuts), ["pattern", "stratum"]).select(
        F.col("id").alias(id_column), "size", "sources", "source_sizes", "targets", (F.col("size") * (F.col("every") + once_more)).alias("taken")
    )


class Stratum(NamedTuple):
    """Documents of one set of sources whose sizes have ``bits`` binary digits."""

    pattern: str
    bits: int
    every: int  # how often all of them are used
    goal: int  # the size to be used once more
    source_sizes: list[int]
    targets: list[float]


def source_sizes(capacities: dict[Pattern, int]) -> dict[str | None, int]:
    """The size of each source, by name with NULL last; shared documents count for each of theirs."""
    sizes: dict[str | None, int] = defaultdict(int)
    for pattern, size in capacities.items():
        for source in pattern:
            sizes[source] += size
    return {source: sizes[source] for source in sorted(sizes, key=lambda name: (name is None, name or ""))}


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], total: float, most: float) -> dict[str | None, float]:
    """Share ``total`` among sources by weight, the weights repeating in the order of sources.

    No target exceeds ``most`` times its source's size; what one can't take goes
    to the others by weight.
    """
    weight = dict(zip(sizes, cycle(weights)))
    targets: dict[str | None, float] = {}
    while open_sources := [source for source in sizes if source not in targets]:
        left, whole = total - sum(targets.values()), sum(weight[source] for source in open_sources)
        shares = {source: left * weight[source] / whole for source in open_sources}
        full = {source: float(most * sizes[source]) for source, share in shares.items() if share > most * sizes[source]}
        targets |= full or shares
    return {source: targets[source] for source in sizes}


def routed(capacities: dict[Pattern, int], quotas: dict[str | None, int], most_repeats: int) -> dict[Pattern, int]:
    """How much each set of sources gives to the quotas at the least cost, repeats counted.

    Its n-th repetition costs n for each word. Successive shortest paths: a path
    costs what the repetition it starts from does, so all of one repetition's
    paths are used up before the next one's; a path may pass on a source's
    supply from one set to another.
    """
    flow: dict[Pattern, dict[str | None, int]] = {pattern: dict.fromkeys(pattern, 0) for pattern in capacities}
    members: dict[str | None, list[Pattern]] = defaultdict(list)
    for pattern in capacities:
        for source in pattern:
            members[source].append(pattern)
    missing = dict(quotas)

    def path(start: Pattern) -> list | None:
        """Pattern, source, pattern, ..., source from ``start`` to a source whose quota isn't met."""
        before: dict = {("set", start): None}
        waiting = deque(before)
        while waiting:
            kind, name = node = waiting.popleft()
            if kind == "source" and missing[name]:
                steps = []
                while node:
                    steps.append(node[1])
                    node = before[node]
                return steps[::-1]
            if kind == "set":
                following = [("source", source) for source in name]
            else:
                following = [("set", other) for other in members[name] if flow[other][name]]
            for other in following:
                if other not in before:
                    before[other] = node
                    waiting.append(other)
        return None

    for _ in range(most_repeats):
        for pattern, left in capacities.items():
            while left and (steps := path(pattern)):
                givers, sources = steps[::2], steps[1::2]
                amount = min([left, missing[sources[-1]]] + [flow[giver][source] for giver, source in zip(givers[1:], sources)])
                for giver, source in zip(givers, sources):
                    flow[giver][source] += amount
                for giver, source in zip(givers[1:], sources):
                    flow[giver][source] -= amount
                missing[sources[-1]] -= amount
                left -= amount
    return {pattern: sum(given.values()) for pattern, given in flow.items()}


def _cuts(rows: DataFrame, strata: list[Stratum]) -> list[int | None]:
    """For each stratum the last place in the seeded order up to which documents are used once more.

    Sums over slices of the order show in which ones a goal lies; only their
    documents are put in order, so no task sorts a whole source.
    """
    goals, widest = defaultdict(int), defaultdict(int)
    for stratum in strata:
        goals[stratum.pattern] += stratum.goal
        widest[stratum.pattern] = max(widest[stratum.pattern], 2 << stratum.bits)
    wanted = [(s.pattern, s.bits, s.goal, widest[s.pattern]) for s in strata if goals[s.pattern]]
    if not wanted:
        return [None] * len(strata)
    wanted = F.broadcast(rows.sparkSession.createDataFrame(wanted, "pattern string, stratum int, goal long, width long"))
    key = ["pattern", "stratum"]
    slices = rows.withColumn("slice", F.shiftright("place", 64 - SLICE_BITS)).groupBy(*key, "slice").agg(F.sum("size").alias("size"))
    slices = slices.withColumn("before", F.sum("size").over(Window.partitionBy(*key).orderBy("slice")) - F.col("size"))
    near = slices.join(wanted, key).filter("before <= goal + width AND before + size >= goal - width").drop("size")
    inside = rows.withColumn("slice", F.shiftright("place", 64 - SLICE_BITS)).join(near, [*key, "slice"])
    upto = F.col("before") + F.sum("size").over(Window.partitionBy(*key, "slice").orderBy("place"))
    # Far from the goal a choice of cuts a few percent apart is enough: smaller classes close what is left.
    away = F.signum(upto - F.col("goal")) * F.round(CUTS_APART * F.log1p(F.abs(upto - F.col("goal"))))
    found = inside.select(*key, away.alias("away"), F.struct(upto.alias("upto"), "place").alias("cut")).groupBy(*key, "away").agg(F.max("cut").alias("cut"))
    options = defaultdict(lambda: [(0, None)])
    for row in found.collect():
        options[row["pattern"], row["stratum"]].append(tuple(row["cut"]))
    missed: dict[str, int] = defaultdict(int)
    chosen = {}
    for stratum in sorted(strata, key=lambda s: s.bits, reverse=True):
        goal = stratum.goal + missed[stratum.pattern]
        used, chosen[stratum.pattern, stratum.bits] = min(options[stratum.pattern, stratum.bits], key=lambda option: abs(goal - option[0]))
        missed[stratum.pattern] = goal - used
    return [chosen[stratum.pattern, stratum.bits] for stratum in strata]
