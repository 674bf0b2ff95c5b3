"""Groups of documents whose n-gram sets overlap, by a prefix-tree join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockweather.llm.components import components
from dockweather.llm.storage import checkpointed, stored
from dockweather.llm.textops import mixed, shingle_hashes, signed, small_batches, word_hashes, words_of

MISSED = 5e-6  # largest probability that a pair at the threshold meets in no key
LEAST_KEYS, MOST_KEYS = 24, 60
# n-grams that one task holds at a time.
BLOCK_GRAMS = 4_000_000


def similar_groups(
    documents: DataFrame,
    words: int,
    percent: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_grams: int = BLOCK_GRAMS,
) -> DataFrame:
    """Group documents whose sets of ``words``-word n-grams are similar.

    Two documents link when 100 times the intersection is at least ``percent``
    times the union. A text with fewer words is one n-gram; a missing text or
    one without words has an empty set and no links. Rows that share an id
    count as copies of one another.

    Documents with equal sets are joined once, through the smallest id. The
    others first fall into families, by keys of minimum hashes that similar sets
    share; a family's sets then go into prefix trees, where every pair is either
    compared in full or ruled out by its remaining length. A family too large
    for one task is cut into blocks, and every pair of blocks is compared.

    Returns for every row: the id, n_shingles, component_id (the smallest id
    reachable by links) and n_links (rows linked to it).
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    summary = stored(rows.mapInArrow(lambda batches: _summaries(batches, words, *key_shape(percent)), SUMMARY), "ngram-sets")
    equal = checkpointed(summary.groupBy("set").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.max("n").alias("n")))
    firsts = equal.filter("n > 0 AND first IS NOT NULL")

    bands = summary.join(firsts.select("set", F.col("first").alias("id")), ["set", "id"], "left_semi")
    keys = bands.select("id", F.explode("bands").alias("band"))
    meeting = keys.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last")).filter("b < last").drop("last")
    families = components(keys.join(meeting, "band").select(F.col("id").alias("a"), "b"))
    found = checkpointed(_compared(rows, _blocks(families, firsts, block_grams), words, percent))

    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (
        equal.join(joined.withColumnRenamed("id", "first"), "first", "left")
        .join(links.withColumnRenamed("id", "first"), "first", "left")
        .select(
            "set",
            F.coalesce("component", "first").alias("component"),
            F.when(F.col("n") > 0, F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
        )
    )
    return summary.join(groups, "set").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
        "n_links",
    )


def key_shape(percent: int) -> tuple[int, int]:
    """How many keys each set has, and of how many minimum hashes.

    Two sets share a minimum hash with the probability of their similarity. Keys
    of more hashes bring fewer dissimilar sets together, but lower thresholds
    would need very many of them.
    """
    for rows in (4, 3, 2, 1):
        keys = ceil(log(MISSED) / log(1 - min(percent / 100, 0.99) ** rows))
        if keys <= MOST_KEYS or rows == 1:
            return max(keys, LEAST_KEYS), rows


SUMMARY = "id long, n long, set binary, bands array<long>"
SUMMARY_SCHEMA = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("set", pa.binary()), ("bands", pa.list_(pa.int64()))])


def gram_set(text: str | None, words: int) -> np.ndarray:
    """The distinct n-grams of a text as sorted hashes."""
    return np.unique(shingle_hashes(word_hashes(words_of(text)), words))


def _summaries(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    seeds = mixed(np.arange(1, rows * bands + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in small_batches(batches, "text"):
        ids, texts = (column.to_pylist() for column in batch.columns)
        sets = [gram_set(text, words) for text in texts]
        full = [grams for grams in sets if len(grams)]
        keys = np.zeros((0, bands), np.int64)
        if full:
            grams, starts = np.concatenate(full), np.cumsum([0, *map(len, full[:-1])])
            with np.errstate(over="ignore"):
                lows = np.stack([np.minimum.reduceat(grams * seed, starts) for seed in seeds], axis=1)
                lows = lows.reshape(len(full), bands, rows)
                folded = np.broadcast_to(np.arange(bands, dtype=np.uint64), lows.shape[:2])
                for row in range(rows):
                    folded = mixed(folded * np.uint64(0x9E3779B97F4A7C15) + lows[:, :, row])
            keys = signed(folded)
        place = iter(keys.tolist())
        yield pa.RecordBatch.from_pylist(
            [
                {"id": i, "n": len(grams), "set": _digest(grams), "bands": next(place) if len(grams) else []}
                for i, grams in zip(ids, sets)
            ],
            SUMMARY_SCHEMA,
        )


def _digest(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def _blocks(families: DataFrame, firsts: DataFrame, block_grams: int) -> DataFrame:
    """For each document the comparisons it takes part in: its own block with every block of its family."""
    members = families.unionByName(families.select(F.col("component").alias("id"), "component").distinct())
    members = members.join(firsts.select(F.col("first").alias("id"), "n", "copies"), "id")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / block_grams).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return (
        members.join(sizes, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "id",
            "copies",
            "component",
            F.least("own", "other").alias("one"),
            F.greatest("own", "other").alias("two"),
            (F.col("own") > F.col("other")).alias("second"),
        )
    )


FOUND = "id long, root long, links long"
FOUND_SCHEMA = pa.schema([(name, pa.int64()) for name in ("id", "root", "links")])
UNIT = ["component", "one", "two"]


def _compared(rows: DataFrame, blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """Links and the smallest linked id for each document and comparison."""
    wanted = blocks.select("id").distinct()
    texts = rows.join(wanted, "id", "left_semi").dropDuplicates(["id"])
    sets = texts.mapInArrow(lambda batches: _sets(batches, words), "id long, grams binary")
    units = sets.join(blocks, "id").repartition(*UNIT).sortWithinPartitions(*UNIT, "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (row for batch in batches for start in range(0, len(batch), 256) for row in batch.slice(start, 256).to_pylist())
        for (_, one, two), unit in groupby(members, key=lambda row: tuple(row[name] for name in UNIT)):
            unit = list(unit)
            sides = np.array([row["second"] for row in unit]) if one != two else None
            grams = [np.frombuffer(row["grams"], np.uint64) for row in unit]
            ids, copies = (np.array([row[name] for row in unit]) for name in ("id", "copies"))
            roots, links = linked(ids, copies, grams, percent, sides)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(roots), pa.array(links)], schema=FOUND_SCHEMA)

    return units.mapInArrow(compare, FOUND)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        ids, texts = (column.to_pylist() for column in batch.columns)
        yield pa.RecordBatch.from_pylist([{"id": i, "grams": gram_set(text, words).tobytes()} for i, text in zip(ids, texts)])


class PrefixTree:
    """Sorted sequences with their common prefixes stored once.

    A node is (depth, end, first, last, parent): the path through it reads the
    items [depth, end) of sequence ``first``, which all sequences in
    [first, last) share. ``sizes`` are those of the whole sets, of which the
    sequences may hold only a part.
    """

    def __init__(self, sequences: list[np.ndarray], sizes: np.ndarray):
        self.order = sorted(range(len(sequences)), key=lambda place: sequences[place].astype(">u4").tobytes())
        self.sequences = [sequences[place] for place in self.order]
        self.lengths = np.array([len(sequence) for sequence in self.sequences])
        self.sizes = sizes[self.order]
        shared = np.array([0] + [_common(a, b) for a, b in zip(self.sequences, self.sequences[1:])])
        self.nodes: list[tuple[int, int, int, int, int]] = []
        waiting = [(0, 0, len(self.sequences), -1)]
        while waiting:
            depth, first, last, parent = waiting.pop()
            end = int(shared[first + 1 : last].min()) if last - first > 1 else len(self.sequences[first])
            self.nodes.append((depth, end, first, last, parent))
            if last - first > 1:
                splits = [first, *(first + 1 + np.flatnonzero(shared[first + 1 : last] == end)).tolist(), last]
                waiting += [(end, a, b, len(self.nodes) - 1) for a, b in zip(splits, splits[1:])]

    def overlaps(self, holds: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each sequence the queries similar to it.

        ``holds[q, item]`` says what query q holds. Partial overlaps are carried
        down the tree, and a query leaves a subtree once even a full match of
        all remaining items couldn't make it similar to any sequence there.
        """
        kept: dict[int, tuple[np.ndarray, np.ndarray]] = {-1: (np.arange(len(sizes)), np.zeros(len(sizes), int))}
        for number, (depth, end, first, last, parent) in enumerate(self.nodes):
            queries, overlap = kept[parent]
            if not len(queries):
                kept[number] = kept[parent]
                continue
            items = self.sequences[first][depth:end]
            overlap = overlap + holds[np.ix_(queries, items)].sum(axis=1)
            best = np.minimum(overlap + self.lengths[first:last].max() - end, sizes[queries])
            union = np.maximum(self.sizes[first:last].min(), best) + sizes[queries] - best
            alive = 100 * best >= percent * union
            kept[number] = queries[alive], overlap[alive]
            if last - first == 1:
                yield self.order[first], queries[alive]


def _common(one: np.ndarray, two: np.ndarray) -> int:
    size = min(len(one), len(two))
    differs = one[:size] != two[:size]
    return int(differs.argmax()) if differs.any() else size


def linked(ids: np.ndarray, copies: np.ndarray, grams: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each set the smallest id it reaches by links, and its links, copies counted.

    With ``sides`` only sets of different sides are compared. N-grams are
    ordered by how many of the sets hold them, rare ones first; those that only
    one set holds match nothing and count for its size alone.
    """
    _, places, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    order = np.argsort(counts, kind="stable")
    alone = int((counts == 1).sum())
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order)) - alone
    sizes = np.array([len(g) for g in grams])
    ordered = [np.sort(part[part >= 0]) for part in np.split(rank[places], np.cumsum(sizes)[:-1])]
    items = len(order) - alone
    tree = PrefixTree(ordered, sizes)
    parents, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)

    def root(place: int) -> int:
        while parents[place] != place:
            parents[place] = parents[parents[place]]
            place = parents[place]
        return place

    step = max(1, 32_000_000 // max(1, items))
    for start in range(0, len(ids), step):
        queries = np.arange(start, min(start + step, len(ids)))
        holds = np.zeros((len(queries), items), np.uint8)
        for place, query in enumerate(queries):
            holds[place, ordered[query]] = 1
        for member, similar in tree.overlaps(holds, sizes[queries], percent):
            similar = queries[similar]
            similar = similar[similar != member] if sides is None else similar[sides[similar] != sides[member]]
            if len(similar):
                links[member] += copies[similar].sum()
                for place in {root(other) for other in similar.tolist()}:
                    a, b = root(member), place
                    low, high = (a, b) if ids[a] < ids[b] else (b, a)
                    parents[high] = low
    return ids[[root(place) for place in range(len(ids))]], links
