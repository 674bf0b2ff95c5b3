"""Removal of long byte strings that occur more than once, by sparse suffix arrays."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockweather.llm.storage import stored
from dockweather.llm.textops import mixed, signed, small_batches, text_pieces, window_minima

WINDOW_STARTS = 1_000_000  # bytes handled at once
NO_ID = -(1 << 63)
PLACE_BITS = 20  # enough for a place among them
BASE = 0x9E3779B97F4A7C15 | 1
# Distinct surroundings of one core that a suffix array may hold.
GROUP_LIMIT = 20_000

ANCHORS = "id long, place long, core long, context long"
COVER = "core long, context long, before long, after long"


def remove_repeats(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text", group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts more than once.

    Texts are read as UTF-8, a missing one as empty. A string counts as repeated
    if it starts anywhere else in the table, in the same text too; all of its
    occurrences go. Matches don't cross texts. Ids must be unique; one may be
    missing.

    Half as long strings, the cores, are chosen where their hash is the smallest
    among all that lie in one ``length``-byte string. Equal strings thus hold
    the same core at the same place, and only occurrences of a core that is
    repeated need a closer look. Where its surroundings are repeated as a whole,
    so are all strings there. The others are sorted into a suffix array, whose
    common-prefix intervals give groups with equal text to the right; within
    them, comparing the text to the left gives each occurrence's longest match.
    Cores with more than ``group_limit`` different surroundings are settled by
    counting the hashes of all strings around them instead.

    Returns per row the id, n_bytes, n_removed, n_spans, kept_sha256 and the
    removed ``spans`` (start, end).
    """
    core = length // 2
    # Ids that can't be missing let both joins with the texts share one shuffle.
    given = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    rows = documents.select(given.alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    anchors = stored(rows.mapInArrow(lambda batches: _anchors(batches, length, core), ANCHORS), "repeat-anchors")
    surroundings = anchors.groupBy("core", "context").agg(
        F.count("*").alias("n"), F.min("id").alias("id"), F.min_by("place", "id").alias("place")
    )
    surroundings = stored(surroundings, "repeat-contexts")
    cores = surroundings.groupBy("core").agg(F.count("*").alias("contexts")).filter("contexts > 1")
    varied = surroundings.join(cores, "core").groupBy("id").agg(F.collect_list(F.struct("place", "core", "context", "contexts")).alias("at"))
    flanks = rows.join(varied, "id").mapInArrow(lambda batches: _flanks(batches, length, core), FLANKS)
    partly = (
        flanks.filter(F.col("contexts") <= group_limit)
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(lambda batches: _matches(batches, length, core), COVER)
    )
    whole = surroundings.filter("n > 1").select(
        "core", "context", F.lit(length - core).cast("long").alias("before"), F.lit(length).cast("long").alias("after")
    )
    cover = whole.union(partly)
    if not cores.filter(F.col("contexts") > group_limit).isEmpty():
        cover = cover.union(_counted(flanks.filter(F.col("contexts") > group_limit), length, core))
    # Around a core all that is covered is one stretch.
    cover = cover.groupBy("core", "context").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    spans = (
        anchors.join(cover, ["core", "context"])
        .select("id", F.struct((F.col("place") - F.col("before")).alias("start"), (F.col("place") + F.col("after")).alias("end")).alias("span"))
        .groupBy("id")
        .agg(F.collect_set("span").alias("spans"))
    )
    result = rows.join(spans, "id", "left").mapInArrow(_removed, RESULT)
    return result.withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", id_column)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and their inverses modulo 2^64."""
    base, inverse = np.full((2, WINDOW_STARTS + 1), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


def _prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of a polynomial hash, and what shifts a difference of them to its place."""
    powers, inverse = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return sums, inverse[: len(data) + 1]


def find_anchors(data: np.ndarray, starts: np.ndarray, length: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, core hashes and context hashes of the cores in texts that lie one after the other in ``data``.

    ``starts`` has each text's first byte and the end of the last. The context
    is what strings of ``length`` around the core can reach.
    """
    sums, inverse = _prefix_hashes(data)
    reach = length - core
    with np.errstate(over="ignore"):
        hashes = (sums[core:] - sums[:-core]) * inverse[: len(sums) - core]
        least = window_minima(hashes, reach + 1, PLACE_BITS)
        ends = np.repeat(starts[1:], np.diff(starts))[: len(least)]
        least = least[np.arange(length, len(least) + length) <= ends]
        places = least[np.diff(least, prepend=-1) > 0]  # they never fall from one start to the next
        text = np.searchsorted(starts, places, side="right")
        first = np.maximum(places - reach, starts[text - 1])
        last = np.minimum(places + length, starts[text])
        context = (sums[last] - sums[first]) * inverse[first]
        context = mixed(context + mixed((places - first).astype(np.uint64) << np.uint64(32) | (last - places).astype(np.uint64)))
    return places, mixed(hashes[places]), context


def _anchors(batches: Iterator[pa.RecordBatch], length: int, core: int) -> Iterator[pa.RecordBatch]:
    step = WINDOW_STARTS // 2
    for batch in small_batches(batches, "text"):
        # A long text is read in parts. Each owns the places of one step and sees all strings around them.
        parts = []
        for i, text in zip(*(column.to_pylist() for column in batch.columns)):
            data = text.encode("utf-8", "surrogatepass")
            if len(data) >= length:
                for at in range(0, len(data) - core + 1, step):
                    begin = max(0, at - length)
                    parts.append((i, begin, at, data[begin : at + step + 2 * length]))
        for first, last in text_pieces(np.array([len(part[3]) for part in parts], int), WINDOW_STARTS):
            ids, begins, owned, pieces = zip(*parts[first:last])
            starts = np.cumsum([0, *map(len, pieces)])
            places, cores, contexts = find_anchors(np.frombuffer(b"".join(pieces), np.uint8), starts, length, core)
            piece = np.searchsorted(starts, places, side="right") - 1
            places = places - starts[piece] + np.array(begins)[piece]
            own = (places >= np.array(owned)[piece]) & (places < np.array(owned)[piece] + step)
            columns = np.array(ids)[piece], places, signed(cores), signed(contexts)
            yield pa.RecordBatch.from_arrays([pa.array(column[own]) for column in columns], names=["id", "place", "core", "context"])


FLANKS = "core long, context long, contexts long, middle binary, before binary, after binary"


def _flanks(batches: Iterator[pa.RecordBatch], length: int, core: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each core, those before it in reverse, and a digest of the core itself."""
    reach = length - core
    for batch in small_batches(batches, "text"):
        found = []
        for row in batch.to_pylist():
            data = row["text"].encode("utf-8", "surrogatepass")
            for at in row["at"]:
                place = at["place"]
                found.append(
                    {
                        "core": at["core"],
                        "context": at["context"],
                        "contexts": at["contexts"],
                        "middle": xxhash.xxh3_64_digest(data[place : place + core]),
                        "before": data[max(0, place - reach) : place][::-1],
                        "after": data[place + core : place + length],
                    }
                )
        if found:
            yield pa.RecordBatch.from_pylist(found)


def shared(one: bytes, two: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(one), len(two))
    differs = int.from_bytes(one[:size], "big") ^ int.from_bytes(two[:size], "big")
    return size - (differs.bit_length() + 7) // 8


def longest_matches(before: list[bytes], after: list[bytes], wanted: int) -> list[tuple[int, int]]:
    """How far repeats reach to the left and right of each occurrence of a string.

    ``before`` (reversed) and ``after`` surround the occurrences. A match with
    another one counts if both sides together have at least ``wanted`` bytes;
    (-1, -1) stands for none. The occurrences are sorted by what follows them,
    and a scan with a stack builds the intervals of equal continuation from the
    longest to the shortest. When two intervals meet, each occurrence of the
    smaller one is compared with its neighbours in the other one's order of left
    texts, which have the longest left matches.
    """
    reach = [(-1, -1)] * len(before)

    def meet(one: list, two: list, right: int) -> list:
        small, large = sorted((one, two), key=len)
        for item in small:
            at = bisect_left(large, item)
            for text, other in large[max(0, at - 1) : at + 1]:
                left = shared(item[0], text)
                if left + right >= wanted:
                    for place in (item[1], other):
                        reach[place] = max(reach[place][0], left), max(reach[place][1], right)
            insort(large, item)
        return large

    order = sorted(range(len(after)), key=after.__getitem__)
    stack: list[tuple[int, list]] = []  # common prefix with the interval to the left, members
    for previous, place in zip([None, *order], order):
        common = -1 if previous is None else shared(after[previous], after[place])
        while len(stack) > 1 and stack[-1][0] > common:
            right, members = stack.pop()
            stack[-1] = stack[-1][0], meet(stack[-1][1], members, right)
        stack.append((common, [(before[place], place)]))
    while len(stack) > 1:
        right, members = stack.pop()
        stack[-1] = stack[-1][0], meet(stack[-1][1], members, right)
    return reach


def _matches(batches: Iterator[pa.RecordBatch], length: int, core: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for at in range(0, len(batch), 2000) for row in batch.slice(at, 2000).to_pylist())
    found = []
    for _, group in groupby(rows, key=lambda row: row["core"]):
        same: dict[bytes, list] = {}
        for row in group:
            same.setdefault(row["middle"], []).append(row)
        for members in same.values():
            reach = longest_matches([m["before"] for m in members], [m["after"] for m in members], length - core)
            found += [
                {"core": m["core"], "context": m["context"], "before": left, "after": core + right}
                for m, (left, right) in zip(members, reach)
                if left >= 0
            ]
        if len(found) > 10_000:
            yield pa.RecordBatch.from_pylist(found)
            found = []
    if found:
        yield pa.RecordBatch.from_pylist(found)


def _counted(crowded: DataFrame, length: int, core: int) -> DataFrame:
    """Cover for crowded cores: every string around a core is hashed, and those with equal hashes are counted."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = []
                for row in batch.slice(at, 500).to_pylist():
                    before, after = row["before"][::-1], row["after"]
                    for left in range(max(0, length - core - len(after)), len(before) + 1):
                        string = before[len(before) - left :] + row["middle"] + after[: length - core - left]
                        digest = xxhash.xxh3_128_digest(string)
                        found.append({"core": row["core"], "context": row["context"], "left": left, "string": digest})
                if found:
                    yield pa.RecordBatch.from_pylist(found)

    hashed = stored(crowded.mapInArrow(strings, "core long, context long, left long, string binary"), "repeat-strings")
    repeated = hashed.groupBy("core", "left", "string").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return hashed.join(repeated, ["core", "left", "string"]).select(
        "core", "context", F.col("left").alias("before"), (length - F.col("left")).alias("after")
    )


RESULT = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, end: long>>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RESULT_SCHEMA = pa.schema(
    [("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("spans", SPANS)]
)


def merged(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """The spans within [0, size), those that touch or overlap joined."""
    result: list[tuple[int, int]] = []
    for start, end in sorted((max(0, start), min(size, end)) for start, end in spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        found = []
        for row in batch.to_pylist():
            data = row["text"].encode("utf-8", "surrogatepass")
            spans = merged([(span["start"], span["end"]) for span in row["spans"] or []], len(data))
            kept, at = hashlib.sha256(), 0
            for start, end in spans:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            found.append(
                {
                    "id": row["id"],
                    "n_bytes": len(data),
                    "n_removed": sum(end - start for start, end in spans),
                    "n_spans": len(spans),
                    "kept_sha256": kept.hexdigest(),
                    "spans": [{"start": start, "end": end} for start, end in spans],
                }
            )
        yield pa.RecordBatch.from_pylist(found, RESULT_SCHEMA)
