"""Which tokens of two tokenizers cover the same text, and how common each pair is in a corpus."""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockweather.llm.storage import stored
from dockweather.llm.textops import small_batches

BLOCK_BYTES = 8 << 20  # text whose pairs are sorted together
WORDS_HELD = 400_000
SPACE = "\u2581"  # the piece vocabulary's sign for a space
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# Neither tokenizer joins a space to a visible character before it. White space
# before the space, or none after it, could change how the text is split.
VISIBLE = r"[!-~¡-ᙿ⺀-⿿、-퟿]"
BETWEEN_WORDS = re.compile(rf"(?<={VISIBLE}) (?!\Z)")
ENDS_VISIBLY = re.compile(rf"{VISIBLE}\Z")
LOW = 0xFFFFFFFF

DOCUMENTS = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
ENCODED = f"block long, number int, {DOCUMENTS}, radix int, pairs binary, records binary"
ENCODED_SCHEMA = pa.schema(
    [("block", pa.int64()), ("number", pa.int32()), ("id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string()), ("radix", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary())]
)


def align_tokens(
    documents: DataFrame,
    byte_tokenizer: str,
    piece_tokenizer: str,
    partitions: int = 128,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Align a byte-level BPE (A) with a piece BPE (B) on every whole text, and count their token pairs.

    Both encode a space and the text, special tokens' names as plain text. Two
    tokens are linked where they cover a common byte, and texts fall into groups
    of tokens at each byte where tokens of both end. A pair of ids counts once for
    each document that links it. A missing or empty text, and one that either
    vocabulary can't give back, has no tokens: zeros and an empty digest.

    Counting is an external sort. Each task sorts the pairs of a block of
    documents by A's id, then B's, and writes them as compressed runs, one for
    each of ``partitions`` shares of A's vocabulary. A share's runs are merged
    through a heap; as all pairs of one A id come together, their counts and the
    highest of them are known at once and go back to each run, and from there to
    the documents. What is shuffled are a block's distinct pairs, so a pair that
    all documents have weighs no more than others. Take more ``partitions``
    where runs of one share exceed a task's memory.

    Returns per row id, n_a, n_b, n_groups and n_links; n_best, the links whose
    pair is the most common of its A id (ties included); count_sum, the links'
    counts added up; and groups_sha256, the digest of all groups, written as
    ``a1,a2|b1;a3|b2,b3``. Rows that share an id are documents of their own.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    tokenizers = byte_tokenizer, piece_tokenizer
    encoded = stored(rows.mapInArrow(lambda batches: _encoded(batches, tokenizers, partitions, block_bytes), ENCODED), "token-pairs")
    runs = encoded.filter("radix IS NOT NULL")
    counted = (
        runs.select("radix", "block", "pairs")
        .repartition("radix")
        .sortWithinPartitions("radix", "block")
        .mapInArrow(_counted, "block long, radix int, records binary, counts binary")
    )
    returned = counted.unionByName(runs.select("block", "radix", "records"), allowMissingColumns=True)
    sums = (
        returned.repartition("block")
        .sortWithinPartitions("block", "radix", F.col("counts").isNull())
        .mapInArrow(_summed, "block long, number int, n_best long, count_sum long")
    )
    return encoded.filter("radix IS NULL").join(sums, ["block", "number"], "left").select(
        F.col("id").alias(id_column),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0).cast("long")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("long")).alias("count_sum"),
        "groups_sha256",
    )


class AlignedWords:
    """Both tokenizers' tokens of single words, aligned once per word and remembered.

    ``counts`` has a row per word: tokens of A and B, groups, links. The links
    of word w are ``pairs[starts[w] : starts[w + 1]]``, each A's id * 2^32 + B's.
    """

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        import sentencepiece
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_file(byte_tokenizer)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer)
        to_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Every byte occurs in some character; the pre-tokenizer writes each byte as one letter.
        samples = [chr(n) for n in (*range(0x800), *range(0x800, 0xD800, 0x40), *range(0xE000, 0x110000, 0x1000))]
        letters = {letter: byte for c in samples for letter, byte in zip(to_letters.pre_tokenize_str(c)[0][0], c.encode())}
        vocabulary = self._a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.a_bytes[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.b_bytes = []
        for number in range(self._b.get_piece_size()):
            piece = self._b.id_to_piece(number)
            byte = BYTE_PIECE.fullmatch(piece)
            self.b_bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace(SPACE, " ").encode())
        self._sizes = [np.fromiter(map(len, known), np.int64, len(known)) for known in (self.a_bytes, self.b_bytes)]
        # Each id as text with what follows it: more of its side, or the next one.
        signs = [f"{i}{mark}" for known, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for i in range(len(known)) for mark in marks]
        self._signs = np.array(signs, object)
        self._sign_sizes = np.fromiter(map(len, signs), np.int64, len(signs))
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str | None] = []  # None: can't be given back
        self.counts = np.zeros((0, 4), np.int64)
        self.starts = np.zeros(1, np.int64)
        self.pairs = np.zeros(0, np.int64)

    def add(self, words: set[str]) -> None:
        """Align the words not seen yet."""
        plain, other = [], []
        for word in words - self.numbers.keys():
            if SPACE in word:
                self._remember([word], [None], np.zeros((1, 4), np.int64), np.zeros(0, np.int64))
            else:
                (plain if ENDS_VISIBLY.search(word) else other).append(word)
        for start in range(0, len(plain), 50_000):
            self._align(plain[start : start + 50_000], 200)
        self._align(other, 1)

    def _remember(self, words: list[str], groups: list, counts: np.ndarray, pairs: np.ndarray) -> None:
        self.numbers.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups
        self.counts = np.concatenate([self.counts, counts])
        self.starts = np.concatenate([self.starts, len(self.pairs) + np.cumsum(counts[:, 3])])
        self.pairs = np.concatenate([self.pairs, pairs])

    def _align(self, words: list[str], together: int) -> None:
        """Encode words, so many of them as one text, and split the tokens by their bytes."""
        if not words:
            return
        texts = [" ".join(words[at : at + together]) for at in range(0, len(words), together)]
        a = [i for coded in self._a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False) for i in coded.ids]
        b = [i for coded in self._b.encode(texts, num_threads=1) for i in coded]
        whole = " ".join(["", *words]).encode()
        if any(b"".join(map(known.__getitem__, ids)) != whole for known, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            if len(words) == 1:
                self._remember(words, [None], np.zeros((1, 4), np.int64), np.zeros(0, np.int64))
            else:
                self._align(words[: len(words) // 2], together)
                self._align(words[len(words) // 2 :], together)
            return
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        a_ends, b_ends = (np.cumsum(sizes[ids]) for sizes, ids in zip(self._sizes, (a, b)))
        cuts = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        again = np.diff(cuts, prepend=0) == 0
        cuts, common = cuts[~again], cuts[again]
        pairs = a[np.searchsorted(a_ends, cuts)] << 32 | b[np.searchsorted(b_ends, cuts)]
        upto = np.stack([np.searchsorted(places, ends, side="right") for places in (a_ends, b_ends, common, cuts)], axis=1)

        a_groups, b_groups = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        signs = np.concatenate([2 * a + (a_ends == common[a_groups]), 2 * (len(self.a_bytes) + b) + (b_ends == common[b_groups])])
        signs = signs[np.argsort(np.concatenate([2 * a_groups, 2 * b_groups + 1]), kind="stable")]
        written = "".join(self._signs[signs].tolist())
        stops = np.cumsum(self._sign_sizes[signs])[upto[:, 0] + upto[:, 1] - 1].tolist()
        groups = [written[start : stop - 1] for start, stop in zip([0, *stops], stops)]
        self._remember(words, groups, np.diff(upto, axis=0, prepend=0), pairs)


def aligned_block(texts: list[list[str]], words: AlignedWords) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The groups' digest and counts of each split text, and all words as text's place * 2^32 + word's number."""
    words.add(set().union(*texts))
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    numbers = np.fromiter(map(words.numbers.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
    stops, groups = np.cumsum(lengths), [words.groups[number] for number in numbers.tolist()]
    digests = []
    for start, stop in zip([0, *stops.tolist()], stops.tolist()):
        held = groups[start:stop]
        digests.append("" if not held or None in held else hashlib.sha256(";".join(held).encode()).hexdigest())
    sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(words.counts[numbers], axis=0)])
    whole = np.fromiter(map(bool, digests), bool, len(digests))
    counts = (sums[stops] - sums[stops - lengths]) * whole[:, None]
    owners = np.repeat(np.arange(len(texts)), lengths)
    return digests, counts, (owners << 32 | numbers)[whole[owners]]


def sorted_runs(held: np.ndarray, words: AlignedWords, partitions: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The runs of a block: radix, its pairs (A, B, documents) in order, and their records (documents, links)."""
    owners, numbers = held >> 32, held & LOW
    known = np.flatnonzero(np.bincount(numbers, minlength=len(words.groups)))
    sizes = words.starts[known + 1] - words.starts[known]
    offsets = np.zeros(len(words.groups), np.int64)
    offsets[known] = np.cumsum(sizes) - sizes
    links = words.pairs[np.repeat(words.starts[known] - offsets[known], sizes) + np.arange(sizes.sum())]
    pairs, ranks = np.unique(links, return_inverse=True)
    radixes = (pairs >> 32) % partitions
    order = np.argsort(radixes, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    pairs, radixes, ranks = pairs[order], radixes[order], place[ranks]
    # Each word stands for all of its links.
    sizes = words.starts[numbers + 1] - words.starts[numbers]
    shifts = offsets[numbers] - (np.cumsum(sizes) - sizes)
    found = ranks[np.arange(sizes.sum()) + np.repeat(shifts, sizes)] << 32 | np.repeat(owners, sizes)
    found.sort()
    first = np.flatnonzero(np.diff(found, prepend=-1))
    times, found = np.diff(first, append=len(found)), found[first]
    documents = np.bincount(found >> 32, minlength=len(pairs))
    stops = np.cumsum(documents)
    cuts = [*np.flatnonzero(np.diff(radixes, prepend=-1)).tolist(), len(pairs)]
    for start, stop in zip(cuts, cuts[1:]):
        records = slice(stops[start] - documents[start], stops[stop - 1])
        run = np.stack([pairs[start:stop] >> 32, pairs[start:stop] & LOW, documents[start:stop]])
        yield int(radixes[start]), run, np.stack([found[records] & LOW, times[records]])


def _packed(*parts: np.ndarray) -> bytes:
    """Whole numbers below 2^32, compressed; equally significant bytes lie together."""
    numbers = np.concatenate([part.ravel() for part in parts]).astype("<u4")
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(columns.T).view("<u4").ravel().astype(np.int64)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizers: tuple[str, str], partitions: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    words = _aligned_words(*tokenizers)
    block, count, size, held = TaskContext.get().partitionId() << 32, 0, 0, []

    def runs() -> pa.RecordBatch:
        rows = [
            {"block": block, "radix": radix, "pairs": _packed(pairs), "records": _packed(np.array([len(pairs[2])]), pairs[2], records)}
            for radix, pairs, records in sorted_runs(np.concatenate(held), words, partitions)
        ]
        return pa.RecordBatch.from_pylist(rows, ENCODED_SCHEMA)

    for batch in small_batches(batches, "text"):
        ids, texts = (column.to_pylist() for column in batch.columns)
        digests, counts, found = aligned_block([BETWEEN_WORDS.split(text) if text else [] for text in texts], words)
        held.append(found + (count << 32))
        numbers = pa.array(np.arange(count, count + len(ids)), pa.int32())
        nothing = [pa.nulls(len(ids), field.type) for field in list(ENCODED_SCHEMA)[-3:]]
        blocks = pa.array(np.full(len(ids), block))
        yield pa.RecordBatch.from_arrays([blocks, numbers, batch.column(0), *map(pa.array, counts.T), pa.array(digests, pa.string()), *nothing], schema=ENCODED_SCHEMA)
        count, size = count + len(ids), size + batch.column(1).nbytes
        if size > block_bytes:
            yield runs()
            block, count, size, held = block + 1, 0, 0, []
            if len(words.groups) > WORDS_HELD:
                words.clear()
    if held:
        yield runs()


_WORDS: dict[tuple[str, str], AlignedWords] = {}


def _aligned_words(*paths: str) -> AlignedWords:
    """A worker process loads both tokenizers once and keeps them for later tasks."""
    if paths not in _WORDS:
        _WORDS[paths] = AlignedWords(*paths)
    if len(_WORDS[paths].groups) > WORDS_HELD:
        _WORDS[paths].clear()
    return _WORDS[paths]


def merged_counts(runs: list[np.ndarray]) -> list[np.ndarray]:
    """For each run's pairs twice the documents that hold them in all runs, plus 1 where no other pair of the A id has more.

    Runs are (A, B, documents), ascending. A heap holds the next A id of each.
    """
    results = [np.zeros(run.shape[1], np.int64) for run in runs]
    starts = [[*np.flatnonzero(np.diff(run[0], prepend=-1)).tolist(), run.shape[1]] for run in runs]
    heap = [(int(run[0, 0]), number, 0) for number, run in enumerate(runs) if run.shape[1]]
    heapq.heapify(heap)
    while heap:
        token, parts = heap[0][0], []
        while heap and heap[0][0] == token:
            _, number, at = heap[0]
            start, end = starts[number][at : at + 2]
            parts.append((number, slice(start, end)))
            if end < runs[number].shape[1]:
                heapq.heapreplace(heap, (int(runs[number][0, end]), number, at + 1))
            else:
                heapq.heappop(heap)
        others, documents = (np.concatenate([runs[number][row, part] for number, part in parts]) for row in (1, 2))
        _, places = np.unique(others, return_inverse=True)
        totals = np.zeros(places.max() + 1, np.int64)
        np.add.at(totals, places, documents)
        found, at = (2 * totals + (totals == totals.max()))[places], 0
        for number, part in parts:
            results[number][part] = found[at : at + part.stop - part.start]
            at += part.stop - part.start
    return results


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for at in range(0, len(batch), 64) for row in batch.slice(at, 64).to_pylist())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for radix, group in groupby(_rows(batches), key=lambda row: row["radix"]):
        blocks, runs = zip(*((row["block"], _unpacked(row["pairs"]).reshape(3, -1)) for row in group))
        for block, counts in zip(blocks, merged_counts(list(runs))):
            row = {"block": block, "radix": radix, "records": None, "counts": zstandard.compress(counts.astype("<i8").tobytes(), 1)}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("block", pa.int64()), ("radix", pa.int32()), ("records", pa.binary()), ("counts", pa.binary())]))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hand each pair's count on to the block's documents. A run's counts come right before its records."""
    for block, group in groupby(_rows(batches), key=lambda row: row["block"]):
        sums = np.zeros((2, 0), np.int64)
        for row in group:
            if row["counts"] is not None:
                counts = np.frombuffer(zstandard.decompress(row["counts"]), "<i8")
                continue
            size, *_ = records = _unpacked(row["records"])
            documents, (owners, links) = records[1 : size + 1], records[size + 1 :].reshape(2, -1)
            found = np.repeat(counts, documents)
            if owners.max() >= sums.shape[1]:
                sums = np.pad(sums, ((0, 0), (0, int(owners.max()) + 1 - sums.shape[1])))
            np.add.at(sums[0], owners, links * (found & 1))
            np.add.at(sums[1], owners, links * (found >> 1))
        numbers = pa.array(np.arange(sums.shape[1]), pa.int32())
        columns = [pa.array(np.full(sums.shape[1], block)), numbers, *map(pa.array, sums)]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "number", "n_best", "count_sum"])
