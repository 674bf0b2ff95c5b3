"""Helpers for text work inside Spark tasks: bounded batches, word tables, hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text bytes handled at once; bounds the Python objects a task holds.
PIECE_BYTES = 4_000_000


def text_pieces(sizes: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts add up to about ``limit`` bytes; a longer text is a range of its own."""
    start, total = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield start, row
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def small_batches(batches: Iterable[pa.RecordBatch], text_column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of bounded text size."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
        for start, stop in text_pieces(sizes):
            yield batch.slice(start, stop - start)


class _Numbered(dict):
    """Numbers words in order of appearance and remembers which are new."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, word):
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordTable:
    """Values computed once per distinct word of a worker's texts.

    ``describe`` maps a list of words to an array with one row per word. Beyond
    ``limit`` words the table starts afresh, so its memory stays bounded.
    """

    def __init__(self, describe: Callable[[list], np.ndarray], limit: int = 700_000):
        self._describe = describe
        self._limit = limit
        self._numbers = _Numbered()
        self._values: np.ndarray | None = None

    def values(self, words: list) -> np.ndarray:
        """One row of values per word, repeats included."""
        if len(self._numbers) > self._limit:
            self._numbers, self._values = _Numbered(), None
        known = len(self._numbers)
        rows = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        if self._numbers.new or self._values is None:
            fresh = self._describe(self._numbers.new)
            self._numbers.new = []
            if self._values is None or known + len(fresh) > len(self._values):
                grown = np.zeros((2 * (known + len(fresh)), *fresh.shape[1:]), fresh.dtype)
                if self._values is not None:
                    grown[:known] = self._values[:known]
                self._values = grown
            self._values[known : known + len(fresh)] = fresh
        return self._values[rows]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of a common 64-bit hash)."""
    with np.errstate(over="ignore"):
        values = values ^ (values >> np.uint64(33))
        values = values * np.uint64(0xFF51AFD7ED558CCD)
        values = values ^ (values >> np.uint64(33))
        values = values * np.uint64(0xC4CEB9FE1A85EC53)
        return values ^ (values >> np.uint64(33))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for a missing text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    runs = np.full(count, size, np.uint64)
    with np.errstate(over="ignore"):
        for place in range(size):
            runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + count])
    return runs


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as the signed ones that Spark's long type holds."""
    return values.view(np.int64)


def window_minima(hashes: np.ndarray, width: int, place_bits: int) -> np.ndarray:
    """For every run of ``width`` hashes the place of its smallest, the leftmost of equal ones.

    Hashes are compared without their lowest ``place_bits`` bits, which must be
    enough to number them all.
    """
    low = np.uint64((1 << place_bits) - 1)
    count = len(hashes) - width + 1
    padded = np.full((len(hashes) // width + 2) * width, ~np.uint64(0), np.uint64)
    padded[: len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(to_right[:count], from_left[width - 1 : width - 1 + count]) & low).astype(np.int64)
