"""Packing of tokenized examples into sequences under several limits at once."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockweather.llm.textops import small_batches

PIECES = (
    "id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, "
    "sequence_id long, offset long, sequence_length long"
)
PIECE_SCHEMA = pa.schema([(part.split()[0], pa.int64()) for part in PIECES.split(", ")])


@dataclass
class Limits:
    """What a sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Example:
    """Token ids of a document; the first ``prompt`` of them bear no loss."""

    id: int | None
    ids: np.ndarray
    prompt: int = 0
    start: int = 0
    total: int = field(init=False)

    def __post_init__(self):
        self.total = len(self.ids)

    def left(self) -> int:
        return self.total - self.start

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.prompt))


# Plain words: ASCII and the accented letters of Latin-1, of which the
# tokenizer's normalizer changes only the case.
PLAIN = re.compile(r"[\x21-\x7e\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*")
# How the tokenizer splits plain lower-case words: contractions, runs of letters, single digits, runs of marks.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^\sa-z0-9\u00df-\u00f6\u00f8-\u00ff]+")


class WordTokenizer:
    """Encodes texts with a tokenizer that drops case and white space and never joins tokens across words.

    Each distinct word is encoded once and remembered, which gives the ids of
    encoding the whole text at a fraction of the time. Plain words go to the
    tokenizer's model part by part; others take its full way.
    """

    def __init__(self, path: str, limit: int = 600_000):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {letter: to_bytes.pre_tokenize_str(chr(letter))[0][0] for letter in range(0x21, 0x100) if PLAIN.fullmatch(chr(letter))}
        self._limit = limit
        self._words: dict[str, bytes] = {"": b""}
        self._parts: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The uint32 ids of each text."""
        if len(self._words) > self._limit:
            self._words, self._parts = {"": b""}, {}
        split = [text.replace("\n", " ").split(" ") for text in texts]
        other = []
        for word in set().union(*split) - self._words.keys():
            if PLAIN.fullmatch(word) and "<|" not in word:
                self._words[word] = b"".join(map(self._part, PARTS.findall(word.lower())))
            else:
                other.append(word)
        for word, coded in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self._words[word] = np.array(coded.ids, "<u4").tobytes()
        return [np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<u4") for words in split]

    def _part(self, part: str) -> bytes:
        if part not in self._parts:
            ids = [token.id for token in self._model.tokenize(part.translate(self._letters))]
            self._parts[part] = np.array(ids, "<u4").tobytes()
        return self._parts[part]


class Packer:
    """Fills one sequence after the other from a pool of waiting examples.

    Vector bin packing: the next piece is the one whose needs, as shares of the
    limits on tokens, segments and loss-bearing tokens, have the largest dot
    product with what the open sequence has left. An example that is longer than
    the room left is cut, and its rest goes back to the pool.
    """

    def __init__(self, limits: Limits, first_sequence: int, pool: int = 512):
        self._limits, self._pool_size, self._sequence = limits, pool, first_sequence
        self._capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self._pool: list[Example | None] = []
        self._needs = np.zeros((0, 3))

    def add(self, examples: list[Example]) -> Iterator[dict]:
        """Take in examples; yields the pieces of the sequences filled meanwhile."""
        for start in range(0, len(examples), self._pool_size):
            self._put([e for e in examples[start : start + self._pool_size] if e.left()])
            while len(self._pool) > self._pool_size:
                yield from self._fill(self._limits.tokens)

    def finish(self) -> Iterator[dict]:
        """Pack what is left; the last sequences get lengths that are powers of two and need no padding."""
        while self._pool:
            waiting = sum(example.left() for example in self._pool)
            yield from self._fill(min(self._limits.tokens, 1 << (waiting.bit_length() - 1)))

    def _need(self, example: Example) -> list[float]:
        tokens = min(example.left(), self._limits.tokens)
        return [tokens / self._capacity[0], 1 / self._capacity[1], example.loss(tokens) / self._capacity[2]]

    def _put(self, examples: list[Example]) -> None:
        self._pool += examples
        self._needs = np.concatenate([self._needs, np.array([self._need(e) for e in examples]).reshape(-1, 3)])

    def _fill(self, length: int) -> Iterator[dict]:
        left = np.array([length, self._limits.segments, self._limits.loss_tokens])
        pieces, offset, taken = [], 0, np.zeros(len(self._pool), bool)
        while left.min() > 0 and not taken.all():
            scores = np.where(taken, -1.0, self._needs @ (left / self._capacity))
            best = int(scores.argmax())
            example = self._pool[best]
            size = min(example.left(), int(left[0]), max(0, example.prompt - example.start) + int(left[2]))
            loss = example.loss(size)
            ids = example.ids[example.start : example.start + size]
            pieces.append((example, example.start, size, zlib.crc32(ids.tobytes()), loss, offset))
            example.start += size
            offset += size
            left -= [size, 1, loss]
            if example.left():
                self._needs[best] = self._need(example)
            else:
                taken[best] = True
        self._pool = [example for example, gone in zip(self._pool, taken) if not gone]
        self._needs = self._needs[~taken]
        padded = offset if offset & (offset - 1) == 0 else self._limits.tokens
        for example, start, size, checksum, loss, place in pieces:
            yield {
                "id": example.id, "start": start, "length": size, "ids_crc32": checksum, "doc_tokens": example.total,
                "loss_tokens": loss, "sequence_id": self._sequence, "offset": place, "sequence_length": padded,
            }
        self._sequence += 1


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_token: int,
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Every document ends in ``end_token``; a missing text is empty. The text in
    ``prompt_column``, if one is named, goes before the document's own and bears
    no loss. Returns one row per piece: which ids of which document it holds,
    their checksum, and its sequence and place there. A sequence is padded to
    the token limit unless its length is a power of two. Each task packs its own
    rows with a pool of bounded size, so nothing is shuffled; sequence ids carry
    the task's number in their upper bits. An empty table gives no pieces.
    """
    prompt = F.col(prompt_column).cast("string") if prompt_column else F.lit(None).cast("string")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), prompt.alias("prompt"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        end = np.array([end_token], "<u4")
        for batch in small_batches(batches, "text"):
            ids, texts, prompts = (column.to_pylist() for column in batch.columns)
            bodies = tokenizer.encode([text or "" for text in texts])
            heads = tokenizer.encode([text or "" for text in prompts])
            examples = [Example(i, np.concatenate([h, b, end]), len(h)) for i, h, b in zip(ids, heads, bodies)]
            if pieces := list(packer.add(examples)):
                yield pa.RecordBatch.from_pylist(pieces, PIECE_SCHEMA)
        if pieces := list(packer.finish()):
            yield pa.RecordBatch.from_pylist(pieces, PIECE_SCHEMA)

    return rows.mapInArrow(pack, PIECES).withColumnRenamed("id", id_column)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """A worker process loads a tokenizer once and keeps it for later tasks."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]
