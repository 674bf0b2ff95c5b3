"""Benchmark items that leaked into training text, by a BM25 index with block-max WAND."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockweather.llm.storage import checkpointed
from dockweather.llm.textops import WordTable, text_pieces

K1, B = 1.2, 0.75  # the usual BM25 constants
BLOCK_ITEMS = 8  # items for which a term has one maximum
INDEX_BYTES = 16 << 20  # benchmark text per index
MARKS = re.compile(r"[\W_]+")
LAST_SENTENCE = re.compile(r"(?<=[.!?\n])\s+(?=\S[^.!?\n]*[.!?]?\s*$)")
LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, word: long>>"


def terms_of(text: str) -> list[str]:
    """Lower-case words without the marks around and inside them."""
    return [term for term in (MARKS.sub("", word).lower() for word in text.split()) if term]


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer and what goes before its question; a single sentence is a question."""
    question, *answer = LAST_SENTENCE.split(text.strip(), maxsplit=1)
    return question, answer[0] if answer else ""


@dataclass
class Item:
    """A benchmark item as terms."""

    id: int
    question: list[str]
    answer: list[str]


@dataclass
class Totals:
    """What BM25 weighs terms by, over all items of a benchmark."""

    items: int
    mean_terms: float
    most_terms: int
    held: dict[str, int]  # items that hold a term


def totals_of(items: list[Item]) -> Totals:
    texts = [item.question + item.answer for item in items if item.question or item.answer]
    sizes = [len(text) for text in texts]
    return Totals(len(texts), sum(sizes) / max(1, len(texts)), max(sizes, default=0), Counter(term for text in texts for term in set(text)))


class BenchmarkIndex:
    """An inverted index of benchmark items, or of some of them with the ``totals`` of all.

    A posting holds a term's BM25 weight in an item as a share of the score that
    the item gets for its own text, so one threshold suits short and long items.
    """

    def __init__(self, items: list[Item], totals: Totals | None = None):
        totals = totals or totals_of(items)
        self.items = sorted((item for item in items if item.question or item.answer), key=lambda item: item.id)
        texts = [Counter(item.question + item.answer) for item in self.items]
        postings = defaultdict(list)
        for place, text in enumerate(texts):
            norm = K1 * (1 - B + B * text.total() / totals.mean_terms)
            weights = {
                term: log(1 + (totals.items - totals.held[term] + 0.5) / (totals.held[term] + 0.5)) * count * (K1 + 1) / (count + norm)
                for term, count in text.items()
            }
            whole = sum(weights.values())
            for term, weight in weights.items():
                postings[term].append((place, weight / whole))
        self.terms = {term: number for number, term in enumerate(postings)}
        self.postings = [([place for place, _ in found], [weight for _, weight in found]) for found in postings.values()]
        self.maxima = np.array([max(weights) for _, weights in self.postings] + [0.0])
        self.block_maxima: list[dict[int, float]] = []
        for places, weights in self.postings:
            blocks: dict[int, float] = {}
            for place, weight in zip(places, weights):
                blocks[place // BLOCK_ITEMS] = max(weight, blocks.get(place // BLOCK_ITEMS, 0.0))
            self.block_maxima.append(blocks)
        self._blocks = [(np.array(list(blocks)), np.array(list(blocks.values()))) for blocks in self.block_maxima]
        self.longest = totals.most_terms

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Places of all items that score at least ``threshold`` for the distinct ``terms``, with their scores.

        Only blocks of items whose maxima add up to the threshold are read.
        """
        if not terms:
            return []
        blocks, maxima = (np.concatenate(part) for part in zip(*(self._blocks[term] for term in terms)))
        bounds = np.bincount(blocks, maxima)
        return [hit for block in np.flatnonzero(bounds >= threshold).tolist() for hit in self._search_block(terms, block, threshold)]

    def _search_block(self, terms: list[int], block: int, threshold: float) -> Iterator[tuple[int, float]]:
        """Read the terms' lists side by side in the order of items.

        Items before the first one at which the maxima of the lists that have
        come so far reach the threshold are skipped.
        """
        end = (block + 1) * BLOCK_ITEMS
        cursors = []  # item, place in the list, term
        for term in terms:
            if block in self.block_maxima[term]:
                at = bisect_left(self.postings[term][0], block * BLOCK_ITEMS)
                cursors.append([self.postings[term][0][at], at, term])
        while True:
            cursors = sorted(cursor for cursor in cursors if cursor[0] < end)
            bound, pivot = 0.0, None
            for item, _, term in cursors:
                bound += self.block_maxima[term][block]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                return
            for cursor in cursors:
                if cursor[0] < pivot:
                    self._advance(cursor, pivot)
            here = [cursor for cursor in cursors if cursor[0] == pivot]
            score = sum(self.postings[term][1][at] for _, at, term in here)
            if score >= threshold:
                yield pivot, score
            for cursor in here:
                self._advance(cursor, pivot + 1)

    def _advance(self, cursor: list[int], item: int) -> None:
        items = self.postings[cursor[2]][0]
        cursor[1] = bisect_left(items, item, cursor[1])
        cursor[0] = items[cursor[1]] if cursor[1] < len(items) else len(self.items) + BLOCK_ITEMS


def overlap(wanted: list[str], terms: list[str], size: int) -> float:
    """The share of the ``size``-word runs of ``wanted`` that ``terms`` hold; 1 if there are none."""
    size = min(size, len(wanted))
    if not size:
        return 1.0
    held = {tuple(terms[at : at + size]) for at in range(len(terms) - size + 1)}
    runs = {tuple(wanted[at : at + size]) for at in range(len(wanted) - size + 1)}
    return len(runs & held) / len(runs)


def _parts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([[terms_of(part) for part in question_and_answer(text)] for text in texts], columns=["question", "answer"])


def benchmark_indexes(
    benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text", index_bytes: int = INDEX_BYTES
) -> Iterator[BenchmarkIndex]:
    """Indexes over all items, each with about ``index_bytes`` of text at most.

    All indexes share the benchmark's own term counts and lengths, so a score
    doesn't depend on how the items are divided. Missing texts and ids are left
    out, and of rows that repeat an id and text one counts.
    """
    rows = benchmark.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).dropna().distinct()
    parts = F.pandas_udf(_parts, "struct<question: array<string>, answer: array<string>>")("text")
    items = checkpointed(rows.select("id", F.octet_length("text").alias("size"), parts.alias("parts")).select("id", "size", "parts.*"))
    items = items.withColumn("terms", F.concat("question", "answer")).filter(F.size("terms") > 0)
    n, size, mean, most = items.agg(F.count("*"), F.sum("size"), F.avg(F.size("terms")), F.max(F.size("terms"))).first()
    if not n:
        return
    shares = -(-size // index_bytes)
    share = F.pmod(F.xxhash64("id"), F.lit(shares))
    terms = items.select(share.alias("share"), F.explode(F.array_distinct("terms")).alias("term"))
    held = terms.groupBy("term").agg(F.count("*").alias("n"))
    held = checkpointed(terms.distinct().join(held, "term"))
    for number in range(shares):
        chosen = [Item(row["id"], row["question"], row["answer"]) for row in items.filter(share == number).select("id", "question", "answer").collect()]
        if chosen:
            counts = dict(held.filter(F.col("share") == number).select("term", "n").collect())
            yield BenchmarkIndex(sorted(chosen, key=lambda item: (item.id, item.question, item.answer)), Totals(n, mean, most, counts))


def leaks(text: Column, index: BenchmarkIndex, threshold: float = 0.6, least_overlap: float = 0.8, run_words: int = 5) -> Column:
    """The items of ``index`` that the whole text holds, as an array of structs; empty if none.

    The text is cut into passages twice as long as the longest item, which
    overlap by half, so each item lies within one. Every passage is a query; a
    passage whose terms' maxima don't add up to the threshold can't find
    anything. An item found counts if the passage also holds the share
    ``least_overlap`` of its question's and of its answer's runs of
    ``run_words`` words. Missing and empty texts hold no items.
    """
    step = max(1, index.longest)
    tables: list[WordTable] = []  # filled in the task

    def describe(words: list[str]) -> np.ndarray:
        plain = (MARKS.sub("", word).lower() for word in words)
        return np.array([(-1 if not term else index.terms.get(term, len(index.terms))) for term in plain], np.int64)

    def passages(numbers: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """The text, range, terms and words' places of each passage whose terms' maxima reach the threshold."""
        terms = len(index.terms)
        owners = np.repeat(np.arange(len(lengths)), lengths)
        places = np.flatnonzero(numbers >= 0)  # mere marks are no terms
        numbers, owners = numbers[places], owners[places]
        firsts = np.searchsorted(owners, np.arange(len(lengths) + 1))
        # Texts are numbered on in blocks of one step, with a free block after each; two blocks make a passage.
        offsets = np.cumsum(np.concatenate([[0], np.diff(firsts) // step + 2]))
        blocks = offsets[owners] + (np.arange(len(numbers)) - firsts[owners]) // step
        known = numbers < terms
        held = np.unique(blocks[known] * terms + numbers[known])
        sums = np.bincount(held // terms, index.maxima[held % terms], offsets[-1] + 1)
        for block in np.flatnonzero(sums[:-1] + sums[1:] >= threshold).tolist():
            owner = int(np.searchsorted(offsets, block, side="right")) - 1
            start = firsts[owner] + (block - offsets[owner]) * step
            if start < firsts[owner + 1]:
                yield owner, slice(start, min(start + 2 * step, firsts[owner + 1])), numbers, places

    def search(split: list[list[str]]) -> list[list[dict]]:
        words = [word for text in split for word in text]
        lengths = np.array([len(text) for text in split])
        best: list[dict[int, dict]] = [{} for _ in split]
        for owner, passage, numbers, places in passages(tables[0].values(words), lengths):
            known = np.unique(numbers[passage])
            known = known[known < len(index.terms)]
            if index.maxima[known].sum() < threshold:
                continue
            for place, score in index.search(known.tolist(), threshold):
                item = index.items[place]
                terms = terms_of(" ".join(words[at] for at in places[passage].tolist()))
                question, answer = overlap(item.question, terms, run_words), overlap(item.answer, terms, run_words)
                if min(question, answer) >= least_overlap and score > best[owner].get(item.id, {"score": 0})["score"]:
                    best[owner][item.id] = {
                        "item_id": item.id,
                        "score": float(score),
                        "question_overlap": question,
                        "answer_overlap": answer,
                        "word": int(places[passage.start] - lengths[:owner].sum()),
                    }
        return [list(items.values()) for items in best]

    @F.pandas_udf(LEAKS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables[:] = [WordTable(describe)]
        for texts in batches:
            results = []
            for start, stop in text_pieces(texts.str.len().fillna(0).to_numpy(int)):
                results += search([(text or "").split() for text in texts.iloc[start:stop]])
            yield pd.Series(results, dtype=object)

    return found(text)


def contaminated(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """One row per document and benchmark item that it holds, with the scores of the best passage."""
    found = None
    for index in benchmark_indexes(benchmark, index_bytes=index_bytes):
        rows = documents.select(F.col(id_column), F.explode(leaks(F.col(text_column), index)).alias("leak")).select(id_column, "leak.*")
        found = rows if found is None else found.union(rows)
    if found is None:
        empty = F.from_json(F.lit("[]"), LEAKS)
        return documents.select(F.col(id_column), F.explode(empty).alias("leak")).select(id_column, "leak.*")
    return found
