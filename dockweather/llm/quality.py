"""Quality scores from supervised subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockweather.llm.samples import UNKNOWN, fitted, labelled_sample
from dockweather.llm.textops import WordTable, text_pieces

BUCKETS = 1 << 16
BUCKET_SHIFT = np.uint64(48)  # the upper 16 bits of a hash
SPREAD = np.uint64(0x9E3779B97F4A7C15)
DIMENSIONS = 10
GRAM_SIZES = (1, 2, 3)
WORD_BYTES = 22  # longer words are read in parts of this length
REPEAT = b"<repeat>"
END = b"</s>"


def tokens(text: str | None) -> list[bytes]:
    """The text's words; a word equal to the one before becomes a token that says so."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if words and max(map(len, words)) > WORD_BYTES:
        words = [word[at : at + WORD_BYTES] for word in words for at in range(0, len(word), WORD_BYTES)]
    return [REPEAT if word == before else word for word, before in zip(words, [b"", *words])] + [END]


def subword_features(words: list[bytes]) -> np.ndarray:
    """Hashed features per word, -1 where it has fewer: the word itself and its character n-grams with word boundaries."""
    if not words:
        return np.zeros((0, 1), np.int32)
    width = WORD_BYTES + 2
    letters = np.frombuffer(b"".join((b"<" + word + b">").ljust(width, b"\0") for word in words), np.uint8)
    letters = letters.reshape(len(words), width).astype(np.uint64)
    lengths = np.fromiter(map(len, words), int, len(words)) + 2
    columns = []
    with np.errstate(over="ignore"):
        for size in (*GRAM_SIZES, width):
            grams = np.full((len(words), width - size + 1), size, np.uint64)
            for place in range(size):
                grams = grams * np.uint64(0x100000001B3) + letters[:, place : place + grams.shape[1]]
            hashed = ((grams * SPREAD) >> BUCKET_SHIFT).astype(np.int32)
            whole = size == width
            hashed[np.arange(grams.shape[1])[None, :] + (1 if whole else size) > lengths[:, None]] = -1
            columns.append(hashed)
    return np.concatenate(columns, axis=1)


def fit_embeddings(texts: list[str], labels: np.ndarray, epochs: int = 3, rate: float = 0.5) -> dict[str, np.ndarray]:
    """Learn feature vectors and a softmax layer by stochastic gradient descent, one document a step.

    A document is the average of its features' vectors. As the softmax layer is
    linear, what scoring needs of a feature is one number, its share of the
    difference between both classes; these numbers are returned.
    """
    order = np.random.default_rng(0)
    vectors = order.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    output, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    table = WordTable(subword_features)
    documents = []
    for text in texts:
        found = table.values(tokens(text))
        counts = np.bincount(found[found >= 0], minlength=BUCKETS)
        features = np.flatnonzero(counts)
        documents.append((features.astype(np.int32), (counts[features] / counts.sum()).astype(np.float32)))
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for place in order.permutation(len(documents)):
            features, weights = documents[place]
            hidden = weights @ vectors[features]
            odds = np.exp((logits := output @ hidden + bias) - logits.max())
            error = odds / odds.sum()
            error[labels[place]] -= 1
            step = rate * (1 - done / steps)
            vectors[features] -= step * np.outer(weights, error @ output) * len(features) ** 0.5
            output -= step * np.outer(error, hidden)
            bias -= step * 0.1 * error
            done += 1
    return {"features": vectors @ (output[1] - output[0]), "bias": [bias[1] - bias[0]]}


def quality_model(documents: DataFrame, labels: DataFrame, usable: Column, rows_per_class: int = 2000) -> dict[str, np.ndarray]:
    """Fit on up to ``rows_per_class`` labelled documents of either quality."""
    return fitted(labelled_sample(documents, labels, "quality", usable, rows_per_class), fit_embeddings)


def quality_score(text: Column, model: dict[str, np.ndarray]) -> Column:
    """The probability, 0 to 1, that the whole text is of good quality.

    Missing and empty texts get the score of a text without words.
    Under an empty model every text scores 0.5.
    """
    if not model:
        return F.lit(UNKNOWN)
    shares, bias = model["features"], float(model["bias"][0])

    def describe(words: list[bytes]) -> np.ndarray:
        sums = np.zeros((len(words), 2))
        for start in range(0, len(words), 2000):
            found = subword_features(words[start : start + 2000])
            sums[start : start + 2000, 0] = np.where(found >= 0, shares[found], 0).sum(axis=1)
            sums[start : start + 2000, 1] = (found >= 0).sum(axis=1)
        return sums

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(describe)
        for texts in batches:
            results = []
            for start, stop in text_pieces(texts.str.len().fillna(0).to_numpy(int)):
                split = [tokens(text) for text in texts.iloc[start:stop]]
                sums = np.add.reduceat(
                    table.values([word for words in split for word in words]),
                    np.cumsum([0, *map(len, split[:-1])]),
                )
                results.append(1 / (1 + np.exp(-(sums[:, 0] / sums[:, 1] + bias))))
            yield pd.Series(np.concatenate(results) if results else np.zeros(0))

    return score(text)
