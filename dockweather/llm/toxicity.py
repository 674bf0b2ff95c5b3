"""Toxicity scores from a support vector machine over a subsequence string kernel."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockweather.llm.samples import UNKNOWN, fitted, labelled_sample
from dockweather.llm.textops import WordTable, text_pieces

# The kernel compares strings by their subsequences of three characters. One
# that spans more characters has gaps and weighs less, by DECAY for each; of
# repeated ones the tightest counts.
DECAY = 0.7
SPAN = 5
CODES = 64
EDGE = bytes([27])
PART = 12  # longer strings are read in overlapping parts of this length
STRIDE = 6
WEIGHTS = np.array([DECAY**span for span in range(SPAN + 1)] + [0.0, 0.0], np.float32)  # by span, 3 bits
OFFSETS = [(j, k) for k in range(2, SPAN + 1) for j in range(1, k)]
NOTHING = -2.0  # score of a text without strings
SPELLED = re.compile(r"(?<!\S)(?:[^\W_][\s.\-_*]+){2,}[^\W_](?!\S)")  # no character fits two places, so a search takes linear time
MARKS = re.compile(r"[\W_]+")


def strings_of(text: str | None) -> list[str]:
    """The text's distinct words, and words spelled out as single characters put together."""
    text = (text or "").lower()
    return list({*text.split(), *(MARKS.sub("", run) for run in SPELLED.findall(text))})


def _codes(string: str) -> bytes:
    """A code from 1 to 63 per letter or digit, with one for the word's edges; marks between letters are left out."""
    plain = MARKS.sub("", string)
    if not plain.isascii():
        plain = unicodedata.normalize("NFC", plain)
    return EDGE + bytes(ord(letter) - 96 if "a" <= letter <= "z" else 28 + ord(letter) % 36 for letter in plain) + EDGE


def subsequences(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each part of each string: the string's number, its subsequences' codes and their weights."""
    owners, parts = [], []
    for number, string in enumerate(strings):
        coded = _codes(string)
        for at in range(0, max(1, len(coded) - PART + STRIDE), STRIDE):
            owners.append(number)
            parts.append(coded[at : at + PART].ljust(PART + SPAN, b"\0"))
    letters = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, PART + SPAN).astype(np.int32)
    first = letters[:, :PART]
    found = []
    for j, k in OFFSETS:
        second, third = letters[:, j : j + PART], letters[:, k : k + PART]
        found.append(np.where(third > 0, (((first * CODES + second) * CODES + third) << 3) + k, 7))
    found = np.sort(np.concatenate(found, axis=1), axis=1)
    codes, weights = found >> 3, WEIGHTS[found & 7]
    weights[:, 1:][codes[:, 1:] == codes[:, :-1]] = 0
    size = np.sqrt((weights**2).sum(axis=1, keepdims=True))
    return np.array(owners, int), codes, weights / np.maximum(size, 1e-9)


def _kernel(parts: tuple[np.ndarray, np.ndarray], landmarks: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The kernel of every part with every landmark."""
    columns = []
    for codes, weights in zip(*landmarks):
        dense = np.zeros(CODES**3, np.float32)
        np.add.at(dense, codes, weights)
        columns.append((dense[parts[0]] * parts[1]).sum(axis=1))
    return np.stack(columns, axis=1)


def _machine(features: np.ndarray, signs: np.ndarray, penalty: float = 1e-5, rounds: int = 50) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss (last: intercept), by Newton steps.

    Both classes weigh alike.
    """
    features = np.concatenate([features, np.ones((len(features), 1))], axis=1)
    share = np.where(signs > 0, 0.5 / (signs > 0).sum(), 0.5 / (signs < 0).sum())
    weights, support = np.zeros(features.shape[1]), np.ones(len(features), bool)
    for _ in range(rounds):
        held = features[support] * share[support, None]
        weights = np.linalg.solve(held.T @ features[support] + penalty * np.eye(len(weights)), held.T @ signs[support])
        before, support = support, signs * (features @ weights) < 1
        if (support == before).all():
            break
    return weights


def fit_string_kernel(texts: list[str], labels: np.ndarray, landmarks: int = 300, rounds: int = 4) -> dict[str, np.ndarray]:
    """Train on labelled texts without knowing which of their words are toxic.

    A small set of words that covers the toxic texts and hardly occurs in clean
    ones stands for the toxic class, along with disguised spellings. Then the machine is trained in rounds: after
    each, the clean texts' words that it finds most toxic join the other class.
    Landmarks of both classes span the kernel's features (Nyström). As the
    machine is linear in them, they fold into one weight per subsequence, which
    is all that scoring needs.
    """
    held = [strings_of(text) for text in texts]
    clean_counts = Counter(s for strings, label in zip(held, labels) if not label for s in strings)
    toxic = covering_strings([strings for strings, label in zip(held, labels) if label], clean_counts)
    clean = [s for s, _ in clean_counts.most_common(2000)]
    known = list(dict.fromkeys(s for strings in held for s in strings))
    number = {string: place for place, string in enumerate(known)}
    toxic += disguised(toxic)
    weights, intercept = np.zeros(CODES**3, np.float32), 0.0
    for _ in range(rounds):
        owners, codes, shares = subsequences(toxic + clean)
        signs = np.where(owners < len(toxic), 1.0, -1.0)
        chosen = np.concatenate([np.flatnonzero(signs > 0)[: landmarks // 2], np.flatnonzero(signs < 0)[: landmarks // 2]])
        base = codes[chosen], shares[chosen]
        values, vectors = np.linalg.eigh(_kernel(base, base).astype(float))
        kept = values > 1e-3 * values.max()
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        learned = _machine(_kernel((codes, shares), base) @ whiten, signs)
        weights, intercept = np.zeros(CODES**3, np.float32), float(learned[-1])
        np.add.at(weights, base[0], (base[1] * (whiten @ learned[:-1])[:, None]).astype(np.float32))
        scores = string_scores(known, weights, intercept)
        best = [max(strings, key=lambda s: scores[number[s]]) for strings, label in zip(held, labels) if strings and not label]
        clean = list(dict.fromkeys([s for s, _ in Counter(best).most_common(2000)] + clean))[:5000]
    tops = np.array([max((scores[number[s]] for s in strings), default=NOTHING) for strings in held])
    return {"weights": weights, "scale": [intercept, *_logistic(tops, labels)]}


def disguised(strings: list[str]) -> list[str]:
    """The longer strings with a letter put in, once in each third of the word."""
    return [
        string[:at] + "xzq"[place] + string[at:]
        for string in strings
        if len(string) > 4
        for place, at in enumerate((len(string) // 3, len(string) // 2, len(string) - 2))
    ]


def covering_strings(texts: list[list[str]], clean_counts: Counter, least_share: float = 0.02) -> list[str]:
    """Strings that together occur in every text and hardly in clean ones.

    They are picked one by one, each in as many texts without a picked one as
    possible, so that ordinary words beside an insult stay out. Once all texts
    are covered, the picked strings are set aside and the search starts again,
    as a text can hold several insults; it ends when no string covers
    ``least_share`` of the texts. Of near copies only the first text counts.
    """
    texts = list({tuple(sorted(strings, key=lambda s: crc32(s.encode()))[:2]): strings for strings in texts}.values())
    holders = defaultdict(list)
    for place, strings in enumerate(texts):
        for string in strings:
            if clean_counts[string] * 2000 < len(texts):
                holders[string].append(place)
    picked: list[str] = []
    least = 3.0
    while True:
        found = _cover(texts, {s: places for s, places in holders.items() if len(places) >= least}, least)
        picked += found
        if not found:
            return picked or [s for s, _ in Counter(s for strings in texts for s in strings).most_common(20)]
        for string in found:
            del holders[string]
        least = max(3.0, least_share * len(texts))


def _cover(texts: list[list[str]], holders: dict[str, list[int]], least: float) -> list[str]:
    gains = Counter({string: len(places) for string, places in holders.items()})
    picked, covered = [], np.zeros(len(texts), bool)
    while gains:
        string, gain = max(gains.items(), key=lambda item: (item[1], item[0]))
        if gain < least:
            break
        picked.append(string)
        for place in holders[string]:
            if not covered[place]:
                covered[place] = True
                gains.subtract(s for s in texts[place] if s in gains)
        del gains[string]
    return picked


def _logistic(scores: np.ndarray, labels: np.ndarray, steps: int = 2000) -> tuple[float, float]:
    """Slope and intercept that turn the machine's score into a probability."""
    slope, intercept = 1.0, 0.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(slope * scores + intercept))) - labels
        slope -= 0.5 * float((error * scores).mean())
        intercept -= 0.5 * float(error.mean())
    return slope, intercept


def string_scores(strings: list[str], weights: np.ndarray, intercept: float) -> np.ndarray:
    """The machine's score of each string, that of its best part."""
    results = np.full(len(strings), NOTHING, np.float32)
    for start in range(0, len(strings), 1000):
        owners, codes, shares = subsequences(strings[start : start + 1000])
        np.maximum.at(results, start + owners, np.einsum("ij,ij->i", weights[codes], shares) + np.float32(intercept))
    return results


def toxicity_model(documents: DataFrame, labels: DataFrame, usable: Column, rows_per_class: int = 2000) -> dict[str, np.ndarray]:
    """Fit on up to ``rows_per_class`` labelled documents, toxic and not."""
    return fitted(labelled_sample(documents, labels, "toxic", usable, rows_per_class), fit_string_kernel)


def toxicity_score(text: Column, model: dict[str, np.ndarray]) -> Column:
    """The probability, 0 to 1, that the text holds an insult: that of its most toxic word.

    Reads the whole text. Missing and empty texts get the score of a text
    without words, which is low. Under an empty model every text scores 0.5.
    """
    if not model:
        return F.lit(UNKNOWN)
    weights = model["weights"]
    intercept, slope, shift = (float(x) for x in model["scale"])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(lambda strings: string_scores(strings, weights, intercept))
        for texts in batches:
            results = []
            for start, stop in text_pieces(texts.str.len().fillna(0).to_numpy(int)):
                split = [strings_of(text) or [""] for text in texts.iloc[start:stop]]
                values = table.values([string for strings in split for string in strings])
                results.append(np.maximum.reduceat(values, np.cumsum([0, *map(len, split[:-1])])))
            tops = np.concatenate(results) if results else np.zeros(0)
            yield pd.Series(1 / (1 + np.exp(-(slope * tops.astype(float) + shift))))

    return score(text)
