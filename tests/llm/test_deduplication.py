"""Duplicate searches against brute force, on small texts made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockweather.llm import repeated_bytes
from dockweather.llm.components import components
from dockweather.llm.exact_dedup import exact_duplicates
from dockweather.llm.jaccard_join import similar_groups
from dockweather.llm.repeated_bytes import merged, remove_repeats

SCHEMA = "doc_id long, text string, component string, n int"


def table(spark, texts):
    """Documents with columns that clash with names the operators use."""
    return spark.createDataFrame([(i, text, None, i) for i, text in enumerate(texts)], SCHEMA)


def edited(words, edits, letters="abcdefghij"):
    words = list(words)
    for _ in range(edits):
        words[random.randrange(len(words))] = random.choice(letters) * 3
    return words


@pytest.fixture(scope="module")
def texts():
    random.seed(11)
    result = [None, "", " \n\t", "one two", "ONE  two", "one two", "É", "é"]
    for _ in range(6):
        base = [f"w{random.randrange(400)}" for _ in range(random.randrange(20, 120))]
        result += [" ".join(edited(base, random.randrange(0, 4))) for _ in range(7)]
        result += [" ".join(base), " ".join(base).upper()]
    return result


@pytest.mark.parametrize("colliding", [False, True])
def test_exact_duplicates(spark, texts, colliding):
    hash_of = {"hash_of": lambda body: F.substring(body, 1, 2).cast("binary")} if colliding else {}
    got = exact_duplicates(table(spark, texts), keep="largest", **hash_of)
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(i)
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(row) for row in got.collect()} == want


@pytest.mark.parametrize(("percent", "block_grams"), [(80, 4_000_000), (80, 150), (50, 4_000_000)])
def test_similar_groups(spark, texts, percent, block_grams):
    got = similar_groups(table(spark, texts), words=2, percent=percent, block_grams=block_grams)
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[at : at + 2]) for at in range(max(1, len(words) - 1))} if words else set())
    parents, links = list(range(len(sets))), Counter()

    def root(i):
        return i if parents[i] == i else root(parents[i])

    for a, one in enumerate(sets):
        for b, two in enumerate(sets[:a]):
            if one and 100 * len(one & two) >= percent * len(one | two):
                links.update((a, b))
                low, high = sorted((root(a), root(b)))
                parents[high] = low
    want = {(i, len(grams), root(i), links[i]) for i, grams in enumerate(sets)}
    assert {tuple(row) for row in got.collect()} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    got = {row["id"]: row["component"] for row in components(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {95: 90, 100: 90}


@pytest.mark.parametrize("group_limit", [20_000, 1])
def test_remove_repeats(spark, group_limit):
    random.seed(5)
    length = 20
    base = "".join(random.choice("abcd é") for _ in range(150))
    texts = [None, "", "short", "a" * 70, base, base]
    for _ in range(12):
        at, text = random.randrange(140), list(base)
        text[random.randrange(150)] = "x"
        texts.append("".join(text[at:] + random.choices("efgh", k=30) + text[: at // 2]))
    found = remove_repeats(table(spark, texts), length=length, group_limit=group_limit)
    data = [(text or "").encode() for text in texts]
    counts = Counter(d[at : at + length] for d in data for at in range(len(d) - length + 1))
    want = {}
    for i, d in enumerate(data):
        spans = merged([(at, at + length) for at in range(len(d) - length + 1) if counts[d[at : at + length]] > 1], len(d))
        kept = bytes(b for at, b in enumerate(d) if not any(start <= at < end for start, end in spans))
        want[i] = (len(d), sum(end - start for start, end in spans), len(spans), hashlib.sha256(kept).hexdigest())
    assert {row["doc_id"]: tuple(row)[1:5] for row in found.collect()} == want


def test_long_texts_are_searched_in_parts(monkeypatch):
    import pyarrow as pa

    random.seed(2)
    text = "".join(random.choice("abc") for _ in range(700))
    batch = pa.RecordBatch.from_pydict({"id": [1], "text": [text]})
    whole = [row for part in repeated_bytes._anchors([batch], 20, 10) for row in part.to_pylist()]
    monkeypatch.setattr(repeated_bytes, "WINDOW_STARTS", 120)
    parts = [row for part in repeated_bytes._anchors([batch], 20, 10) for row in part.to_pylist()]
    assert [row["place"] for row in parts] == [row["place"] for row in whole]
