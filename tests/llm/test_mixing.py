"""Source mixing, on sizes made up for the tests."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from dockweather.llm.mixing import mix_sources, routed, source_targets


def test_targets_stop_at_the_limit_and_share_the_rest():
    assert source_targets({"a": 100, "b": 100, None: 100}, (3, 1, 2), 450, 2) == {"a": 200.0, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}
    assert source_targets({"a": 10, "b": 10, "c": 1000}, (3, 1, 2), 1530, 2) == {"a": 20.0, "b": 20.0, "c": 1490.0}
    assert source_targets({"a": 0, "b": 8}, (3, 1), 100, 2) == {"a": 0.0, "b": 16.0}
    assert source_targets({}, (3, 1), 0, 2) == {}


def cheapest(capacities, quotas, repeats):
    """All ways to serve small quotas: the most that can be served, then the least cost."""
    edges = [(pattern, source) for pattern in capacities for source in pattern]
    best = None
    for flow in product(*(range(quotas[source] + 1) for _, source in edges)):
        given, got = defaultdict(int), defaultdict(int)
        for (pattern, source), amount in zip(edges, flow):
            given[pattern] += amount
            got[source] += amount
        if all(given[p] <= repeats * capacities[p] for p in capacities) and all(got[s] <= quotas[s] for s in quotas):
            cost = sum(max(0, given[p] - n * capacities[p]) for p in capacities for n in range(repeats))
            best = min(best or (1, 0), (-sum(flow), cost))
    return best


def test_flow_is_the_cheapest():
    random.seed(1)
    for _ in range(60):
        patterns = random.sample([("a",), ("b",), ("a", "b"), ("b", None), (None,)], 3)
        capacities = {pattern: random.randrange(0, 4) for pattern in patterns}
        quotas = {source: random.randrange(0, 5) for source in {s for p in patterns for s in p}}
        given = routed(capacities, quotas, 2)
        cost = sum(max(0, given[p] - n * capacities[p]) for p in capacities for n in range(2))
        assert (-sum(given.values()), cost) == cheapest(capacities, quotas, 2)


def test_documents_meet_the_targets(spark):
    random.seed(2)
    rows = [(i, random.choice([1, 3, 20, 400, 401, 5000]), [random.choice(["a", "a", "a", "b", None])]) for i in range(3000)]
    rows += [(5000, 300_000, ["b"]), (5001, None, ["a"]), (5002, 7, None), (5003, 7, []), (5004, 0, ["a"]), (5005, 9, ["a"]), (5005, 9, ["a"])]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, n long, of array<string>, taken string")
    got = mix_sources(frame.repartition(5), F.col("n"), F.col("of")).collect()
    assert sorted((row["doc_id"], row["size"]) for row in got) == sorted((i, n or 0) for i, n, _ in rows)
    taken, targets = defaultdict(int), {}
    for row in got:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        if row["sources"]:
            taken[row["sources"][0]] += row["taken"]
            targets[row["sources"][0]] = row["targets"][0]
        else:
            assert row["taken"] == 0
    assert all(abs(taken[source] - target) <= 2 for source, target in targets.items())
    again = mix_sources(frame.repartition(2), F.col("n"), F.col("of")).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mix_sources(frame.limit(0), F.col("n"), F.col("of")).collect() == []


def test_shared_documents_serve_where_they_are_needed(spark):
    rows = [(i, 10, ["a"] if i < 100 else ["a", "b"]) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, n long, of array<string>")
    got = mix_sources(frame, F.col("n"), F.col("of"), weights=(1, 1), share=0.9)
    taken = {tuple(row["sources"]): row["n"] for row in got.groupBy("sources").agg(F.sum("taken").alias("n")).collect()}
    assert sum(taken.values()) == 1800 and max(taken.values()) <= 1000
