"""Clustering against plain k-means with Python's whole numbers, on vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from dockweather.llm.clustering import cluster_vectors, loosening, scan, settle


def plain_clusters(vectors, clusters, rounds, seed):
    kept = {i: [math.floor(256 * x) for x in v] for i, v in vectors if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        held = [[] for _ in centroids]
        for v in kept.values():
            held[nearest(v)[1]].append(v)
        centroids = [[sum(xs) // len(vs) for xs in zip(*vs)] if vs else c for vs, c in zip(held, centroids)]
    found = {i: nearest(v) for i, v in kept.items()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(d for d, _ in found.values())
    return {(i, n, d, sum(e for e, m in found.values() if m == n), total, digests[n]) for i, (d, n) in found.items()}


@pytest.mark.parametrize(("clusters", "rounds"), [(7, 5), (1, 2), (500, 3), (6, 0), (6, 1)])
def test_equals_plain_clustering(spark, clusters, rounds):
    random.seed(clusters)
    centres = [[random.uniform(-1, 1) for _ in range(3)] for _ in range(6)]
    vectors = [(i, [x + random.gauss(0, 0.1) for x in random.choice(centres)]) for i in range(300)]
    vectors += [(i + 300, vectors[i][1]) for i in range(40)]
    vectors += [(900, None), (901, []), (902, [0.0, None, 1.0]), (903, [0.0, float("nan"), 1.0]), (904, [float("inf"), 0.0, 1.0]), (905, [1.0, 2.0]), (906, [90000.0, -7.0, 0.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(frame, clusters, rounds, dimensions=3)
    assert {tuple(row) for row in got.collect()} == plain_clusters(vectors, clusters, rounds, 2)
    assert cluster_vectors(frame.limit(0), clusters, rounds, dimensions=3).collect() == []


def test_bounds_settle_most_vectors_and_change_none():
    random = np.random.default_rng(3)
    centres = random.integers(-500, 500, (12, 8))
    points = centres[random.integers(0, 12, 5000)] + random.integers(-60, 60, (5000, 8))
    cluster, distance, second = scan(points, centres)
    radii = np.array([distance[cluster == n].max(initial=0) ** 0.5 for n in range(12)])
    for reach in (3, 30, 300):
        moved = centres + random.integers(-reach, reach + 1, centres.shape)
        closer = loosening(centres, radii, moved)
        assert (closer <= np.linalg.norm(moved - centres, axis=1).max() + 1e-9).all()
        got = settle(points, cluster, second, moved, closer)
        want = scan(points, moved)
        assert (got[0] == want[0]).all() and (got[1] == want[1]).all() and (got[2] <= want[2] + 1e-6).all()
        if reach == 3:
            assert got[3].mean() < 0.2
