"""Exact k-means on integer vectors, with distances left out where bounds on the centroids' moves allow it."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockweather.llm.storage import checkpointed, stored

LARGEST = 1 << 27  # a squared distance between 64 components of this size fits a long
EXACT_AS_FLOAT = 1 << 22  # up to here a 64-bit float holds it exactly too
SLACK = 1e-9  # of a bound, for what rounding may have taken from it
FOUND = "struct<cluster: int, distance: long, second: double>"
RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids, which move ``rounds`` times.

    Only vectors of exactly ``dimensions`` finite components take part. Each
    component becomes the integer floor(``scale`` * x), held within 2^27, and a
    centroid moves to the exact mean of its vectors, rounded down; one without
    vectors stays. The first centroids are the vectors with the smallest hashes
    of seed and id. Of equal distances the smaller centroid number wins. So
    results are the same on every run. With fewer vectors than ``clusters``
    there are fewer centroids; an empty table gives no rows, and rows that share
    an id are vectors of their own.

    The assignment after the first move is stored with the distance to the
    second nearest centroid. From then on a round measures how far other
    centroids can have come closer (``loosening``) and compares only those
    vectors with all centroids that this leaves in doubt.

    Returns id, cluster, distance (squared), cluster_inertia and inertia (the
    distances' sums over the cluster and over all) and centroid_sha256.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_column, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    points = vectors.filter((F.size(vector_column) == dimensions) & finite).select(F.col(id_column).alias("id"), whole.alias("point"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(order, "point").limit(clusters).collect()
    if not first:
        return points.sparkSession.createDataFrame([], f"{id_column} long, {RESULT}")
    centroids = np.array([row["point"] for row in first], np.int64)

    assigned = points.select("id", "point", nearest_centroid(F.col("point"), centroids).alias("found"))
    settled = None
    for number in range(rounds):
        if number == 1:
            assigned = settled = stored(assigned, "clustered-vectors")
        totals = _totals(assigned, dimensions)
        if number == 1:
            anchor, radii = centroids, np.zeros(len(centroids))
            for row in totals:
                radii[row["cluster"]] = row["farthest"] ** 0.5
        centroids = centroids.copy()
        for row in totals:
            centroids[row["cluster"]] = [total // row["n"] for total in row["sums"]]
        if settled is None:
            found = nearest_centroid(F.col("point"), centroids)
            assigned = points.select("id", "point", found.alias("found"))
        else:
            found = nearest_from_bounds(F.col("point"), F.col("found"), centroids, loosening(anchor, radii, centroids))
            assigned = settled.select("id", "point", found.alias("found"))

    result = checkpointed(assigned.select(F.col("id").alias(id_column), "found.cluster", "found.distance"))
    inertia = result.groupBy("cluster").agg(F.sum("distance")).collect()
    summary = [
        (cluster, total, sum(t for _, t in inertia), hashlib.sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
        for cluster, total in inertia
    ]
    summary = result.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(summary), "cluster").select(id_column, *(part.split()[0] for part in RESULT.split(", ")))


def _totals(assigned: DataFrame, dimensions: int) -> list:
    """Per cluster, the vectors' number and componentwise sum and the largest distance: one row per centroid at most."""
    sums = F.array(*(F.sum(F.get("point", F.lit(place))) for place in range(dimensions)))
    return (
        assigned.groupBy("found.cluster")
        .agg(F.count(F.lit(1)).alias("n"), sums.alias("sums"), F.max("found.distance").alias("farthest"))
        .collect()
    )


def scan(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid of each point, its squared distance, and the plain distance to the second nearest."""
    if not len(points):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if max(np.abs(points).max(), np.abs(centroids).max()) <= EXACT_AS_FLOAT:
        ones, twos = points.astype(float), centroids.astype(float)
        distances = (ones**2).sum(axis=1)[:, None] - 2 * (ones @ twos.T) + (twos**2).sum(axis=1)
    else:
        distances = np.stack([((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)
    rows, best = np.arange(len(points)), distances.argmin(axis=1)
    least = distances[rows, best].astype(np.int64)
    if len(centroids) == 1:
        return best, least, np.full(len(points), np.inf)
    return best, least, np.sqrt(np.partition(distances, 1, axis=1)[:, 1].astype(float))


def loosening(before: np.ndarray, radii: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each cluster, how much closer any other centroid can have come to any of its vectors.

    A cluster's vectors lie in a sphere around its old centroid. In the plane
    through that centre and the old and new place of another centroid, the
    sphere is a circle, which the old place sees within an angle on either side
    of the centre. Moving by some length towards a point brings one closer by
    that length times the cosine of the angle to it, and the angle only grows on
    the way. So the circle's edge nearest to the direction of the move gives the
    bound. It is the whole move only for spheres straight ahead, and negative
    where the centroid leaves all of the sphere behind.
    """
    before, after = before.astype(float), after.astype(float)
    moves = after - before
    lengths = np.linalg.norm(moves, axis=1)
    towards = before[:, None] - before[None]  # [cluster, other]: from the other's old place to the cluster's centre
    apart = np.linalg.norm(towards, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((towards * moves).sum(axis=2) / (apart * lengths), -1, 1))
        width = np.where(radii[:, None] < apart, np.arcsin(np.minimum(radii[:, None] / apart, 1)), np.pi)
        closer = np.where(lengths > 0, lengths * np.cos(np.maximum(angle - width, 0)), 0.0)
    np.fill_diagonal(closer, -np.inf)
    return closer.max(axis=1)


def settle(
    points: np.ndarray, cluster: np.ndarray, second: np.ndarray, centroids: np.ndarray, closer: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``scan``, from an earlier assignment; also says which points had to be compared with all centroids.

    A point stays where it is if its own centroid is nearer than any other can be.
    """
    own = ((points - centroids[cluster]) ** 2).sum(axis=1)
    with np.errstate(invalid="ignore"):
        bound = second - closer[cluster] - SLACK * (second + np.abs(closer[cluster]))
    doubtful = ~(np.sqrt(own.astype(float)) < bound)
    cluster, bound = cluster.copy(), np.where(doubtful, 0.0, bound)
    cluster[doubtful], own[doubtful], bound[doubtful] = scan(points[doubtful], centroids)
    return cluster, own, bound, doubtful


def _matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)


def _found(cluster: np.ndarray, distance: np.ndarray, second: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance), pa.array(second)], names=["cluster", "distance", "second"])


def nearest_centroid(point: Column, centroids: np.ndarray) -> Column:
    """The nearest centroid and its squared distance, by comparing all."""

    @F.arrow_udf(FOUND)
    def nearest(points: pa.Array) -> pa.Array:
        return _found(*scan(_matrix(points), centroids))

    return nearest(point)


def nearest_from_bounds(point: Column, found: Column, centroids: np.ndarray, closer: np.ndarray) -> Column:
    """The same for moved centroids, from an earlier result ``found``."""

    @F.arrow_udf(FOUND)
    def nearest(points: pa.Array, clusters: pa.Array, seconds: pa.Array) -> pa.Array:
        return _found(*settle(_matrix(points), clusters.to_numpy(), seconds.to_numpy(), centroids, closer)[:3])

    return nearest(point, found["cluster"], found["second"])
