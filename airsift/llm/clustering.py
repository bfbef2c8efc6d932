"""Exact k-means whose bounds, tightened by geometry, spare most vectors a scan of all centroids.

Every vector carries an upper bound of the distance to its own centroid and a
lower bound of the distance to all others. When centroids move, the upper bound
grows by the own centroid's way. The lower bound would shrink by the longest
way of the others, but all vectors of a cluster lie in a sphere around its
centroid, and a centroid that passes that sphere comes nearer by less than its
way. In the plane through the sphere's centre and the moving centroid's old and
new places, the points that it approaches by s lie inside a hyperbola, and so
inside the cone of its asymptotes: the angle between that cone and the sphere
bounds the approach. A vector whose bounds still part keeps its cluster. All
others are measured against every centroid.

Vectors and centroids are whole numbers, so distances, sums and ties are exact.
The bounds only decide what is measured, with a margin beyond rounding errors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.session import materialize

#: Relative margin of the bounds, far above the rounding errors of a few rounds.
_MARGIN = 1e-7

#: Components are kept below this, so that 64-bit sums of squares are exact.
_LARGEST = 2**27

_STATE = "vec_id long, vector array<int>, cluster int, upper double, lower double"


def whole_components(vector: Column, size: int, scale: float = 1024) -> Column:
    """The components times ``scale``, rounded down.

    Null for vectors that are null, do not have ``size`` components, hold
    nulls, NaN or infinities, or a component of 2**27 or more after scaling.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < _LARGEST))
    return F.when((F.size(vector) == size) & sound, scaled).cast("array<int>")


def approaches(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """[i, j]: the most by which centroid j can have come nearer to a point within radii[i] of old centroid i."""
    moves = new - old
    ways = np.sqrt((moves**2).sum(1))
    from_middle = old[:, None] - (old + new) / 2
    away = np.sqrt((from_middle**2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((from_middle * moves).sum(2) / (away * ways), -1, 1))
        angle -= np.arcsin(np.minimum(radii[:, None] / away, 1))
    near = np.where(away > radii[:, None], np.cos(np.clip(angle, 0, np.pi / 2)), 1)
    return np.where(ways > 0, ways * np.minimum(near + _MARGIN, 1), 0)


def squares(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Squared distances, in whole numbers."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Clusters and bounds for the centroids as they are now, and the number of vectors that were scanned.

    ``upper`` and ``lower`` bound the distances to the own and to all other
    centroids. Of equally near centroids the first wins.
    """
    doubt = np.flatnonzero(upper * (1 + _MARGIN) >= lower)
    upper[doubt] = np.sqrt(squares(vectors[doubt], centroids[cluster[doubt]]))
    doubt = doubt[upper[doubt] * (1 + _MARGIN) >= lower[doubt]]
    if len(doubt):
        all_squares = np.stack([squares(vectors[doubt], c) for c in centroids])
        cluster[doubt] = all_squares.argmin(0)
        nearest = np.sort(all_squares, axis=0)
        upper[doubt] = np.sqrt(nearest[0])
        lower[doubt] = np.sqrt(nearest[1]) if len(centroids) > 1 else np.inf
    return cluster, upper, lower, len(doubt)


def _moved(state: DataFrame, old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> DataFrame:
    """The state after centroids went from ``old`` to ``new``."""
    ways = np.sqrt(((new - old) ** 2).sum(1).astype(float))
    nearer = approaches(old, new, radii)
    np.fill_diagonal(nearer, 0)
    nearer = nearer.max(1)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
            cluster = batch["cluster"].to_numpy().copy()
            upper = batch["upper"].to_numpy() + ways[cluster]
            lower = batch["lower"].to_numpy() - nearer[cluster]
            cluster, upper, lower, _ = reassign(vectors, cluster, upper, lower, new)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(cluster), pa.array(upper), pa.array(lower)],
                                             ["vec_id", "vector", "cluster", "upper", "lower"])

    return state.mapInArrow(step, _STATE)


def _measured(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance), the squared distance to the own centroid."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
            distance = squares(vectors, centroids[batch["cluster"].to_numpy()])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["cluster"], pa.array(distance)], ["vec_id", "cluster", "distance"])

    return state.mapInArrow(measure, "vec_id long, cluster int, distance long")


def k_means(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector, written as a table, and the final centroids.

    ``vectors`` has ``vec_id`` and ``vector`` (see ``whole_components``); rows
    with a null vector take no part, other columns are ignored, and repeated
    rows count each time. The k vectors whose ids have the smallest hashes are
    the first centroids; fewer vectors give fewer clusters. After each round a
    centroid is the mean of its vectors, rounded down, and one without vectors
    stays where it is. ``distance`` is squared.

    Only sums for each cluster reach the driver. A round's state is cached and
    follows from the last one's partition by partition, so a lost executor
    costs its own partitions alone.
    """
    vectors = vectors.select("vec_id", "vector").where("vector is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        return vectors.selectExpr("vec_id", "0 cluster", "0L distance"), np.zeros((0, 0), np.int64)
    centroids = np.array([r["vector"] for r in first], dtype=np.int64)
    state = vectors.selectExpr("*", "0 cluster", "double('inf') upper", "0D lower")
    state = _moved(state, centroids, centroids, np.zeros(len(centroids)))
    sums = [F.sum(F.col("vector")[d]) for d in range(centroids.shape[1])]
    done: list[DataFrame] = []
    for _ in range(rounds):
        state = state.persist()
        means, radii = centroids.copy(), np.zeros(len(centroids))
        for cluster, n, radius, *total in state.groupBy("cluster").agg(F.count("*"), F.max("upper"), *sums).collect():
            means[cluster], radii[cluster] = [t // n for t in total], radius
        for previous in done:
            previous.unpersist()
        done = [state]
        state = _moved(state, centroids, means, radii)
        centroids = means
    found = materialize(_measured(state, centroids), "clusters")
    for previous in done:
        previous.unpersist()
    return found, centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sound 64-component embeddings in eight clusters, with each cluster's inertia and a digest of its centroid."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found, centroids = k_means(table.select("vec_id", whole_components(F.col("embedding"), 64).alias("vector")))
    inertia = {c: total for c, total in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])
