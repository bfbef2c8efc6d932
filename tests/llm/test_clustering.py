"""Clusters against a plain k-means in whole numbers; bounds against points on the spheres."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from airsift.llm import clustering


def plain_k_means(rows, k, rounds, seed):
    order = sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in order[:k]]

    def assign():
        out = []
        for _, v in rows:
            apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((apart.index(min(apart)), min(apart)))
        return out

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (x, _) in zip(rows, found) if x == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    return {i: x for (i, _), x in zip(rows, assign())}, centroids


@pytest.mark.parametrize("n,k,rounds", [(400, 8, 10), (30, 5, 3), (3, 8, 2), (50, 1, 2)])
def test_clusters_equal_a_plain_computation(spark, n, k, rounds):
    r = np.random.default_rng(n)
    middles = r.integers(-300, 300, (6, 4))
    rows = [(i, (middles[i % 6] + r.integers(-90, 90, 4)).tolist()) for i in range(n)]
    rows += [(n + 1, rows[0][1]), (n + 2, rows[0][1])]  # ties
    table = spark.createDataFrame([*rows, (None, None), (7, None)], "vec_id long, vector array<int>").withColumn("cluster", F.lit("x"))
    found, centroids = clustering.k_means(table, k, rounds)
    expected, plain = plain_k_means(rows, k, rounds, 3)
    assert {x.vec_id: (x.cluster, x.distance) for x in found.collect()} == expected
    assert centroids.tolist() == plain


def test_no_point_of_a_sphere_is_approached_by_more_than_the_bound():
    r = np.random.default_rng(1)
    full = tight = 0
    for _ in range(60):
        old, new = r.normal(size=(2, 5, 3)) * 4
        new = old + (new - old) * r.choice([0, 0.05, 1])
        radii = r.random(5) * 4
        bound = clustering.approaches(old, new, radii)
        out = r.normal(size=(3000, 3))
        out /= np.sqrt((out**2).sum(1))[:, None]
        for i in range(5):
            points = old[i] + radii[i] * out
            for j in range(5):
                nearer = np.sqrt(((points - old[j]) ** 2).sum(1)) - np.sqrt(((points - new[j]) ** 2).sum(1))
                assert nearer.max() <= bound[i, j] + 1e-12
        full += np.sqrt(((new - old) ** 2).sum(1)).sum() * 5
        tight += bound.sum()
    assert tight < 0.8 * full


def test_vectors_with_parted_bounds_are_not_scanned():
    vectors = np.array([[0, 0], [100, 0], [52, 0]])
    centroids = np.array([[1, 0], [99, 0]])
    got = clustering.reassign(vectors, np.array([0, 1, 0]), np.array([1.0, 1.0, 51.0]), np.array([98.0, 98.0, 46.0]), centroids)
    assert got[0].tolist() == [0, 1, 1] and got[3] == 1


def test_unsound_and_missing_vectors(spark):
    odd = [None, [], [1.0], [1.0, None], [1.0, float("nan")], [1.0, float("inf")], [3e38, 1.0], [0.5, -0.0005]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(odd)], "vec_id long, v array<float>")
    sound = table.select("vec_id", clustering.whole_components(F.col("v"), 2).alias("vector"))
    assert [tuple(x) for x in sound.where("vector is not null").collect()] == [(7, [512, -1])]
    found, centroids = clustering.k_means(sound.where("vec_id < 7"))
    assert found.count() == 0 and len(centroids) == 0
