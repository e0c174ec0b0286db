"""Bounded clustering against exact clustering that compares every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from civicdata.llm.centroids import LIMIT, Step, assign, cluster_vectors, loosening, squared_distances


def plain_clusters(ids, x, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:clusters]].copy()
    nearest = lambda: ((x[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = nearest().argmin(axis=1)
        for c in range(len(centroids)):
            if (own == c).any():
                centroids[c] = x[own == c].sum(axis=0) // (own == c).sum()
    return nearest().argmin(axis=1), nearest().min(axis=1), centroids


@pytest.mark.parametrize("spread", [0.02, 0.3])
def test_clusters_equal_exact_ones(spark, spread):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(12, 8))[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) * spread
    x[300:600] = x[300]  # a third of all vectors are copies
    odd = [(2000, None), (2001, [1.0] * 7), (2002, [None] + [1.0] * 7), (2003, [float("inf")] * 8), (2004, [float("nan")] * 8)]
    rows = [(i, row.tolist()) for i, row in enumerate(x)] + odd
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, cluster int")
    found, centroids = cluster_vectors(spark, vectors, dimensions=8, clusters=10, rounds=4)
    whole = np.floor(256 * x).astype(np.int64)
    own, distance, expected = plain_clusters(range(len(x)), whole, 10, 4)
    assert {tuple(r) for r in found.collect()} == set(zip(range(len(x)), own.tolist(), distance.tolist()))
    assert np.array_equal(centroids, expected)


def test_few_empty_and_extreme_vectors(spark):
    vectors = spark.createDataFrame([(1, [1e300, -1e300]), (1, [1e300, -1e300]), (None, [0.0, -0.001])],
                                    "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(spark, vectors, dimensions=2)
    assert sorted(r["distance"] for r in found.collect()) == [0, 0, 0]
    assert {tuple(c) for c in centroids.tolist()} == {(LIMIT, -LIMIT), (0, -1)}
    found, centroids = cluster_vectors(spark, vectors.limit(0), dimensions=2)
    assert found.count() == 0 and len(centroids) == 0


def test_bounds_hold_and_loosen_less_than_the_drift():
    rng = np.random.default_rng(8)
    saved = 0
    for _ in range(50):
        old = rng.integers(-300, 300, (9, 5))
        new = old + rng.integers(-40, 40, (9, 5))
        x = old[rng.integers(0, 9, 400)] + rng.integers(-60, 60, (400, 5))
        own, distance, lower = assign(x, np.zeros(400, int), np.zeros(400), Step(old))
        radius = np.array([np.sqrt(distance[own == c].max(initial=0)) for c in range(9)])
        loosened = loosening(old, new, radius)
        others = np.sqrt(squared_distances(x, new).astype(float))
        others[np.arange(400), own] = np.inf
        assert (others.min(axis=1) >= lower - loosened[own]).all()
        saved += np.sqrt(((new - old) ** 2).sum(axis=1)).max() - loosened.mean()
    assert saved > 50  # on average more than one unit of distance a time
