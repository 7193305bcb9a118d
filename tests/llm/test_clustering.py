"""Clusters against plain k-means on Python integers, and the bound against random points.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollfacts.llm.clustering import cluster_vectors, loosening, whole_vectors

SCHEMA = "vec_id long, v array<float>, cluster string"


def plain_clusters(vectors, k, rounds):
    ids = sorted(vectors, reverse=True)[:k]
    centroids = [vectors[i] for i in ids]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vs in members.items():
            centroids[n] = [sum(c) // len(vs) for c in zip(*vs, strict=True)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


@pytest.mark.parametrize("scale", [10, 1_000_000])
def test_equals_plain_k_means(spark, scale):
    random = np.random.default_rng(5)
    centres = random.normal(0, 4, (6, 3))
    rows = [(i, [float(x) for x in np.float32(random.normal(centres[i % 6], 1))], "x") for i in range(400)]
    rows += [(1000 + i, [0.5, 0.5, 0.5], None) for i in range(60)]  # copies, so that centroids tie
    expected, centroids = plain_clusters({i: [int(np.floor(x * scale)) for x in v] for i, v, _ in rows}, 12, 4)
    odd = [(2000, None, "x"), (2001, [1.0, 2.0], "x"), (2002, [1.0, None, 1.0], "x"), (2003, [1.0, float("nan"), 1.0], "x")]
    odd += [(2004, [float("-inf"), 1.0, 1.0], "x"), (2005, [], "x")]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, SCHEMA), "v", 3, scale)
    found, final = cluster_vectors(vectors, 12, 4, -F.col("vec_id"))
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert final.tolist() == centroids


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0], "x"), (1, [1.0], "x")], SCHEMA)
    found, final = cluster_vectors(whole_vectors(one, "v", 1, 2), 5, 2, F.col("vec_id"))
    assert [(r.cluster, r.distance) for r in found.collect()] == [(0, 0)] * 2 and final.tolist() == [[2], [2]]
    found, final = cluster_vectors(whole_vectors(one.limit(0), "v", 1, 2), 5, 2, F.col("vec_id"))
    assert found.collect() == [] and len(final) == 0


def test_bound_holds_and_is_below_the_drift():
    random = np.random.default_rng(3)
    tighter = 0
    for _ in range(500):
        old = random.normal(0, 10, (3, 4))
        new = old + random.normal(0, random.choice([0.1, 1, 10]), (3, 4))
        radius = random.uniform(0, 12, 3)
        bound = loosening(old, new, radius)
        drift = np.linalg.norm(new - old, axis=1)
        for i in range(3):
            others = [j for j in range(3) if j != i]
            points = random.normal(0, 1, (40, 4))
            points = old[i] + points * (radius[i] / np.linalg.norm(points, axis=1))[:, None]
            for j in others:
                shrunk = np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
                assert shrunk.max() <= bound[i] + 1e-9
            tighter += bound[i] < 0.9 * drift[others].max()
    assert tighter > 300
