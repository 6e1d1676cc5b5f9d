"""K-means against all distances, on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from marketlake.llm import centroid_clusters


@pytest.mark.parametrize("spread", [3, 1000, 2**24])
def test_search_finds_the_nearest(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (3000, 6))
    centroids = np.concatenate([vectors[:30], vectors[:5], rng.integers(-spread, spread + 1, (10, 6))])
    distances = ((vectors[:, None] - centroids) ** 2).sum(2)
    clusters, found = centroid_clusters.nearest_centroids(vectors, centroids)
    assert (found == distances.min(1)).all() and (clusters == distances.argmin(1)).all()


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(8)
    rows = [(n, rng.normal(n % 3, 0.4, 4).tolist()) for n in range(300)]
    rows += [(300 + n, rows[0][1]) for n in range(150)] + [(7, rows[7][1])]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [math.nan, 1.0, 1.0, 1.0]), (904, [math.inf, 1.0, 1.0, 1.0]), (905, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as cluster", "2 as components")
    found = centroid_clusters.cluster_vectors(frame.repartition(5), clusters=6, rounds=3, size=4)

    vectors = np.array([[math.floor(256 * x) for x in vector] for _, vector in rows])
    order = sorted(range(len(rows)), key=lambda at: (hashlib.sha256(f"0:{rows[at][0]}".encode()).hexdigest(), vectors[at].tolist()))
    centroids = vectors[order[:6]]
    for step in range(4):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        clusters = distances.argmin(1)
        if step < 3:
            centroids = np.array([vectors[clusters == c].sum(0) // (clusters == c).sum() if (clusters == c).any() else centroids[c] for c in range(6)])
    nearest = distances.min(1)
    expected = [
        (vec_id, c, d, nearest[clusters == c].sum(), nearest.sum(), centroids[c].tolist()) for (vec_id, _), c, d in zip(rows, clusters, nearest)
    ]
    assert sorted(tuple(row) for row in found.collect()) == sorted(expected)


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(None, [1e300, -1e300]), (1, [0.0, 0.0]), (1, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = centroid_clusters.cluster_vectors(frame, clusters=9, rounds=2, size=2).collect()
    assert [r.distance for r in found] == [0, 0, 0] and {r.vec_id: r.cluster for r in found} == {None: 2, 1: 0}
    assert found[0].inertia == 0 and centroid_clusters.cluster_vectors(frame.limit(0), 9, 2, 2).count() == 0
