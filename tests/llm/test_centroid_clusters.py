"""Centroid clustering of vectors made up for the tests, against measuring every vector in every round."""

import hashlib

import numpy as np
import pytest

from crawlkit.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def plain_clusters(rows, clusters, rounds, seed=1):
    points = centroid_clusters.scaled(np.array([vector for _, vector in rows], np.float32))
    hashes = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest() for i, _ in rows]
    order = sorted(range(len(rows)), key=lambda j: (hashes[j], rows[j][1]))[:clusters]
    centroids = points[order].copy()
    for left in reversed(range(rounds + 1)):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for i in np.unique(nearest) if left else ():
            centroids[i] = points[nearest == i].sum(axis=0) // (nearest == i).sum()
    return sorted(zip([-1 if i is None else i for i, _ in rows], nearest.tolist(), distances.min(axis=1).tolist(), strict=True))


@pytest.mark.parametrize("block, scale", [(8192, 1), (10, 1), (10, 1e5)])
def test_clusters_equal_measuring_everything(spark, monkeypatch, block, scale):
    """Vectors around few points, so that many distances are equal; some ids are missing or repeated."""
    monkeypatch.setattr(centroid_clusters, "BLOCK", block)
    rng = np.random.default_rng(7)
    values = (rng.integers(-3, 4, (300, 4)) * scale / 64).astype(np.float32).tolist()
    rows = [(None if i % 40 == 3 else i % 200, vector) for i, vector in enumerate(values)]
    odd = [(1000, None), (1001, [1.0]), (1002, [1.0, None, 0.0, 0.0]), (1003, [float("nan")] * 4), (1004, [float("inf"), 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*row, 9) for row in rows + odd], SCHEMA).repartition(3)
    found, _ = centroid_clusters.cluster_vectors(table, clusters=6, rounds=4, dimensions=4)
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in found.collect()) == plain_clusters(rows, 6, 4)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0], 0), (2, [5.0, 1.0], 0)], SCHEMA)
    found, centroids = centroid_clusters.cluster_vectors(table, dimensions=2)
    assert len(centroids) == 2 and sorted(r.distance for r in found.collect()) == [0, 0]
    assert centroid_clusters.cluster_vectors(table.limit(0), dimensions=2)[0].count() == 0


def test_settled_vectors_are_not_measured_again():
    """Two groups far apart: after a small move of the centroids only vectors near the border are popped."""
    points = np.r_[np.full((500, 1), 0), np.full((500, 1), 1000), np.full((5, 1), 501)]
    centroids = np.array([[0], [1000]])
    heaps = centroid_clusters.Heaps([[(-np.inf, i) for i in range(len(points))], []])
    centroid_clusters.Model(centroids, np.zeros(2)).settle(points, heaps, first=True)
    moved = centroids + [[3], [2]]
    popped, clusters = heaps.expired(centroid_clusters.drifts(centroids, moved))
    assert sorted(popped.tolist()) == list(range(1000, 1005)) and set(clusters.tolist()) == {1}
