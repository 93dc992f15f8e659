"""Centroid clustering against a plain recomputation in Python integers."""

from __future__ import annotations

import hashlib
import math
import tempfile

import numpy as np
import pytest

from campuslens.llm import clusters

VECTORS = "vec_id long, embedding array<double>, cluster int"


def plain_clusters(rows, count=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))[::-1]

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[0]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return [(i, *nearest(v)) for i, v in kept], centroids


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.unravel_index(np.arange(1 << axes * bits), (1 << bits,) * axes), 1)
        order = clusters.hilbert_order(cells, bits)
        assert sorted(order) == list(range(1 << axes * bits))
        assert (np.abs(np.diff(cells[np.argsort(order)], axis=0)).sum(1) == 1).all()


def test_no_box_loses_a_nearest_centroid():
    rng, left = np.random.default_rng(2), []
    for spread in (3, 30, 300):
        for _ in range(40):
            centroids = rng.integers(-500, 500, (8, 64))
            points = centroids[0] + rng.integers(-spread, spread + 1, (50, 64))
            low, high = points.min(0), points.max(0)
            truth = ((points[:, None] - centroids) ** 2).sum(2)
            left.append(len(clusters.candidates(low, high, centroids)))
            assert (clusters.assign(points, low, high, centroids) == truth.argmin(1)).all()
    assert min(left) == 1 and max(left) > 1


@pytest.fixture(scope="module")
def rows():
    """Invented vectors: odd ones first, then copies, then loose groups."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(10, 64))
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None, *[0.0] * 63], [float("nan"), *[0.0] * 63], [float("inf"), *[0.0] * 63],
           [0.0] * 64, [-0.0001] * 64, [100_000.0] * 64, *[[0.5] * 64] * 300]
    return list(enumerate([*odd, *[(centres[k % 10] + 0.3 * rng.normal(size=64)).tolist() for k in range(900)]]))


def test_clusters_equal_a_plain_recomputation(spark, rows):
    found, centroids = clusters.cluster_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows], VECTORS).repartition(5))
    want, want_centroids = plain_clusters(rows)
    assert centroids.tolist() == want_centroids
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_few_vectors_and_none(spark):
    same = spark.createDataFrame([(5, [1.0] * 64, 0), (5, [1.0] * 64, 0), (None, [2.0] * 64, 0), (1, [1e30] * 64, 0)], VECTORS)
    found, centroids = clusters.cluster_vectors(same)
    assert centroids.tolist() == [[1024] * 64, [1024] * 64, [2048] * 64]
    assert sorted(map(tuple, found.collect()), key=str) == [(5, 0, 0), (5, 0, 0), (None, 2, 0)]
    assert clusters.cluster_vectors(same.limit(0))[0].count() == 0


def test_report(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(i, v, 1) for i, v in rows], VECTORS).write.parquet(f"{folder}/embeddings.parquet")
    want, centroids = plain_clusters(rows)
    total = [sum(d for _, c, d in want if c == k) for k in range(8)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert sorted(map(tuple, clusters.cluster_report(spark, folder).collect())) == sorted(
        (i, c, d, total[c], sum(total), digests[c]) for i, c, d in want)
