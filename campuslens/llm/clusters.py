"""Centroid clustering over blocks of vectors along a space-filling curve.

Vectors are put in the order of a Hilbert curve and cut into blocks that know
the smallest and largest value of each component.  A round works out from a
block's box which centroids can be nearest to any of its vectors, and compares
the vectors with those only.  All arithmetic is on integers, so results don't
depend on how the vectors are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.common import stored, table

COMPONENTS, STEPS = 64, 1024
CLUSTERS, ROUNDS = 8, 10
# Larger components would give distances that no 64-bit integer holds.
LARGEST = 1 << 27
BLOCK_VECTORS = 128
# The curve runs through a grid over the main directions of some vectors.
CURVE_SAMPLE, CURVE_AXES, AXIS_BITS = 2_000, 9, 7


def hilbert_order(cells: np.ndarray, bits: int) -> np.ndarray:
    """How far along a Hilbert curve each row of ``cells`` (coordinates below ``2 ** bits``) lies."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(x)):
            turned = x[i] >> level & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    order = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            order = order << 1 | row >> level & 1
    return order


class Grid:
    """Cells of vectors in the main directions of a sample, each direction cut into parts of equal count."""

    def __init__(self, sample: np.ndarray) -> None:
        self.middle = sample.mean(0)
        self.axes = np.linalg.svd(sample - self.middle, full_matrices=False)[2][:CURVE_AXES].T
        self.cuts = np.quantile((sample - self.middle) @ self.axes, np.linspace(0, 1, (1 << AXIS_BITS) + 1)[1:-1], axis=0)

    def order(self, points: np.ndarray) -> np.ndarray:
        along = (points - self.middle) @ self.axes
        return hilbert_order(np.stack([np.searchsorted(c, a) for c, a in zip(self.cuts.T, along.T)], 1), AXIS_BITS)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point between ``low`` and ``high``.

    The difference of the squared distances to two centroids changes evenly
    along each component, so it is largest in a corner of the box.  A centroid
    goes if the one nearest to the middle of the box is nearer in all corners.
    """
    nearest = centroids[np.argmin(((2 * centroids - low - high).astype(float) ** 2).sum(1))]
    apart = centroids - nearest
    corners = np.where(apart > 0, high, low)
    most = (apart * (2 * corners - centroids - nearest)).sum(1)
    return np.flatnonzero(most >= 0)


def assign(points: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each point of a block, ties to the smaller number."""
    near = candidates(low, high, centroids)
    if len(near) == 1:
        return np.full(len(points), near[0])
    chosen = centroids[near]
    return near[((chosen ** 2).sum(1) - 2 * (points @ chosen.T)).argmin(1)]


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, COMPONENTS)


def vector_blocks(points: DataFrame, sample: np.ndarray) -> DataFrame:
    """``ids``, ``points`` (all components in a row), ``low`` and ``high`` of blocks along the curve."""
    sent = points.sparkSession.sparkContext.broadcast(Grid(sample))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(sent.value.order(_points(b.column("point"))))], [*b.schema.names, "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, rows = b.column("vec_id").to_pylist(), _points(b.column("point"))
            starts = range(0, len(rows), BLOCK_VECTORS)
            parts = [rows[k:k + BLOCK_VECTORS] for k in starts]
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([ids[k:k + BLOCK_VECTORS] for k in starts], pa.list_(pa.int64())),
                "points": pa.array([p.ravel() for p in parts], pa.list_(pa.int32())),
                "low": pa.array([p.min(0) for p in parts], pa.list_(pa.int32())),
                "high": pa.array([p.max(0) for p in parts], pa.list_(pa.int32()))})

    placed = points.mapInArrow(place, "vec_id long, point array<int>, place long")
    # The id splits vectors of one place, such as many copies.
    return (placed.repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place")
            .mapInArrow(cut, "ids array<long>, points array<int>, low array<int>, high array<int>"))


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Ids, points and clusters of each block."""
    for batch in batches:
        lows, highs = _points(batch.column("low")), _points(batch.column("high"))
        for k, (ids, flat) in enumerate(zip(batch.column("ids"), batch.column("points"))):
            points = flat.values.to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, COMPONENTS)
            yield ids.values, points, assign(points, lows[k], highs[k], centroids)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the rounded-down mean of its vectors; those without vectors stay."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
        for _, points, clusters in _assigned(batches, centroids):
            for c in np.unique(clusters):
                own = points[clusters == c]
                total[c] += [*own.sum(0), len(own)]
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(total)), "sums": pa.array(list(total), pa.list_(pa.int64()))})

    # A row for each cluster and component comes back.
    rows = (blocks.mapInArrow(sums, "cluster long, sums array<long>").select("cluster", F.posexplode("sums"))
            .groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect())
    total = {(r.cluster, r.pos): int(r.total) for r in rows}
    return np.array([[total[c, i] // total[c, COMPONENTS] for i in range(COMPONENTS)] if total.get((c, COMPONENTS)) else old
                     for c, old in enumerate(centroids.tolist())], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = "3") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    Components x become ``floor(1024 x)``.  Vectors of another size than 64,
    and those that are null or hold null, non-finite or huge components (2**17
    and above) take no part.  Centroids start as the vectors whose ids have the
    smallest SHA-256 after ``seed``; with fewer vectors there are fewer
    clusters.  Ties go to the smaller cluster number.  Repeated rows count as
    often as they occur, and vectors without an id come last as starting points.
    """
    exact = F.transform("embedding", lambda x: x.cast("double") * STEPS)
    fits = F.forall("point", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    points = (vectors.where(F.size("embedding") == COMPONENTS).select(F.col("vec_id").cast("long").alias("vec_id"), exact.alias("point"))
              .where(fits).select("vec_id", F.transform("point", lambda x: F.floor(x).cast("int")).alias("point")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(digest.asc_nulls_last(), "point").limit(max(clusters, CURVE_SAMPLE)).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, COMPONENTS), np.int64)
    sample = np.array([r.point for r in first], np.int64)
    blocks, centroids = stored(vector_blocks(points, sample), "vector-blocks"), sample[:clusters]
    for _ in range(rounds):
        centroids, before = moved(blocks, centroids), centroids
        if (centroids == before).all():
            break

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points, nearest in _assigned(batches, centroids):
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": nearest.astype(np.int32),
                                              "distance": ((points - centroids[nearest]) ** 2).sum(1)})

    return stored(blocks.mapInArrow(final, "vec_id long, cluster int, distance long"), "clusters"), centroids


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of a folder, with inertias and a digest of its centroid."""
    found, centroids = cluster_vectors(table(spark, folder, "embeddings"))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
