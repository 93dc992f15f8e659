"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is filed under one leaf.
A query walks the tree best-bin-first with a priority queue and visits as many
leaves as a sample of queries, compared with all vectors, needed to reach the
target recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.llm.common import stored, table

NEIGHBOURS = 20
QUERY_STEP = 20
SAMPLE_VECTORS = 20_000
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.98
BRANCHES, LEAF_VECTORS = 8, 60
# Vectors and queries of a leaf that are compared at a time.
BLOCK = 10_000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)


def fit_tree(sample: np.ndarray, seed: int = 3) -> tuple[np.ndarray, dict[int, list[int]]]:
    """A hierarchical k-means: the centres of all nodes, and the children of those that are no leaves."""
    all_centres, all_children = [sample.mean(0)], {}
    rng, open_nodes = np.random.default_rng(seed), [(0, sample)]
    while open_nodes:
        node, points = open_nodes.pop()
        if len(points) <= LEAF_VECTORS:
            continue
        centres = points[rng.choice(len(points), BRANCHES, replace=False)]
        for _ in range(8):
            nearest = _nearest(points, centres)
            centres = np.array([points[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        nearest = _nearest(points, centres)
        if len(np.unique(nearest)) < 2:
            continue
        all_children[node] = list(range(len(all_centres), len(all_centres) + BRANCHES))
        all_centres += list(centres)
        open_nodes += [(c, points[nearest == k]) for k, c in enumerate(all_children[node])]
    return np.array(all_centres), all_children


class Tree:
    """A fitted tree: files vectors under leaves and lists leaves for queries."""

    def __init__(self, centres: np.ndarray, children: dict[int, list[int]]):
        self.centres, self.children = centres, children

    def file(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point, by the nearest centre at each level."""
        at, moving = np.zeros(len(points), np.int64), {0: np.arange(len(points))}
        while moving:
            node, rows = moving.popitem()
            at[rows] = node
            if node in self.children and len(rows):
                children = self.children[node]
                nearest = _nearest(points[rows], self.centres[children])
                moving |= {c: rows[nearest == k] for k, c in enumerate(children) if (nearest == k).any()}
        return at

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of their centres' inner products with the query, the best branch first."""
        near, waiting = self.centres @ query, [(0.0, 0)]
        while waiting:
            _, node = heapq.heappop(waiting)
            if node in self.children:
                for c in self.children[node]:
                    heapq.heappush(waiting, (-near[c], c))
            else:
                yield node


def _best(queries: np.ndarray, names: np.ndarray, keys: np.ndarray, vectors: np.ndarray, most: int) -> pa.RecordBatch:
    """The ``most`` vectors with the largest inner products for each query, ties to the smaller key."""
    order = np.argsort(keys)
    keys, scores = keys[order], queries @ vectors[order].T
    top = np.argsort(-scores, axis=1, kind="stable")[:, :most]
    return pa.RecordBatch.from_pydict({"query": np.repeat(names, top.shape[1]), "key": keys[top].ravel(),
                                       "score": np.take_along_axis(scores, top, 1).ravel()})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, most: int = NEIGHBOURS, target_recall: float = TARGET_RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``most`` vectors of largest inner product
    for each query, itself left out, nearest first, ties to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``; queries are among the
    vectors.  Vectors that are null, zero, or hold null or non-finite
    components take no part; shorter ones count as filled up with zeros.
    Equal vectors are searched for and compared as one, so copies cost
    nothing.  Rows that repeat a ``vec_id`` with its vector count once.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    valid = vectors.where(whole).select("vec_id", "embedding")
    width = valid.agg(F.max(F.size("embedding"))).first()[0] or 1
    filled = F.concat("embedding", F.array_repeat(F.lit(0).cast("float"), F.lit(width) - F.size("embedding")))
    valid, asked = valid.select("vec_id", filled.alias("embedding")), queries.where(whole).select("vec_id", filled.alias("embedding"))

    # One row for each different vector, with the smallest ids that have it: one more than asked for.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    different = stored(valid.distinct().withColumn("n", F.row_number().over(copies)).where(F.col("n") <= most + 1)
                       .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                       .select(F.col("ids")[0].alias("key"), "ids", "embedding"), "vectors")
    asked = stored(asked.distinct().join(different.select("key", "embedding"), "embedding").select("vec_id", "key"), "queries")

    by_hash = different.orderBy(F.xxhash64("key"), "key")
    sample = np.array([r[0] for r in by_hash.select("embedding").limit(SAMPLE_VECTORS).collect()], np.float64).reshape(-1, width)
    result = "query long, key long, score double"
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = fit_tree(sample)
    sent = spark.sparkContext.broadcast(fitted)

    def file(batches):
        tree = Tree(*sent.value)
        for b in batches:
            yield pa.RecordBatch.from_pydict({"key": b.column("key"), "leaf": tree.file(_matrix(b.column("embedding"))),
                                              "embedding": b.column("embedding")})

    filed = stored(different.select("key", "embedding").mapInArrow(file, "key long, leaf long, embedding array<float>"), "leaves")
    in_leaf = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}

    # How many leaves must be visited: compare some queries with all vectors.
    tried = (asked.select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(CALIBRATION_QUERIES)
             .join(different, "key").select("key", "embedding").collect())
    names, points = np.array([r[0] for r in tried], np.int64), np.array([r[1] for r in tried], np.float64).reshape(-1, width)

    def compare(batches):
        for b in batches:
            if len(b) and len(names):
                yield _best(points, names, b.column("key").to_numpy(), _matrix(b.column("embedding")), most + 1)

    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    truth = (filed.select("key", "embedding").mapInArrow(compare, result).withColumn("n", F.row_number().over(best_first))
             .where(F.col("n") <= most + 1).join(filed.select("key", "leaf"), "key").select("query", "leaf").collect())
    order = {int(n): {leaf: k + 1 for k, leaf in enumerate(leaf for leaf in Tree(*fitted).leaves(p) if leaf in in_leaf)}
             for n, p in zip(names, points)}
    needed = np.sort([order[r["query"]][r["leaf"]] for r in truth])
    visits = int(needed[min(len(needed) - 1, int(np.ceil(target_recall * len(needed))))]) if len(needed) else 1

    def visit(batches):
        tree = Tree(*sent.value)
        for b in batches:
            rows, leaves = [], []
            for k, query in enumerate(_matrix(b.column("embedding"))):
                seen = held = 0
                for leaf in tree.leaves(query):
                    if leaf in in_leaf:
                        rows.append(k)
                        leaves.append(leaf)
                        seen, held = seen + 1, held + in_leaf[leaf]
                        if seen >= visits and held > most:
                            break
            yield pa.RecordBatch.from_arrays([b.column("key").take(pa.array(rows, pa.int64())), pa.array(leaves, pa.int64()),
                                              b.column("embedding").take(pa.array(rows, pa.int64()))], ["key", "leaf", "embedding"])

    visited = stored(asked.select("key").distinct().join(different.select("key", "embedding"), "key")
                     .mapInArrow(visit, "key long, leaf long, embedding array<float>"), "visits")

    # Large leaves are compared in blocks: each block of vectors with each block of queries.
    def blocks(df: DataFrame) -> DataFrame:
        return df.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))

    def dealt(df: DataFrame, other: DataFrame, own: str, each: str) -> DataFrame:
        return (df.join(blocks(df), "leaf").withColumn(own, F.pmod(F.xxhash64("key"), F.col("blocks"))).drop("blocks")
                .join(blocks(other), "leaf").withColumn(each, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                .drop("blocks").groupBy("leaf", "a", "b"))

    def search(asked_here: pa.Table, there: pa.Table) -> pa.Table:
        if not len(asked_here) or not len(there):
            return pa.Table.from_batches([], pa.schema([("query", pa.int64()), ("key", pa.int64()), ("score", pa.float64())]))
        queries_here, vectors_there = _matrix(asked_here["embedding"]), _matrix(there["embedding"])
        names_here, keys = asked_here["key"].to_numpy(), there["key"].to_numpy()
        return pa.Table.from_batches([_best(queries_here[k:k + 500], names_here[k:k + 500], keys, vectors_there, most + 1)
                                      for k in range(0, len(queries_here), 500)])

    found = dealt(visited, filed, "a", "b").cogroup(dealt(filed, visited, "b", "a")).applyInArrow(search, result)
    by_vector = (found.withColumn("n", F.row_number().over(best_first)).where(F.col("n") <= most + 1)
                 .join(different.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("id"))
                 .withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
                 .where(F.col("n") <= most + 1))
    ranks = Window.partitionBy("query_id").orderBy("n")
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")).join(by_vector, "query")
            .where("id != query_id").withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= most)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
