"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.plans.shaping import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``edges`` (longs ``a``, ``b``).

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller neighbours and itself, at its smallest one.
    The graph keeps its components and shrinks to stars in a number of rounds
    that grows with the logarithm of its size.  Each round is aggregated before
    it is joined, so a node with very many neighbours is not gathered in one
    place, and is checkpointed, so that lost executors cost one round at most.
    """
    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.union(pairs.select("b", "a"))

    def pointed(pairs: DataFrame, larger: bool) -> DataFrame:
        """Links from the chosen neighbours ``b`` of each node ``a`` to the smallest node near it."""
        if not larger:
            pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = pairs.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")).withColumn("m", F.least("m", "of"))
        near = pairs.where("b > a") if larger else pairs
        joined = near.join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            joined = joined.union(least.select("of", "m"))
        return joined.where("a != b").distinct()

    stars, before = cut_lineage(edges.select("a", "b").where("a != b").distinct()), None
    while True:
        stars = cut_lineage(pointed(pointed(both_ways(stars), larger=True), larger=False))
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
