"""Helpers that shape physical plans: id assignment, lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of job ``name``.

    The cluster names the shared folder in ``spark.checkpoint.dir``.  Only a
    local session without one gets a private temporary folder, so tests and
    single-machine runs work without setup.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="campuslens-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return f"{base.rstrip('/')}/campuslens/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has somewhere reliable to write."""
    if not spark.sparkContext.getCheckpointDir():
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
        else:
            scratch_dir(spark, "checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder so later rounds plan quickly
    and survive lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_parts(df: DataFrame, *keys: str, rows: int = 500_000) -> DataFrame:
    """``df`` dealt out by ``keys`` into parts of about ``rows`` rows, however many it has.

    Grouping by ``keys`` then takes the same memory in a task for a table of any
    size.  Spark otherwise sizes tasks by compressed bytes, and a few bytes can
    hold very many ids.  The rows are counted first.
    """
    return df.repartition(df.count() // rows + 1, *keys)


def dense_ids(df: DataFrame, order: list[str], base_col: str, out: str = "id") -> DataFrame:
    """Add ``out`` = ``base_col`` + 1-based global rank of each row by ``order``.

    The rank is computed without a single-partition window: rows are range
    partitioned on ``order`` and stored once with their partition, so that the
    counts and the rows agree; each partition is numbered by itself, and a
    prefix sum over the counts (one row per partition) gives its offset.  The
    result depends only on the total order.  ``order`` must be a unique key.
    """
    part = "_part"
    dealt = cut_lineage(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()))
    counts = dealt.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(part).orderBy(*order))
    return (dealt.withColumn("_local", local).join(offsets, part)
            .withColumn(out, F.col(base_col) + F.col("_offset") + F.col("_local"))
            .drop(part, "_local", "_offset"))
