"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask and mix its documents.

Each stage reads what the one before it wrote as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.common import stored, table
from campuslens.llm.decontamination import remove_benchmark_passages
from campuslens.llm.mixing import mix_texts
from campuslens.llm.secrets import mask_secrets
from campuslens.llm.simhash import keep_one_of_each
from campuslens.llm.toxicity import drop_toxic


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _counted(remove_benchmark_passages(docs, table(spark, folder, "benchmark")))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with secrets masked."""
    return _counted(mask_secrets(docs))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: pieces of documents by slot."""
    return mix_texts(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the mix."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
