"""Moves long-finished incidents and everything attached to them from the live tables to an archive."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.schema import FINISHED, SCHEMAS
from campuslens.sources.io import read_if_exists
from campuslens.sources.tables import Tables, table_path

BEFORE = "2026-01-01 00:00:00"
# Tables that are archived, with the column that holds the incident's id and the name of their count.
PARTS = {"status_history": "history_rows", "referrals": "referral_rows", "evidence": "evidence_rows",
         "ratings": "rating_rows", "messages": "message_rows"}
KEYS = {"incidents": "id"} | {name: "incident_id" for name in PARTS}


def long_finished(t: Tables, before: str = BEFORE) -> DataFrame:
    """``id`` and ``year`` of the finished incidents on which nothing has happened since ``before``."""
    limit = F.lit(before).cast("timestamp_ntz")
    recent = t.status_history.where(F.col("changed_at") >= limit).select(F.col("incident_id").alias("id"))
    return (t.incidents.where(F.col("status_id").isin(*FINISHED) & (F.col("created_at") < limit))
            .join(recent, "id", "left_anti").select("id", F.year("created_at").alias("year")))


def read_archive(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """The archived rows of table ``name``, with their ``year``, of all moves that were finished."""
    schema = f"{SCHEMAS[name].toDDL()}, year int"
    moves = read_if_exists(spark, f"{archive}/moves.parquet", "move string")
    # One row for each run that archived something.
    found = [spark.read.schema(schema).parquet(table_path(f"{archive}/{r.move}", name)) for r in moves.collect()] if moves else []
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], schema))


def archive_incidents(t: Tables, archive: str, live: str, before: str = BEFORE) -> DataFrame:
    """Archive long-finished incidents and return what went with each.

    Columns ``id, year, history_rows, referral_rows, evidence_rows,
    rating_rows, message_rows``.  The rows go to a folder of this run under
    ``archive``, by year; the six tables without them go to ``live``, a new
    folder.  A last small write then makes the move count.

    The tables that are read never change, so after a stop at any point the job
    is simply run again: what an unfinished run left behind is not read.
    Incidents that a finished run archived are not archived twice, whether the
    job is run again on the old tables or on the live ones.
    """
    spark, move = t.spark, f"move-{uuid.uuid4().hex}"
    long_finished(t, before).write.parquet(f"{archive}/{move}/chosen")
    chosen = spark.read.parquet(f"{archive}/{move}/chosen")
    fresh = chosen.join(read_archive(spark, archive, "incidents").select("id"), "id", "left_anti")
    has_fresh = not fresh.isEmpty()
    for name, key in KEYS.items():
        table, ids = t.table(name), chosen.withColumnRenamed("id", key)
        if has_fresh:
            table.join(fresh.withColumnRenamed("id", key), key).select(*table.columns, "year").write.partitionBy("year").parquet(
                table_path(f"{archive}/{move}", name))
        table.join(ids, key, "left_anti").select(*table.columns).write.parquet(table_path(live, name))
    if has_fresh:
        spark.createDataFrame([(move,)], "move string").write.mode("append").parquet(f"{archive}/moves.parquet")

    counts = chosen
    for name, count in PARTS.items():
        own = t.table(name).join(chosen.select(F.col("id").alias("incident_id")), "incident_id", "left_semi")
        own = own.groupBy(F.col("incident_id").alias("id")).agg(F.count(F.lit(1)).alias(count))
        counts = counts.join(own, "id", "left").withColumn(count, F.coalesce(count, F.lit(0)))
    return counts


ARCHIVE_INCIDENTS_SQL = f"""
SELECT i.id, year(i.created_at)::INTEGER AS year,
  {", ".join(f"(SELECT count(*) FROM {name} c WHERE c.incident_id = i.id)::BIGINT AS {count}" for name, count in PARTS.items())}
FROM incidents i WHERE i.status_id IN (5, 6) AND i.created_at < TIMESTAMP '{BEFORE}'
  AND NOT EXISTS (SELECT 1 FROM status_history h WHERE h.incident_id = i.id AND h.changed_at >= TIMESTAMP '{BEFORE}')
"""
