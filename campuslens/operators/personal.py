"""Gathers everything that the service stores about each person, to answer those who ask."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.operators.incidents import restrict
from campuslens.plans.shaping import in_parts
from campuslens.schema import SCHEMAS
from campuslens.sources.tables import Tables, table_path

# The column in which a row names a person, and whether the reporter of the row's incident is concerned as well.
# Recovery codes are secrets and stay out.
CONCERNS = {
    "users": ("id", False), "incidents": ("reporter_id", False), "status_history": ("actor_id", True), "referrals": (None, True),
    "evidence": (None, True), "ratings": (None, True), "messages": ("author_id", True), "notifications": ("user_id", False)}


def personal_rows(t: Tables, name: str, user_ids=None) -> DataFrame:
    """Rows of table ``name`` with all their columns and the ``person_id`` whom they concern, once for each person.

    ``user_ids`` (a list, or a DataFrame with one column) restricts the people.
    """
    column, by_incident = CONCERNS[name]
    rows = t.table(name)
    people = restrict(t.users, "id", user_ids).select(F.col("id").alias("person_id"))
    named = F.array(F.col(column) if column else F.lit(None).cast("long"))
    if by_incident:
        reporters = (in_parts(t.incidents.select("id", "reporter_id"), "id").groupBy(F.col("id").alias("_incident"))
                     .agg(F.collect_set("reporter_id").alias("_reporters")))
        # Only the reporters are held in memory; the far wider rows pass by without being sorted.
        rows = rows.join(reporters.hint("shuffle_hash"), F.col("incident_id") == F.col("_incident"), "left")
        named = F.concat(named, F.coalesce("_reporters", F.array().cast("array<bigint>")))
    return (rows.select(F.explode(F.array_distinct(named)).alias("person_id"), *SCHEMAS[name].fieldNames())
            .join(people, "person_id", "left_semi"))


def personal_data_export(t: Tables, dest: str, user_ids=None) -> DataFrame:
    """Write all that is stored about each person to ``dest``, a new folder, and list it: ``user_id, table_name, row_id``.

    Each table's rows are sorted by ``person_id`` over all files, so
    :func:`read_person` reads little more than one person's rows.
    """
    spark = t.spark
    for name in CONCERNS:
        order = ["person_id", *(["id"] if "id" in SCHEMAS[name].fieldNames() else [])]
        personal_rows(t, name, user_ids).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(table_path(dest, name))
    listed = [in_parts(_written(spark, dest, name).select(F.col("person_id").alias("user_id"), F.col("id").alias("row_id")), "user_id", "row_id")
              .distinct().select("user_id", F.lit(name).alias("table_name"), "row_id") for name in CONCERNS]
    return reduce(DataFrame.unionAll, listed)


def _written(spark: SparkSession, dest: str, name: str) -> DataFrame:
    return spark.read.schema(f"person_id long, {SCHEMAS[name].toDDL()}").parquet(table_path(dest, name))


def read_person(spark: SparkSession, dest: str, user_id: int) -> dict[str, DataFrame]:
    """The rows of every table that an export holds about one person."""
    return {name: _written(spark, dest, name).where(F.col("person_id") == user_id).drop("person_id") for name in CONCERNS}


def _personal_data_sql() -> str:
    parts = []
    for name, (column, by_incident) in CONCERNS.items():
        if column:
            parts.append(f"SELECT {column} AS user_id, '{name}' AS table_name, id AS row_id FROM {name}")
        if by_incident:
            parts.append(f"SELECT i.reporter_id, '{name}', x.id FROM {name} x JOIN incidents i ON i.id = x.incident_id")
    return f"SELECT * FROM ({' UNION '.join(parts)}) WHERE user_id IN (SELECT id FROM users)"


PERSONAL_DATA_SQL = _personal_data_sql()
