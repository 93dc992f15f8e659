"""Loading, seeding and writing typed tables, and listing stored files."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campuslens.plans.shaping import scratch_dir
from campuslens.schema import SCHEMAS, TABLE_NAMES
from campuslens.sources.tables import Tables, read_table, table_path


# Column order each typed table is clustered by when written.  Range
# partitioning on the full key spreads a busy incident over several files, and
# sorted files let Parquet row-group statistics skip data for day ranges and
# per-incident or per-user lookups.
CLUSTER_BY: dict[str, tuple[str, ...]] = {
    "incidents": ("created_at", "id"),
    "status_history": ("incident_id", "changed_at", "id"),
    "referrals": ("incident_id", "referred_at", "id"),
    "evidence": ("incident_id", "id"),
    "messages": ("incident_id", "sent_at", "id"),
    "notifications": ("user_id", "created_at", "id"),
    "recovery_codes": ("user_id", "id"),
    "commands": ("seq",),
}


# File names that a task holds at a time.
LISTED_AT_ONCE = 10_000


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when table ``name`` under ``root`` is not stored with its declared columns and types.

    Only file footers are read.  Nullability is not compared: Parquet writers
    mark most columns nullable.
    """
    found = _shape(spark.read.parquet(table_path(root, name)).schema)
    declared = _shape(SCHEMAS[name])
    if found != declared:
        raise SchemaMismatch(f"{name}: stored {found}, declared {declared}")


def load_tables(spark: SparkSession, source: str, dest: str,
                names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Read each raw table with its declared schema and write it as a typed table under ``dest``.

    A table stored with other columns or types fails the job instead of being
    coerced.  Large tables are clustered by :data:`CLUSTER_BY` (rows and
    values unchanged).  Each write replaces the previous one, so a rerun after
    a stop never appends twice.  Returns ``table_name, rows`` counted from the
    written tables.
    """
    for name in names:
        check_schema(spark, source, name)
    for name in names:
        df = read_table(spark, source, name)
        order = CLUSTER_BY.get(name)
        if order:
            df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        df.write.mode("overwrite").parquet(table_path(dest, name))
    counts = [read_table(spark, dest, name).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in names]
    return reduce(DataFrame.unionByName, counts)


def seed_catalogs(t: Tables, dest: str | None = None) -> DataFrame:
    """Split the combined catalog table into its five catalogs.

    Returns ``catalog, id, name, active`` with each (catalog, id) once, names
    untouched and inactive rows kept.  With ``dest`` each catalog is also
    written as its own table (``dest/catalog=<kind>``, columns ``id, name,
    active``), replacing earlier runs.
    """
    rows = t.catalogs.dropDuplicates(["catalog", "id"]).select("catalog", "id", "name", "active")
    if dest is not None:
        rows.write.mode("overwrite").partitionBy("catalog").parquet(dest)
    return rows


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_changes(changes: dict[str, DataFrame], dest: str, mode: str = "append") -> None:
    """Write each changed table of a batch under ``dest`` (``append`` new rows, ``overwrite``, or
    ``error`` if the table is there)."""
    for name, df in changes.items():
        df.select(*SCHEMAS[name].fieldNames()).write.mode(mode).parquet(table_path(dest, name))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``path`` and ``is_folder`` of everything that lies directly in some folders, but for hidden and unfinished files."""
    for batch in batches:
        for folder in batch.column("path").to_pylist():
            with os.scandir(folder) as entries:
                seen = ((e.path, e.is_dir()) for e in entries if not (
                    e.name.startswith(".") or e.name.startswith("_") and "=" not in e.name or e.name.endswith("._COPYING_")))
                while some := list(islice(seen, LISTED_AT_ONCE)):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["path", "is_folder"])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        stats = [os.stat(p) for p in paths]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"file:{p}" for p in paths], pa.string()), pa.array([s.st_size for s in stats], pa.int64()),
             pa.array([s.st_mtime_ns // 1_000_000 for s in stats], pa.int64())], ["path", "length", "modified"])


def _mounted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files under a folder that all executors have mounted: each level of folders is listed by tasks, and so are the sizes."""
    level, found, stored = spark.createDataFrame([(folder,)], "path string"), [], scratch_dir(spark, "listing")
    while not level.isEmpty():
        path = f"{stored}/{len(found)}"
        # Short files, so that the names of a single large folder are shared out again.
        level.mapInArrow(_entries, "path string, is_folder boolean").write.option("maxRecordsPerFile", 10 * LISTED_AT_ONCE).parquet(path)
        entries = spark.read.schema("path string, is_folder boolean").parquet(path)
        found.append(entries.where("not is_folder").select("path"))
        level = entries.where("is_folder").select("path").repartition("path")
    return (reduce(DataFrame.unionAll, found).mapInArrow(_described, "path string, length long, modified long")
            .where("length > 0").withColumn("modificationTime", F.timestamp_millis("modified")))


def scan_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Stored image files under ``folder``: ``path, folder, file_name, size, modified``.

    Only the listing and sizes are read, never the file contents.  Zero-byte
    files are not listed and so count as missing.  Folders with ``file:`` in
    front, which all executors see, are listed by tasks, so there may be any
    number of files.  Spark lists those in other stores, and the driver then
    needs memory for each file.
    """
    if folder.startswith("file:"):
        files = _mounted_files(spark, os.path.normpath(f"/{folder.removeprefix('file:').lstrip('/')}"))
    else:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        "path",
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("folder"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"))


def attachment_availability(t: Tables, files: DataFrame) -> DataFrame:
    """Evidence files and profile photos with ``available`` = a stored file of that name exists.

    Columns ``kind, owner_id, row_id, file_name, available``.  Evidence rows
    are matched by file name; photos likewise.  ``files`` is the output of
    :func:`scan_attachments`.
    """
    # Lists of paths compress so well that Spark takes them for small and would gather millions of names in the driver.
    stored = files.select("file_name").distinct().withColumn("_hit", F.lit(True)).hint("merge")
    evidence = t.evidence.select(F.lit("evidence").alias("kind"), F.col("incident_id").alias("owner_id"),
                                 F.col("id").alias("row_id"), "file_name")
    photos = t.users.where(F.length("photo") > 0).select(
        F.lit("photo").alias("kind"), F.col("id").alias("owner_id"), F.col("id").alias("row_id"),
        F.col("photo").alias("file_name"))
    return (evidence.unionByName(photos).join(stored, "file_name", "left")
            .select("kind", "owner_id", "row_id", "file_name",
                    F.coalesce("_hit", F.lit(False)).alias("available")))


# Equivalent DuckDB SQL, compared with the jobs in the tests.

LOAD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM {name}" for name in TABLE_NAMES)

SEED_CATALOGS_SQL = "SELECT DISTINCT catalog, id, name, active FROM catalogs"
