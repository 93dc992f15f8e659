"""Typed access to the service's tables stored under one folder."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.schema import CATALOG_KINDS, SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; Parquet prunes columns and pushes filters."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy bundle of the service's tables.

    ``t.incidents`` reads the incidents table with its declared schema the first
    time it is used.  Nothing is read eagerly, so Catalyst sees one plan per
    query and prunes every column the query does not use.  Tables can also be
    supplied directly (``Tables(spark, frames={...})``), which is how streaming
    micro-batches and tests pass their own DataFrames.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None) -> None:
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._id_sources: dict[str, DataFrame] = {}
        self._typed: DataFrame | None = None
        self._memo: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some tables swapped for other DataFrames."""
        out = Tables(self.spark, self.root, {**self._frames, **frames})
        out._id_sources = dict(self._id_sources)
        if "commands" not in frames:
            out._typed = self._typed
        return out

    def with_id_sources(self, **frames: DataFrame) -> "Tables":
        """A bundle whose new row ids count from the largest id of these frames.

        Used when a table is extended batch by batch: ids are the base
        table's maximum plus the command's ``seq``, the same in every batch.
        """
        out = self.replace()
        out._id_sources.update(frames)
        return out

    def id_source(self, name: str) -> DataFrame:
        """The frame whose largest id new rows of table ``name`` are numbered after."""
        source = self._id_sources.get(name)
        return source if source is not None else self.table(name)

    def memo(self, key: str, build) -> DataFrame:
        """The DataFrame ``build()`` returns, built once per bundle under ``key``.

        Operators that several queries combine are built once, so a combined
        plan holds one copy of each and Spark reuses its exchanges.
        """
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def settle(self, operator, path: str) -> DataFrame:
        """Store the result of ``operator`` at ``path`` and read it from there, also wherever this bundle derives more from it."""
        operator(self).write.parquet(path)
        self._memo[_memo_key(operator)] = stored = self.spark.read.parquet(path)
        return stored

    def typed_commands(self) -> DataFrame:
        """The command feed parsed and deduplicated, built once per bundle.

        Every command operator on this bundle starts from this one DataFrame,
        so a plan that combines several of them parses the feed once.
        """
        if self._typed is None:
            from campuslens.sources.commands import typed_commands

            self._typed = typed_commands(self.commands)
        return self._typed

    def catalog(self, kind: str) -> DataFrame:
        """Rows of one catalog kind: ``id, name, active``.

        The combined catalog table may repeat a row; (catalog, id) identifies a
        row, so repeats are dropped before anything joins to it.
        """
        if kind not in CATALOG_KINDS:
            raise ValueError(f"unknown catalog {kind!r}")
        return (self.catalogs.where(F.col("catalog") == kind)
                .select("id", "name", "active")
                .dropDuplicates(["id"]))

    def dim(self, kind: str) -> DataFrame:
        """Catalog rows of one kind; Spark broadcasts them to joins while they are small."""
        return self.memo(f"dim:{kind}", lambda: self.catalog(kind))

    def places(self) -> DataFrame:
        """Campus places."""
        return self.locations


def _memo_key(fn) -> str:
    return f"{fn.__module__}.{fn.__qualname__}"


def per_bundle(fn):
    """Build ``fn(t)`` once per bundle when it is called without further arguments."""

    @functools.wraps(fn)
    def wrapper(t: "Tables", *args, **kwargs):
        if args or kwargs:
            return fn(t, *args, **kwargs)
        return t.memo(_memo_key(fn), lambda: fn(t))

    return wrapper
