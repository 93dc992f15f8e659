"""Constraint checks, cascades and typed loading."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from campuslens.operators import quality
from campuslens.operators.quality import cascade_changes, check_constraints
from campuslens.plans.shaping import in_parts
from campuslens.sources.io import SchemaMismatch, load_tables
from tests.builders import T0, history, incident, tables, user


def test_constraint_breaches_are_found(spark):
    # Every breach below is planted on purpose; all values are made up for the test.
    t = tables(
        spark,
        users=[user(1, email="a@x.test"), user(2, email="A@X.TEST "), user(3, role=99)],
        incidents=[incident(1, reporter=1), incident(1, reporter=1), incident(2, reporter=7, status=42)],
        status_history=[history(1, 1, 1, T0, comment="c" * 256), history(2, 3, 1, T0)],
        ratings=[(1, 1, 6, None, T0), (2, 1, 3, None, T0)],
        messages=[(1, 1, 1, "hi", "video", None, T0)],
    )
    found = {(r.table, r.rule, r.id) for r in check_constraints(t).collect()}
    expected = {
        ("users", "unique:email", 1), ("users", "unique:email", 2),
        ("users", "foreign_key:role_id", 3),
        ("incidents", "primary_key", 1),
        ("incidents", "foreign_key:reporter_id", 2), ("incidents", "foreign_key:status_id", 2),
        ("status_history", "max_length:comment", 1), ("status_history", "foreign_key:incident_id", 2),
        ("ratings", "score_range", 1), ("ratings", "unique:incident_id", 1), ("ratings", "unique:incident_id", 2),
        ("messages", "enum:kind", 1),
    }
    assert expected <= found
    assert not {f for f in found if f[0] == "catalogs:status"}


def test_clean_tables_have_no_breaches(spark):
    t = tables(spark, users=[user(1)], incidents=[incident(1, reporter=1)],
               status_history=[history(1, 1, 1, T0, actor=1)])
    assert check_constraints(t).count() == 0


def test_large_tables_are_checked_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "in_parts", partial(in_parts, rows=2))
    t = tables(spark, users=[user(1)], incidents=[incident(k % 5, reporter=1) for k in range(12)], status_history=[history(1, 9, 1, T0)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = check_constraints(t)
        assert "SortMergeJoin [reporter_id" not in found._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.table, r.rule, r.id) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [*sorted(("incidents", "primary_key", k % 5) for k in range(12)), ("status_history", "foreign_key:incident_id", 1)]


def test_parts_follow_the_number_of_rows(spark):
    assert [in_parts(spark.range(n), "id", rows=100).rdd.getNumPartitions() for n in (0, 150, 1500)] == [1, 2, 16]


def test_user_delete_cascades(spark):
    t = tables(spark, users=[user(1), user(2)],
               incidents=[incident(10, reporter=1), incident(11, reporter=2)],
               status_history=[history(1, 10, 1, T0, actor=1), history(2, 11, 1, T0, actor=1)],
               ratings=[(5, 10, 4, None, T0)],
               recovery_codes=[(7, 1, "123456", T0, 0, T0)])
    changes = spark.createDataFrame([(1, None)], "id long, new_id long")
    got = {(r.table, r.id, r.action) for r in cascade_changes(t, "users", changes).collect()}
    assert got == {("users", 1, "delete"), ("incidents", 10, "delete"), ("recovery_codes", 7, "delete"),
                   ("status_history", 1, "delete"), ("ratings", 5, "delete"), ("status_history", 2, "set_null")}


def test_a_message_that_goes_in_two_ways_is_listed_once(spark):
    t = tables(spark, users=[user(1)], incidents=[incident(10, reporter=1)], messages=[(3, 10, 1, "Hello", "text", None, T0)])
    effects = cascade_changes(t, "users", spark.createDataFrame([(1, None)], "id long, new_id long"))
    assert effects.where("table = 'messages'").count() == 1


def test_qr_codes_that_differ_by_case_and_rows_without_id_are_breaches(spark):
    places = [(k, f"Place {k}", "incident_site", qr, Decimal(0), Decimal(0), 1) for k, qr in enumerate(["QR-a", "qr-A", "qr-b"], 1)]
    t = tables(spark, locations=places, catalogs=[("area", None, "Nowhere", 1)])
    got = {(r.table, r.rule, r.id) for r in check_constraints(t).collect()}
    assert {("locations", "unique:qr_code", 1), ("locations", "unique:qr_code", 2), ("catalogs:area", "primary_key", None)} == got


def test_status_delete_is_refused_while_used(spark):
    t = tables(spark, incidents=[incident(1, status=5)], status_history=[history(1, 1, 5, T0)])
    changes = spark.createDataFrame([(5, None), (6, None), (1, 9)], "id long, new_id long")
    got = {(r.table, r.id, r.action) for r in cascade_changes(t, "catalogs", changes, kind="status").collect()}
    assert ("catalogs:status", 6, "delete") in got
    assert ("catalogs:status", 5, "delete") not in got
    assert {("incidents", 1, "refused"), ("status_history", 1, "refused"), ("catalogs:status", 1, "rekey")} <= got


def test_load_tables_rewrites_and_rejects_other_types(spark, data_dir):
    dest = tempfile.mkdtemp(prefix="run-")
    src = f"{data_dir}/sf0.001"
    first = {r.table_name: r.rows for r in load_tables(spark, src, dest).collect()}
    second = {r.table_name: r.rows for r in load_tables(spark, src, dest).collect()}
    assert first == second and first["incidents"] > 0
    bad = tempfile.mkdtemp(prefix="run-")
    (spark.read.parquet(f"{src}/catalogs.parquet").withColumn("id", F.col("id").cast("int"))
     .write.parquet(f"{bad}/catalogs.parquet"))
    with pytest.raises(SchemaMismatch):
        load_tables(spark, bad, os.path.join(bad, "out"), names=("catalogs",))
