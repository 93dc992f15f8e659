"""Ids for many rows, and times that do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from campuslens.functions.time import day_range, display_time, iso_time, microseconds, whole_hours
from campuslens.functions.text import fold, fold_text
from campuslens.plans.shaping import dense_ids


def test_dense_ids_keep_every_row(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        rows = spark.range(200_000).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("wide"), F.lit(10).alias("base"))
        got = dense_ids(rows, ["wide"], "base", out="new").agg(F.count("new"), F.countDistinct("new"), F.min("new"), F.max("new")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(got) == (200_000, 200_000, 11, 200_010)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_on_a_clock_change_day(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        day = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS a, timestamp_ntz'2026-03-08 03:30:00' AS b")
        got = day.select(whole_hours(F.col("a"), F.col("b")), display_time(F.col("a"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(got) == (1, "08/03/2026 02:30")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_days_exports_and_order_follow_the_stored_times(spark, zone, monkeypatch):
    """Day ranges, exported times and sort keys, with Python in a zone of its own."""
    monkeypatch.setenv("TZ", "America/New_York" if zone == "UTC" else "Europe/Madrid")
    time.tzset()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        at = ["2026-03-07 23:59:59", "2026-03-08 00:00:00", "2026-03-08 02:30:00", "2026-03-08 03:10:00", "2026-03-08 23:59:59", "2026-03-09 00:00:00"]
        rows = spark.createDataFrame([(t,) for t in at], "t string").select("t", F.col("t").cast("timestamp_ntz").alias("at"))
        got = rows.select("t", day_range(F.col("at"), "2026-03-08", "2026-03-08"), iso_time(F.col("at")), microseconds(F.col("at"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
        monkeypatch.undo()
        time.tzset()
    assert [r[0] for r in got if r[1]] == at[1:5]
    assert [r[2] for r in got] == [t.replace(" ", "T") for t in at]
    assert [r[3] for r in got] == [int(dt.datetime.fromisoformat(f"{t}+00:00").timestamp()) * 1_000_000 for t in at]


def test_accents_are_ignored_in_searches(spark):
    names = {"Miloš Ünal": "milos unal", "ŁÓDŹ": "łodz", "e\u0301clair": "eclair", "Nguyễn": "nguyen", "İzmir": "izmir", "ñandú": "nandu"}
    rows = spark.createDataFrame([(k,) for k in names], "name string").select("name", fold(F.col("name")).alias("folded")).collect()
    assert {r.name: r.folded for r in rows} == names == {k: fold_text(k) for k in names}
