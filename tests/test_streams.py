"""Streaming jobs equal their batch operators, however the input is split, across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from campuslens.operators import history as H
from campuslens.sources.tables import Tables
from campuslens.streaming import jobs as S


def _split_copy(spark, root: str, name: str, dest: str, parts: int, which: list[int]) -> None:
    """Write the chosen slices of a table into ``dest`` as separate files, one per slice."""
    df = spark.read.parquet(f"{root}/{name}.parquet")
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64("id" if "id" in df.columns else "seq"), F.lit(parts)))
    for i in which:
        (sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1)
         .write.mode("overwrite").parquet(f"{dest}/_staging_{name}_{i}"))
        staged = [f for f in os.listdir(f"{dest}/_staging_{name}_{i}") if f.endswith(".parquet")]
        os.rename(f"{dest}/_staging_{name}_{i}/{staged[0]}", f"{dest}/{name}_{i}.parquet")


def test_status_stream_restarts_and_ignores_arrival_order(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="run-")
    landing, out, ck = f"{work}/landing", f"{work}/out", f"{work}/ck"
    os.makedirs(landing)
    _split_copy(spark, root, "status_history", landing, 4, [3, 1])
    S.start_status_stream(spark, landing, out, ck, files_per_batch=1)
    _split_copy(spark, root, "status_history", landing, 4, [0, 2])
    S.start_status_stream(spark, landing, out, ck, files_per_batch=1)
    got = S.read_current_status(spark, out)
    want = H.current_status(Tables(spark, root))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_chat_stream_emits_each_message_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="run-")
    landing, out, ck = f"{work}/landing", f"{work}/out", f"{work}/ck"
    os.makedirs(landing)
    _split_copy(spark, root, "messages", landing, 3, [0])
    S.start_chat_stream(spark, landing, root, out, ck)
    _split_copy(spark, root, "messages", landing, 3, [1, 2])
    S.start_chat_stream(spark, landing, root, out, ck)
    S.start_chat_stream(spark, landing, root, out, ck)
    got = spark.read.parquet(out)
    t = Tables(spark, root)
    want = S.chat_feed(t, t.messages)
    assert got.count() == want.count() == got.select("id").distinct().count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_intake_in_batches_equals_one_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="run-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _split_copy(spark, root, "commands", landing, 3, [0, 1, 2])
    S.start_intake_stream(spark, landing, root, f"{work}/a", f"{work}/ck_a", files_per_batch=1)
    whole = f"{work}/whole"
    os.makedirs(whole)
    _split_copy(spark, root, "commands", whole, 1, [0])
    S.start_intake_stream(spark, whole, root, f"{work}/b", f"{work}/ck_b")
    cols = ["seq", "kind", "accepted"]
    a = spark.read.parquet(f"{work}/a/results").select(*cols)
    b = spark.read.parquet(f"{work}/b/results").select(*cols)
    assert a.count() == b.count() == a.select("seq").distinct().count()
    assert a.exceptAll(b).count() == 0
    ia = spark.read.parquet(f"{work}/a/incidents").drop("batch")
    ib = spark.read.parquet(f"{work}/b/incidents").drop("batch")
    assert ia.exceptAll(ib).count() == 0 and ib.exceptAll(ia).count() == 0


def test_notification_stream_equals_batch(spark, data_dir):
    from campuslens.operators import notifications as N

    root = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="run-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _split_copy(spark, root, "commands", landing, 2, [0])
    S.start_notification_stream(spark, landing, root, f"{work}/out", f"{work}/ck")
    _split_copy(spark, root, "commands", landing, 2, [1])
    S.start_notification_stream(spark, landing, root, f"{work}/out", f"{work}/ck")
    got = spark.read.parquet(f"{work}/out/notifications").where("audience = 'reporter'").select("seq", "user_id", "event")
    want = N.notify_reporters(Tables(spark, root)).select("seq", "user_id", "event")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_apply_commands_writes_every_table(spark, data_dir):
    from campuslens.plans.batch import apply_commands
    from campuslens.sources.io import check_schema

    root = f"{data_dir}/sf0.001"
    dest = tempfile.mkdtemp(prefix="run-")
    t = Tables(spark, root)
    outcomes = apply_commands(t, dest)
    assert outcomes.count() == t.commands.select("seq").distinct().count()
    after = Tables(spark, dest)
    accepted = {r.kind: r["count"] for r in outcomes.where("accepted").groupBy("kind").count().collect()}
    new = {"incidents": accepted["report"] + accepted["panic"], "users": accepted["sign_up"], "ratings": accepted["rate"],
           "messages": accepted["message"], "evidence": accepted["evidence"], "referrals": accepted["refer"]}
    for name in (*new, "status_history", "notifications"):
        check_schema(spark, dest, name)
        old, now = t.table(name).select("id"), after.table(name).select("id")
        assert now.distinct().count() == now.count() and old.exceptAll(now).count() == 0, name
        assert now.count() > old.count() and now.count() - old.count() == new.get(name, now.count() - old.count()), name
    with pytest.raises(AnalysisException):
        apply_commands(Tables(spark, root), dest)
    assert after.users.count() == t.users.count() + new["users"]
    from campuslens.plans.batch import APPLY_COMMANDS_SQL
    from tests.conftest import assert_same, duck

    assert_same(outcomes.select("seq", "kind", "accepted", "reason"), duck(root), APPLY_COMMANDS_SQL)


def test_notification_stream_matches_duckdb_sql(spark, data_dir):
    from tests.conftest import assert_same, duck

    root = f"{data_dir}/sf0.01"
    work = tempfile.mkdtemp(prefix="run-")
    S.start_notification_stream(spark, root, root, f"{work}/out", f"{work}/ck")
    got = spark.read.parquet(f"{work}/out/notifications").select(
        "seq", "user_id", "audience", "event", "is_read", "body", "created_at")
    assert_same(got, duck(root), S.STREAM_NOTIFICATIONS_SQL)


def test_intake_stream_matches_duckdb_sql(spark, data_dir):
    from tests.conftest import assert_same, duck

    root = f"{data_dir}/sf0.01"
    work = tempfile.mkdtemp(prefix="run-")
    S.start_intake_stream(spark, root, root, f"{work}/out", f"{work}/ck")
    got = spark.read.parquet(f"{work}/out/results").select("seq", "kind", "accepted", "reason")
    assert_same(got, duck(root), S.STREAM_INTAKE_SQL)


def _as_folder(spark, root: str, name: str, dest: str) -> None:
    spark.read.parquet(f"{root}/{name}.parquet").repartition(2).write.parquet(f"{dest}/{name}.parquet")


def test_tables_stored_as_folders_are_streamed_whole(spark, data_dir):
    root, work = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-")
    for name in ("messages", "status_history"):
        _as_folder(spark, root, name, f"{work}/in")
    S.start_chat_stream(spark, f"{work}/in", root, f"{work}/chat", f"{work}/ck_chat")
    t = Tables(spark, root)
    assert spark.read.parquet(f"{work}/chat").count() == S.chat_feed(t, t.messages).count() > 0
    S.start_status_stream(spark, f"{work}/in", f"{work}/status", f"{work}/ck_status")
    assert S.read_current_status(spark, f"{work}/status").exceptAll(H.current_status(t)).isEmpty()


def test_a_command_that_comes_again_later_counts_once(spark, data_dir):
    """The same commands arrive three times, as a file and in folders, and a new command names an incident reported before."""
    root, work = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-")
    t = Tables(spark, root)
    reported = t.commands.where("kind = 'report'")
    largest, last = t.incidents.agg(F.max("id")).first()[0], t.commands.agg(F.max("seq")).first()[0]
    os.makedirs(f"{work}/in")

    def run():
        S.start_intake_stream(spark, f"{work}/in", root, f"{work}/intake", f"{work}/ck_intake")
        S.start_notification_stream(spark, f"{work}/in", root, f"{work}/told", f"{work}/ck_told")
        return (spark.read.parquet(f"{work}/intake/results"), spark.read.parquet(f"{work}/told/notifications"), spark.read.parquet(f"{work}/told/outbox"))

    _split_copy(spark, root, "commands", f"{work}/in", 1, [0])
    first = [df.count() for df in run()]
    new = spark.read.parquet(f"{work}/intake/results").where("kind = 'report' and accepted").agg(F.max("seq")).first()[0]
    follow_up = spark.createDataFrame([(last + 1, f'{{"incident_id": {largest + new}, "actor_id": 1, "status_id": 5}}')], "seq long, payload string")
    follow_up = follow_up.select("seq", F.lit("2026-07-20 00:00:00").cast("timestamp_ntz").alias("at"), F.lit("set_status").alias("kind"),
                                 F.lit("web").alias("channel"), "payload")
    t.commands.unionByName(follow_up).write.parquet(f"{work}/in/commands_again.parquet")
    reported.write.parquet(f"{work}/in/commands_once_more.parquet")
    results, told, outbox = run()
    assert results.count() == first[0] + 1 == results.select("seq").distinct().count()
    assert results.where(F.col("seq") == last + 1).first().accepted
    assert [told.count(), outbox.count()] == first[1:]

    now = S.current_incidents(spark, root, f"{work}/intake")
    assert now.where(F.col("id") == largest + new).first().status_id == 5
    touched = spark.read.parquet(f"{work}/intake/status_history").select(F.col("incident_id").alias("id"))
    assert now.count() == t.incidents.count() + results.where("accepted and kind in ('report', 'panic')").count()
    assert now.join(touched, "id", "left_anti").exceptAll(t.incidents).isEmpty()
