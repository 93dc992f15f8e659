"""What the command jobs write: new rows, rewritten tables, rejects, notifications and pushes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from campuslens.plans import jobs
from campuslens.schema import SCHEMAS
from campuslens.sources.tables import Tables

# Job, kind, tables that grow by one row for each accepted command, rewritten table, and whether the reporter is told.
CASES = [
    (jobs.register_incidents_job, "report", ("incidents", "status_history"), None, True),
    (jobs.register_panic_alerts_job, "panic", ("incidents", "status_history"), None, True),
    (jobs.change_status_job, "set_status", ("status_history",), "incidents", True),
    (jobs.refer_incidents_job, "refer", ("status_history", "referrals"), "incidents", True),
    (jobs.reopen_incidents_job, "reopen", ("status_history",), "incidents", False),
    (jobs.register_ratings_job, "rate", ("ratings",), None, False),
    (jobs.post_messages_job, "message", ("messages",), None, True),
    (jobs.register_evidence_job, "evidence", ("evidence",), None, False),
    (jobs.register_users_job, "sign_up", ("users",), None, False),
    (jobs.set_user_active_job, "set_active", (), "users", False),
    (jobs.update_profiles_job, "profile", (), "users", False),
    (jobs.set_profile_photos_job, "photo", (), "users", False),
    (jobs.set_push_tokens_job, "push_token", (), "users", False),
    (jobs.mark_notifications_read_job, "mark_read", (), "notifications", False),
]


@pytest.mark.parametrize("job,kind,grown,rewritten,tells", CASES, ids=[c[1] for c in CASES])
def test_a_job_writes_what_its_commands_change(spark, data_dir, job, kind, grown, rewritten, tells):
    root, dest = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="run-") + "/out"
    before, after = Tables(spark, root), Tables(spark, dest)
    result = job(spark, root, dest)
    decisions, rejects = spark.read.parquet(f"{dest}/decisions"), spark.read.parquet(f"{dest}/rejects")
    accepted = decisions.where("accepted").count()
    assert accepted > 0 and decisions.count() == before.commands.where(F.col("kind") == kind).select("seq").distinct().count()
    assert rejects.count() == decisions.count() - accepted and rejects.where("reason is null").isEmpty()
    if "accepted" in result.columns:
        assert result.where("accepted").count() == accepted
    for name in grown:
        new = after.table(name)
        assert new.columns == SCHEMAS[name].fieldNames() and new.count() == accepted, name
        assert new.select("id").distinct().count() == accepted and new.join(before.table(name), "id", "left_semi").isEmpty(), name
    if rewritten:
        old, new = before.table(rewritten), after.table(rewritten)
        assert new.count() == old.count() == new.select("id").distinct().count()
        changed = new.exceptAll(old)
        assert 0 < changed.count() <= accepted
    if tells:
        told, outbox = after.notifications, spark.read.parquet(f"{dest}/outbox")
        assert told.count() >= accepted * 0.3 and told.where("is_read != 0").isEmpty()
        assert told.join(before.notifications, "id", "left_semi").isEmpty() and told.select("id").distinct().count() == told.count()
        assert 0 < outbox.count() <= told.count() and outbox.where("length(token) = 0").isEmpty()
        staff = outbox.where("audience = 'staff'").count()
        assert (staff > 0) == (kind == "panic")


@pytest.mark.parametrize("job", [jobs.notify_reporters_job, jobs.notify_staff_job, jobs.push_outbox_job])
def test_notices_are_added_to_the_inbox(spark, data_dir, job):
    root, dest = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-") + "/out"
    rows = job(spark, root, dest)
    told, outbox = Tables(spark, dest).notifications, spark.read.parquet(f"{dest}/outbox")
    assert rows.count() == (outbox if job is jobs.push_outbox_job else told).count() > 0
    assert told.join(Tables(spark, root).notifications, "id", "left_semi").isEmpty()
