"""What is stored about each person, and panic alerts that nobody answers in time."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F

from campuslens.operators import personal as P
from campuslens.plans import jobs
from campuslens.plans.shaping import in_parts
from campuslens.sources.tables import Tables
from campuslens.streaming import escalations as E
from tests.builders import T0, history, incident, tables, user
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_personal_data(spark, data_dir, scale):
    root, dest = f"{data_dir}/{scale}", tempfile.mkdtemp(prefix="run-") + "/export"
    everyone = jobs.personal_data_export_job(spark, root, dest)
    assert_same(everyone, duck(root), P.PERSONAL_DATA_SQL)
    person = everyone.where("table_name = 'messages'").first().user_id
    one = jobs.personal_data_export_job(spark, root, user_ids=[person])
    assert sorted(one.collect()) == sorted(everyone.where(F.col("user_id") == person).collect())
    about = P.read_person(spark, dest, person)
    assert {r.id for r in about["messages"].collect()} == {r.row_id for r in one.where("table_name = 'messages'").collect()}
    assert about["users"].columns == Tables(spark, root).users.columns and about["users"].first().id == person


def test_stored_rows_are_listed_once_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(P, "in_parts", partial(in_parts, rows=2))
    # The incident and its history row stand twice on purpose.
    t = tables(spark, users=[user(1), user(2)], incidents=[incident(5, reporter=1)] * 2 + [incident(k, reporter=2) for k in range(10, 20)],
               status_history=[history(7, 5, 1, T0, actor=2)] * 2)
    listed = P.personal_data_export(t, tempfile.mkdtemp(prefix="run-") + "/export")
    assert listed.rdd.getNumPartitions() > len(P.CONCERNS)
    assert sorted(map(tuple, listed.collect())) == sorted(
        [(1, "users", 1), (2, "users", 2), (1, "incidents", 5), *[(2, "incidents", k) for k in range(10, 20)], (1, "status_history", 7), (2, "status_history", 7)])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_escalations_match_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(jobs.stream_escalations_job(spark, root), duck(root), E.ESCALATIONS_SQL)


def test_escalations_follow_the_stream(spark):
    """Deadlines pass while the stream runs, late answers take alerts back, and restarts go on where they stopped."""
    work = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{work}/in")

    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    def arrives(n, incidents=(), rows=()):
        t = tables(spark, users=[user(10)], incidents=list(incidents), status_history=list(rows))
        t.incidents.write.parquet(f"{work}/in/incidents{n}.parquet")
        t.status_history.write.parquet(f"{work}/in/status_history{n}.parquet")
        E.start_escalation_stream(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint")
        return sorted(r.incident_id for r in E.read_escalations(spark, f"{work}/out").collect())

    alerts = [incident(k, panic=1) for k in (1, 2, 3)] + [incident(4), incident(5, panic=None), incident(6, panic=1, created=at(60 * 24))]
    assert arrives(1, alerts, [history(1, 1, 1, at(0)), history(2, 2, 3, at(15))]) == []  # time is at the deadline, not past it
    assert arrives(2, rows=[history(3, 4, 3, at(16))]) == [1, 3]  # another incident's row moves time on
    assert arrives(3, rows=[history(4, 1, 3, at(20)), history(5, 3, 3, at(5))]) == [1]  # too late; in time, but late to arrive
    assert arrives(4, [incident(7, panic=1)]) == [1, 7]
    assert arrives(5, rows=[history(6, 4, 5, at(60 * 24 + 16))]) == [1, 6, 7]
