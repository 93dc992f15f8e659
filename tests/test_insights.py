"""Insights and search against equivalent DuckDB SQL and small made-up cases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from campuslens.operators import insights, search
from campuslens.sources.tables import Tables
from tests.builders import T0, history, incident, tables
from tests.conftest import assert_same, duck

CASES = [
    (insights.recurring_faults, insights.RECURRING_FAULTS_SQL),
    (insights.resolution_outlook, insights.RESOLUTION_OUTLOOK_SQL),
    (insights.missed_notifications, insights.MISSED_NOTIFICATIONS_SQL),
    (insights.publish_open_data, insights.PUBLISH_OPEN_DATA_SQL),
]


@pytest.mark.parametrize("operator,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, operator, sql):
    root = f"{data_dir}/sf0.01"
    assert operator(Tables(spark, root)).count() > 0
    assert_same(operator(Tables(spark, root)), duck(root), sql)


@pytest.mark.parametrize("operator", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_odd_and_empty_tables(spark, data_dir, operator):
    assert operator(Tables(spark, f"{data_dir}/odd")).count() >= 0
    assert operator(tables(spark)).count() == 0


def test_an_incident_does_not_return_after_its_own_finish(spark):
    day = dt.timedelta(days=1)
    rows = [incident(1, created=T0, location=5, category=2), incident(2, created=T0 + 30 * day, location=5, category=2),
            incident(3, created=T0 + 31 * day, location=5, category=2), incident(4, created=T0, location=6, category=2),
            incident(5, created=T0 + day, location=5, category=1)]
    # Incidents 2 and 4 were finished before they were filed.
    done = [history(1, 1, 5, T0), history(2, 2, 6, T0 + 29 * day), history(3, 4, 5, T0 - day), history(4, 1, 5, T0 + 30 * day)]
    t = tables(spark, incidents=rows, status_history=done)
    assert [tuple(r) for r in insights.recurring_faults(t).collect()] == [(5, 2, 3, 2, (30 * 24 + 2 * 24) / 2)]


def test_search_matches_duckdb_sql(spark, data_dir):
    root, index = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="run-") + "/index"
    search.build_index(Tables(spark, root), index)
    found = search.search_index(spark, index)
    assert found.count() == search.TOP
    assert_same(found, duck(root), search.SEARCH_INCIDENTS_SQL)
    assert search.search_index(spark, index, "¡!").count() == search.search_index(spark, index, "xyzzyx").count() == 0


def test_search_ignores_case_and_accents(spark):
    t = tables(spark, incidents=[incident(1, description="Gas en el baño"), incident(2, description="Nothing"), incident(3, description="")],
               messages=[(1, 2, 9, "BAÑO BAÑO", "text", None, T0), (2, 99, 9, "baño", "text", None, T0)])
    index = tempfile.mkdtemp(prefix="run-") + "/index"
    search.build_index(t, index)
    assert [r.id for r in search.search_index(spark, index, "Bano").collect()] == [2, 1]
