"""Physical plans: lookups are broadcast, filters reach the scan, no Python or hot-key windows."""

from __future__ import annotations

import pytest

from campuslens.operators import history as H
from campuslens.operators import incidents as I
from campuslens.operators import lifecycle as L
from campuslens.operators import reports as R
from campuslens.sources.tables import Tables


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.01")


def test_listing_broadcasts_catalogs_and_pushes_day_range(t, capsys):
    plan = plan_of(I.incidents_in_range(t, "2026-01-01", "2026-01-31"), capsys)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
    assert "description:string" in plan and "updated_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_current_status_is_an_aggregate_not_a_window(t, capsys):
    plan = plan_of(H.current_status(t), capsys)
    assert "Window (" not in plan and "HashAggregate (" in plan and "SortAggregate (" not in plan


def test_first_resolution_reduces_history_before_the_join(t, capsys):
    plan = plan_of(R.resolution_hours_by_category(t), capsys)
    assert "In(status_id, [5,6])" in plan
    assert "partial_min" in plan


@pytest.mark.parametrize("op", [L.register_incidents, L.change_status, L.post_messages, R.dashboard,
                                I.incident_dossier])
def test_no_python_runs_in_the_plan(t, capsys, op):
    plan = plan_of(op(t), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_commands_are_parsed_once_per_plan(t, capsys):
    from campuslens.operators import notifications as N

    plan = plan_of(N.notify_reporters(t), capsys)
    assert plan.count("try_parse_json") <= 2
