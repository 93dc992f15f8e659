"""Report rules on small hand-made tables: rounding, empty input, search, display forms."""

from __future__ import annotations

import datetime as dt

from campuslens.functions.text import shorten
from campuslens.operators import incidents as I
from campuslens.operators import reports as R
from campuslens.plans.shaping import dense_ids
from tests.builders import T0, history, incident, tables, user


def test_pct_closed_rounds_half_to_even(spark):
    # 1 of 16 closed is 6.25 %, which rounds to 6.2.
    rows = [incident(i, status=5 if i == 1 else 1) for i in range(1, 17)]
    out = R.summary(tables(spark, incidents=rows)).collect()[0]
    assert (out.total, out.closed, out.open, out.pct_closed) == (16, 1, 15, 6.2)


def test_summary_empty_and_critical(spark):
    assert tuple(R.summary(tables(spark)).collect()[0]) == (0, 0, 0, 0, 0.0)
    rows = [incident(1, status=7, urgency=4), incident(2, status=5, urgency=4), incident(3, panic=1),
            incident(4, urgency=None, panic=None)]
    out = R.summary(tables(spark, incidents=rows)).collect()[0]
    assert out.critical == 2


def test_hours_truncate_then_round_half_up(spark):
    # Whole hours 0, 0, 0 and 1 average 0.25, shown as 0.3; 59 minutes counts as 0.
    inc = [incident(i, category=1) for i in range(1, 5)]
    hist = [history(i, i, 5, T0 + dt.timedelta(minutes=59 if i < 4 else 60)) for i in range(1, 5)]
    hist.append(history(9, 1, 6, T0 + dt.timedelta(hours=5)))
    t = tables(spark, incidents=inc, status_history=hist)
    assert R.resolution_hours(t).collect()[0].hours == 0.3
    assert [tuple(r) for r in R.resolution_hours_by_category(t).collect()] == [(1, "Medical", 0.3)]
    assert R.resolution_hours(tables(spark)).collect()[0].hours == 0.0


def test_negative_durations_are_kept(spark):
    inc = [incident(1, created=T0 + dt.timedelta(hours=3)), incident(2)]
    hist = [history(1, 1, 5, T0), history(2, 2, 5, T0 + dt.timedelta(hours=2))]
    assert R.resolution_hours(tables(spark, incidents=inc, status_history=hist)).collect()[0].hours == -0.5


def test_dashboard_zero_fills(spark):
    rows = {(r.section, r.item_id, r.label): r.value for r in R.dashboard(tables(spark)).collect()}
    assert rows[("summary", None, "total")] == 0.0 and rows[("hours", None, "overall")] == 0.0
    assert rows[("category", 8, "Unused")] == 0.0


def test_range_keeps_empty_categories(spark):
    inc = [incident(1, category=1, created=dt.datetime(2026, 1, 31, 23, 59, 59)),
           incident(2, category=1, created=dt.datetime(2026, 2, 1, 0, 0, 0))]
    out = {r.category_id: r.n for r in R.count_by_category_in_range(
        tables(spark, incidents=inc), "2026-01-01", "2026-01-31").collect()}
    assert out[1] == 1 and out[2] == 0 and len(out) == 5


def test_density_floors_toward_minus_infinity(spark):
    inc = [incident(1, lat="-12.00050000", lon="0.00000000"), incident(2, lat="0.00100000", lon="-0.00000001"),
           incident(3, lat=None, lon="1")]
    out = sorted(tuple(r) for r in R.incident_density(tables(spark, incidents=inc), "0.001").collect())
    assert out == [(-12001, 0, 1), (1, -1, 1)]
    assert R.map_extent(tables(spark, incidents=[incident(1)])).count() == 0


def test_search_ignores_case_and_accents(spark):
    # Names and emails are made up for the test.
    users = [user(10, first="José", last="Núñez"), user(11, first="Mara", last="Lopez", email="m_l@x.test")]
    t = tables(spark, users=users, incidents=[incident(1, reporter=10), incident(2, reporter=11)])
    assert [r.id for r in I.search_by_reporter(t, "JOSE").collect()] == [1]
    assert [r.id for r in I.search_by_reporter(t, "j_se").collect()] == [1]
    assert [r.id for r in I.search_by_reporter(t, "nunez").collect()] == [1]
    assert {r.id for r in I.search_by_reporter(t, "%@x.test").collect()} == {2}
    assert I.search_by_reporter(t, "").count() == 2


def shorten_by_hand(text: str, n: int) -> str:
    if len(text) <= n + 5:
        return text
    cut = text[:n - 3]
    if " " in cut:
        cut = cut[:cut.rfind(" ")]
    return cut + "..."


def test_shorten_rule(spark):
    texts = ["a" * 65, "word " * 20, "x" * 70, "ab " + "y" * 80, " " * 70, "é" * 66 + " z"]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    out = [r[0] for r in df.select(shorten(df.s, 60)).collect()]
    assert out == [shorten_by_hand(s, 60) for s in texts]


def test_dense_ids_equal_global_rank(spark):
    df = spark.createDataFrame([(s, a, 100) for s in range(200, 0, -3) for a in (0, 1)], "seq long, aud int, b long")
    rows = dense_ids(df.repartition(5), ["seq", "aud"], "b").collect()
    got = sorted((r.seq, r.aud, r.id) for r in rows)
    want = [(s, a, 100 + i + 1) for i, (s, a) in enumerate(sorted((r.seq, r.aud) for r in rows))]
    assert got == want


def test_dossier_lists_are_ordered_and_never_null(spark):
    t = tables(spark, users=[user(10)], incidents=[incident(1), incident(2)],
               status_history=[history(3, 1, 1, T0 + dt.timedelta(hours=1)), history(2, 1, 5, T0),
                               history(4, 1, 99, T0)],
               referrals=[(1, 1, 1, 1, T0), (2, 1, 1, 0, T0 + dt.timedelta(hours=1))])
    rows = {r.id: r for r in I.incident_dossier(t).collect()}
    assert [e.id for e in rows[1].timeline] == [2, 3]
    assert [e.id for e in rows[1].referrals] == [2, 1]
    assert rows[2].evidence == [] and rows[2].chat == [] and rows[2].timeline == []
