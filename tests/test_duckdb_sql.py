"""Every query with equivalent DuckDB SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from campuslens.operators import accounts as A
from campuslens.operators import directory as D
from campuslens.operators import displays as V
from campuslens.operators import flow as W
from campuslens.operators import followup as U
from campuslens.operators import history as H
from campuslens.operators import incidents as I
from campuslens.operators import lifecycle as L
from campuslens.operators import notifications as N
from campuslens.operators import quality as Q
from campuslens.sources.io import SEED_CATALOGS_SQL, seed_catalogs
from campuslens.operators import reports as R
from campuslens.sources.commands import PARSE_COMMANDS_SQL, parse_commands
from campuslens.sources.tables import Tables
from tests.conftest import assert_same, duck

CASES = [
    (R.summary, R.SUMMARY_SQL),
    (R.first_resolution, R.FIRST_RESOLUTION_SQL),
    (R.resolution_hours, R.RESOLUTION_HOURS_SQL),
    (R.resolution_hours_by_category, R.RESOLUTION_HOURS_BY_CATEGORY_SQL),
    (R.count_by_category, R.COUNT_BY_CATEGORY_SQL),
    (R.count_by_urgency, R.COUNT_BY_URGENCY_SQL),
    (R.count_by_status, R.COUNT_BY_STATUS_SQL),
    (R.count_by_category_in_range, R.COUNT_BY_CATEGORY_IN_RANGE_SQL),
    (R.dashboard, R.DASHBOARD_SQL),
    (R.map_extent, R.MAP_EXTENT_SQL),
    (R.incident_density, R.INCIDENT_DENSITY_SQL),
    (R.map_points, R.MAP_POINTS_SQL),
    (R.geo_report, R.GEO_REPORT_SQL),
    (R.rated_resolutions, R.RATED_RESOLUTIONS_SQL),
    (R.ratings_by_area, R.RATINGS_BY_AREA_SQL),
    (R.reopen_rate, R.REOPEN_RATE_SQL),
    (R.response_time, R.RESPONSE_TIME_SQL),
    (R.staff_workload, R.STAFF_WORKLOAD_SQL),
    (D.active_catalog, D.ACTIVE_CATALOG_SQL),
    (D.active_locations, D.ACTIVE_LOCATIONS_SQL),
    (D.qr_locations, D.QR_LOCATIONS_SQL),
    (D.user_profiles, D.USER_PROFILES_SQL),
    (D.incident_ratings, D.INCIDENT_RATINGS_SQL),
    (D.incident_evidence, D.INCIDENT_EVIDENCE_SQL),
    (D.active_staff, D.ACTIVE_STAFF_SQL),
    (D.user_directory, D.USER_DIRECTORY_SQL),
    (D.account_access, D.ACCOUNT_ACCESS_SQL),
    (D.incident_recipients, D.INCIDENT_RECIPIENTS_SQL),
    (D.notification_inbox, D.NOTIFICATION_INBOX_SQL),
    (I.list_incidents, I.LIST_INCIDENTS_SQL),
    (I.filter_incidents, I.FILTER_INCIDENTS_SQL),
    (I.incidents_in_range, I.INCIDENTS_IN_RANGE_SQL),
    (I.search_by_reporter, I.SEARCH_BY_REPORTER_SQL),
    (I.reporter_history, I.REPORTER_HISTORY_SQL),
    (I.incident_detail, I.INCIDENT_DETAIL_SQL),
    (I.incidents_by_area, I.INCIDENTS_BY_AREA_SQL),
    (H.status_timeline, H.STATUS_TIMELINE_SQL),
    (H.status_tracking, H.STATUS_TRACKING_SQL),
    (H.referral_history, H.REFERRAL_HISTORY_SQL),
    (H.chat_thread, H.CHAT_THREAD_SQL),
    (H.current_status, H.CURRENT_STATUS_SQL),
    (H.status_drift, H.STATUS_DRIFT_SQL),
    (W.status_flow, W.STATUS_FLOW_SQL),
    (W.daily_backlog, W.DAILY_BACKLOG_SQL),
    (W.area_turnaround, W.AREA_TURNAROUND_SQL),
    (U.awaiting_reply, U.AWAITING_REPLY_SQL),
    (U.overdue_incidents, U.OVERDUE_INCIDENTS_SQL),
    (V.incident_detail_display, V.INCIDENT_DETAIL_DISPLAY_SQL),
    (V.rated_resolutions_display, V.RATED_RESOLUTIONS_DISPLAY_SQL),
    (V.user_directory_display, V.USER_DIRECTORY_DISPLAY_SQL),
    (lambda t: parse_commands(t.commands), PARSE_COMMANDS_SQL),
]

# Command operators: compared on the published columns.
COMMAND_CASES = [
    (L.change_status, ["seq", "accepted", "incident_id", "status_id", "actor_id", "comment"],
     L.CHANGE_STATUS_SQL),
    (L.refer_incidents, ["seq", "accepted", "incident_id", "area_id", "actor_id", "comment"],
     L.REFER_INCIDENTS_SQL),
    (L.reopen_incidents, ["seq", "accepted", "incident_id", "actor_id", "comment"], L.REOPEN_INCIDENTS_SQL),
    (L.register_panic_alerts, ["seq", "accepted", "reporter_id", "lat", "lon"], L.REGISTER_PANIC_ALERTS_SQL),
    (L.post_messages, ["seq", "accepted", "incident_id", "author_id", "body"], L.POST_MESSAGES_SQL),
    (L.register_evidence, ["seq", "accepted", "incident_id", "extension"], L.REGISTER_EVIDENCE_SQL),
    (L.register_ratings, ["seq", "accepted", "incident_id", "score", "comment"], L.REGISTER_RATINGS_SQL),
    (A.set_push_tokens, ["user_id", "push_token"], A.SET_PUSH_TOKENS_SQL),
    (A.set_user_active, ["user_id", "active"], A.SET_USER_ACTIVE_SQL),
    (A.mark_notifications_read, ["id", "is_read"], A.MARK_NOTIFICATIONS_READ_SQL),
    (A.update_profiles, ["user_id", "first_name", "last_name", "phone", "emergency_name", "emergency_phone"],
     A.UPDATE_PROFILES_SQL),
    (A.set_profile_photos, ["user_id", "extension"], A.SET_PROFILE_PHOTOS_SQL),
    (N.notify_staff, ["seq", "user_id", "is_read"], N.NOTIFY_STAFF_SQL),
    (I.incident_list_display, ["id", "short", "category", "urgency", "status", "reporter", "panic", "created"],
     I.INCIDENT_LIST_DISPLAY_SQL),
    (lambda t: seed_catalogs(t), ["catalog", "id", "name", "active"], SEED_CATALOGS_SQL),
    (L.register_incidents, ["seq", "accepted", "reporter_id", "category_id", "urgency_id", "location_id",
                            "created_at"], L.REGISTER_INCIDENTS_SQL),
    (N.notify_reporters, ["seq", "user_id", "event", "is_read"], N.NOTIFY_REPORTERS_SQL),
    (N.push_outbox, ["seq", "user_id", "audience", "token"], N.PUSH_OUTBOX_SQL),
    (R.admin_report, ["section", "ref_id", "label", "n", "hours", "description", "status", "score", "comment"],
     R.ADMIN_REPORT_SQL),
    (A.register_users, ["seq", "accepted", "reason"], A.REGISTER_USERS_SQL),
    (A.match_recovery_codes, ["seq", "user_id", "code_id", "outcome"], A.MATCH_RECOVERY_CODES_SQL),
    (Q.check_constraints, ["table", "rule", "id"], Q.CHECK_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ if c[0].__name__ != "<lambda>" else "parse_commands" for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, scale, op, sql):
    root = f"{data_dir}/{scale}"
    assert_same(op(Tables(spark, root)), duck(root), sql)


@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ if c[0].__name__ != "<lambda>" else "parse_commands" for c in CASES])
def test_odd_tables(spark, data_dir, op, sql):
    """The small tables with NULLs, repeated rows and repeated keys."""
    root = f"{data_dir}/odd"
    assert_same(op(Tables(spark, root)), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("op,cols,sql", COMMAND_CASES,
                         ids=[c[0].__name__ if c[0].__name__ != "<lambda>" else "seed_catalogs"
                              for c in COMMAND_CASES])
def test_commands_match_duckdb_sql(spark, data_dir, scale, op, cols, sql):
    root = f"{data_dir}/{scale}"
    assert_same(op(Tables(spark, root)).select(*cols), duck(root), sql)


def _plain(v):
    """Nested Spark rows and DuckDB dicts as comparable tuples."""
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dossier_matches_duckdb_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {r.id: _plain(r) for r in I.incident_dossier(Tables(spark, root)).collect()}
    cur = duck(root).execute(I.INCIDENT_DOSSIER_SQL)
    names = [d[0] for d in cur.description]
    want = {row[0]: _plain(dict(zip(names, row))) for row in cur.fetchall()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_export_matches_duckdb_sql(spark, data_dir, scale):
    """Documents are equal as parsed JSON (and, with these writers, also as text)."""
    import json
    import tempfile

    root = f"{data_dir}/{scale}"
    dest = tempfile.mkdtemp(prefix="run-") + "/docs"
    I.write_listing_json(Tables(spark, root), dest)
    got = {json.loads(r.value)["id"]: json.loads(r.value) for r in spark.read.text(dest).collect()}
    want = {k: json.loads(v) for k, v in duck(root).execute(I.EXPORT_INCIDENT_LIST_JSON_SQL).fetchall()}
    assert got == want
