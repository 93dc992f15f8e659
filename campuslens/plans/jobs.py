"""Runnable jobs: each takes a SparkSession and the folder holding the tables and
returns the job's result DataFrame with its published columns.

These are the entry points a scheduler or notebook calls; the operators they
wrap take a :class:`~campuslens.sources.tables.Tables` bundle instead, so they
also run on DataFrames from other sources or from a stream.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.operators import accounts as A
from campuslens.operators import archive as X
from campuslens.operators import directory as D
from campuslens.operators import displays as V
from campuslens.operators import flow as W
from campuslens.operators import followup as U
from campuslens.operators import history as H
from campuslens.operators import incidents as I
from campuslens.operators import insights as K
from campuslens.operators import lifecycle as L
from campuslens.operators import notifications as N
from campuslens.operators import personal as P
from campuslens.operators import quality as Q
from campuslens.operators import reports as R
from campuslens.operators import search as Y
from campuslens.operators import suggestions as G
from campuslens.operators.duplicates import duplicate_reports
from campuslens.operators.support import nearest_support
from campuslens.plans import batch as B
from campuslens.plans.commands import command_job, notice_job
from campuslens.plans.shaping import scratch_dir
from campuslens.sources import io as IO
from campuslens.sources.commands import parse_commands
from campuslens.sources.tables import Tables
from campuslens.streaming import escalations as E
from campuslens.streaming import jobs as S

log = logging.getLogger(__name__)


def on_folder(operator: Callable[..., DataFrame], *columns: str) -> Callable[..., DataFrame]:
    """The job that applies ``operator`` to the tables of a folder and returns its published ``columns`` (all if none are named).

    Further arguments go to the operator.
    """
    def job(spark: SparkSession, root: str, *args, **options) -> DataFrame:
        result = operator(Tables(spark, root), *args, **options)
        return result.select(*columns) if columns else result

    job.__name__, job.__doc__ = f"{operator.__name__}_job", operator.__doc__
    return job


# Reports ----------------------------------------------------------------------

summary_job = on_folder(R.summary)
first_resolution_job = on_folder(R.first_resolution)
resolution_hours_job = on_folder(R.resolution_hours)
resolution_hours_by_category_job = on_folder(R.resolution_hours_by_category)
count_by_category_job = on_folder(R.count_by_category)
count_by_urgency_job = on_folder(R.count_by_urgency)
count_by_status_job = on_folder(R.count_by_status)
count_by_category_in_range_job = on_folder(R.count_by_category_in_range)
dashboard_job = on_folder(R.dashboard)
admin_report_job = on_folder(R.admin_report)
map_extent_job = on_folder(R.map_extent)
incident_density_job = on_folder(R.incident_density)
map_points_job = on_folder(R.map_points)
geo_report_job = on_folder(R.geo_report)
rated_resolutions_job = on_folder(R.rated_resolutions)
ratings_by_area_job = on_folder(R.ratings_by_area)
reopen_rate_job = on_folder(R.reopen_rate)
response_time_job = on_folder(R.response_time)
staff_workload_job = on_folder(R.staff_workload)
status_flow_job = on_folder(W.status_flow)
daily_backlog_job = on_folder(W.daily_backlog)
area_turnaround_job = on_folder(W.area_turnaround)
recurring_faults_job = on_folder(K.recurring_faults)
resolution_outlook_job = on_folder(K.resolution_outlook)
publish_open_data_job = on_folder(K.publish_open_data)

# Follow-up -----------------------------------------------------------------------

awaiting_reply_job = on_folder(U.awaiting_reply)
overdue_incidents_job = on_folder(U.overdue_incidents)
missed_notifications_job = on_folder(K.missed_notifications)
duplicate_reports_job = on_folder(duplicate_reports)


def suggest_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Suggest categories, after reporting how often suggestions are right on incidents set aside."""
    t = Tables(spark, root)
    measured = G.suggestion_accuracy(t).first()
    log.info("suggested categories are right for %d of %d incidents set aside", measured.right, measured.held_out)
    return G.suggest_category(t)


def search_incidents_job(spark: SparkSession, root: str, search: str = Y.SEARCH, top: int = Y.TOP, index: str | None = None) -> DataFrame:
    """Index everything written about incidents in ``index``, a new folder, and rank them for a search text."""
    index = index or scratch_dir(spark, "search")
    Y.build_index(Tables(spark, root), index)
    return Y.search_index(spark, index, search, top)


def archive_incidents_job(spark: SparkSession, root: str, archive: str | None = None, live: str | None = None,
                          before: str = X.BEFORE) -> DataFrame:
    """Move long-finished incidents to ``archive`` and write the live tables without them to ``live``, a new folder.

    Without these, both are new folders under the shared checkpoint folder.
    """
    return X.archive_incidents(Tables(spark, root), archive or scratch_dir(spark, "archive"), live or scratch_dir(spark, "live"), before)


def personal_data_export_job(spark: SparkSession, root: str, dest: str | None = None, user_ids=None) -> DataFrame:
    """Write everything stored about each person (or those in ``user_ids``) to ``dest``, a new folder, and list it.

    Without ``dest``, a new folder under the shared checkpoint folder.
    """
    return P.personal_data_export(Tables(spark, root), dest or scratch_dir(spark, "personal-data"), user_ids)


nearest_support_job = on_folder(nearest_support)

# Catalogs, places and people ----------------------------------------------------

active_catalog_job = on_folder(D.active_catalog)
active_locations_job = on_folder(D.active_locations)
qr_locations_job = on_folder(D.qr_locations)
user_profiles_job = on_folder(D.user_profiles)
incident_ratings_job = on_folder(D.incident_ratings)
incident_evidence_job = on_folder(D.incident_evidence)
active_staff_job = on_folder(D.active_staff)
user_directory_job = on_folder(D.user_directory)
account_access_job = on_folder(D.account_access)
incident_recipients_job = on_folder(D.incident_recipients)
notification_inbox_job = on_folder(D.notification_inbox)


# Listings and histories ---------------------------------------------------------

list_incidents_job = on_folder(I.list_incidents)
filter_incidents_job = on_folder(I.filter_incidents)
incidents_in_range_job = on_folder(I.incidents_in_range)
search_by_reporter_job = on_folder(I.search_by_reporter)
reporter_history_job = on_folder(I.reporter_history)
incident_detail_job = on_folder(I.incident_detail)
incidents_by_area_job = on_folder(I.incidents_by_area)
incident_list_display_job = on_folder(I.incident_list_display)
incident_detail_display_job = on_folder(V.incident_detail_display)
rated_resolutions_display_job = on_folder(V.rated_resolutions_display)
user_directory_display_job = on_folder(V.user_directory_display)


def export_incident_list_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the listing as JSON lines under the shared checkpoint folder and read the documents back."""
    dest = scratch_dir(spark, "incident_list_json")
    I.write_listing_json(Tables(spark, root), dest)
    docs = spark.read.text(dest)
    return docs.select(F.get_json_object("value", "$.id").cast("long").alias("id"), F.col("value").alias("json"))


incident_dossier_job = on_folder(I.incident_dossier)
status_timeline_job = on_folder(H.status_timeline)
status_tracking_job = on_folder(H.status_tracking)
referral_history_job = on_folder(H.referral_history)
chat_thread_job = on_folder(H.chat_thread)
current_status_job = on_folder(H.current_status)
status_drift_job = on_folder(H.status_drift)


# Command batches ------------------------------------------------------------------

def parse_commands_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_commands(Tables(spark, root).commands)


register_incidents_job = command_job(
    "report", L.register_incidents, L.register_incidents_changes,
    "seq", "accepted", "reporter_id", "category_id", "urgency_id", "location_id", "created_at")
register_panic_alerts_job = command_job(
    "panic", L.register_panic_alerts, L.register_panic_alerts_changes, "seq", "accepted", "reporter_id", "lat", "lon")
change_status_job = command_job(
    "set_status", L.change_status, lambda t: L.status_changes(t, ("set_status",)),
    "seq", "accepted", "incident_id", "status_id", "actor_id", "comment")
refer_incidents_job = command_job(
    "refer", L.refer_incidents, lambda t: L.status_changes(t, ("refer",)),
    "seq", "accepted", "incident_id", "area_id", "actor_id", "comment")
reopen_incidents_job = command_job(
    "reopen", L.reopen_incidents, lambda t: L.status_changes(t, ("reopen",)), "seq", "accepted", "incident_id", "actor_id", "comment")
register_ratings_job = command_job(
    "rate", L.register_ratings, L.register_ratings_changes, "seq", "accepted", "incident_id", "score", "comment")
post_messages_job = command_job(
    "message", L.post_messages, L.post_messages_changes, "seq", "accepted", "incident_id", "author_id", "body")
register_evidence_job = command_job(
    "evidence", L.register_evidence, L.register_evidence_changes, "seq", "accepted", "incident_id", "extension")
register_users_job = command_job("sign_up", A.register_users, A.register_users_changes, "seq", "accepted", "reason")
set_user_active_job = command_job(
    "set_active", A.set_user_active_commands, A.set_user_active_changes, "user_id", "active", result=A.set_user_active)
update_profiles_job = command_job(
    "profile", A.update_profiles_commands, A.update_profiles_changes, "user_id", *A.PROFILE_FIELDS, result=A.update_profiles)
set_profile_photos_job = command_job(
    "photo", A.set_profile_photos_commands, A.set_profile_photos_changes, "user_id", "extension", result=A.set_profile_photos)
set_push_tokens_job = command_job(
    "push_token", A.set_push_tokens_commands, A.set_push_tokens_changes, "user_id", "push_token", result=A.set_push_tokens)
mark_notifications_read_job = command_job(
    "mark_read", A.mark_notifications_read_commands, A.mark_notifications_read_changes, "id", "is_read", result=A.mark_notifications_read)
notify_reporters_job = notice_job(N.NOTIFYING, "reporter", "seq", "user_id", "event", "is_read")
notify_staff_job = notice_job(("panic",), "staff", "seq", "user_id", "is_read")
push_outbox_job = notice_job(N.NOTIFYING, None, "seq", "user_id", "audience", "token")
match_recovery_codes_job = on_folder(A.match_recovery_codes)


# Loading, quality and exports ------------------------------------------------------

def load_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw tables into typed tables under the shared checkpoint folder."""
    return IO.load_tables(spark, root, scratch_dir(spark, "tables"))


def seed_catalogs_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the five catalogs as tables under the shared checkpoint folder."""
    return IO.seed_catalogs(Tables(spark, root), scratch_dir(spark, "catalogs"))


def apply_commands_job(spark: SparkSession, root: str) -> DataFrame:
    """Decide the whole command feed and write every changed table under the shared checkpoint folder."""
    return B.apply_commands(Tables(spark, root), scratch_dir(spark, "applied"))


check_constraints_job = on_folder(Q.check_constraints)


# Streams ------------------------------------------------------------------------
#
# Each job streams one table of ``root`` from the start (available-now
# trigger) into a fresh folder under the shared checkpoint folder, then
# returns the result as a batch DataFrame.

def stream_status_job(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "stream_status")
    S.start_status_stream(spark, root, f"{work}/out", f"{work}/checkpoint")
    return S.read_current_status(spark, f"{work}/out")


def stream_chat_job(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "stream_chat")
    S.start_chat_stream(spark, root, root, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select(
        "id", "incident_id", "author", "author_role", "body", "sent_text")


def stream_intake_job(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "stream_intake")
    S.start_intake_stream(spark, root, root, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out/results").select("seq", "kind", "accepted", "reason")


def stream_escalations_job(spark: SparkSession, root: str, minutes: int = E.MINUTES) -> DataFrame:
    work = scratch_dir(spark, "stream_escalations")
    E.start_escalation_stream(spark, root, f"{work}/out", f"{work}/checkpoint", minutes)
    return E.read_escalations(spark, f"{work}/out")


def stream_notifications_job(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "stream_notifications")
    S.start_notification_stream(spark, root, root, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out/notifications").select(
        "seq", "user_id", "audience", "event", "is_read", "body", "created_at")
