"""Status history views, current status, referrals and chat threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.text import full_name
from campuslens.operators.incidents import chat_rows, restrict
from campuslens.sources.tables import Tables


def current_status(t: Tables, history: DataFrame | None = None) -> DataFrame:
    """Each incident's status from its last-written history row: ``incident_id, status_id, history_id``.

    Write order is the row id, not ``changed_at``.  ``max_by`` is an ordinary
    aggregate, so each task keeps one row per incident before the shuffle and
    an incident holding a large share of the history costs no more than any
    other; a window function would sort all of its rows in one task instead.
    """
    h = history if history is not None else t.status_history
    # Fixed-width buffers keep this a hash aggregate.
    return (h.groupBy("incident_id")
            .agg(F.max_by("status_id", "id").alias("status_id"), F.max("id").alias("history_id")))


CURRENT_STATUS_SQL = """
SELECT incident_id, arg_max(status_id, id) AS status_id, max(id) AS history_id
FROM status_history GROUP BY incident_id
"""


def status_drift(t: Tables) -> DataFrame:
    """Incidents whose stored status differs from their last history row, or that have none.

    Columns ``id, stored_status_id, history_status_id``.
    """
    last = current_status(t).select(F.col("incident_id").alias("id"),
                                    F.col("status_id").alias("history_status_id"))
    return (t.incidents.select("id", F.col("status_id").alias("stored_status_id"))
            .join(last, "id", "left")
            .where(F.col("history_status_id").isNull()
                   | (F.col("stored_status_id") != F.col("history_status_id")))
            .select("id", "stored_status_id", "history_status_id"))


STATUS_DRIFT_SQL = """
WITH last AS (SELECT incident_id, arg_max(status_id, id) AS s FROM status_history GROUP BY incident_id)
SELECT i.id, i.status_id AS stored_status_id, last.s AS history_status_id
FROM incidents i LEFT JOIN last ON last.incident_id = i.id
WHERE last.s IS NULL OR last.s <> i.status_id
"""


def status_timeline(t: Tables, ids=None) -> DataFrame:
    """History rows with status, area and actor names, in time order per incident.

    Columns ``id, incident_id, status, area, actor, comment, changed_at``.
    The final sort range-partitions on (incident, time, id), so the rows of a
    busy incident are spread over several tasks rather than one.
    """
    h = restrict(t.status_history, "incident_id", ids)
    actors = t.users.select(F.col("id").alias("actor_id"), full_name().alias("actor"))
    return (h.join(t.dim("status").select(F.col("id").alias("status_id"), F.col("name").alias("status")),
                   "status_id")
            .join(t.dim("area").select(F.col("id").alias("area_id"), F.col("name").alias("area")),
                  "area_id", "left")
            .join(actors, "actor_id", "left")
            .orderBy("incident_id", "changed_at", "id")
            .select("id", "incident_id", "status", "area", "actor", "comment", "changed_at"))


STATUS_TIMELINE_SQL = """
SELECT h.id, h.incident_id, s.name AS status, a.name AS area,
  u.first_name || ' ' || u.last_name AS actor, h.comment, h.changed_at
FROM status_history h
JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status') s ON s.id = h.status_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'area') a ON a.id = h.area_id
LEFT JOIN users u ON u.id = h.actor_id
"""


def status_tracking(t: Tables, ids=None) -> DataFrame:
    """The reporter's view of the history, with ids and ``''`` instead of NULLs; no actor.

    Columns ``id, incident_id, status_id, status, area_id, area, comment, changed_at``.
    """
    h = restrict(t.status_history, "incident_id", ids)
    return (h.join(t.dim("status").select(F.col("id").alias("status_id"), F.col("name").alias("status")),
                   "status_id")
            .join(t.dim("area").select(F.col("id").alias("area_id"), F.col("name").alias("area")),
                  "area_id", "left")
            .orderBy("incident_id", "changed_at", "id")
            .select("id", "incident_id", "status_id", "status",
                    F.coalesce("area_id", F.lit(0).cast("long")).alias("area_id"),
                    F.coalesce("area", F.lit("")).alias("area"),
                    F.coalesce("comment", F.lit("")).alias("comment"),
                    "changed_at"))


STATUS_TRACKING_SQL = """
SELECT h.id, h.incident_id, h.status_id, s.name AS status, coalesce(h.area_id, 0)::BIGINT AS area_id,
  coalesce(a.name, '') AS area, coalesce(h.comment, '') AS comment, h.changed_at
FROM status_history h
JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status') s ON s.id = h.status_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'area') a ON a.id = h.area_id
"""


def referral_history(t: Tables, ids=None) -> DataFrame:
    """Every referral with its area name, repeats kept: ``id, incident_id, area, referred_at``."""
    r = restrict(t.referrals, "incident_id", ids)
    return (r.join(t.dim("area").select(F.col("id").alias("area_id"), F.col("name").alias("area")),
                   "area_id")
            .orderBy("incident_id", F.desc("referred_at"), F.desc("id"))
            .select("id", "incident_id", "area", "referred_at"))


REFERRAL_HISTORY_SQL = """
SELECT r.id, r.incident_id, a.name AS area, r.referred_at
FROM referrals r JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'area') a ON a.id = r.area_id
"""


def chat_thread(t: Tables, ids=None) -> DataFrame:
    """Chat messages with author name and role, oldest first per incident.

    Columns ``id, incident_id, author_id, body, sent_at, author, author_role``;
    authors who are missing or have no known role drop out.
    """
    m = restrict(t.messages, "incident_id", ids)
    return (chat_rows(t, m)
            .orderBy("incident_id", "sent_at", "id")
            .select("id", "incident_id", "author_id", "body", "sent_at", "author", "author_role"))


CHAT_THREAD_SQL = """
SELECT m.id, m.incident_id, m.author_id, m.body, m.sent_at,
  u.first_name || ' ' || u.last_name AS author, r.name AS author_role
FROM messages m JOIN users u ON u.id = m.author_id
JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'role') r ON r.id = u.role_id
"""
