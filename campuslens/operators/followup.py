"""Daily follow-up lists for the staff: reporters who wait for an answer, and overdue incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.time import whole_hours
from campuslens.schema import FINISHED
from campuslens.sources.tables import Tables

# The time that the overdue list looks back from unless told otherwise.
AS_OF = "2026-07-01 00:00:00"


def _is_open() -> Column:
    return ~F.coalesce(F.col("status_id").isin(*FINISHED), F.lit(False))


def awaiting_reply(t: Tables) -> DataFrame:
    """Open incidents whose reporter wrote last: ``incident_id, unanswered, waiting_since, last_message_id``.

    The last answer of each chat is an aggregate, and so are the reporter's
    messages after it, so that a very long chat is never sorted in one task.
    """
    waiting = t.incidents.where(_is_open()).select(F.col("id").alias("incident_id"), "reporter_id")
    chat = t.messages.join(waiting, "incident_id").select(
        "incident_id", F.struct("sent_at", "id").alias("at"),
        F.coalesce(F.col("author_id") == F.col("reporter_id"), F.lit(False)).alias("own"))
    answers = chat.where(~F.col("own")).groupBy("incident_id").agg(F.max("at").alias("answer"))
    return (chat.where("own").join(answers, "incident_id", "left")
            .where(F.col("answer").isNull() | (F.col("at") > F.col("answer")))
            .groupBy("incident_id").agg(F.count(F.lit(1)).alias("unanswered"), F.min("at").alias("first"), F.max("at").alias("last"))
            .select("incident_id", "unanswered", F.col("first.sent_at").alias("waiting_since"), F.col("last.id").alias("last_message_id")))


AWAITING_REPLY_SQL = """
WITH m AS (
  SELECT m.incident_id, m.id, m.sent_at, coalesce(m.author_id = i.reporter_id, false) AS own,
    sum(CASE WHEN coalesce(m.author_id = i.reporter_id, false) THEN 0 ELSE 1 END)
      OVER (PARTITION BY m.incident_id ORDER BY m.sent_at DESC, m.id DESC) AS later_answers
  FROM messages m JOIN incidents i ON i.id = m.incident_id WHERE i.status_id NOT IN (5, 6))
SELECT incident_id, count(*)::BIGINT AS unanswered, min(sent_at) AS waiting_since, arg_max(id, (sent_at, id)) AS last_message_id
FROM m WHERE later_answers = 0 GROUP BY incident_id
"""


def overdue_incidents(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Open incidents older than the target hours of their urgency at time ``as_of``.

    Columns ``id, description, urgency, status, created_at, target_hours,
    age_hours``; urgencies without a target have no overdue incidents.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    targets = t.urgency_targets.where("target_hours is not null")
    due = F.col("created_at") + F.make_dt_interval(hours=F.col("target_hours"))
    return (t.incidents.where(_is_open()).join(targets, "urgency_id").where(due < now)
            .join(t.dim("urgency").select(F.col("id").alias("urgency_id"), F.col("name").alias("urgency")), "urgency_id", "left")
            .join(t.dim("status").select(F.col("id").alias("status_id"), F.col("name").alias("status")), "status_id", "left")
            .select("id", "description", "urgency", "status", "created_at", "target_hours",
                    whole_hours(F.col("created_at"), now).alias("age_hours")))


OVERDUE_INCIDENTS_SQL = f"""
SELECT i.id, i.description, u.name AS urgency, s.name AS status, i.created_at, t.target_hours,
  date_sub('hour', i.created_at, TIMESTAMP '{AS_OF}') AS age_hours
FROM incidents i JOIN urgency_targets t ON t.urgency_id = i.urgency_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'urgency') u ON u.id = i.urgency_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status') s ON s.id = i.status_id
WHERE i.status_id NOT IN (5, 6) AND TIMESTAMP '{AS_OF}' - i.created_at > to_hours(t.target_hours)
"""
