"""Notification feeds derived from accepted commands: reporter inbox rows, staff
fan-out for panic alerts, and the push outbox.  Nothing is delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.operators import lifecycle as L
from campuslens.operators.directory import active_staff
from campuslens.plans.shaping import dense_ids
from campuslens.schema import STAFF_ROLES
from campuslens.sources.commands import duck_commands_sql
from campuslens.sources.tables import Tables, per_bundle

# Inbox texts.  The incident id is filled in with %d.
REPORT_RECEIVED = "Thank you. We have your report and will look at it soon."
ALERT_RECEIVED = "Your alarm reached the duty staff. Stay where you are safe."
STATUS_CHANGED = "News on incident #%d, which is now: %s"
REFERRED = "Incident #%d has a new team working on it."
NEW_MESSAGE = "You have a chat message about incident #%d."
STAFF_ALERT = "Alarm #%d: someone on campus needs help now."
# Push titles.
PUSH_TITLE = "Incident update"
STAFF_PUSH_TITLE = "URGENT emergency alert"


def _reporter_of(t: Tables) -> DataFrame:
    return t.incidents.select(F.col("id").alias("incident_id"), F.col("reporter_id").alias("user_id"))


# Command kinds that notify the reporter.
NOTIFYING = ("report", "panic", "set_status", "refer", "message")


def _statuses(t: Tables) -> DataFrame:
    return t.dim("status").select(F.col("id").alias("status_id"),
                                  F.when(F.col("active") == 1, F.col("name")).otherwise(F.lit("")).alias("_status_name"))


def _events(t: Tables, kind: str) -> DataFrame:
    """Accepted commands of one kind that notify a reporter: ``seq, at, user_id, event, body``."""
    if kind in ("report", "panic"):
        decide, text = (L.register_incidents, REPORT_RECEIVED) if kind == "report" else (L.register_panic_alerts, ALERT_RECEIVED)
        return decide(t).where("accepted").select(
            "seq", "at", F.col("reporter_id").alias("user_id"), F.lit(kind).alias("event"), F.lit(text).alias("body"))
    incident, author = F.col("incident_id"), F.lit(None).cast("long")
    if kind == "set_status":
        rows = L.change_status(t).where("accepted").join(_statuses(t), "status_id", "left")
        body = F.format_string(STATUS_CHANGED, incident, F.coalesce("_status_name", F.lit("")))
    elif kind == "refer":
        rows, body = L.refer_incidents(t).where("accepted"), F.format_string(REFERRED, incident)
    else:
        rows, body = L.post_messages(t).where(F.col("accepted") & (F.col("channel") == "web")), F.format_string(NEW_MESSAGE, incident)
        author = F.col("author_id")
    return (rows.select("seq", "at", "incident_id", author.alias("author_id"), F.lit(kind).alias("event"), body.alias("body"))
            .join(_reporter_of(t), "incident_id")
            .where(F.col("author_id").isNull() | (F.col("author_id") != F.col("user_id")))
            .select("seq", "at", "user_id", "event", "body"))


@per_bundle
def notify_reporters(t: Tables, kinds: tuple[str, ...] = NOTIFYING) -> DataFrame:
    """One unread notification for the reporter per qualifying accepted command of ``kinds``.

    Columns ``seq, user_id, event, is_read, body, created_at``.  Reports and
    panic alerts notify their author; status changes and referrals notify the
    incident's reporter; web messages notify the reporter unless the reporter
    wrote them.  Inactive reporters are notified too.
    """
    return reduce(DataFrame.unionByName, [_events(t, kind) for kind in kinds]).select(
        "seq", "user_id", "event", F.lit(0).alias("is_read"), "body", F.col("at").alias("created_at"))


def notify_staff(t: Tables, roles=STAFF_ROLES) -> DataFrame:
    """One notification per accepted panic alert and active staff member.

    Columns ``seq, user_id, is_read, body, created_at``.  The output is
    inherently one row per (alert, staff member) pair.
    """
    alerts = L.register_panic_alerts(t).where("accepted").select("seq", "at")
    staff = active_staff(t, roles).select(F.col("id").alias("user_id"))
    return (alerts.crossJoin(staff)
            .select("seq", "user_id", F.lit(0).alias("is_read"),
                    F.format_string(STAFF_ALERT, F.col("seq")).alias("body"), F.col("at").alias("created_at")))


@per_bundle
def notices(t: Tables, kinds: tuple[str, ...] = NOTIFYING, audience: str | None = None) -> DataFrame:
    """New notifications for reporters and staff, or one ``audience`` of these.

    Columns ``seq, user_id, audience, event, is_read, title, body, created_at``.
    """
    parts = []
    if audience != "staff":
        parts.append(notify_reporters(t, kinds).withColumns({"audience": F.lit("reporter"), "title": F.lit(PUSH_TITLE)}))
    if audience != "reporter" and "panic" in kinds:
        parts.append(notify_staff(t).withColumns({"audience": F.lit("staff"), "title": F.lit(STAFF_PUSH_TITLE), "event": F.lit("panic")}))
    return reduce(DataFrame.unionByName, parts).select("seq", "user_id", "audience", "event", "is_read", "title", "body", "created_at")


def notification_rows(t: Tables, told: DataFrame) -> dict[str, DataFrame]:
    """New ``notifications`` rows for ``notices``, with dense ids after the current maximum."""
    with_base = told.withColumn("_base", L.next_id_base(t.id_source("notifications")))
    return {"notifications": dense_ids(with_base, ["seq", "audience", "user_id"], "_base")
            .select("id", "user_id", "body", "created_at", "is_read")}


def notifications_changes(t: Tables) -> dict[str, DataFrame]:
    """New ``notifications`` rows for everything that a batch of commands tells reporters and staff."""
    return notification_rows(t, notices(t))


def outbox(t: Tables, told: DataFrame) -> DataFrame:
    """Pushes to send for ``notices``: ``seq, user_id, audience, token, title, body``.

    Only recipients with a push token that is neither NULL nor empty get a row.
    """
    tokens = t.users.where(F.length("push_token") > 0).select(F.col("id").alias("user_id"),
                                                              F.col("push_token").alias("token"))
    return told.join(tokens, "user_id").select("seq", "user_id", "audience", "token", "title", "body")


def push_outbox(t: Tables) -> DataFrame:
    """Pushes to send for everything that a batch of commands tells reporters and staff."""
    return outbox(t, notices(t))


# Equivalent DuckDB SQL, written from the rules above without the Spark code; the tests compare both.

NOTIFY_STAFF_SQL = f"""
SELECT c.seq, s.id AS user_id, 0 AS is_read
FROM {duck_commands_sql("panic")} c
JOIN users a ON a.id = c.actor_id
CROSS JOIN (SELECT id FROM users WHERE role_id IN (3, 4) AND active = 1) s
WHERE c.valid
"""

NOTIFY_REPORTERS_SQL = f"""
SELECT seq, reporter_id AS user_id, 'report' AS event, 0 AS is_read FROM ({L.REGISTER_INCIDENTS_SQL}) WHERE accepted
UNION ALL
SELECT seq, reporter_id, 'panic', 0 FROM ({L.REGISTER_PANIC_ALERTS_SQL}) WHERE accepted
UNION ALL
SELECT s.seq, i.reporter_id, 'set_status', 0 FROM ({L.CHANGE_STATUS_SQL}) s
  JOIN incidents i ON i.id = s.incident_id WHERE s.accepted
UNION ALL
SELECT r.seq, i.reporter_id, 'refer', 0 FROM ({L.REFER_INCIDENTS_SQL}) r
  JOIN incidents i ON i.id = r.incident_id WHERE r.accepted
UNION ALL
SELECT m.seq, i.reporter_id, 'message', 0 FROM ({L.POST_MESSAGES_SQL}) m
  JOIN incidents i ON i.id = m.incident_id
  JOIN (SELECT DISTINCT seq, channel FROM commands) c ON c.seq = m.seq
  WHERE m.accepted AND c.channel = 'web' AND m.author_id <> i.reporter_id
"""

PUSH_OUTBOX_SQL = f"""
SELECT n.seq, n.user_id, n.audience, u.push_token AS token
FROM (SELECT seq, user_id, 'reporter' AS audience FROM ({NOTIFY_REPORTERS_SQL})
      UNION ALL SELECT seq, user_id, 'staff' FROM ({NOTIFY_STAFF_SQL})) n
JOIN users u ON u.id = n.user_id
WHERE length(u.push_token) > 0
"""
