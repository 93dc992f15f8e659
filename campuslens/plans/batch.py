"""Apply a whole batch of commands: decide every command and write every changed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.operators import accounts as A
from campuslens.operators import lifecycle as L
from campuslens.operators import notifications as N
from campuslens.schema import SCHEMAS
from campuslens.sources.io import write_changes
from campuslens.sources.tables import Tables

_DECISIONS = (
    ("report", L.register_incidents), ("panic", L.register_panic_alerts), ("set_status", L.change_status),
    ("refer", L.refer_incidents), ("reopen", L.reopen_incidents), ("rate", L.register_ratings),
    ("message", L.post_messages), ("evidence", L.register_evidence), ("sign_up", A.register_users),
    ("set_active", A.set_user_active_commands), ("profile", A.update_profiles_commands),
)
# Decisions that count only for what they change.
_QUIET_DECISIONS = (
    ("photo", A.set_profile_photos_commands), ("push_token", A.set_push_tokens_commands),
    ("mark_read", A.mark_notifications_read_commands),
)


def command_outcomes(t: Tables) -> DataFrame:
    """One row per distinct command: ``seq, kind, accepted, reason``.

    Kinds without a validation of their own (photos, tokens, read receipts,
    redemptions, unknown kinds) are accepted exactly when their required
    fields are present.
    """
    decided = [op(t).select("seq", F.lit(kind).alias("kind"), "accepted", "reason") for kind, op in _DECISIONS]
    kinds = [k for k, _ in _DECISIONS]
    rest = t.typed_commands().where(~F.col("kind").isin(*kinds)).select(
        "seq", "kind", F.col("valid").alias("accepted"), F.col("reject_reason").alias("reason"))
    return reduce(DataFrame.unionByName, decided + [rest])


def batch_changes(t: Tables) -> dict[str, dict[str, DataFrame]]:
    """Rows to append and tables to rewrite for a batch, grouped by write mode."""
    appends: dict[str, list[DataFrame]] = {}
    for changes in (L.register_incidents_changes(t), L.register_panic_alerts_changes(t),
                    L.register_ratings_changes(t), L.post_messages_changes(t),
                    L.register_evidence_changes(t), A.register_users_changes(t),
                    N.notifications_changes(t)):
        for name, df in changes.items():
            appends.setdefault(name, []).append(df)
    status = L.status_changes(t)
    for name in ("status_history", "referrals"):
        appends.setdefault(name, []).append(status[name])
    # Rewrites are chained so every change to a user lands in one snapshot.
    users = t
    for step in (A.set_user_active_changes, A.update_profiles_changes, A.set_profile_photos_changes,
                 A.set_push_tokens_changes):
        users = users.replace(users=step(users)["users"])
    rewrites = {"incidents": status["incidents"], "users": users.users,
                "notifications": A.mark_notifications_read_changes(t)["notifications"]}
    return {"append": {k: reduce(DataFrame.unionByName, v) for k, v in appends.items()},
            "overwrite": rewrites}


def changed_tables(t: Tables) -> dict[str, DataFrame]:
    """Every table that a batch changes, whole: its old rows, with changes, and the new ones."""
    changes = batch_changes(t)
    new, rewritten = changes["append"], changes["overwrite"]
    whole = {name: rewritten.get(name, t.table(name)).select(*SCHEMAS[name].fieldNames()) for name in {**new, **rewritten}}
    return {name: df.unionByName(new[name].select(*df.columns)) if name in new else df for name, df in whole.items()}


def apply_commands(t: Tables, dest: str) -> DataFrame:
    """Decide every command of the bundle and write the changed tables under ``dest``.

    Each changed table is written whole, so ``Tables(spark, dest)`` reads it as
    it is after the batch.  ``dest`` must not hold these tables yet: nothing is
    replaced, so a batch can't destroy the tables that it reads.  Every kind of
    command is decided once, and all tables derive from the stored decisions.
    Returns the outcomes, as written to ``dest/outcomes``; ``dest/outbox`` holds
    the pushes to send.
    """
    # The parsed feed feeds every decision; keep it for the duration of the run
    # (lost blocks are recomputed from the feed) instead of parsing it per kind.
    typed = t.typed_commands().persist()
    try:
        for kind, decide in _DECISIONS + _QUIET_DECISIONS:
            t.settle(decide, f"{dest}/decisions/{kind}")
        t.settle(N.notices, f"{dest}/notices")
        write_changes(changed_tables(t), dest, mode="error")
        N.push_outbox(t).write.parquet(f"{dest}/outbox")
        command_outcomes(t).write.parquet(f"{dest}/outcomes")
    finally:
        typed.unpersist()
    return t.spark.read.parquet(f"{dest}/outcomes")


def _apply_commands_sql() -> str:
    from campuslens.operators.accounts import REGISTER_USERS_SQL
    from campuslens.sources.commands import PARSE_COMMANDS_SQL, duck_commands_sql
    from campuslens.streaming.jobs import STREAM_INTAKE_SQL

    body = "CASE WHEN c.channel = 'web' THEN regexp_replace(c.body, '^\\s+|\\s+$', '', 'g') ELSE c.body END"
    ext = "lower(split_part(c.file_name, '.', -1))"
    return f"""
WITH p AS ({PARSE_COMMANDS_SQL}),
rate AS (
  SELECT c.seq, CASE WHEN NOT c.valid THEN p.reject_reason
      WHEN NOT (c.score BETWEEN 1 AND 5) THEN 'bad_score'
      WHEN i.id IS NULL THEN 'unknown_incident'
      WHEN c.incident_id IN (SELECT incident_id FROM ratings) THEN 'already_rated' END AS reason, c.incident_id
  FROM {duck_commands_sql("rate")} c JOIN p ON p.seq = c.seq LEFT JOIN incidents i ON i.id = c.incident_id),
rate_first AS (SELECT incident_id, min(seq) AS first FROM rate WHERE reason IS NULL GROUP BY incident_id)
SELECT seq, kind, accepted, reason FROM ({STREAM_INTAKE_SQL})
UNION ALL
SELECT r.seq, 'rate', coalesce(r.reason IS NULL AND r.seq = f.first, false),
  CASE WHEN r.reason IS NULL AND r.seq <> f.first THEN 'already_rated' ELSE r.reason END
FROM rate r LEFT JOIN rate_first f ON f.incident_id = r.incident_id
UNION ALL
SELECT seq, 'message', reason IS NULL, reason FROM (
  SELECT c.seq, CASE WHEN NOT c.valid THEN p.reject_reason
      WHEN NOT (length({body}) > 0) THEN 'empty_body'
      WHEN length({body}) > 255 THEN 'body_too_long'
      WHEN i.id IS NULL THEN 'unknown_incident'
      WHEN u.id IS NULL THEN 'unknown_user' END AS reason
  FROM {duck_commands_sql("message")} c JOIN p ON p.seq = c.seq
  LEFT JOIN incidents i ON i.id = c.incident_id LEFT JOIN users u ON u.id = c.actor_id)
UNION ALL
SELECT seq, 'evidence', reason IS NULL, reason FROM (
  SELECT c.seq, CASE WHEN NOT c.valid THEN p.reject_reason
      WHEN i.id IS NULL THEN 'unknown_incident'
      WHEN NOT (contains(c.file_name, '.') AND {ext} IN ('png', 'jpg', 'jpeg', 'gif', 'webp')) THEN 'not_an_image'
    END AS reason
  FROM {duck_commands_sql("evidence")} c JOIN p ON p.seq = c.seq LEFT JOIN incidents i ON i.id = c.incident_id)
UNION ALL
SELECT seq, 'sign_up', accepted, reason FROM ({REGISTER_USERS_SQL})
UNION ALL
SELECT seq, 'set_active', reason IS NULL, reason FROM (
  SELECT c.seq, CASE WHEN NOT c.valid THEN p.reject_reason WHEN c.actor_id = c.user_id THEN 'own_account' END AS reason
  FROM {duck_commands_sql("set_active")} c JOIN p ON p.seq = c.seq)
UNION ALL
SELECT seq, kind, valid, reject_reason FROM p
WHERE kind NOT IN ('report', 'panic', 'set_status', 'refer', 'reopen', 'rate', 'message', 'evidence',
                   'sign_up', 'set_active')
"""


APPLY_COMMANDS_SQL = _apply_commands_sql()
