"""Validated batches of lifecycle commands: reports, panic alerts, status changes,
referrals, reopenings, ratings, chat messages and evidence.

Each operator returns one row per distinct command of its kind with an
``accepted`` flag and the typed fields (NULL when rejected), plus a
``reason`` for rejects.  The ``*_changes`` functions derive the rows to
append or rewrite from the accepted commands; ids of new rows are the
table's current maximum id plus the command's ``seq``, so reruns produce the
same ids and no global window is needed.

Existence checks are joins against the target tables.  Commands are few
compared with the tables, and a third of them may name one busy incident;
adaptive execution splits such a hot partition of a sort-merge join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.text import blank_to_null, image_extension, loose, stored_file_name, strip_ws
from campuslens.schema import (
    CRITICAL_URGENCY,
    EMERGENCY_CATEGORY,
    REFERRED,
    REGISTERED,
    REOPENED,
)
from campuslens.sources.commands import duck_commands_sql
from campuslens.sources.tables import Tables, per_bundle

# Description stored with a panic alert.
PANIC_DESCRIPTION = "Emergency alert raised with the panic button"
# Longest chat message body, in characters.
MAX_BODY = 255
REPORTED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def commands_of(t: Tables, kind: str) -> DataFrame:
    """Typed, deduplicated commands of one kind."""
    return t.typed_commands().where(F.col("kind") == kind)


def _flag_known(df: DataFrame, col: str, parents: DataFrame, flag: str, unique: bool = True) -> DataFrame:
    """Add boolean ``flag``: ``col`` names a row of ``parents`` (one-column id frame).

    Parent ids are unique keys, so they are joined as they are; pass
    ``unique=False`` for a column that may repeat, which is reduced first.
    The parent table is first cut down to the ids the commands name (a semi
    join with their distinct ids, which Spark broadcasts when that set is
    small), so a batch of commands never shuffles a whole large table.
    """
    keys = parents.select(F.col(parents.columns[0]).alias(col))
    wanted = df.select(col).where(F.col(col).isNotNull()).distinct()
    keys = keys.join(wanted, col, "left_semi")
    if not unique:
        keys = keys.distinct()
    keys = keys.withColumn(flag, F.lit(True))
    return df.join(keys, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _decide(df: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    """Set ``reason`` to the first failed check (in order) and ``accepted`` when none fails."""
    reason = F.when(~F.col("valid"), F.col("reject_reason"))
    for ok, why in checks:
        reason = reason.when(~ok, F.lit(why))
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def _null_unless_accepted(fields: list[str]) -> list[Column]:
    return [F.when(F.col("accepted"), F.col(f)).alias(f) for f in fields]


def _incident_ids(t: Tables) -> DataFrame:
    return t.incidents.select("id")


def _user_ids(t: Tables) -> DataFrame:
    return t.users.select("id")


def next_id_base(table: DataFrame) -> Column:
    """The table's largest id (0 when empty), as a scalar subquery Spark evaluates once."""
    return table.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()


def _with_new_ids(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Give ``rows`` ids after the table's largest: base + ``seq``.

    The base is a scalar subquery, so nothing passes through the driver and
    no row is paired with another.
    """
    return rows.withColumn("id", next_id_base(table) + F.col("seq"))


def _name_ids(t: Tables, kind: str) -> DataFrame:
    """Lowest catalog id per name, comparing names loosely; inactive rows included.

    No larger than the catalog, which is broadcast once its size is checked.
    """
    names = (t.catalog(kind).groupBy(loose(F.col("name")).alias("_name"))
             .agg(F.min("id").alias(f"{kind}_id")))
    return names


# ---------------------------------------------------------------- reports

@per_bundle
def register_incidents(t: Tables) -> DataFrame:
    """Validate report commands.

    Columns ``seq, accepted, reporter_id, category_id, urgency_id, location_id,
    created_at, reason``.  Category and urgency resolve by name (lowest id of
    equal names, inactive ones too; unknown names give NULL); ``created_at``
    is the client's ``reported_at`` when given, else the server time.
    """
    c = commands_of(t, "report")
    c = _flag_known(c, "actor_id", _user_ids(t), "_user_ok")
    c = _flag_known(c, "location_id", t.places().select("id"), "_loc_ok")
    c = (c.join(_name_ids(t, "category"), loose(F.col("category_name")) == F.col("_name"), "left")
         .drop("_name")
         .join(_name_ids(t, "urgency"), loose(F.col("urgency_name")) == F.col("_name"), "left")
         .drop("_name"))
    reported = F.when(F.col("reported_at").rlike(REPORTED_AT_PATTERN),
                      F.col("reported_at").try_cast("timestamp_ntz"))
    c = c.withColumn("_reported", reported)
    c = _decide(c, [
        (F.col("_user_ok"), "unknown_user"),
        (F.col("location_id").isNull() | F.col("_loc_ok"), "unknown_location"),
        (F.col("reported_at").isNull() | F.col("_reported").isNotNull(), "bad_reported_at"),
    ])
    c = (c.withColumn("reporter_id", F.col("actor_id"))
         .withColumn("created_at", F.coalesce(F.col("_reported"), F.col("at"))))
    return c.select("seq", "accepted",
                    *_null_unless_accepted(["reporter_id", "category_id", "urgency_id",
                                            "location_id", "created_at"]),
                    "reason", "at", "description", "lat", "lon")


def _new_incidents(t: Tables, accepted: DataFrame) -> DataFrame:
    rows = accepted.select(
        "seq", "description", "category_id", "urgency_id",
        F.lit(REGISTERED).cast("long").alias("status_id"), "reporter_id", "location_id",
        "lat", "lon", "is_panic", "created_at", F.col("at").alias("updated_at"))
    return _with_new_ids(rows, t.id_source("incidents"))


def _first_history(t: Tables, incidents: DataFrame) -> DataFrame:
    rows = incidents.select(
        "seq", F.col("id").alias("incident_id"), F.lit(REGISTERED).cast("long").alias("status_id"),
        F.lit(None).cast("long").alias("area_id"), F.col("reporter_id").alias("actor_id"),
        F.lit(None).cast("string").alias("comment"), F.col("updated_at").alias("changed_at"))
    return _with_new_ids(rows, t.id_source("status_history"))


def register_incidents_changes(t: Tables) -> dict[str, DataFrame]:
    """New ``incidents`` rows and their first ``status_history`` rows (at server time)."""
    acc = register_incidents(t).where("accepted").withColumn("is_panic", F.lit(0))
    inc = _new_incidents(t, acc)
    return {"incidents": inc.drop("seq"), "status_history": _first_history(t, inc).drop("seq")}


# ---------------------------------------------------------------- panic alerts

@per_bundle
def register_panic_alerts(t: Tables) -> DataFrame:
    """Validate panic commands: ``seq, accepted, reporter_id, lat, lon, reason``."""
    c = _flag_known(commands_of(t, "panic"), "actor_id", _user_ids(t), "_user_ok")
    c = _decide(c, [(F.col("_user_ok"), "unknown_user")]).withColumn("reporter_id", F.col("actor_id"))
    return c.select("seq", "accepted", *_null_unless_accepted(["reporter_id", "lat", "lon"]),
                    "reason", "at")


def register_panic_alerts_changes(t: Tables) -> dict[str, DataFrame]:
    """Critical incidents (emergency category, critical urgency, panic flag) and their history rows."""
    acc = (register_panic_alerts(t).where("accepted")
           .withColumn("description", F.lit(PANIC_DESCRIPTION))
           .withColumn("category_id", F.lit(EMERGENCY_CATEGORY).cast("long"))
           .withColumn("urgency_id", F.lit(CRITICAL_URGENCY).cast("long"))
           .withColumn("location_id", F.lit(None).cast("long"))
           .withColumn("is_panic", F.lit(1))
           .withColumn("created_at", F.col("at")))
    inc = _new_incidents(t, acc)
    return {"incidents": inc.drop("seq"), "status_history": _first_history(t, inc).drop("seq")}


# ---------------------------------------------------------------- status changes

@per_bundle
def change_status(t: Tables) -> DataFrame:
    """Validate status changes: ``seq, accepted, incident_id, status_id, actor_id, comment, reason``.

    Any transition is allowed, repeats included; the comment is stripped and
    empty becomes NULL.
    """
    c = _flag_known(commands_of(t, "set_status"), "incident_id", _incident_ids(t), "_inc_ok")
    c = _flag_known(c, "status_id", t.dim("status").select("id"), "_status_ok")
    c = _decide(c, [(F.col("_inc_ok"), "unknown_incident"), (F.col("_status_ok"), "unknown_status")])
    c = c.withColumn("comment", blank_to_null(F.col("comment")))
    return c.select("seq", "accepted",
                    *_null_unless_accepted(["incident_id", "status_id", "actor_id", "comment"]),
                    "reason", "at")


@per_bundle
def refer_incidents(t: Tables) -> DataFrame:
    """Validate referrals: ``seq, accepted, incident_id, area_id, actor_id, comment, reason``.

    Inactive areas are known; referring again to one area is accepted.
    """
    c = _flag_known(commands_of(t, "refer"), "incident_id", _incident_ids(t), "_inc_ok")
    c = _flag_known(c, "area_id", t.dim("area").select("id"), "_area_ok")
    c = _decide(c, [(F.col("_inc_ok"), "unknown_incident"), (F.col("_area_ok"), "unknown_area")])
    c = c.withColumn("comment", blank_to_null(F.col("comment")))
    return c.select("seq", "accepted",
                    *_null_unless_accepted(["incident_id", "area_id", "actor_id", "comment"]),
                    "reason", "at")


@per_bundle
def reopen_incidents(t: Tables) -> DataFrame:
    """Validate reopenings: ``seq, accepted, incident_id, actor_id, comment, reason``.

    The reason text is kept as given (blank text is accepted); a given actor
    must be a known user.
    """
    c = _flag_known(commands_of(t, "reopen"), "incident_id", _incident_ids(t), "_inc_ok")
    c = _flag_known(c, "actor_id", _user_ids(t), "_user_ok")
    c = _decide(c, [(F.col("_inc_ok"), "unknown_incident"),
                    (F.col("actor_id").isNull() | F.col("_user_ok"), "unknown_user")])
    return c.select("seq", "accepted", *_null_unless_accepted(["incident_id", "actor_id", "comment"]),
                    "reason", "at")


STATUS_KINDS = ("set_status", "refer", "reopen")


def status_events(t: Tables, kinds: tuple[str, ...] = STATUS_KINDS) -> DataFrame:
    """Accepted status writes from status changes, referrals and reopenings, or some of these.

    Columns ``seq, at, incident_id, status_id, area_id, actor_id, comment``.
    """
    no_area = F.lit(None).cast("long").alias("area_id")
    fields = {"set_status": (change_status, F.col("status_id"), no_area),
              "refer": (refer_incidents, F.lit(REFERRED).cast("long").alias("status_id"), F.col("area_id")),
              "reopen": (reopen_incidents, F.lit(REOPENED).cast("long").alias("status_id"), no_area)}
    return reduce(DataFrame.unionByName, [
        decide(t).where("accepted").select("seq", "at", "incident_id", status, area, "actor_id", "comment")
        for decide, status, area in (fields[kind] for kind in kinds)])


def status_changes(t: Tables, kinds: tuple[str, ...] = STATUS_KINDS) -> dict[str, DataFrame]:
    """History rows, new referrals and the rewritten ``incidents`` table for a batch of status writes.

    Each incident takes the status of its accepted write with the highest
    ``seq`` (``max_by``, combined map-side, so a busy incident stays cheap);
    ``updated_at`` is that write's time.
    """
    ev = status_events(t, kinds)
    changes = {"status_history": _with_new_ids(
        ev.select("seq", "incident_id", "status_id", "area_id", "actor_id", "comment", F.col("at").alias("changed_at")),
        t.id_source("status_history")).drop("seq")}
    if "refer" in kinds:
        changes["referrals"] = _with_new_ids(
            refer_incidents(t).where("accepted").select(
                "seq", "incident_id", "area_id", F.lit(1).alias("active"), F.col("at").alias("referred_at")),
            t.id_source("referrals")).drop("seq")
    last = (ev.groupBy("incident_id")
            .agg(F.max_by(F.struct("status_id", "at"), "seq").alias("_last"))
            .select(F.col("incident_id").alias("id"), F.col("_last.status_id").alias("_new_status"),
                    F.col("_last.at").alias("_new_at")))
    changes["incidents"] = (t.incidents.join(last, "id", "left")
                            .withColumn("status_id", F.coalesce("_new_status", "status_id"))
                            .withColumn("updated_at", F.coalesce("_new_at", "updated_at"))
                            .drop("_new_status", "_new_at"))
    return changes


# ---------------------------------------------------------------- ratings

@per_bundle
def register_ratings(t: Tables) -> DataFrame:
    """Validate ratings: ``seq, accepted, incident_id, score, comment, reason``.

    A rating is valid when its score is 1 to 5, the incident exists and has no
    rating yet; among valid ratings of one incident the lowest ``seq`` wins
    (a ``min`` per incident, joined back, rather than a window).
    """
    c = _flag_known(commands_of(t, "rate"), "incident_id", _incident_ids(t), "_inc_ok")
    c = _flag_known(c, "incident_id", t.ratings.select("incident_id"), "_rated", unique=False)
    c = _decide(c, [(F.col("score").between(1, 5), "bad_score"),
                    (F.col("_inc_ok"), "unknown_incident"),
                    (~F.col("_rated"), "already_rated")])
    first = c.where("accepted").groupBy("incident_id").agg(F.min("seq").alias("_first"))
    c = (c.join(first, "incident_id", "left")
         .withColumn("reason", F.when(F.col("accepted") & (F.col("seq") != F.col("_first")),
                                      F.lit("already_rated")).otherwise(F.col("reason")))
         .withColumn("accepted", F.col("reason").isNull())
         .withColumn("score", F.col("score").cast("int")))
    return c.select("seq", "accepted", *_null_unless_accepted(["incident_id", "score", "comment"]),
                    "reason", "at")


def register_ratings_changes(t: Tables) -> dict[str, DataFrame]:
    """New ``ratings`` rows, rated at the command's time."""
    acc = register_ratings(t).where("accepted").select(
        "seq", "incident_id", "score", "comment", F.col("at").alias("rated_at"))
    return {"ratings": _with_new_ids(acc, t.id_source("ratings")).drop("seq")}


# ---------------------------------------------------------------- messages and evidence

@per_bundle
def post_messages(t: Tables) -> DataFrame:
    """Validate chat messages: ``seq, accepted, incident_id, author_id, body, reason``.

    Web messages lose surrounding whitespace first; other channels keep the
    body as given.  Empty or over-long bodies, and unknown incidents or
    authors, are rejected.
    """
    c = commands_of(t, "message").withColumn(
        "body", F.when(F.col("channel") == "web", strip_ws(F.col("body"))).otherwise(F.col("body")))
    c = _flag_known(c, "incident_id", _incident_ids(t), "_inc_ok")
    c = _flag_known(c, "actor_id", _user_ids(t), "_user_ok")
    c = _decide(c, [(F.length("body") > 0, "empty_body"),
                    (F.length("body") <= MAX_BODY, "body_too_long"),
                    (F.col("_inc_ok"), "unknown_incident"),
                    (F.col("_user_ok"), "unknown_user")])
    c = c.withColumn("author_id", F.col("actor_id"))
    return c.select("seq", "accepted", *_null_unless_accepted(["incident_id", "author_id", "body"]),
                    "reason", "at", "channel")


def post_messages_changes(t: Tables) -> dict[str, DataFrame]:
    """New ``messages`` rows: text messages sent at the command's time."""
    acc = post_messages(t).where("accepted").select(
        "seq", "incident_id", "author_id", "body", F.lit("text").alias("kind"),
        F.lit(None).cast("string").alias("audio_url"), F.col("at").alias("sent_at"))
    return {"messages": _with_new_ids(acc, t.id_source("messages")).drop("seq")}


@per_bundle
def register_evidence(t: Tables) -> DataFrame:
    """Validate evidence uploads: ``seq, accepted, incident_id, extension, reason``."""
    c = _flag_known(commands_of(t, "evidence"), "incident_id", _incident_ids(t), "_inc_ok")
    c = c.withColumn("extension", image_extension(F.col("file_name")))
    c = _decide(c, [(F.col("_inc_ok"), "unknown_incident"),
                    (F.col("extension").isNotNull(), "not_an_image")])
    return c.select("seq", "accepted", *_null_unless_accepted(["incident_id", "extension"]),
                    "reason", "at")


def register_evidence_changes(t: Tables) -> dict[str, DataFrame]:
    """New ``evidence`` rows with their stored names (``i<incident>_<12 hex>.<ext>``)."""
    acc = register_evidence(t).where("accepted").select(
        "seq", "incident_id",
        stored_file_name("i", F.col("incident_id"), F.col("seq"), F.col("extension")).alias("file_name"),
        F.col("at").alias("created_at"))
    return {"evidence": _with_new_ids(acc, t.id_source("evidence")).drop("seq")}


# Equivalent DuckDB SQL, written from the rules above without the Spark code; the tests compare both.

CHANGE_STATUS_SQL = f"""
SELECT c.seq, ok AS accepted, CASE WHEN ok THEN c.incident_id END AS incident_id,
  CASE WHEN ok THEN c.status_id END AS status_id, CASE WHEN ok THEN c.actor_id END AS actor_id,
  CASE WHEN ok THEN nullif(regexp_replace(c.comment, '^\\s+|\\s+$', '', 'g'), '') END AS comment
FROM (SELECT c.*, c.valid AND i.id IS NOT NULL AND s.id IS NOT NULL AS ok
      FROM {duck_commands_sql("set_status")} c
      LEFT JOIN incidents i ON i.id = c.incident_id
      LEFT JOIN (SELECT DISTINCT id FROM catalogs WHERE catalog = 'status') s ON s.id = c.status_id) c
"""

REFER_INCIDENTS_SQL = f"""
SELECT c.seq, ok AS accepted, CASE WHEN ok THEN c.incident_id END AS incident_id,
  CASE WHEN ok THEN c.area_id END AS area_id, CASE WHEN ok THEN c.actor_id END AS actor_id,
  CASE WHEN ok THEN nullif(regexp_replace(c.comment, '^\\s+|\\s+$', '', 'g'), '') END AS comment
FROM (SELECT c.*, c.valid AND i.id IS NOT NULL AND a.id IS NOT NULL AS ok
      FROM {duck_commands_sql("refer")} c
      LEFT JOIN incidents i ON i.id = c.incident_id
      LEFT JOIN (SELECT DISTINCT id FROM catalogs WHERE catalog = 'area') a ON a.id = c.area_id) c
"""

REOPEN_INCIDENTS_SQL = f"""
SELECT c.seq, ok AS accepted, CASE WHEN ok THEN c.incident_id END AS incident_id,
  CASE WHEN ok THEN c.actor_id END AS actor_id, CASE WHEN ok THEN c.comment END AS comment
FROM (SELECT c.*, c.valid AND i.id IS NOT NULL AND (c.actor_id IS NULL OR u.id IS NOT NULL) AS ok
      FROM {duck_commands_sql("reopen")} c
      LEFT JOIN incidents i ON i.id = c.incident_id
      LEFT JOIN users u ON u.id = c.actor_id) c
"""

REGISTER_PANIC_ALERTS_SQL = f"""
SELECT c.seq, ok AS accepted, CASE WHEN ok THEN c.actor_id END AS reporter_id,
  CASE WHEN ok THEN c.lat END AS lat, CASE WHEN ok THEN c.lon END AS lon
FROM (SELECT c.*, c.valid AND u.id IS NOT NULL AS ok
      FROM {duck_commands_sql("panic")} c LEFT JOIN users u ON u.id = c.actor_id) c
"""

POST_MESSAGES_SQL = f"""
SELECT seq, ok AS accepted, CASE WHEN ok THEN incident_id END AS incident_id,
  CASE WHEN ok THEN actor_id END AS author_id, CASE WHEN ok THEN b END AS body
FROM (SELECT c.*, c.valid AND length(c.b) BETWEEN 1 AND 255 AND i.id IS NOT NULL AND u.id IS NOT NULL AS ok
      FROM (SELECT *, CASE WHEN channel = 'web' THEN regexp_replace(body, '^\\s+|\\s+$', '', 'g')
                           ELSE body END AS b
            FROM {duck_commands_sql("message")}) c
      LEFT JOIN incidents i ON i.id = c.incident_id
      LEFT JOIN users u ON u.id = c.actor_id)
"""

REGISTER_EVIDENCE_SQL = f"""
SELECT seq, ok AS accepted, CASE WHEN ok THEN incident_id END AS incident_id,
  CASE WHEN ok THEN ext END AS extension
FROM (SELECT c.*, c.valid AND i.id IS NOT NULL AND ext IS NOT NULL AS ok
      FROM (SELECT *, CASE WHEN contains(file_name, '.')
                            AND lower(split_part(file_name, '.', -1)) IN ('png', 'jpg', 'jpeg', 'gif', 'webp')
                           THEN lower(split_part(file_name, '.', -1)) END AS ext
            FROM {duck_commands_sql("evidence")}) c
      LEFT JOIN incidents i ON i.id = c.incident_id)
"""

REGISTER_RATINGS_SQL = f"""
WITH c AS (
  SELECT c.*, c.valid AND c.score BETWEEN 1 AND 5 AND i.id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.incident_id = c.incident_id) AS ok
  FROM {duck_commands_sql("rate")} c LEFT JOIN incidents i ON i.id = c.incident_id),
w AS (SELECT *, ok AND seq = min(CASE WHEN ok THEN seq END) OVER (PARTITION BY incident_id) AS won FROM c)
SELECT seq, coalesce(won, false) AS accepted, CASE WHEN won THEN incident_id END AS incident_id,
  CASE WHEN won THEN score::INTEGER END AS score, CASE WHEN won THEN comment END AS comment
FROM w
"""

# Names compare ignoring case, accents and trailing spaces.
_LOOSE_DUCK = "strip_accents(lower(rtrim({}, ' ')))"

REGISTER_INCIDENTS_SQL = f"""
WITH cat AS (SELECT {_LOOSE_DUCK.format("name")} AS k, min(id) AS id FROM catalogs
             WHERE catalog = 'category' GROUP BY ALL),
urg AS (SELECT {_LOOSE_DUCK.format("name")} AS k, min(id) AS id FROM catalogs
        WHERE catalog = 'urgency' GROUP BY ALL),
c AS (
  SELECT c.*, TRY_STRPTIME(c.reported_at, '%Y-%m-%d %H:%M:%S') AS rep,
    c.valid AND u.id IS NOT NULL AND (c.location_id IS NULL OR l.id IS NOT NULL)
      AND (c.reported_at IS NULL OR TRY_STRPTIME(c.reported_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS ok,
    cat.id AS cat_id, urg.id AS urg_id
  FROM {duck_commands_sql("report")} c
  LEFT JOIN users u ON u.id = c.actor_id
  LEFT JOIN locations l ON l.id = c.location_id
  LEFT JOIN cat ON cat.k = {_LOOSE_DUCK.format("c.category_name")}
  LEFT JOIN urg ON urg.k = {_LOOSE_DUCK.format("c.urgency_name")})
SELECT seq, ok AS accepted, CASE WHEN ok THEN actor_id END AS reporter_id,
  CASE WHEN ok THEN cat_id END AS category_id, CASE WHEN ok THEN urg_id END AS urgency_id,
  CASE WHEN ok THEN location_id END AS location_id, CASE WHEN ok THEN coalesce(rep, "at") END AS created_at
FROM c
"""
