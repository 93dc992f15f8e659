"""Streaming jobs over file sources, with checkpointed restarts.

Every job reads new files of one table from a folder, so the same code runs on
a landing folder that grows over time.  Commands that are delivered again are
dropped by keyed state, however late they come.  Outputs are written so that a
replayed micro-batch is harmless: file sinks keep their own commit log, and
``foreachBatch`` writers overwrite one folder per batch id.  Client-supplied
times are never used to drop rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campuslens.operators import lifecycle as L
from campuslens.operators import notifications as N
from campuslens.operators.incidents import chat_rows
from campuslens.schema import SCHEMAS
from campuslens.sources.io import read_if_exists
from campuslens.sources.tables import Tables
from campuslens.functions.time import display_time

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """New rows of table ``name`` under ``folder`` as a stream, with the declared schema.

    The table is a file, a folder as Spark writes it, or several of either
    whose names start with that of the table.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def read_commands(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The command feed as a stream in which every ``seq`` comes once.

    The feed delivers commands at least once, so the ``seq`` of each is kept as
    state on disk, and never expires.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return read_stream(spark, folder, "commands", files_per_batch).dropDuplicates(["seq"])


def _kept(batch: DataFrame, dest: str, batch_id: int) -> DataFrame:
    """The commands of a batch as written under ``dest``, so that the outputs derived from them don't run the stream's state again."""
    path = f"{dest}/commands/batch={batch_id}"
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# ---------------------------------------------------------------------------- current status

def status_updates(history: DataFrame) -> DataFrame:
    """Streaming aggregate: per incident, status and id of its highest-id history row.

    The state is one small row per incident and never expires, because any
    incident can change again at any time; run it on the RocksDB state store.
    """
    return (history.groupBy("incident_id")
            .agg(F.max_by("status_id", "id").alias("status_id"), F.max("id").alias("history_id")))


def start_status_stream(spark: SparkSession, source: str, dest: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 minute",
                        files_per_batch: int | None = None, wait: bool = True) -> StreamingQuery:
    """Keep each incident's current status from the history stream.

    Each micro-batch's changed rows (update mode) are written to
    ``dest/batch=<id>``, replacing that folder if the batch is replayed; read
    the result with :func:`read_current_status`.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    updates = status_updates(read_stream(spark, source, "status_history", files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{dest}/batch={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _finish(_trigger(writer, available_now, interval).start(), wait and available_now)


def read_current_status(spark: SparkSession, dest: str) -> DataFrame:
    """Current status per incident from the written updates: the highest ``history_id`` wins."""
    updates = spark.read.schema("incident_id long, status_id long, history_id long").parquet(dest)
    return (updates.groupBy("incident_id")
            .agg(F.max_by("status_id", "history_id").alias("status_id"),
                 F.max("history_id").alias("history_id")))


# ---------------------------------------------------------------------------- chat

def chat_feed(t: Tables, messages: DataFrame) -> DataFrame:
    """Messages with author, role and display time: ``id, incident_id, author, author_role, body, sent_text``."""
    return chat_rows(t, messages).select(
        "id", "incident_id", "author", "author_role", "body",
        display_time(F.col("sent_at")).alias("sent_text"))


def start_chat_stream(spark: SparkSession, source: str, tables: str, dest: str, checkpoint: str,
                      available_now: bool = True, interval: str = "4 seconds",
                      files_per_batch: int | None = None, wait: bool = True) -> StreamingQuery:
    """Emit each new chat message with its author's name, role and display time.

    Stream-static inner joins to users and roles, appended to a Parquet sink
    whose commit log makes restarts exactly-once.
    """
    t = Tables(spark, tables)
    feed = chat_feed(t, read_stream(spark, source, "messages", files_per_batch))
    writer = (feed.writeStream.format("parquet").outputMode("append")
              .option("path", dest).option("checkpointLocation", checkpoint))
    return _finish(_trigger(writer, available_now, interval).start(), wait and available_now)


# ---------------------------------------------------------------------------- command intake

INTAKE_KINDS = ("report", "panic", "set_status", "refer", "reopen")


def _applied(spark: SparkSession, dest: str, name: str, but: int = -1) -> DataFrame:
    """Rows that batches other than ``but`` appended to table ``name`` (none before the first batch)."""
    schema = SCHEMAS[name]
    written = read_if_exists(spark, f"{dest}/{name}", f"{schema.toDDL()}, batch long")
    if written is None:
        return spark.createDataFrame([], schema)
    return written.where(F.col("batch") != but).select(*schema.fieldNames())


def intake_tables(spark: SparkSession, tables: str, dest: str, commands: DataFrame, batch_id: int = -1) -> Tables:
    """The tables as of the last applied batch, with ``commands`` as the new batch.

    A command can name an incident reported in an earlier batch.  Its id is
    above those of the base tables, so earlier results are read only if a
    command names such an id, and only for the range of ids that are named.
    New ids stay ``base maximum + seq``, computed on the base tables only, so
    ids given in different batches never collide.
    """
    base = Tables(spark, tables)
    t = base.replace(commands=commands).with_id_sources(incidents=base.incidents)
    new = t.typed_commands().where(F.col("incident_id") > L.next_id_base(base.incidents)).agg(F.min("incident_id"), F.max("incident_id")).first()
    if new[0] is None:
        return t
    earlier = _applied(spark, dest, "incidents", but=batch_id).where(F.col("id").between(*new))
    return t.replace(incidents=base.incidents.unionByName(earlier))


def apply_intake_batch(spark: SparkSession, tables: str, dest: str, batch: DataFrame, batch_id: int) -> None:
    """Validate and apply one micro-batch of lifecycle commands.

    Every output of the batch goes to ``<table>/batch=<id>``, overwritten on
    replay.
    """
    cmds = _kept(batch.where(F.col("kind").isin(*INTAKE_KINDS)), dest, batch_id)
    t = intake_tables(spark, tables, dest, cmds, batch_id)
    reports = L.register_incidents(t).select("seq", "accepted", "reason", F.lit("report").alias("kind"))
    panics = L.register_panic_alerts(t).select("seq", "accepted", "reason", F.lit("panic").alias("kind"))
    sc = L.change_status(t).select("seq", "accepted", "reason", F.lit("set_status").alias("kind"))
    rf = L.refer_incidents(t).select("seq", "accepted", "reason", F.lit("refer").alias("kind"))
    ro = L.reopen_incidents(t).select("seq", "accepted", "reason", F.lit("reopen").alias("kind"))
    results = reports.unionByName(panics).unionByName(sc).unionByName(rf).unionByName(ro)
    ri = L.register_incidents_changes(t)
    rp = L.register_panic_alerts_changes(t)
    st = L.status_changes(t)
    outputs = {
        "results": results,
        "incidents": ri["incidents"].unionByName(rp["incidents"]),
        "status_history": ri["status_history"].unionByName(rp["status_history"])
        .unionByName(st["status_history"]),
        "referrals": st["referrals"],
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{dest}/{name}/batch={batch_id}")


def start_intake_stream(spark: SparkSession, source: str, tables: str, dest: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 minute",
                        files_per_batch: int | None = None, wait: bool = True) -> StreamingQuery:
    """Validate and apply report, panic, status, referral and reopen commands as they arrive."""
    cmds = read_commands(spark, source, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_intake_batch(spark, tables, dest, batch, batch_id)

    writer = cmds.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), wait and available_now)


def current_incidents(spark: SparkSession, tables: str, dest: str) -> DataFrame:
    """Incidents after every applied batch: base plus new rows, with status and time of the last command on each.

    Incidents that no command touched stay as they are.
    """
    incidents = Tables(spark, tables).incidents.unionByName(_applied(spark, dest, "incidents"))
    last = (_applied(spark, dest, "status_history").groupBy(F.col("incident_id").alias("id"))
            .agg(F.max_by(F.struct("status_id", "changed_at"), "id").alias("_l")))
    return (incidents.join(last, "id", "left")
            .withColumn("status_id", F.coalesce("_l.status_id", "status_id"))
            .withColumn("updated_at", F.coalesce("_l.changed_at", "updated_at"))
            .select(*incidents.columns))


# ---------------------------------------------------------------------------- notifications

def apply_notification_batch(spark: SparkSession, tables: str, dest: str, batch: DataFrame,
                             batch_id: int) -> None:
    """Derive reporter and staff notifications and the push outbox for one batch of commands."""
    t = Tables(spark, tables).replace(commands=_kept(batch, dest, batch_id))
    reporters = N.notify_reporters(t).select("seq", "user_id", F.lit("reporter").alias("audience"),
                                             "event", "is_read", "body", "created_at")
    staff = N.notify_staff(t).select("seq", "user_id", F.lit("staff").alias("audience"),
                                     F.lit("panic").alias("event"), "is_read", "body", "created_at")
    reporters.unionByName(staff).write.mode("overwrite").parquet(f"{dest}/notifications/batch={batch_id}")
    N.push_outbox(t).write.mode("overwrite").parquet(f"{dest}/outbox/batch={batch_id}")


def start_notification_stream(spark: SparkSession, source: str, tables: str, dest: str, checkpoint: str,
                              available_now: bool = True, interval: str = "10 seconds",
                              files_per_batch: int | None = None, wait: bool = True) -> StreamingQuery:
    """Run the reporter, staff and push notification feeds continuously over the command stream.

    Staff lists and tokens are read afresh for every micro-batch.
    """
    cmds = read_commands(spark, source, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_notification_batch(spark, tables, dest, batch, batch_id)

    writer = cmds.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), wait and available_now)



# Equivalent DuckDB SQL for the results once the whole table has arrived; the tests compare both.

STREAM_STATUS_SQL = """
SELECT incident_id, arg_max(status_id, id) AS status_id, max(id) AS history_id
FROM status_history GROUP BY incident_id
"""

STREAM_CHAT_SQL = """
SELECT m.id, m.incident_id, u.first_name || ' ' || u.last_name AS author, r.name AS author_role, m.body,
  strftime(m.sent_at, '%d/%m/%Y %H:%M') AS sent_text
FROM messages m JOIN users u ON u.id = m.author_id
JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'role') r ON r.id = u.role_id
"""


def _stream_notifications_sql() -> str:
    report, alert = N.REPORT_RECEIVED.replace("'", "''"), N.ALERT_RECEIVED.replace("'", "''")
    return f"""
WITH c AS (SELECT DISTINCT seq, "at" FROM commands),
st AS (SELECT DISTINCT id, CASE WHEN active = 1 THEN name ELSE '' END AS name FROM catalogs WHERE catalog = 'status'),
r AS (
  SELECT seq, user_id, event, CASE event
      WHEN 'report' THEN '{report}'
      WHEN 'panic' THEN '{alert}'
      WHEN 'set_status' THEN printf('{N.STATUS_CHANGED}', incident_id, coalesce(status_name, ''))
      WHEN 'refer' THEN printf('{N.REFERRED}', incident_id)
      ELSE printf('{N.NEW_MESSAGE}', incident_id) END AS body
  FROM (
    SELECT seq, reporter_id AS user_id, 'report' AS event, NULL::BIGINT AS incident_id, NULL AS status_name
    FROM ({L.REGISTER_INCIDENTS_SQL}) WHERE accepted
    UNION ALL
    SELECT seq, reporter_id, 'panic', NULL, NULL FROM ({L.REGISTER_PANIC_ALERTS_SQL}) WHERE accepted
    UNION ALL
    SELECT s.seq, i.reporter_id, 'set_status', s.incident_id, st.name FROM ({L.CHANGE_STATUS_SQL}) s
      JOIN incidents i ON i.id = s.incident_id LEFT JOIN st ON st.id = s.status_id WHERE s.accepted
    UNION ALL
    SELECT f.seq, i.reporter_id, 'refer', f.incident_id, NULL FROM ({L.REFER_INCIDENTS_SQL}) f
      JOIN incidents i ON i.id = f.incident_id WHERE f.accepted
    UNION ALL
    SELECT m.seq, i.reporter_id, 'message', m.incident_id, NULL FROM ({L.POST_MESSAGES_SQL}) m
      JOIN incidents i ON i.id = m.incident_id
      JOIN (SELECT DISTINCT seq, channel FROM commands) k ON k.seq = m.seq
      WHERE m.accepted AND k.channel = 'web' AND m.author_id <> i.reporter_id))
SELECT r.seq, r.user_id, 'reporter' AS audience, r.event, 0 AS is_read, r.body, c."at" AS created_at
FROM r JOIN c ON c.seq = r.seq
UNION ALL
SELECT s.seq, s.user_id, 'staff', 'panic', 0, printf('{N.STAFF_ALERT}', s.seq), c."at"
FROM ({N.NOTIFY_STAFF_SQL}) s JOIN c ON c.seq = s.seq
"""


STREAM_NOTIFICATIONS_SQL = _stream_notifications_sql()


def _stream_intake_sql() -> str:
    from campuslens.sources.commands import PARSE_COMMANDS_SQL, duck_commands_sql

    checks = {
        "report": ("LEFT JOIN users u ON u.id = c.actor_id LEFT JOIN locations l ON l.id = c.location_id",
                   ["WHEN u.id IS NULL THEN 'unknown_user'",
                    "WHEN c.location_id IS NOT NULL AND l.id IS NULL THEN 'unknown_location'",
                    "WHEN c.reported_at IS NOT NULL AND TRY_STRPTIME(c.reported_at, '%Y-%m-%d %H:%M:%S') IS NULL "
                    "THEN 'bad_reported_at'"]),
        "panic": ("LEFT JOIN users u ON u.id = c.actor_id", ["WHEN u.id IS NULL THEN 'unknown_user'"]),
        "set_status": ("LEFT JOIN incidents i ON i.id = c.incident_id LEFT JOIN "
                       "(SELECT DISTINCT id FROM catalogs WHERE catalog = 'status') s ON s.id = c.status_id",
                       ["WHEN i.id IS NULL THEN 'unknown_incident'", "WHEN s.id IS NULL THEN 'unknown_status'"]),
        "refer": ("LEFT JOIN incidents i ON i.id = c.incident_id LEFT JOIN "
                  "(SELECT DISTINCT id FROM catalogs WHERE catalog = 'area') a ON a.id = c.area_id",
                  ["WHEN i.id IS NULL THEN 'unknown_incident'", "WHEN a.id IS NULL THEN 'unknown_area'"]),
        "reopen": ("LEFT JOIN incidents i ON i.id = c.incident_id LEFT JOIN users u ON u.id = c.actor_id",
                   ["WHEN i.id IS NULL THEN 'unknown_incident'",
                    "WHEN c.actor_id IS NOT NULL AND u.id IS NULL THEN 'unknown_user'"]),
    }
    parts = []
    for kind, (joins, whens) in checks.items():
        parts.append(f"""
SELECT c.seq, '{kind}' AS kind,
  CASE WHEN NOT c.valid THEN p.reject_reason {" ".join(whens)} END AS reason
FROM {duck_commands_sql(kind)} c JOIN p ON p.seq = c.seq {joins}""")
    return f"""
WITH p AS ({PARSE_COMMANDS_SQL}),
r AS ({" UNION ALL ".join(parts)})
SELECT seq, kind, reason IS NULL AS accepted, reason FROM r
"""


STREAM_INTAKE_SQL = _stream_intake_sql()
