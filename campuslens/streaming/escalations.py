"""Watches panic alerts as they arrive and escalates those that nobody has acted on in time.

Time is that of the status history: a deadline has passed once any history row
is later.  Decisions are therefore the same whatever the order of arrival, and
an answer that was given in time but arrives late takes its alert back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campuslens.schema import SCHEMAS
from campuslens.sources.io import read_if_exists
from campuslens.streaming.jobs import ROCKSDB, _finish, _trigger, read_stream

REGISTERED = 1
MINUTES = 15
_TIME = "timestamp_ntz"
_PLACE = {f.name: f.dataType.simpleString() for f in SCHEMAS["incidents"] if f.name in ("lat", "lon")}
_ALERT = f"incident_id long, reporter_id long, lat {_PLACE['lat']}, lon {_PLACE['lon']}, deadline {_TIME}"
_SEEN = f"{_ALERT}, answered {_TIME}, latest {_TIME}, due date, batch long"


def alert_updates(incidents: DataFrame, history: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """Streaming aggregate per incident: its panic ``alert`` if it is one, first answer and latest history row.

    The state is one small row for each incident and doesn't expire, since
    either table's rows may come first and however late.
    """
    deadline = F.col("created_at") + F.expr(f"make_dt_interval(0, 0, {int(minutes)})")
    alerts = incidents.where("is_panic = 1").select(
        F.col("id").alias("incident_id"), F.struct("reporter_id", "lat", "lon", deadline.alias("deadline")).alias("alert"),
        F.lit(None).cast(_TIME).alias("answered"), F.lit(None).cast(_TIME).alias("latest"))
    written = history.select("incident_id", F.lit(None).cast(alerts.schema["alert"].dataType).alias("alert"),
                             F.when(F.col("status_id") != REGISTERED, F.col("changed_at")).alias("answered"), F.col("changed_at").alias("latest"))
    return (alerts.union(written).groupBy("incident_id")
            .agg(F.max("alert").alias("alert"), F.min("answered").alias("answered"), F.max("latest").alias("latest")))


def _decide(spark: SparkSession, dest: str, updates: DataFrame, batch_id: int) -> None:
    """Write the decisions of one batch: on alerts that it changed, and on earlier ones whose deadline it passes.

    Alerts are kept by the day of their deadline, so a batch reads only the days that time has moved over.
    """
    (updates.select("incident_id", "alert.*", "answered", "latest", F.to_date("alert.deadline").alias("due"))
     .write.mode("overwrite").partitionBy("due").parquet(f"{dest}/seen/batch={batch_id}"))
    seen = read_if_exists(spark, f"{dest}/seen", _SEEN)
    clock = read_if_exists(spark, f"{dest}/clock/batch={batch_id - 1}", f"reached {_TIME}")
    before = clock.select(F.col("reached").cast("string")).first()[0] if clock else None
    now = seen.where(F.col("batch") == batch_id).select(F.greatest(F.max("latest"), F.lit(before).cast(_TIME)).alias("reached"))
    now.write.mode("overwrite").parquet(f"{dest}/clock/batch={batch_id}")
    reached = spark.read.parquet(f"{dest}/clock/batch={batch_id}").select(F.col("reached").cast("string")).first()[0]
    start, end = (F.lit(x).cast(_TIME) for x in (before or "0001-01-01 00:00:00", reached))
    passed = (F.col("deadline") >= start) & (F.col("due") >= start.cast("date")) & (F.col("batch") < batch_id)
    due = seen.where((F.col("deadline") < end) & (F.col("due") <= end.cast("date")) & ((F.col("batch") == batch_id) | passed))
    last = due.groupBy("incident_id").agg(F.max_by(F.struct("reporter_id", "lat", "lon", "deadline", "answered"), "batch").alias("a"))
    (last.select("incident_id", "a.reporter_id", "a.lat", "a.lon", "a.deadline",
                 F.coalesce(F.col("a.answered") > F.col("a.deadline"), F.lit(True)).alias("escalated"))
     .write.mode("overwrite").parquet(f"{dest}/decisions/batch={batch_id}"))


def start_escalation_stream(spark: SparkSession, source: str, dest: str, checkpoint: str, minutes: int = MINUTES,
                            available_now: bool = True, interval: str = "1 minute",
                            files_per_batch: int | None = None, wait: bool = True) -> StreamingQuery:
    """Escalate panic alerts of the incident stream that the history stream shows no answer to within ``minutes``.

    Each batch writes its decisions to ``dest/decisions/batch=<id>`` as soon as
    a deadline has passed, replacing them if it is replayed; read what stands
    with :func:`read_escalations`.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    updates = alert_updates(*(read_stream(spark, source, name, files_per_batch) for name in ("incidents", "status_history")), minutes)

    def write(batch: DataFrame, batch_id: int) -> None:
        _decide(batch.sparkSession, dest, batch, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), wait and available_now)


def read_escalations(spark: SparkSession, dest: str) -> DataFrame:
    """Alerts whose last decision is to escalate: ``incident_id, reporter_id, lat, lon, deadline``."""
    schema = f"{_ALERT}, escalated boolean, batch long"
    decisions = read_if_exists(spark, f"{dest}/decisions", schema)
    if decisions is None:
        decisions = spark.createDataFrame([], schema)
    last = decisions.groupBy("incident_id").agg(F.max_by(F.struct("reporter_id", "lat", "lon", "deadline", "escalated"), "batch").alias("a"))
    return last.where("a.escalated").select("incident_id", "a.reporter_id", "a.lat", "a.lon", "a.deadline")


# What stands once both tables have arrived whole.
ESCALATIONS_SQL = f"""
SELECT i.id AS incident_id, i.reporter_id, i.lat, i.lon, i.created_at + INTERVAL {MINUTES} MINUTE AS deadline
FROM incidents i
WHERE i.is_panic = 1 AND i.created_at + INTERVAL {MINUTES} MINUTE < (SELECT max(changed_at) FROM status_history)
  AND NOT EXISTS (SELECT 1 FROM status_history h WHERE h.incident_id = i.id AND h.status_id <> {REGISTERED}
                  AND h.changed_at <= i.created_at + INTERVAL {MINUTES} MINUTE)
"""
