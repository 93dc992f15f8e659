"""Insights from finished and unfinished work: recurring faults, outlooks, missed notifications, and open data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.functions.time import microseconds, whole_hours
from campuslens.operators.reports import FIRST_RESOLUTION_SQL, first_resolution
from campuslens.schema import REOPENED
from campuslens.sources.tables import Tables

RETURN_DAYS, NOTIFY_MINUTES, LEAST_PEOPLE = 30, 5, 5


def recurring_faults(t: Tables, days: int = RETURN_DAYS) -> DataFrame:
    """Places where a kind of problem came back within ``days`` of being finished.

    Columns ``location_id, category_id, incidents, returns, gap_hours``.  An
    incident returns when another one of its place and category was finished in
    the ``days`` before it; the latest of these gives the gap.

    The latest finish before each incident follows from one ordered pass over
    each place, category and period of ``days``.  The pass also covers the
    incidents of the next period, which reach back into this one.
    """
    span = days * 86_400_000_000
    placed = (t.incidents.where("location_id is not null and category_id is not null").select("id", "location_id", "category_id", "created_at")
              .join(first_resolution(t).withColumnRenamed("incident_id", "id"), "id", "left"))
    key = ["location_id", "category_id", "period"]
    at, done = microseconds(F.col("created_at")), microseconds(F.col("resolved_at"))
    finished = (placed.where("resolved_at is not null").withColumn("period", done - F.pmod(done, F.lit(span)))
                .withColumn("finish", F.struct("resolved_at", "id"))
                .withColumn("before", F.lag("resolved_at").over(Window.partitionBy(*key).orderBy("finish")))
                .select(*key, F.col("resolved_at").alias("at"), F.struct("resolved_at", "id", "before").alias("finish")))
    asked = placed.withColumn("own_period", at - F.pmod(at, F.lit(span))).select(
        "location_id", "category_id", F.explode(F.array("own_period", F.col("own_period") - span)).alias("period"),
        F.col("created_at").alias("at"), F.col("id").alias("asked"))
    so_far = Window.partitionBy(*key).orderBy("at", F.asc_nulls_first("asked"), "finish.id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.when(F.col("finish.id") == F.col("asked"), F.col("finish.before")).otherwise(F.col("finish.resolved_at"))
    returns = (finished.unionByName(asked, allowMissingColumns=True).withColumn("finish", F.last("finish", ignorenulls=True).over(so_far))
               .where("asked is not null").withColumn("latest", latest).where(F.col("latest") >= F.col("at") - F.make_dt_interval(days=F.lit(days)))
               .groupBy("location_id", "category_id", "asked", "at").agg(F.max("latest").alias("latest"))
               .groupBy("location_id", "category_id").agg(F.count(F.lit(1)).alias("returns"), F.avg(whole_hours(F.col("latest"), F.col("at"))).alias("gap_hours")))
    everything = placed.groupBy("location_id", "category_id").agg(F.count(F.lit(1)).alias("incidents"))
    return everything.join(returns, ["location_id", "category_id"]).select("location_id", "category_id", "incidents", "returns", "gap_hours")


RECURRING_FAULTS_SQL = f"""
WITH f AS ({FIRST_RESOLUTION_SQL}),
x AS (SELECT i.id, i.location_id, i.category_id, i.created_at, f.resolved_at FROM incidents i LEFT JOIN f ON f.incident_id = i.id
  WHERE i.location_id IS NOT NULL AND i.category_id IS NOT NULL),
r AS (
  SELECT b.id, max(a.resolved_at) AS latest FROM x b JOIN x a ON a.location_id = b.location_id AND a.category_id = b.category_id
    AND a.id <> b.id AND a.resolved_at <= b.created_at AND a.resolved_at >= b.created_at - INTERVAL {RETURN_DAYS} DAY GROUP BY b.id)
SELECT x.location_id, x.category_id, count(*)::BIGINT AS incidents, count(r.id)::BIGINT AS returns,
  avg(date_sub('hour', r.latest, x.created_at))::DOUBLE AS gap_hours
FROM x LEFT JOIN r ON r.id = x.id GROUP BY ALL HAVING count(r.id) > 0
"""


def resolution_outlook(t: Tables) -> DataFrame:
    """How likely an incident is still unfinished after so many hours, by category.

    Columns ``category_id, category, hours, waiting, finished, share_open``.
    Incidents that never finished count as waiting up to the last time in the
    history.  They are reduced to counts per hour before the running products.
    """
    last = t.status_history.agg(F.max("changed_at")).scalar()
    ended = (t.incidents.select("id", "category_id", "created_at")
             .join(first_resolution(t).withColumnRenamed("incident_id", "id"), "id", "left")
             .select("category_id", whole_hours(F.col("created_at"), F.coalesce("resolved_at", last)).alias("hours"),
                     F.col("resolved_at").isNotNull().cast("long").alias("finished")))
    counts = ended.groupBy("category_id", "hours").agg(F.count(F.lit(1)).alias("all"), F.sum("finished").alias("finished"))
    up, down = (Window.partitionBy("category_id").orderBy(order) for order in (F.asc("hours"), F.desc("hours")))
    names = t.dim("category").select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    waiting = counts.join(names, "category_id").withColumn("waiting", F.sum("all").over(down)).where("finished > 0")
    return waiting.select("category_id", "category", "hours", "waiting", "finished",
                          F.product(1 - F.col("finished") / F.col("waiting")).over(up).alias("share_open"))


RESOLUTION_OUTLOOK_SQL = f"""
WITH f AS ({FIRST_RESOLUTION_SQL}),
x AS (
  SELECT i.category_id, f.resolved_at IS NOT NULL AS done,
    date_sub('hour', i.created_at, coalesce(f.resolved_at, (SELECT max(changed_at) FROM status_history))) AS hours
  FROM incidents i LEFT JOIN f ON f.incident_id = i.id),
c AS (
  SELECT d.category_id, d.hours, count(*) AS waiting, count(*) FILTER (x.done AND x.hours = d.hours) AS finished
  FROM (SELECT DISTINCT category_id, hours FROM x WHERE done) d JOIN x ON x.category_id = d.category_id AND x.hours >= d.hours GROUP BY ALL)
SELECT c.category_id, n.name AS category, c.hours, c.waiting::BIGINT AS waiting, c.finished::BIGINT AS finished,
  product(1 - c.finished / c.waiting) OVER (PARTITION BY c.category_id ORDER BY c.hours)::DOUBLE AS share_open
FROM c JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'category') n ON n.id = c.category_id
"""


def missed_notifications(t: Tables, minutes: int = NOTIFY_MINUTES) -> DataFrame:
    """Status changes and referrals whose reporter got no notification of them within ``minutes``.

    Columns ``id, incident_id, user_id, status_id, changed_at``.  A notification
    is about the incidents that its text names.  Both sides meet by incident,
    reporter and period of ``minutes``, so a busy incident is spread over many
    small groups.
    """
    span = minutes * 60_000_000
    first = t.status_history.groupBy("incident_id").agg(F.min("id").alias("first"))
    due = (t.status_history.where(F.col("status_id") != REOPENED).join(first, "incident_id").where(F.col("id") != F.col("first"))
           .join(t.incidents.select(F.col("id").alias("incident_id"), F.col("reporter_id").alias("user_id")), "incident_id")
           .select("id", "incident_id", "user_id", "status_id", "changed_at"))

    def period(time):
        return microseconds(time) - F.pmod(microseconds(time), F.lit(span))

    told = (t.notifications.select("user_id", "created_at", F.explode(F.regexp_extract_all("body", F.lit("#([0-9]+)"), 1)).alias("named"))
            .select("user_id", "named", "created_at", F.explode(F.array(period(F.col("created_at")), period(F.col("created_at")) - span)).alias("period"))
            .distinct())
    d, n = due.withColumn("period", period(F.col("changed_at"))).alias("d"), told.alias("n")
    in_time = (F.col("n.created_at") >= F.col("d.changed_at")) & (F.col("n.created_at") <= F.col("d.changed_at") + F.make_dt_interval(mins=F.lit(minutes)))
    return (d.join(n, (F.col("d.user_id") == F.col("n.user_id")) & (F.col("d.incident_id").cast("string") == F.col("n.named"))
                   & (F.col("d.period") == F.col("n.period")) & in_time, "left_anti").drop("period"))


MISSED_NOTIFICATIONS_SQL = f"""
SELECT h.id, h.incident_id, i.reporter_id AS user_id, h.status_id, h.changed_at
FROM status_history h JOIN incidents i ON i.id = h.incident_id
JOIN (SELECT incident_id, min(id) AS first FROM status_history GROUP BY incident_id) f ON f.incident_id = h.incident_id
WHERE h.id <> f.first AND h.status_id <> 8 AND NOT EXISTS (
  SELECT 1 FROM notifications n WHERE n.user_id = i.reporter_id AND n.created_at >= h.changed_at
    AND n.created_at <= h.changed_at + INTERVAL {NOTIFY_MINUTES} MINUTE AND regexp_matches(n.body, '#' || h.incident_id || '([^0-9]|$)'))
"""


def publish_open_data(t: Tables, people: int = LEAST_PEOPLE) -> DataFrame:
    """Numbers of incidents by month, category and place, as finely as ``people`` different reporters allow.

    Columns ``detail, month, category_id, location_id, incidents``.  Groups with
    fewer reporters go on to coarser groups: without the place, then by month
    alone.  What is still too small is withheld.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    # From here on there is one row for each reporter of a group.
    left = t.incidents.groupBy(month.alias("month"), "category_id", "location_id", "reporter_id").agg(F.count(F.lit(1)).alias("n"))
    published = []
    for detail, by in enumerate((["month", "category_id", "location_id"], ["month", "category_id"], ["month"]), 1):
        groups = left.groupBy(*by).agg(F.countDistinct("reporter_id").alias("people"), F.sum("n").alias("incidents"))
        large = groups.where(F.col("people") >= people)
        published.append(large.select(F.lit(detail).alias("detail"), *by, "incidents"))
        a, b = left.alias("a"), large.select(*by).alias("b")
        left = a.join(b, reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in by]), "left_anti")
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), published)


PUBLISH_OPEN_DATA_SQL = f"""
WITH i AS (SELECT id, date_trunc('month', created_at)::DATE AS month, category_id, location_id, reporter_id FROM incidents),
a AS (SELECT month, category_id, location_id, count(*) AS n FROM i GROUP BY ALL HAVING count(DISTINCT reporter_id) >= {LEAST_PEOPLE}),
i2 AS (SELECT * FROM i WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.month IS NOT DISTINCT FROM i.month
  AND a.category_id IS NOT DISTINCT FROM i.category_id AND a.location_id IS NOT DISTINCT FROM i.location_id)),
b AS (SELECT month, category_id, count(*) AS n FROM i2 GROUP BY ALL HAVING count(DISTINCT reporter_id) >= {LEAST_PEOPLE}),
i3 AS (SELECT * FROM i2 WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.month IS NOT DISTINCT FROM i2.month
  AND b.category_id IS NOT DISTINCT FROM i2.category_id)),
c AS (SELECT month, count(*) AS n FROM i3 GROUP BY ALL HAVING count(DISTINCT reporter_id) >= {LEAST_PEOPLE})
SELECT 1 AS detail, month, category_id, location_id, n::BIGINT AS incidents FROM a
UNION ALL SELECT 2, month, category_id, NULL, n::BIGINT FROM b
UNION ALL SELECT 3, month, NULL, NULL, n::BIGINT FROM c
"""
