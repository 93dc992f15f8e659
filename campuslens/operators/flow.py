"""How incidents move through their statuses: moves, daily backlog, and turnaround per area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.functions.time import mean_tenths_half_up, whole_hours
from campuslens.schema import FINISHED
from campuslens.sources.tables import Tables

# History ids are cut into spans of this length, so that a busy incident's rows are followed in many tasks.
ID_SPAN = 100_000


def _is_finished() -> Column:
    return F.coalesce(F.col("status_id").isin(*FINISHED), F.lit(False))


def status_moves(t: Tables) -> DataFrame:
    """Every two neighbouring history rows of an incident, in write order: ``from_id, to_id, hours``.

    Neighbours are found within spans of ids first.  The first and last row of
    each span then give the moves from one span to the next.
    """
    row = F.struct("id", "changed_at", "status_id")
    rows = t.status_history.select("incident_id", F.floor(F.col("id") / ID_SPAN).alias("span"), row.alias("now"))
    inside = rows.withColumn("next", F.lead("now").over(Window.partitionBy("incident_id", "span").orderBy("now")))
    ends = rows.groupBy("incident_id", "span").agg(F.min("now").alias("first"), F.max("now").alias("now"))
    across = ends.withColumn("next", F.lead("first").over(Window.partitionBy("incident_id").orderBy("span")))
    return (inside.select("now", "next").unionByName(across.select("now", "next")).where("next is not null")
            .select(F.col("now.status_id").alias("from_id"), F.col("next.status_id").alias("to_id"),
                    whole_hours(F.col("now.changed_at"), F.col("next.changed_at")).alias("hours")))


def status_flow(t: Tables) -> DataFrame:
    """Moves between statuses and the mean whole hours before each.

    Columns ``from_id, to_id, from_status, to_status, moves, hours``.  Repeated
    statuses are moves too, and times that go back count as negative hours.
    """
    names = t.dim("status")
    moves = status_moves(t).groupBy("from_id", "to_id").agg(F.count(F.lit(1)).alias("moves"), F.sum("hours").alias("total"))
    return (moves.join(names.select(F.col("id").alias("from_id"), F.col("name").alias("from_status")), "from_id", "left")
            .join(names.select(F.col("id").alias("to_id"), F.col("name").alias("to_status")), "to_id", "left")
            .select("from_id", "to_id", "from_status", "to_status", "moves",
                    mean_tenths_half_up(F.col("total"), F.col("moves")).alias("hours")))


_MEAN_TENTHS = "(sign(sum(h)) * ((20 * abs(sum(h))::HUGEINT + count(h)) // (2 * count(h))) / 10.0)::DOUBLE"
_STATUS_NAMES = "(SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status')"

STATUS_FLOW_SQL = f"""
WITH m AS (
  SELECT status_id AS from_id, lead(status_id) OVER w AS to_id, lead(id) OVER w AS next_id,
    date_sub('hour', changed_at, lead(changed_at) OVER w) AS h
  FROM status_history WINDOW w AS (PARTITION BY incident_id ORDER BY id, changed_at, status_id))
SELECT m.from_id, m.to_id, a.name AS from_status, b.name AS to_status, count(*)::BIGINT AS moves, {_MEAN_TENTHS} AS hours
FROM m LEFT JOIN {_STATUS_NAMES} a ON a.id = m.from_id LEFT JOIN {_STATUS_NAMES} b ON b.id = m.to_id
WHERE m.next_id IS NOT NULL GROUP BY ALL
"""


def daily_backlog(t: Tables) -> DataFrame:
    """Incidents newly logged, open and finished at the end of each day: ``day, new_incidents, open_incidents, finished_incidents``.

    An incident's status at the end of a day is that of its last-written row
    among those dated up to then.  Each incident is reduced to one row a day,
    and those rows to the changes of the day, before the running totals.
    """
    days = (t.status_history.groupBy("incident_id", F.to_date("changed_at").alias("day"))
            .agg(F.max("id").alias("id"), F.max_by(_is_finished(), "id").alias("finished")))
    so_far = Window.partitionBy("incident_id").orderBy("day")
    state = days.withColumn("finished", F.max(F.struct("id", F.col("finished").cast("int").alias("f"))).over(so_far)["f"])
    before = F.lag("finished").over(so_far)
    changes = (state.select("day", before.isNull().cast("int").alias("new"),
                            (F.col("finished") - F.coalesce(before, F.lit(0))).alias("finished"))
               .groupBy("day").agg(F.sum("new").alias("new"), F.sum("finished").alias("finished")))
    calendar = (t.status_history.agg(F.min("changed_at").alias("a"), F.max("changed_at").alias("b"))
                .select(F.explode(F.sequence(F.to_date("a"), F.to_date("b"))).alias("day")))
    # One row for each day of the calendar.
    until = Window.orderBy("day")
    new, finished = (F.coalesce(F.col(c), F.lit(0)) for c in ("new", "finished"))
    return (calendar.join(changes, "day", "left")
            .select("day", new.alias("new_incidents"), F.sum(new).over(until).alias("all"), F.sum(finished).over(until).alias("done"))
            .select("day", "new_incidents", (F.col("all") - F.col("done")).alias("open_incidents"),
                    F.col("done").alias("finished_incidents")))


DAILY_BACKLOG_SQL = """
WITH d AS (
  SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM status_history),
s AS (
  SELECT d.day, h.incident_id, arg_max(coalesce(h.status_id, 0), h.id) AS status_id
  FROM d JOIN status_history h ON h.changed_at < d.day + INTERVAL 1 DAY GROUP BY ALL),
n AS (
  SELECT day, count(*) AS n FROM (SELECT min(changed_at)::DATE AS day FROM status_history GROUP BY incident_id) GROUP BY day)
SELECT s.day, coalesce(any_value(n.n), 0)::BIGINT AS new_incidents,
  count(*) FILTER (s.status_id NOT IN (5, 6))::BIGINT AS open_incidents,
  count(*) FILTER (s.status_id IN (5, 6))::BIGINT AS finished_incidents
FROM s LEFT JOIN n ON n.day = s.day GROUP BY s.day
"""


def area_turnaround(t: Tables) -> DataFrame:
    """What became of the incidents referred to each area: ``area_id, area, incidents, finished, hours``.

    An incident counts once for every area, from its first referral there, and
    is finished for the area by its earliest finished status from then on.
    """
    given = t.referrals.groupBy("incident_id", "area_id").agg(F.min("referred_at").alias("given"))
    done = t.status_history.where(_is_finished()).select("incident_id", "changed_at")
    ended = (given.join(done, "incident_id").where(F.col("changed_at") >= F.col("given"))
             .groupBy("incident_id", "area_id", "given").agg(F.min("changed_at").alias("ended"))
             .groupBy("area_id").agg(F.count(F.lit(1)).alias("finished"), F.sum(whole_hours(F.col("given"), F.col("ended"))).alias("total")))
    areas = t.dim("area").select(F.col("id").alias("area_id"), F.col("name").alias("area"))
    return (areas.join(given.groupBy("area_id").agg(F.count(F.lit(1)).alias("incidents")), "area_id", "left")
            .join(ended, "area_id", "left")
            .select("area_id", "area", F.coalesce("incidents", F.lit(0)).alias("incidents"),
                    F.coalesce("finished", F.lit(0)).alias("finished"),
                    F.when(F.col("finished") > 0, mean_tenths_half_up(F.col("total"), F.col("finished"))).alias("hours")))


AREA_TURNAROUND_SQL = f"""
WITH g AS (SELECT incident_id, area_id, min(referred_at) AS given FROM referrals GROUP BY ALL),
e AS (
  SELECT g.incident_id, g.area_id, g.given, min(h.changed_at) AS ended
  FROM g LEFT JOIN status_history h ON h.incident_id = g.incident_id AND h.status_id IN (5, 6) AND h.changed_at >= g.given
  GROUP BY ALL),
w AS (SELECT area_id, ended, date_sub('hour', given, ended) AS h FROM e)
SELECT a.id AS area_id, a.name AS area, count(w.area_id)::BIGINT AS incidents, count(w.ended)::BIGINT AS finished,
  CASE WHEN count(h) > 0 THEN {_MEAN_TENTHS} END AS hours
FROM (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'area') a LEFT JOIN w ON w.area_id = a.id GROUP BY ALL
"""
