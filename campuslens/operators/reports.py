"""Dashboard and administrator reports: counts, resolution times, map data.

All counts come from aggregations that Spark runs in two phases (partial per
task, final per key), so a hot key such as one incident holding a tenth of the
history is reduced to one row per task before any shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.text import full_name
from campuslens.functions.time import (
    day_range,
    mean_tenths_half_up,
    pct_tenths_half_even,
    whole_hours,
)
from campuslens.schema import CRITICAL_URGENCY, FINISHED, REGISTERED, REOPENED
from campuslens.sources.tables import Tables



def _finished() -> Column:
    """Status 5 or 6; rejected incidents count as open."""
    return F.col("status_id").isin(*FINISHED)


def first_resolution(t: Tables) -> DataFrame:
    """Earliest time each incident reached a finished status: ``incident_id, resolved_at``."""
    return (t.status_history.where(_finished())
            .groupBy("incident_id")
            .agg(F.min("changed_at").alias("resolved_at")))


FIRST_RESOLUTION_SQL = """
SELECT incident_id, min(changed_at) AS resolved_at
FROM status_history WHERE status_id IN (5, 6) GROUP BY incident_id
"""


def resolution_times(t: Tables) -> DataFrame:
    """Whole hours from report to first resolution per resolved incident.

    The history is reduced to one row per incident before the join, so the
    join is one-to-one and shuffles each side once on the incident id.
    """
    return (t.incidents.select("id", "category_id", "created_at")
            .join(first_resolution(t), F.col("id") == F.col("incident_id"))
            .select("id", "category_id", whole_hours(F.col("created_at"), F.col("resolved_at")).alias("h")))


def _mean_hours(df: DataFrame) -> DataFrame:
    return df.agg(F.sum("h").alias("s"), F.count("h").alias("n"))


def resolution_hours(t: Tables) -> DataFrame:
    """One row, ``hours``: mean whole hours to first resolution, 0.0 when nothing is resolved."""
    return _mean_hours(resolution_times(t)).select(
        F.when(F.col("n") > 0, mean_tenths_half_up(F.col("s"), F.col("n")))
        .otherwise(F.lit(0.0)).alias("hours"))


# DuckDB's date_sub counts whole hours, truncating toward zero like Spark's timestamp_diff.
_HOURS_CTE = """
WITH fr AS (
  SELECT incident_id, min(changed_at) AS resolved_at
  FROM status_history WHERE status_id IN (5, 6) GROUP BY incident_id
), h AS (
  SELECT i.id, i.category_id, date_sub('hour', i.created_at, fr.resolved_at) AS h
  FROM incidents i JOIN fr ON fr.incident_id = i.id
)
"""

RESOLUTION_HOURS_SQL = _HOURS_CTE + """
SELECT CASE WHEN count(h) = 0 THEN 0.0 ELSE
  sign(sum(h)) * ((20 * abs(sum(h))::HUGEINT + count(h)) // (2 * count(h))) / 10.0 END::DOUBLE AS hours
FROM h
"""


def resolution_hours_by_category(t: Tables) -> DataFrame:
    """Mean whole hours to first resolution per category: ``category_id, label, hours``.

    Uncategorised incidents and categories with nothing resolved have no row;
    ordered by hours descending, then category id.
    """
    per_cat = (resolution_times(t).where(F.col("category_id").isNotNull())
               .groupBy("category_id")
               .agg(F.sum("h").alias("s"), F.count("h").alias("n")))
    cats = t.dim("category").select(F.col("id").alias("category_id"), F.col("name").alias("label"))
    return (per_cat.join(cats, "category_id")
            .select("category_id", "label",
                    mean_tenths_half_up(F.col("s"), F.col("n")).alias("hours"))
            .orderBy(F.desc("hours"), "category_id"))


_CATEGORY_ROWS = "(SELECT DISTINCT id, name, active FROM catalogs WHERE catalog = 'category')"

RESOLUTION_HOURS_BY_CATEGORY_SQL = _HOURS_CTE + f"""
SELECT c.id AS category_id, c.name AS label,
  (sign(sum(h)) * ((20 * abs(sum(h))::HUGEINT + count(h)) // (2 * count(h))) / 10.0)::DOUBLE AS hours
FROM h JOIN {_CATEGORY_ROWS} c ON c.id = h.category_id
GROUP BY c.id, c.name
"""


def _count_by(t: Tables, kind: str) -> DataFrame:
    key = f"{kind}_id"
    counts = t.incidents.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (t.dim(kind).select(F.col("id").alias(key), F.col("name").alias("label"))
            .join(counts, key, "left")
            .select(key, "label", F.coalesce("n", F.lit(0)).alias("n"))
            .orderBy(F.desc("n"), key))


def count_by_category(t: Tables) -> DataFrame:
    """Incidents per category row, empty and inactive categories included: ``category_id, label, n``."""
    return _count_by(t, "category")


def count_by_urgency(t: Tables) -> DataFrame:
    """Incidents per urgency row, empty and inactive ones included: ``urgency_id, label, n``."""
    return _count_by(t, "urgency")


def count_by_status(t: Tables) -> DataFrame:
    """Incidents per status row by stored current status: ``status_id, label, n``."""
    return _count_by(t, "status")


def _count_by_sql(kind: str) -> str:
    return f"""
SELECT c.id AS {kind}_id, c.name AS label, count(i.id)::BIGINT AS n
FROM (SELECT DISTINCT id, name FROM catalogs WHERE catalog = '{kind}') c
LEFT JOIN incidents i ON i.{kind}_id = c.id
GROUP BY c.id, c.name
"""


COUNT_BY_CATEGORY_SQL = _count_by_sql("category")
COUNT_BY_URGENCY_SQL = _count_by_sql("urgency")
COUNT_BY_STATUS_SQL = _count_by_sql("status")


def count_by_category_in_range(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Incidents per category created within an inclusive day range, every category listed.

    The range filters the incidents before the outer join, so categories with
    nothing in range keep their row with 0.
    """
    inc = t.incidents.where(day_range(F.col("created_at"), date_from, date_to))
    counts = inc.where(F.col("category_id").isNotNull()).groupBy("category_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    return (t.dim("category").select(F.col("id").alias("category_id"), F.col("name").alias("label"))
            .join(counts, "category_id", "left")
            .select("category_id", "label", F.coalesce("n", F.lit(0)).alias("n"))
            .orderBy(F.desc("n"), "category_id"))


COUNT_BY_CATEGORY_IN_RANGE_SQL = _count_by_sql("category")


def summary(t: Tables) -> DataFrame:
    """One row of headline counts: ``total, critical, closed, open, pct_closed``."""
    return _summary_from(_headline_counts(t.incidents))


def _headline_counts(incidents: DataFrame) -> DataFrame:
    critical = ~_finished() & ((F.col("urgency_id") == CRITICAL_URGENCY) | (F.col("is_panic") == 1))
    return incidents.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(critical, F.lit(False))).alias("critical"),
        F.count_if(_finished()).alias("closed"))


def _summary_from(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.col("total").cast("long").alias("total"),
        F.col("critical").cast("long").alias("critical"),
        F.col("closed").cast("long").alias("closed"),
        (F.col("total") - F.col("closed")).cast("long").alias("open"),
        pct_tenths_half_even(F.col("closed"), F.col("total")).alias("pct_closed"))


SUMMARY_SQL = """
WITH c AS (
  SELECT count(*)::BIGINT AS total,
    count(*) FILTER (WHERE status_id NOT IN (5, 6) AND (urgency_id = 4 OR is_panic = 1))::BIGINT AS critical,
    count(*) FILTER (WHERE status_id IN (5, 6))::BIGINT AS closed
  FROM incidents)
SELECT total, critical, closed, total - closed AS open,
  CASE WHEN total = 0 THEN 0.0 ELSE round_even(100.0 * closed / total, 1) END::DOUBLE AS pct_closed
FROM c
"""


def dashboard(t: Tables) -> DataFrame:
    """Every dashboard figure as one long table: ``section, item_id, label, value``.

    All counts come from one aggregation: each incident is expanded into one
    row per breakdown (category, urgency, status) plus one row for the
    totals, and grouped once, so the incidents are scanned once and shuffled
    as a few partial counts per task.  One left join from the catalog rows
    (plus a single totals row) zero-fills empty and inactive entries, and the
    totals row unfolds into the five headline figures.  The mean hours come
    from one join of first resolutions.
    """
    crit = F.coalesce(~_finished() & ((F.col("urgency_id") == CRITICAL_URGENCY) | (F.col("is_panic") == 1)),
                      F.lit(False))
    keys = F.array(*[F.struct(F.lit(k).alias("section"), F.col(f"{k}_id").alias("item_id"))
                     for k in ("category", "urgency", "status")],
                   F.struct(F.lit("summary").alias("section"), F.lit(None).cast("long").alias("item_id")))
    counts = (t.incidents.select(F.explode(keys).alias("k"), crit.alias("crit"), _finished().alias("fin"))
              .groupBy(F.col("k.section").alias("section"), F.col("k.item_id").alias("item_id"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("crit").alias("critical"),
                   F.count_if("fin").alias("closed")))
    rows = t.dim("category").select(F.lit("category").alias("section"), "id", "name")
    for kind in ("urgency", "status"):
        rows = rows.unionByName(t.dim(kind).select(F.lit(kind).alias("section"), "id", "name"))
    rows = rows.unionByName(t.spark.range(1).select(
        F.lit("summary").alias("section"), F.lit(None).cast("long").alias("id"),
        F.lit(None).cast("string").alias("name")))
    joined = rows.join(counts, (rows.section == counts.section) & rows.id.eqNullSafe(counts.item_id), "left") \
        .select(rows.section, rows.id.alias("item_id"), rows.name.alias("label"),
                *[F.coalesce(counts[c], F.lit(0)).alias(c) for c in ("n", "critical", "closed")])
    out = joined.select(
        "section", "item_id",
        F.explode(F.when(F.col("section") == "summary", _figures(F.col("n"), F.col("critical"), F.col("closed")))
                  .otherwise(F.array(F.struct(F.col("label"), F.col("n").cast("double").alias("value")))))
        .alias("_f")).select("section", "item_id", "_f.label", "_f.value")
    hours = resolution_hours(t).select(
        F.lit("hours").alias("section"), F.lit(None).cast("long").alias("item_id"),
        F.lit("overall").alias("label"), F.col("hours").alias("value"))
    return out.unionByName(hours)


def _figures(total, critical, closed):
    """The five headline figures as an array of ``label, value`` structs."""
    return F.array(
        F.struct(F.lit("total").alias("label"), total.cast("double").alias("value")),
        F.struct(F.lit("critical").alias("label"), critical.cast("double").alias("value")),
        F.struct(F.lit("closed").alias("label"), closed.cast("double").alias("value")),
        F.struct(F.lit("open").alias("label"), (total - closed).cast("double").alias("value")),
        F.struct(F.lit("pct_closed").alias("label"), pct_tenths_half_even(closed, total).alias("value")))


DASHBOARD_SQL = f"""
WITH s AS ({SUMMARY_SQL}),
hrs AS ({RESOLUTION_HOURS_SQL})
SELECT 'summary' AS section, NULL::BIGINT AS item_id, 'total' AS label, total::DOUBLE AS value FROM s
UNION ALL SELECT 'summary', NULL, 'critical', critical::DOUBLE FROM s
UNION ALL SELECT 'summary', NULL, 'closed', closed::DOUBLE FROM s
UNION ALL SELECT 'summary', NULL, 'open', open::DOUBLE FROM s
UNION ALL SELECT 'summary', NULL, 'pct_closed', pct_closed FROM s
UNION ALL SELECT 'hours', NULL, 'overall', hours FROM hrs
UNION ALL SELECT 'category', category_id, label, n::DOUBLE FROM ({COUNT_BY_CATEGORY_SQL})
UNION ALL SELECT 'urgency', urgency_id, label, n::DOUBLE FROM ({COUNT_BY_URGENCY_SQL})
UNION ALL SELECT 'status', status_id, label, n::DOUBLE FROM ({COUNT_BY_STATUS_SQL})
"""


def rated_resolutions(t: Tables) -> DataFrame:
    """Rated incidents whose stored status is finished: ``id, description, status, score, comment``."""
    inc = t.incidents.where(_finished()).select("id", "description", "status_id")
    return (t.ratings.select(F.col("incident_id").alias("id"), "score", "comment")
            .join(inc, "id")
            .join(t.dim("status").select(F.col("id").alias("status_id"), F.col("name").alias("status")),
                  "status_id")
            .select("id", "description", "status", "score", "comment")
            .orderBy("id"))


RATED_RESOLUTIONS_SQL = """
SELECT i.id, i.description, s.name AS status, r.score, r.comment
FROM ratings r JOIN incidents i ON i.id = r.incident_id
JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status') s ON s.id = i.status_id
WHERE i.status_id IN (5, 6)
"""


def admin_report(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """The administrator's report, tagged by ``section``; the day range affects only the first.

    Columns: ``section, ref_id, label, n, hours, description, status, score, comment``.
    """
    ranged = count_by_category_in_range(t, date_from, date_to).select(
        F.lit("category_in_range").alias("section"), F.col("category_id").alias("ref_id"), "label", "n")
    urg = count_by_urgency(t).select(
        F.lit("urgency").alias("section"), F.col("urgency_id").alias("ref_id"), "label", "n")
    hrs = resolution_hours_by_category(t).select(
        F.lit("hours_by_category").alias("section"), F.col("category_id").alias("ref_id"), "label", "hours")
    rated = rated_resolutions(t).select(
        F.lit("rated").alias("section"), F.col("id").alias("ref_id"),
        "description", "status", "score", "comment")
    cols = ["section", "ref_id", "label", "n", "hours", "description", "status", "score", "comment"]
    types = {"ref_id": "long", "label": "string", "n": "long", "hours": "double",
             "description": "string", "status": "string", "score": "int", "comment": "string"}

    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c)
                           for c in cols])

    return widen(ranged).unionByName(widen(urg)).unionByName(widen(hrs)).unionByName(widen(rated))


def on_map(incidents: DataFrame) -> DataFrame:
    """Incidents with both of their own coordinates; (0, 0) counts."""
    return incidents.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def map_extent(t: Tables) -> DataFrame:
    """Bounding box of incidents on the map; no row when there are none."""
    return (on_map(t.incidents)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                 F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"))
            .where(F.col("n") > 0)
            .select(*[F.col(c).cast("double").alias(c)
                      for c in ("min_lat", "max_lat", "min_lon", "max_lon")]))


MAP_EXTENT_SQL = """
SELECT min(lat)::DOUBLE AS min_lat, max(lat)::DOUBLE AS max_lat,
       min(lon)::DOUBLE AS min_lon, max(lon)::DOUBLE AS max_lon
FROM incidents WHERE lat IS NOT NULL AND lon IS NOT NULL
HAVING count(*) > 0
"""


def _floor_cells(v, cell):
    """Exact ``floor(v / cell)`` on decimals, corrected against the rounding of decimal division.

    ``k`` stays a narrow decimal so the products keep every fractional digit
    when compared with ``v`` (a 38-digit type would be rounded to fit).
    """
    k = F.floor(v / cell).cast("decimal(20,0)")
    k = F.when(k * cell > v, k - 1).otherwise(k)
    return F.when((k + 1) * cell <= v, k + 1).otherwise(k).cast("long")


def incident_density(t: Tables, cell_degrees: str | Decimal = "0.001") -> DataFrame:
    """Incidents per square grid cell of ``cell_degrees``: ``cell_lat, cell_lon, n``."""
    cell_value = Decimal(str(cell_degrees))
    if cell_value <= 0:
        raise ValueError("cell_degrees must be positive")
    cell = F.lit(cell_value)
    return (on_map(t.incidents)
            .select(_floor_cells(F.col("lat"), cell).alias("cell_lat"),
                    _floor_cells(F.col("lon"), cell).alias("cell_lon"))
            .groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n")))


INCIDENT_DENSITY_SQL = """
SELECT floor(lat / 0.001)::BIGINT AS cell_lat, floor(lon / 0.001)::BIGINT AS cell_lon, count(*)::BIGINT AS n
FROM incidents WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
"""


def map_points(t: Tables) -> DataFrame:
    """Incidents on the map with status and category names, newest first.

    Columns ``id, description, lat, lon, status, category`` (``''`` for no category).
    """
    return (on_map(t.incidents)
            .join(t.dim("status").select(F.col("id").alias("status_id"), F.col("name").alias("status")),
                  "status_id")
            .join(t.dim("category").select(F.col("id").alias("category_id"), F.col("name").alias("cat")),
                  "category_id", "left")
            .orderBy(F.desc("created_at"), F.desc("id"))
            .select("id", "description", "lat", "lon", "status",
                    F.coalesce("cat", F.lit("")).alias("category")))


MAP_POINTS_SQL = """
SELECT i.id, i.description, i.lat, i.lon, s.name AS status, coalesce(c.name, '') AS category
FROM incidents i
JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status') s ON s.id = i.status_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'category') c ON c.id = i.category_id
WHERE i.lat IS NOT NULL AND i.lon IS NOT NULL
"""

# Labels the map report shows for a missing category or urgency.
NO_CATEGORY_LABEL = "Sin categoria"
NO_URGENCY_LABEL = "-"


def geo_report(t: Tables) -> DataFrame:
    """Map report rows: ``id, description, lat, lon`` (doubles), ``status, category, urgency``."""
    return (on_map(t.incidents)
            .join(t.dim("status").select(F.col("id").alias("status_id"), F.col("name").alias("status")),
                  "status_id")
            .join(t.dim("category").select(F.col("id").alias("category_id"), F.col("name").alias("cat")),
                  "category_id", "left")
            .join(t.dim("urgency").select(F.col("id").alias("urgency_id"), F.col("name").alias("urg")),
                  "urgency_id", "left")
            .select("id", "description", F.col("lat").cast("double").alias("lat"),
                    F.col("lon").cast("double").alias("lon"), "status",
                    F.coalesce("cat", F.lit(NO_CATEGORY_LABEL)).alias("category"),
                    F.coalesce("urg", F.lit(NO_URGENCY_LABEL)).alias("urgency")))


GEO_REPORT_SQL = """
SELECT i.id, i.description, i.lat::DOUBLE AS lat, i.lon::DOUBLE AS lon, s.name AS status,
  coalesce(c.name, 'Sin categoria') AS category, coalesce(u.name, '-') AS urgency
FROM incidents i
JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status') s ON s.id = i.status_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'category') c ON c.id = i.category_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'urgency') u ON u.id = i.urgency_id
WHERE i.lat IS NOT NULL AND i.lon IS NOT NULL
"""


def ratings_by_area(t: Tables) -> DataFrame:
    """Satisfaction per responsible area: ``area_id, label, rated, mean_score``.

    An incident counts for every area it was ever referred to (repeat
    referrals to one area count once); ``mean_score`` is the mean rating of
    those incidents, rounded half away from zero to one decimal.  Areas with
    no rated incident have no row.  Referral pairs are reduced to distinct
    (incident, area) pairs before the one-to-one join with the ratings.
    """
    pairs = t.referrals.select("incident_id", "area_id").distinct()
    rated = pairs.join(t.ratings.select("incident_id", "score"), "incident_id")
    per_area = rated.groupBy("area_id").agg(F.count(F.lit(1)).alias("rated"), F.sum("score").alias("s"))
    return (per_area.join(t.dim("area").select(F.col("id").alias("area_id"), F.col("name").alias("label")),
                          "area_id")
            .select("area_id", "label", "rated", mean_tenths_half_up(F.col("s"), F.col("rated")).alias("mean_score"))
            .orderBy(F.desc("mean_score"), "area_id"))


RATINGS_BY_AREA_SQL = """
WITH pairs AS (SELECT DISTINCT incident_id, area_id FROM referrals),
r AS (SELECT p.area_id, g.score FROM pairs p JOIN ratings g ON g.incident_id = p.incident_id)
SELECT a.id AS area_id, a.name AS label, count(*)::BIGINT AS rated,
  (sign(sum(score)) * ((20 * abs(sum(score))::HUGEINT + count(*)) // (2 * count(*))) / 10.0)::DOUBLE AS mean_score
FROM r JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'area') a ON a.id = r.area_id
GROUP BY a.id, a.name
"""


ADMIN_REPORT_SQL = f"""
SELECT 'category_in_range' AS section, category_id AS ref_id, label, n, NULL::DOUBLE AS hours,
  NULL AS description, NULL AS status, NULL::INTEGER AS score, NULL AS comment
FROM ({COUNT_BY_CATEGORY_SQL})
UNION ALL
SELECT 'urgency', urgency_id, label, n, NULL, NULL, NULL, NULL, NULL FROM ({COUNT_BY_URGENCY_SQL})
UNION ALL
SELECT 'hours_by_category', category_id, label, NULL, hours, NULL, NULL, NULL, NULL
FROM ({RESOLUTION_HOURS_BY_CATEGORY_SQL})
UNION ALL
SELECT 'rated', id, NULL, NULL, NULL, description, status, score, comment FROM ({RATED_RESOLUTIONS_SQL})
"""


def reopen_rate(t: Tables) -> DataFrame:
    """Share of finished incidents reopened afterwards, per category and month of first finish.

    Columns ``category_id, label, month, finished, reopened, pct_reopened``.
    An incident is finished from its first history row (lowest id) with
    status 5 or 6; it counts as reopened when a status-8 row was written
    after it (higher id).  ``month`` is the ``yyyy-MM`` of that first finish;
    ``pct_reopened`` rounds half to even to one decimal.  One pass over the
    history per incident (hash aggregate), then a one-to-one join with the
    incidents and a broadcast catalog join; uncategorised incidents are left
    out.
    """
    per_incident = (t.status_history.groupBy("incident_id").agg(
        F.min(F.when(_finished(), F.col("id"))).alias("first_id"),
        F.min_by(F.when(_finished(), F.col("changed_at")), F.when(_finished(), F.col("id"))).alias("first_at"),
        F.max(F.when(F.col("status_id") == REOPENED, F.col("id"))).alias("last_reopen_id"))
        .where(F.col("first_id").isNotNull()))
    joined = (t.incidents.select(F.col("id").alias("incident_id"), "category_id")
              .where(F.col("category_id").isNotNull())
              .join(per_incident, "incident_id"))
    counts = (joined.groupBy("category_id", F.substring(F.col("first_at").cast("string"), 1, 7).alias("month"))
              .agg(F.count(F.lit(1)).alias("finished"),
                   F.count_if(F.coalesce(F.col("last_reopen_id") > F.col("first_id"), F.lit(False)))
                   .alias("reopened")))
    return (counts.join(t.dim("category").select(F.col("id").alias("category_id"), F.col("name").alias("label")),
                        "category_id")
            .select("category_id", "label", "month", "finished", "reopened",
                    pct_tenths_half_even(F.col("reopened"), F.col("finished")).alias("pct_reopened"))
            .orderBy("month", "category_id"))


REOPEN_RATE_SQL = """
WITH p AS (
  SELECT incident_id, min(id) FILTER (WHERE status_id IN (5, 6)) AS first_id,
    arg_min(changed_at, id) FILTER (WHERE status_id IN (5, 6)) AS first_at,
    max(id) FILTER (WHERE status_id = 8) AS last_reopen_id
  FROM status_history GROUP BY incident_id),
j AS (SELECT i.category_id, strftime(p.first_at, '%Y-%m') AS month,
        coalesce(p.last_reopen_id > p.first_id, false) AS reopened
      FROM incidents i JOIN p ON p.incident_id = i.id
      WHERE p.first_id IS NOT NULL AND i.category_id IS NOT NULL)
SELECT c.id AS category_id, c.name AS label, j.month, count(*)::BIGINT AS finished,
  count(*) FILTER (WHERE reopened)::BIGINT AS reopened,
  round_even(100.0 * count(*) FILTER (WHERE reopened) / count(*), 1)::DOUBLE AS pct_reopened
FROM j JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'category') c ON c.id = j.category_id
GROUP BY c.id, c.name, j.month
"""


def response_time(t: Tables) -> DataFrame:
    """Mean whole hours from report to the first status change away from registered, per urgency.

    Columns ``urgency_id, label, responded, hours``.  The first change is the
    earliest ``changed_at`` among an incident's history rows whose status is
    not 1; hours are truncated per incident (negative values kept) and the
    mean rounds half away from zero to one decimal.  Incidents never moved
    on, or with no urgency, are left out.
    """
    first_move = (t.status_history.where(F.col("status_id") != REGISTERED)
                  .groupBy("incident_id").agg(F.min("changed_at").alias("moved_at")))
    per_inc = (t.incidents.select(F.col("id").alias("incident_id"), "urgency_id", "created_at")
               .where(F.col("urgency_id").isNotNull())
               .join(first_move, "incident_id")
               .select("urgency_id", whole_hours(F.col("created_at"), F.col("moved_at")).alias("h")))
    agg = per_inc.groupBy("urgency_id").agg(F.count("h").alias("responded"), F.sum("h").alias("s"))
    return (agg.join(t.dim("urgency").select(F.col("id").alias("urgency_id"), F.col("name").alias("label")),
                     "urgency_id")
            .select("urgency_id", "label", "responded",
                    mean_tenths_half_up(F.col("s"), F.col("responded")).alias("hours"))
            .orderBy("urgency_id"))


RESPONSE_TIME_SQL = """
WITH m AS (SELECT incident_id, min(changed_at) AS moved_at FROM status_history WHERE status_id <> 1
           GROUP BY incident_id),
h AS (SELECT i.urgency_id, date_sub('hour', i.created_at, m.moved_at) AS h
      FROM incidents i JOIN m ON m.incident_id = i.id WHERE i.urgency_id IS NOT NULL)
SELECT u.id AS urgency_id, u.name AS label, count(*)::BIGINT AS responded,
  (sign(sum(h)) * ((20 * abs(sum(h))::HUGEINT + count(*)) // (2 * count(*))) / 10.0)::DOUBLE AS hours
FROM h JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'urgency') u ON u.id = h.urgency_id
GROUP BY u.id, u.name
"""


def _monday(ts: Column) -> Column:
    """Date of the Monday starting the week of ``ts`` (no time zone involved)."""
    day = F.to_date(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def staff_workload(t: Tables, roles=(3, 4)) -> DataFrame:
    """Status writes per staff member and week, with their share of the week's staff writes.

    Columns ``actor_id, name, week_start, writes, share_pct``.  Staff are
    users whose role is in ``roles`` (active or not); ``week_start`` is the
    Monday of the write's week; ``share_pct`` rounds half to even to one
    decimal.  Writes are counted per (actor, week) with map-side partial
    counts, so a desk that performs a large share of the actions costs no
    more than anyone else; week totals come from the same counts.
    """
    staff = t.users.where(F.col("role_id").isin(*roles)).select(
        F.col("id").alias("actor_id"), full_name().alias("name"))
    writes = (t.status_history.where(F.col("actor_id").isNotNull())
              .join(staff.select("actor_id"), "actor_id", "left_semi")
              .groupBy("actor_id", _monday(F.col("changed_at")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("writes")))
    weeks = writes.groupBy("week_start").agg(F.sum("writes").alias("_total"))
    return (writes.join(weeks, "week_start").join(staff, "actor_id")
            .select("actor_id", "name", "week_start", "writes",
                    pct_tenths_half_even(F.col("writes"), F.col("_total")).alias("share_pct"))
            .orderBy("week_start", F.desc("writes"), "actor_id"))


STAFF_WORKLOAD_SQL = """
WITH s AS (SELECT id, first_name || ' ' || last_name AS name FROM users WHERE role_id IN (3, 4)),
w AS (SELECT h.actor_id, date_trunc('week', h.changed_at)::DATE AS week_start, count(*)::BIGINT AS writes
      FROM status_history h WHERE h.actor_id IN (SELECT id FROM s) GROUP BY ALL),
t AS (SELECT week_start, sum(writes) AS total FROM w GROUP BY ALL)
SELECT w.actor_id, s.name, w.week_start, w.writes, round_even(100.0 * w.writes / t.total, 1)::DOUBLE AS share_pct
FROM w JOIN t USING (week_start) JOIN s ON s.id = w.actor_id
"""
