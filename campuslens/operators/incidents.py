"""Incident listings, detail headers, display and JSON exports, and nested dossiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.text import contains_pattern, dash_if_blank, fold, full_name, shorten
from campuslens.functions.time import day_range, display_time, iso_time, microseconds
from campuslens.sources.tables import Tables

LISTING_COLUMNS = ("id", "description", "category", "urgency", "status", "status_id",
                   "reporter", "is_panic", "created_at")


def restrict(df: DataFrame, col: str, ids) -> DataFrame:
    """Keep rows whose ``col`` is in ``ids``: a list of values or a one-column DataFrame.

    A DataFrame of ids is applied as a left semi join, so any number of ids
    works without passing them through the driver.
    """
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        key = ids.columns[0]
        return df.join(ids.select(F.col(key).alias(col)).distinct(), col, "left_semi")
    return df.where(F.col(col).isin(list(ids)))


def _names(t: Tables, inc: DataFrame) -> DataFrame:
    """Attach status (inner), category and urgency (left) names to incident rows."""
    return (inc
            .join(t.dim("status").select(F.col("id").alias("status_id"), F.col("name").alias("status")),
                  "status_id")
            .join(t.dim("category").select(F.col("id").alias("category_id"),
                                            F.col("name").alias("category")), "category_id", "left")
            .join(t.dim("urgency").select(F.col("id").alias("urgency_id"),
                                           F.col("name").alias("urgency")), "urgency_id", "left"))


def _reporters(t: Tables, with_email: bool = False) -> DataFrame:
    cols = [F.col("id").alias("reporter_id"), full_name().alias("reporter")]
    if with_email:
        cols.append(F.col("email").alias("reporter_email"))
    return t.users.select(*cols)


def listing(t: Tables, incidents: DataFrame | None = None, with_email: bool = False) -> DataFrame:
    """Listing rows, unordered: incidents with a known status and an existing reporter.

    Filters on ``incidents`` are applied before the joins so they reach the scan.
    The catalogs are broadcast; users are joined by shuffle when they are large,
    and adaptive execution splits the partitions of very active reporters.
    """
    inc = incidents if incidents is not None else t.incidents
    named = _names(t, inc).join(_reporters(t, with_email), "reporter_id")
    return named


def _ordered(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.orderBy(F.desc("created_at"), F.desc("id")).select(*LISTING_COLUMNS, *extra)


def list_incidents(t: Tables) -> DataFrame:
    """The staff incident listing, newest first."""
    return _ordered(listing(t))


_LISTING_SQL = """
SELECT i.id, i.description, c.name AS category, u.name AS urgency, s.name AS status, i.status_id,
  r.first_name || ' ' || r.last_name AS reporter, i.is_panic, i.created_at
FROM incidents i
JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status') s ON s.id = i.status_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'category') c ON c.id = i.category_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'urgency') u ON u.id = i.urgency_id
JOIN users r ON r.id = i.reporter_id
"""

LIST_INCIDENTS_SQL = _LISTING_SQL


def _given(value) -> bool:
    return value is not None and value != "" and value != 0 and value != "0"


def filter_incidents(t: Tables, status_id=None, category_id=None, urgency_id=None) -> DataFrame:
    """The listing restricted by optional ids; absent, empty or 0 parameters are ignored."""
    inc = t.incidents
    for col, value in (("status_id", status_id), ("category_id", category_id),
                       ("urgency_id", urgency_id)):
        if _given(value):
            inc = inc.where(F.col(col) == int(value))
    return _ordered(listing(t, inc))


FILTER_INCIDENTS_SQL = _LISTING_SQL


def incidents_in_range(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """The listing restricted to an inclusive range of creation days."""
    inc = t.incidents.where(day_range(F.col("created_at"), date_from, date_to))
    return _ordered(listing(t, inc))


INCIDENTS_IN_RANGE_SQL = _LISTING_SQL


def search_by_reporter(t: Tables, text: str = "") -> DataFrame:
    """The listing restricted to reporters whose full name or email contains ``text``.

    Case and accents are ignored; ``%`` and ``_`` in the text are wildcards.
    The users table is searched first and only matching reporters are joined,
    as a semi join on the incidents.
    """
    if not text:
        return _ordered(listing(t))
    pattern = contains_pattern(text)
    users = t.users.where(fold(full_name()).like(pattern) | fold(F.col("email")).like(pattern))
    inc = t.incidents.join(users.select(F.col("id").alias("reporter_id")), "reporter_id", "left_semi")
    return _ordered(listing(t, inc))


SEARCH_BY_REPORTER_SQL = _LISTING_SQL


def incident_detail(t: Tables, ids=None) -> DataFrame:
    """Detail headers: listing columns plus ``reporter_email, location, lat, lon``."""
    inc = restrict(t.incidents, "id", ids)
    places = t.places().select(F.col("id").alias("location_id"), F.col("name").alias("location"))
    return (listing(t, inc, with_email=True)
            .join(places, "location_id", "left")
            .select(*LISTING_COLUMNS, "reporter_email", "location", "lat", "lon"))


INCIDENT_DETAIL_SQL = """
SELECT i.id, i.description, c.name AS category, u.name AS urgency, s.name AS status, i.status_id,
  r.first_name || ' ' || r.last_name AS reporter, i.is_panic, i.created_at,
  r.email AS reporter_email, l.name AS location, i.lat, i.lon
FROM incidents i
JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status') s ON s.id = i.status_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'category') c ON c.id = i.category_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'urgency') u ON u.id = i.urgency_id
JOIN users r ON r.id = i.reporter_id
LEFT JOIN locations l ON l.id = i.location_id
"""


def incidents_by_area(t: Tables, area_id: int = 1) -> DataFrame:
    """The listing restricted to incidents ever referred to ``area_id``, once each."""
    referred = t.referrals.where(F.col("area_id") == int(area_id)).select(F.col("incident_id").alias("id"))
    inc = t.incidents.join(referred, "id", "left_semi")
    return _ordered(listing(t, inc))


INCIDENTS_BY_AREA_SQL = _LISTING_SQL + """
WHERE EXISTS (SELECT 1 FROM referrals f WHERE f.incident_id = i.id AND f.area_id = 1)
"""


def reporter_history(t: Tables, user_ids=None) -> DataFrame:
    """Each reporter's incidents as the mobile app shows them, newest first.

    Names become ``''`` and coordinates and location 0 when missing; the
    category id stays NULL.
    """
    inc = restrict(t.incidents, "reporter_id", user_ids)
    named = (inc
             .join(t.dim("category").select(F.col("id").alias("category_id"), F.col("name").alias("cat")),
                   "category_id", "left")
             .join(t.dim("urgency").select(F.col("id").alias("urgency_id"), F.col("name").alias("urg")),
                   "urgency_id", "left")
             .join(t.dim("status").select(F.col("id").alias("status_id"), F.col("name").alias("st")),
                   "status_id", "left"))
    return (named.orderBy(F.desc("created_at"), F.desc("id"))
            .select("id", "description", "category_id",
                    F.coalesce("cat", F.lit("")).alias("category"),
                    F.coalesce("urg", F.lit("")).alias("urgency"),
                    "status_id",
                    F.coalesce("st", F.lit("")).alias("status"),
                    F.coalesce("lat", F.lit(0).cast("decimal(10,8)")).alias("lat"),
                    F.coalesce("lon", F.lit(0).cast("decimal(11,8)")).alias("lon"),
                    "reporter_id",
                    F.coalesce("location_id", F.lit(0).cast("long")).alias("location_id"),
                    "created_at"))


REPORTER_HISTORY_SQL = """
SELECT i.id, i.description, i.category_id, coalesce(c.name, '') AS category,
  coalesce(u.name, '') AS urgency, i.status_id, coalesce(s.name, '') AS status,
  coalesce(i.lat, 0)::DECIMAL(10,8) AS lat, coalesce(i.lon, 0)::DECIMAL(11,8) AS lon,
  i.reporter_id, coalesce(i.location_id, 0)::BIGINT AS location_id, i.created_at
FROM incidents i
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status') s ON s.id = i.status_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'category') c ON c.id = i.category_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'urgency') u ON u.id = i.urgency_id
"""


def incident_list_display(t: Tables) -> DataFrame:
    """Export-ready listing: shortened description, dashes for blanks, day-first dates."""
    return (listing(t)
            .select("id",
                    shorten(F.col("description"), 60).alias("short"),
                    dash_if_blank(F.col("category")).alias("category"),
                    dash_if_blank(F.col("urgency")).alias("urgency"),
                    "status", "reporter",
                    F.coalesce(F.col("is_panic") == 1, F.lit(False)).alias("panic"),
                    display_time(F.col("created_at")).alias("created")))


def listing_json(t: Tables) -> DataFrame:
    """Listing rows as JSON documents with null fields kept: ``id, json``."""
    rows = listing(t).select(*LISTING_COLUMNS)
    doc = F.struct(*[iso_time(F.col("created_at")).alias("created_at")
                     if c == "created_at" else F.col(c) for c in LISTING_COLUMNS])
    return rows.select("id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def write_listing_json(t: Tables, dest: str) -> None:
    """Write the listing documents as JSON lines to folder ``dest`` (replacing it)."""
    listing_json(t).select("json").write.mode("overwrite").text(dest)


def _sorted_children(df: DataFrame, key: str, fields: list[str], sort: list[Column], bucket: Column,
                     name: str) -> DataFrame:
    """One array of structs per ``key`` holding ``fields``, ordered by ``sort``.

    A busy incident can own a large share of a child table, so its rows are
    not gathered and sorted by one task: they are first split by ``bucket``,
    an order-preserving coarse key (a month, an id range), and each
    (incident, bucket) chunk is collected and sorted in parallel.  The second
    step only orders the few chunks of each incident and concatenates them.
    Each struct leads with its sort keys so ``array_sort`` orders it; the keys
    are dropped at the end.
    """
    sort_names = [f"_s{i}" for i in range(len(sort))]
    packed = F.struct(*[c.alias(n) for c, n in zip(sort, sort_names)], *[F.col(f) for f in fields])
    chunks = (df.groupBy(key, bucket.alias("_b"))
              .agg(F.array_sort(F.collect_list(packed)).alias("_c")))
    whole = (chunks.groupBy(key)
             .agg(F.array_sort(F.collect_list(F.struct("_b", "_c"))).alias("_cs")))
    flat = F.flatten(F.transform("_cs", lambda c: c["_c"]))
    return whole.select(key, F.transform(flat, lambda s: F.struct(*[s[f].alias(f) for f in fields]))
                        .alias(name))


def _month(ts: Column) -> Column:
    """Year and month as one increasing number, a coarse order-preserving bucket for times."""
    return F.year(ts) * 100 + F.month(ts)


def _descending(ts: Column) -> Column:
    """Sort key that orders a timestamp without zone from newest to oldest."""
    return -microseconds(ts)


def incident_dossier(t: Tables, ids=None) -> DataFrame:
    """One nested record per incident: header plus ordered evidence, timeline, referrals and chat.

    Each child table is aggregated to one array per incident first and then
    left joined, so the joins are one-to-one and no child list multiplies
    another.  Missing lists are empty, never NULL.
    """
    inc = restrict(t.incidents, "id", ids).select("id", "status_id", "reporter_id")
    head = (inc.join(t.dim("status").select(F.col("id").alias("status_id"), F.col("name").alias("status")),
                     "status_id")
            .join(_reporters(t), "reporter_id")
            .select("id", "status", "reporter"))
    ev = restrict(t.evidence, "incident_id", ids)
    evidence = _sorted_children(ev, "incident_id", ["id", "file_name"], [F.col("id")],
                                F.floor(F.col("id") / 65536), "evidence")
    hist = (restrict(t.status_history, "incident_id", ids)
            .join(t.dim("status").select(F.col("id").alias("status_id"), F.col("name").alias("status")),
                  "status_id"))
    timeline = _sorted_children(hist, "incident_id", ["id", "status", "changed_at"],
                                [F.col("changed_at"), F.col("id")], _month(F.col("changed_at")), "timeline")
    refs = (restrict(t.referrals, "incident_id", ids)
            .join(t.dim("area").select(F.col("id").alias("area_id"), F.col("name").alias("area")), "area_id"))
    referrals = _sorted_children(refs, "incident_id", ["id", "area", "referred_at"],
                                 [_descending(F.col("referred_at")), -F.col("id")],
                                 -_month(F.col("referred_at")), "referrals")
    msgs = chat_rows(t, restrict(t.messages, "incident_id", ids))
    chat = _sorted_children(msgs, "incident_id", ["id", "author", "body", "sent_at"],
                            [F.col("sent_at"), F.col("id")], _month(F.col("sent_at")), "chat")
    out = head
    for child, name in ((evidence, "evidence"), (timeline, "timeline"),
                        (referrals, "referrals"), (chat, "chat")):
        out = out.join(child.withColumnRenamed("incident_id", "id"), "id", "left")
    lists = ("evidence", "timeline", "referrals", "chat")
    empty = {n: F.array().cast(out.schema[n].dataType) for n in lists}
    return out.select("id", "status", "reporter",
                      *[F.coalesce(F.col(n), empty[n]).alias(n) for n in lists])


def chat_rows(t: Tables, messages: DataFrame) -> DataFrame:
    """Messages with ``author`` and ``author_role``; authors missing or without a known role drop out."""
    authors = t.users.select(F.col("id").alias("author_id"), full_name().alias("author"), "role_id")
    roles = t.dim("role").select(F.col("id").alias("role_id"), F.col("name").alias("author_role"))
    return messages.join(authors, "author_id").join(roles, "role_id")


INCIDENT_LIST_DISPLAY_SQL = """
WITH l AS (""" + _LISTING_SQL + """),
s AS (SELECT *, substr(description, 1, 57) AS cut FROM l)
SELECT id,
  CASE WHEN length(description) <= 65 THEN description
       WHEN contains(cut, ' ') THEN regexp_extract(cut, '^([\\s\\S]*) ', 1) || '...'
       ELSE cut || '...' END AS short,
  CASE WHEN category IS NULL OR category = '' THEN '-' ELSE category END AS category,
  CASE WHEN urgency IS NULL OR urgency = '' THEN '-' ELSE urgency END AS urgency,
  status, reporter, coalesce(is_panic = 1, false) AS panic, strftime(created_at, '%d/%m/%Y %H:%M') AS created
FROM s
"""


INCIDENT_DOSSIER_SQL = """
WITH st AS (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status'),
ar AS (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'area'),
ro AS (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'role'),
ev AS (SELECT incident_id, list({'id': id, 'file_name': file_name} ORDER BY id) AS evidence
       FROM evidence GROUP BY incident_id),
tl AS (SELECT h.incident_id, list({'id': h.id, 'status': st.name, 'changed_at': h.changed_at}
                                  ORDER BY h.changed_at, h.id) AS timeline
       FROM status_history h JOIN st ON st.id = h.status_id GROUP BY h.incident_id),
rf AS (SELECT r.incident_id, list({'id': r.id, 'area': ar.name, 'referred_at': r.referred_at}
                                  ORDER BY r.referred_at DESC, r.id DESC) AS referrals
       FROM referrals r JOIN ar ON ar.id = r.area_id GROUP BY r.incident_id),
ch AS (SELECT m.incident_id, list({'id': m.id, 'author': u.first_name || ' ' || u.last_name, 'body': m.body,
                                   'sent_at': m.sent_at} ORDER BY m.sent_at, m.id) AS chat
       FROM messages m JOIN users u ON u.id = m.author_id JOIN ro ON ro.id = u.role_id GROUP BY m.incident_id)
SELECT i.id, st.name AS status, u.first_name || ' ' || u.last_name AS reporter,
  coalesce(ev.evidence, []) AS evidence, coalesce(tl.timeline, []) AS timeline,
  coalesce(rf.referrals, []) AS referrals, coalesce(ch.chat, []) AS chat
FROM incidents i JOIN st ON st.id = i.status_id JOIN users u ON u.id = i.reporter_id
LEFT JOIN ev ON ev.incident_id = i.id LEFT JOIN tl ON tl.incident_id = i.id
LEFT JOIN rf ON rf.incident_id = i.id LEFT JOIN ch ON ch.incident_id = i.id
"""


EXPORT_INCIDENT_LIST_JSON_SQL = """
WITH l AS (""" + _LISTING_SQL + """)
SELECT id, to_json({'id': id, 'description': description, 'category': category, 'urgency': urgency,
                    'status': status, 'status_id': status_id, 'reporter': reporter, 'is_panic': is_panic,
                    'created_at': strftime(created_at, '%Y-%m-%dT%H:%M:%S')})::VARCHAR AS json
FROM l
"""
