"""Data quality: declared-constraint checks and propagation of deletes and key changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.text import loose
from campuslens.plans.shaping import in_parts
from campuslens.schema import (
    CATALOG_KINDS,
    CATALOG_NAME_LENGTHS,
    FOREIGN_KEYS,
    MAX_LENGTHS,
    MESSAGE_KINDS,
    NOT_NULL,
)
from campuslens.sources.tables import Tables

_OUT = ("table", "rule", "id")


def _row_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One pass over a table: each row's failed row-level rules, exploded to ``table, rule, id``."""
    failed = F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name))
                                       for name, bad in rules]))
    return (df.select(F.col("id"), failed.alias("_f"))
            .where(F.size("_f") > 0)
            .select(F.lit(table).alias("table"), F.explode("_f").alias("rule"), "id"))


def _repeated_ids(ids: DataFrame, table: str) -> DataFrame:
    """Every row whose ``id`` stands in other rows too, from the ``ids`` of a table."""
    return (ids.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select(F.lit(table).alias("table"), F.lit("primary_key").alias("rule"), "id", F.explode(F.sequence(F.lit(1), "_n")))
            .select(*_OUT))


def _duplicates(df: DataFrame, table: str, key: Column, rule: str) -> DataFrame:
    """Rows whose non-NULL ``key`` appears more than once (NULLs never collide)."""
    dup = (df.where(key.isNotNull()).groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).select("_k"))
    return (df.where(key.isNotNull()).select("id", key.alias("_k"))
            .join(dup, "_k", "left_semi")
            .select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), "id"))


def _parent_ids(t: Tables, parent: str, kind: str | None) -> DataFrame:
    if kind is not None:
        return t.catalog(kind).select(F.col("id").alias("_pid"))
    # Hashing the parents' ids takes far less memory than sorting all the rows that refer to them.
    return t.table(parent).select(F.col("id").alias("_pid")).hint("shuffle_hash")


def check_constraints(t: Tables) -> DataFrame:
    """Every breach of the declared constraints: ``table, rule, id``.

    Rules: ``primary_key`` (NULL or repeated id), ``unique:<column>`` (NULLs
    never collide; names and emails compare ignoring case, accents and
    trailing spaces), ``foreign_key:<column>`` (a non-NULL reference to no
    row), ``not_null:<column>``, ``max_length:<column>``, ``score_range`` and
    ``enum:kind``.  Row-level rules take one pass per table; keys and
    references are aggregations and anti joins.
    """
    parts: list[DataFrame] = []
    tables = ("locations", "users", "recovery_codes", "incidents", "status_history", "referrals",
              "evidence", "ratings", "messages", "notifications")
    for name in tables:
        df = t.table(name)
        rules = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL.get(name, ()) if c != "id"]
        rules += [(f"max_length:{c}", F.length(c) > n) for c, n in MAX_LENGTHS.get(name, {}).items()]
        if name == "ratings":
            rules.append(("score_range", ~F.col("score").between(1, 5)))
        if name == "messages":
            rules.append(("enum:kind", ~F.col("kind").isin(*MESSAGE_KINDS)))
        parts.append(_row_rules(df, name, rules))
        parts.append(df.where(F.col("id").isNull()).select(
            F.lit(name).alias("table"), F.lit("primary_key").alias("rule"), "id"))
        parts.append(_repeated_ids(in_parts(df.select("id"), "id"), name))
    # Catalogs: each kind is its own table keyed by id; repeated copies break the key.
    cat = t.catalogs
    for kind in CATALOG_KINDS:
        rows = cat.where(F.col("catalog") == kind)
        tname = f"catalogs:{kind}"
        parts.append(_row_rules(rows, tname, [
            ("not_null:name", F.col("name").isNull()),
            ("max_length:name", F.length("name") > CATALOG_NAME_LENGTHS[kind])]))
        parts.append(rows.where(F.col("id").isNull()).select(F.lit(tname).alias("table"), F.lit("primary_key").alias("rule"), "id"))
        parts.append(_repeated_ids(rows.select("id"), tname))
    parts.append(_duplicates(cat.where(F.col("catalog") == "status").dropDuplicates(["id"]),
                             "catalogs:status", loose(F.col("name")), "unique:name"))
    parts.append(_duplicates(t.locations, "locations", loose(F.col("qr_code")), "unique:qr_code"))
    parts.append(_duplicates(t.users, "users", loose(F.col("email")), "unique:email"))
    parts.append(_duplicates(t.users, "users", loose(F.col("national_id")), "unique:national_id"))
    parts.append(_duplicates(t.ratings, "ratings", F.col("incident_id"), "unique:incident_id"))
    for child, col, parent, kind, _ in FOREIGN_KEYS:
        orphans = (t.table(child).where(F.col(col).isNotNull())
                   .join(_parent_ids(t, parent, kind), F.col(col) == F.col("_pid"), "left_anti"))
        parts.append(orphans.select(F.lit(child).alias("table"),
                                    F.lit(f"foreign_key:{col}").alias("rule"), "id"))
    return reduce(DataFrame.unionByName, parts).select(*_OUT)


# ----------------------------------------------------------------------------- cascades

def _children_of(parent: str, kind: str | None):
    return [(child, col, rule) for child, col, p, k, rule in FOREIGN_KEYS if p == parent and k == kind]


def cascade_changes(t: Tables, table: str, changes: DataFrame, kind: str | None = None) -> DataFrame:
    """Effects of deleting or re-keying rows of ``table`` through the declared references.

    ``changes`` has ``id`` and ``new_id``; a NULL ``new_id`` deletes the row.
    For catalogs, ``kind`` names the catalog.  Returns ``table, id, action,
    column, old_ref, new_ref`` with actions ``delete``, ``set_null``,
    ``rekey`` and ``refused``.  A delete refused by a restricting reference
    (a status or area still in use) does not happen, so it cascades nowhere.
    Key changes cascade to every reference.  Deletes cascade level by level
    (user, then incidents, then their children); each level is a join of the
    deleted keys with the child tables.  A row that is reached in several ways
    is listed once for each column, and if it is deleted, only as that.
    """
    name = f"catalogs:{kind}" if kind else table
    effects: list[DataFrame] = []
    rekeys = changes.where(F.col("new_id").isNotNull()).select(
        F.col("id").alias("_old"), F.col("new_id").alias("_new"))
    effects.append(rekeys.select(F.lit(name).alias("table"), F.col("_old").alias("id"),
                                 F.lit("rekey").alias("action"), F.lit("id").alias("column"),
                                 F.col("_old").alias("old_ref"), F.col("_new").alias("new_ref")))
    for child, col, _ in _children_of(table, kind):
        hit = t.table(child).join(rekeys, F.col(col) == F.col("_old"))
        effects.append(hit.select(F.lit(child).alias("table"), "id", F.lit("rekey").alias("action"),
                                  F.lit(col).alias("column"), F.col("_old").alias("old_ref"),
                                  F.col("_new").alias("new_ref")))
    deletes = changes.where(F.col("new_id").isNull()).select(F.col("id").alias("_old"))
    level = [(table, kind, deletes)]
    while level:
        nxt = []
        for parent, pkind, gone in level:
            pname = f"catalogs:{pkind}" if pkind else parent
            children = _children_of(parent, pkind)
            blockers = [t.table(c).join(gone, F.col(col) == F.col("_old"), "left_semi")
                        .select(F.lit(c).alias("table"), "id", F.lit("refused").alias("action"),
                                F.lit(col).alias("column"), F.col(col).alias("old_ref"),
                                F.lit(None).cast("long").alias("new_ref"))
                        for c, col, rule in children if rule == "restrict"]
            refused = [b.select(F.col("old_ref").alias("_old")) for b in blockers]
            if refused:
                gone = gone.join(reduce(DataFrame.unionByName, refused).distinct(), "_old", "left_anti")
            effects.extend(blockers)
            effects.append(gone.select(F.lit(pname).alias("table"), F.col("_old").alias("id"),
                                       F.lit("delete").alias("action"), F.lit(None).cast("string").alias("column"),
                                       F.lit(None).cast("long").alias("old_ref"),
                                       F.lit(None).cast("long").alias("new_ref")))
            for c, col, rule in children:
                if rule == "set_null":
                    hit = t.table(c).join(gone, F.col(col) == F.col("_old"))
                    effects.append(hit.select(F.lit(c).alias("table"), "id", F.lit("set_null").alias("action"),
                                              F.lit(col).alias("column"), F.col("_old").alias("old_ref"),
                                              F.lit(None).cast("long").alias("new_ref")))
                elif rule == "cascade":
                    child_gone = (t.table(c).join(gone, F.col(col) == F.col("_old"), "left_semi")
                                  .select(F.col("id").alias("_old")))
                    nxt.append((c, None, child_gone))
        level = nxt
    found = reduce(DataFrame.unionByName, effects).distinct()
    deleted = found.where("action = 'delete'").select("table", "id")
    changed = found.where("action in ('set_null', 'rekey')").join(deleted, ["table", "id"], "left_anti")
    return found.where("action in ('delete', 'refused')").unionByName(changed)


def _check_constraints_sql() -> str:
    """Equivalent DuckDB SQL of :func:`check_constraints`, generated from the same declarations."""
    loose_key = "strip_accents(lower(rtrim({}, ' ')))"
    parts: list[str] = []
    tables = ("locations", "users", "recovery_codes", "incidents", "status_history", "referrals",
              "evidence", "ratings", "messages", "notifications")
    for name in tables:
        rules = [(f"not_null:{c}", f"{c} IS NULL") for c in NOT_NULL.get(name, ()) if c != "id"]
        rules += [(f"max_length:{c}", f"length({c}) > {n}") for c, n in MAX_LENGTHS.get(name, {}).items()]
        if name == "ratings":
            rules.append(("score_range", "NOT (score BETWEEN 1 AND 5)"))
        if name == "messages":
            rules.append(("enum:kind", "kind NOT IN ('text', 'audio')"))
        for rule, bad in rules:
            parts.append(f"SELECT '{name}' AS \"table\", '{rule}' AS rule, id FROM {name} WHERE coalesce({bad}, false)")
        parts.append(f"SELECT '{name}', 'primary_key', id FROM {name} WHERE id IS NULL")
        parts.append(f"SELECT '{name}', 'primary_key', id FROM {name} WHERE id IN "
                     f"(SELECT id FROM {name} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)")
    for kind in CATALOG_KINDS:
        rows = f"(SELECT * FROM catalogs WHERE catalog = '{kind}')"
        tname = f"catalogs:{kind}"
        parts.append(f"SELECT '{tname}', 'not_null:name', id FROM {rows} WHERE name IS NULL")
        parts.append(f"SELECT '{tname}', 'max_length:name', id FROM {rows} "
                     f"WHERE length(name) > {CATALOG_NAME_LENGTHS[kind]}")
        parts.append(f"SELECT '{tname}', 'primary_key', id FROM {rows} WHERE id IS NULL")
        parts.append(f"SELECT '{tname}', 'primary_key', id FROM {rows} WHERE id IN "
                     f"(SELECT id FROM {rows} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)")
    status_rows = "(SELECT DISTINCT ON (id) * FROM catalogs WHERE catalog = 'status')"
    for table, rows, col, key in (
            ("catalogs:status", status_rows, "name", loose_key.format("name")),
            ("locations", "locations", "qr_code", loose_key.format("qr_code")),
            ("users", "users", "email", loose_key.format("email")),
            ("users", "users", "national_id", loose_key.format("national_id")),
            ("ratings", "ratings", "incident_id", "incident_id")):
        parts.append(f"SELECT '{table}', 'unique:{col}', id FROM {rows} WHERE {col} IS NOT NULL AND {key} IN "
                     f"(SELECT {key} FROM {rows} WHERE {col} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    for child, col, parent, kind, _ in FOREIGN_KEYS:
        ids = (f"(SELECT id FROM catalogs WHERE catalog = '{kind}')" if kind
               else f"(SELECT id FROM {parent} WHERE id IS NOT NULL)")
        parts.append(f"SELECT '{child}', 'foreign_key:{col}', id FROM {child} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN {ids}")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()
