"""Typed commands from the raw command feed.

Each feed row carries a JSON payload.  The payload is parsed once into a
Variant and every field is read from it with the JVM's own functions, so no
Python runs per row.  A field is *missing* when it is absent, NULL, ``''`` or
the number 0, and a numeric field is also missing when its value is neither a
JSON integer nor a string holding one.  An unparseable payload has every field
missing.  The feed delivers at least once, so rows repeating a ``seq`` count
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text fields that payloads may carry.
TEXT_FIELDS = (
    "description", "category_name", "urgency_name", "reported_at", "comment", "body",
    "file_name", "first_name", "last_name", "email", "national_id", "phone",
    "emergency_name", "emergency_phone", "push_token", "code",
)
# Integer fields (ids, scores, flags).
INT_FIELDS = (
    "actor_id", "incident_id", "status_id", "area_id", "location_id", "score", "role_id",
    "user_id", "notification_id", "active",
)
# Coordinate fields and their decimal types.
COORD_FIELDS = {"lat": "decimal(10,8)", "lon": "decimal(11,8)"}

# Required fields of each command kind; other kinds are unknown.
REQUIRED: dict[str, tuple[str, ...]] = {
    "report": ("actor_id", "description"),
    "panic": ("actor_id",),
    "set_status": ("incident_id", "status_id"),
    "refer": ("incident_id", "area_id"),
    "reopen": ("incident_id", "comment"),
    "rate": ("incident_id", "score"),
    "message": ("incident_id", "actor_id", "body"),
    "evidence": ("incident_id", "file_name"),
    "sign_up": ("first_name", "last_name", "email", "national_id", "role_id"),
    "set_active": ("user_id", "actor_id"),
    "profile": ("user_id", "first_name", "last_name"),
    "photo": ("user_id", "file_name"),
    "push_token": ("user_id", "push_token"),
    "mark_read": ("notification_id",),
    "redeem": ("email", "code"),
}

# The parser is written as SQL expression text: the whole projection reaches the
# JVM in one call and is parsed there once, instead of one round trip per
# column operation.

def _raw_sql(field: str) -> str:
    """The field's JSON value as text: strings unquoted, numbers as written."""
    return f"try_variant_get(_v, '$.{field}', 'string') AS _raw_{field}"


def _text_sql(field: str) -> str:
    raw = f"_raw_{field}"
    # Only a value that reads as zero needs its JSON type: the number 0 is
    # missing, the string "0" is not.
    return (f"CASE WHEN NOT parsed OR {raw} IS NULL OR {raw} = '' THEN NULL "
            f"WHEN {raw} RLIKE '^-?0+([.]0*)?$' "
            f"AND schema_of_variant(variant_get(_v, '$.{field}')) <> 'STRING' THEN NULL "
            f"ELSE {raw} END AS {field}")


def _integer_sql(field: str, zero_is_value: bool = False) -> str:
    """A JSON integer or a string holding one (both read back as digits); else missing."""
    raw = f"_raw_{field}"
    value = (f"CASE WHEN parsed AND {raw} RLIKE '^-?[0-9]+\\\\z' "
             f"AND schema_of_variant(variant_get(_v, '$.{field}')) IN ('BIGINT', 'STRING') THEN try_cast({raw} AS BIGINT) END")
    return f"{value if zero_is_value else f'nullif({value}, 0)'} AS {field}"


def _coord_sql(field: str, typ: str) -> str:
    return f"CASE WHEN parsed THEN nullif(try_variant_get(_v, '$.{field}', '{typ}'), 0) END AS {field}"


def _missing_sql() -> str:
    """Array of the required fields a command lacks; NULL for an unknown kind."""
    branches = " ".join(
        f"WHEN '{kind}' THEN array_compact(array("
        + ", ".join(f"IF({r} IS NULL, '{r}', NULL)" for r in req) + "))"
        for kind, req in REQUIRED.items())
    return f"CASE kind {branches} END"


def dedupe(commands: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Rows sharing a ``seq`` are exact copies of one command (and parse to the
    same fields), so a plain ``distinct`` removes them; it runs as a hash
    aggregate with map-side combining, where keeping one arbitrary row per
    ``seq`` would need a sort-based aggregate.
    """
    return commands.distinct()


def typed_commands(commands: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Deduplicated commands with every payload field typed, plus ``parsed, valid, reject_reason``.

    ``kinds`` keeps only commands of those kinds.  ``valid`` is true when the
    kind is known and its required fields are present; ``reject_reason``
    names what failed and is NULL exactly when ``valid``.
    """
    base = commands.selectExpr("seq", "at", "kind", "channel", "try_parse_json(payload) AS _v")
    base = base.selectExpr(
        "*", "coalesce(startswith(schema_of_variant(_v), 'OBJECT'), false) AS parsed",
        *[_raw_sql(f) for f in TEXT_FIELDS + INT_FIELDS])
    fields = ([_text_sql(f) for f in TEXT_FIELDS]
              + [_integer_sql(f, zero_is_value=(f == "active")) for f in INT_FIELDS]
              + [_coord_sql(f, typ) for f, typ in COORD_FIELDS.items()])
    # Parse first, then drop repeated deliveries: every operator of one plan reads
    # the same deduplicating exchange, which Spark computes once and reuses, so the
    # payloads are parsed once per query whatever the number of command kinds used.
    typed = dedupe(base.selectExpr("seq", "at", "kind", "channel", "parsed", *fields))
    if kinds is not None:
        typed = typed.where(F.col("kind").isin(*kinds))
    names = typed.columns
    return typed.selectExpr(*names, f"{_missing_sql()} AS _m").selectExpr(
        *names,
        "CASE WHEN _m IS NULL THEN 'unknown_kind' "
        "WHEN size(_m) > 0 THEN concat('missing_field:', array_join(_m, ',')) END AS reject_reason",
        "NOT (_m IS NULL OR size(_m) > 0) AS valid")


def parse_commands(commands: DataFrame) -> DataFrame:
    """Per distinct ``seq``: ``seq, at, kind, channel, parsed, valid, reject_reason``."""
    return typed_commands(commands).select("seq", "at", "kind", "channel", "parsed", "valid",
                                           "reject_reason")


def _missing_duck(field: str) -> str:
    """DuckDB test of a missing payload field, written independently of the Spark parser."""
    typ = f"json_type(payload, '$.{field}')"
    txt = f"json_extract_string(payload, '$.{field}')"
    if field in INT_FIELDS:
        integral = f"({typ} IN ('BIGINT', 'UBIGINT') OR ({typ} = 'VARCHAR' AND regexp_full_match({txt}, '-?[0-9]+')))"
        return f"(NOT coalesce({integral}, false) OR TRY_CAST({txt} AS BIGINT) = 0)"
    return (f"({typ} IS NULL OR {typ} = 'NULL' OR {txt} = '' "
            f"OR ({typ} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST({txt} AS DOUBLE) = 0))")


def _parse_commands_sql() -> str:
    parsed = "CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END"
    lists = " ".join(
        f"WHEN '{kind}' THEN list_filter([" + ", ".join(
            f"CASE WHEN NOT parsed OR {_missing_duck(r)} THEN '{r}' END" for r in req)
        + "], lambda x: x IS NOT NULL)"
        for kind, req in REQUIRED.items())
    return f"""
WITH c AS (SELECT DISTINCT seq, "at", kind, channel, payload FROM commands),
p AS (SELECT *, {parsed} AS parsed FROM c),
m AS (SELECT *, CASE kind {lists} END AS missing FROM p)
SELECT seq, "at", kind, channel, parsed,
  coalesce(len(missing) = 0, false) AS valid,
  CASE WHEN missing IS NULL THEN 'unknown_kind'
       WHEN len(missing) > 0 THEN 'missing_field:' || array_to_string(missing, ',') END AS reject_reason
FROM m
"""


# Equivalent DuckDB SQL: each distinct command with its validity and reject reason (compared in tests).
PARSE_COMMANDS_SQL = _parse_commands_sql()


def duck_commands_sql(kind: str) -> str:
    """DuckDB query of the distinct commands of ``kind`` with typed fields and ``valid``.

    Missing fields are NULL; used by the equivalent SQL of the command operators.
    """
    parsed = "CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END"
    cols = []
    for f in TEXT_FIELDS:
        cols.append(f"CASE WHEN parsed AND NOT {_missing_duck(f)} THEN json_extract_string(payload, '$.{f}') END AS {f}")
    for f in INT_FIELDS:
        miss = _missing_duck(f)
        if f == "active":
            miss = miss.replace(f" OR TRY_CAST(json_extract_string(payload, '$.{f}') AS BIGINT) = 0", "")
        cols.append(f"CASE WHEN parsed AND NOT {miss} THEN TRY_CAST(json_extract_string(payload, '$.{f}') AS BIGINT) END AS {f}")
    for f, typ in COORD_FIELDS.items():
        cols.append(f"CASE WHEN parsed THEN nullif(TRY_CAST(json_extract_string(payload, '$.{f}') AS {typ}), 0) END AS {f}")
    req = " AND ".join(f"{r} IS NOT NULL" for r in REQUIRED[kind])
    return f"""(SELECT *, {req} AS valid FROM (
  SELECT seq, "at", kind, channel, {", ".join(cols)}
  FROM (SELECT *, {parsed} AS parsed FROM (SELECT DISTINCT seq, "at", kind, channel, payload FROM commands)
        WHERE kind = '{kind}')))"""
