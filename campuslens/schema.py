"""Declared table schemas and the ids that carry meaning."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
STR = StringType()
TS = TimestampNTZType()
LAT = DecimalType(10, 8)
LON = DecimalType(11, 8)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "catalogs": _schema(("catalog", STR), ("id", LONG), ("name", STR), ("active", INT)),
    "locations": _schema(
        ("id", LONG), ("name", STR), ("kind", STR), ("qr_code", STR),
        ("lat", LAT), ("lon", LON), ("active", INT),
    ),
    "users": _schema(
        ("id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR),
        ("national_id", STR), ("phone", STR), ("role_id", LONG), ("photo", STR),
        ("push_token", STR), ("emergency_name", STR), ("emergency_phone", STR),
        ("active", INT), ("created_at", TS), ("updated_at", TS),
    ),
    "recovery_codes": _schema(
        ("id", LONG), ("user_id", LONG), ("code", STR), ("expires_at", TS),
        ("used", INT), ("created_at", TS),
    ),
    "incidents": _schema(
        ("id", LONG), ("description", STR), ("category_id", LONG), ("urgency_id", LONG),
        ("status_id", LONG), ("reporter_id", LONG), ("location_id", LONG),
        ("lat", LAT), ("lon", LON), ("is_panic", INT), ("created_at", TS), ("updated_at", TS),
    ),
    "status_history": _schema(
        ("id", LONG), ("incident_id", LONG), ("status_id", LONG), ("area_id", LONG),
        ("actor_id", LONG), ("comment", STR), ("changed_at", TS),
    ),
    "referrals": _schema(
        ("id", LONG), ("incident_id", LONG), ("area_id", LONG), ("active", INT),
        ("referred_at", TS),
    ),
    "evidence": _schema(("id", LONG), ("incident_id", LONG), ("file_name", STR), ("created_at", TS)),
    "ratings": _schema(
        ("id", LONG), ("incident_id", LONG), ("score", INT), ("comment", STR), ("rated_at", TS),
    ),
    "messages": _schema(
        ("id", LONG), ("incident_id", LONG), ("author_id", LONG), ("body", STR),
        ("kind", STR), ("audio_url", STR), ("sent_at", TS),
    ),
    "notifications": _schema(
        ("id", LONG), ("user_id", LONG), ("body", STR), ("created_at", TS), ("is_read", INT),
    ),
    "commands": _schema(
        ("seq", LONG), ("at", TS), ("kind", STR), ("channel", STR), ("payload", STR),
    ),
}

# The tables that the service exports.
TABLE_NAMES = tuple(SCHEMAS)

# Target hours per urgency, a settings table kept by the staff beside the exports.
SCHEMAS["urgency_targets"] = _schema(("urgency_id", LONG), ("target_hours", INT))

# Catalog kinds held together in the catalogs table.
CATALOG_KINDS = ("role", "area", "category", "urgency", "status")

# Status ids.
REGISTERED, IN_REVIEW, REFERRED, IN_PROGRESS, RESOLVED, CLOSED, REJECTED, REOPENED = range(1, 9)
# Finished means resolved or closed; rejected incidents count as open.
FINISHED = (RESOLVED, CLOSED)
CRITICAL_URGENCY = 4
EMERGENCY_CATEGORY = 7
# Roles whose members are staff: administrator and authorised staff.
STAFF_ROLES = (3, 4)

# Image extensions accepted for evidence and profile photos.
IMAGE_EXTENSIONS = ("png", "jpg", "jpeg", "gif", "webp")

# Declared maximum lengths of text columns, by table.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "locations": {"name": 100, "kind": 30, "qr_code": 255},
    "users": {
        "first_name": 100, "last_name": 100, "email": 100, "national_id": 20,
        "phone": 20, "push_token": 255, "emergency_name": 100, "emergency_phone": 20,
    },
    "recovery_codes": {"code": 255},
    "status_history": {"comment": 255},
    "evidence": {"file_name": 255},
    "ratings": {"comment": 255},
    "messages": {"body": 255, "audio_url": 255},
    "notifications": {"body": 255},
}
# Maximum catalog name length per catalog kind.
CATALOG_NAME_LENGTHS = {"role": 50, "area": 100, "category": 50, "urgency": 15, "status": 30}

# Columns declared NOT NULL, by table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "catalogs": ("catalog", "id", "name"),
    "locations": ("id", "name", "kind", "lat", "lon"),
    "users": ("id", "first_name", "last_name", "email", "national_id"),
    "recovery_codes": ("id", "user_id", "code", "expires_at"),
    "incidents": ("id", "description", "status_id", "reporter_id", "created_at"),
    "status_history": ("id", "incident_id", "status_id", "changed_at"),
    "referrals": ("id", "incident_id", "area_id", "active", "referred_at"),
    "evidence": ("id", "incident_id", "file_name"),
    "ratings": ("id", "incident_id", "score", "rated_at"),
    "messages": ("id", "incident_id", "author_id", "body", "kind", "sent_at"),
    "notifications": ("id", "user_id", "body", "created_at", "is_read"),
}

# Declared references: (child table, child column, parent table, parent catalog kind or None,
# on delete).  on delete is 'cascade', 'set_null' or 'restrict'; key changes always cascade.
FOREIGN_KEYS: tuple[tuple[str, str, str, str | None, str], ...] = (
    ("users", "role_id", "catalogs", "role", "set_null"),
    ("recovery_codes", "user_id", "users", None, "cascade"),
    ("incidents", "category_id", "catalogs", "category", "set_null"),
    ("incidents", "urgency_id", "catalogs", "urgency", "set_null"),
    ("incidents", "status_id", "catalogs", "status", "restrict"),
    ("incidents", "reporter_id", "users", None, "cascade"),
    ("incidents", "location_id", "locations", None, "set_null"),
    ("status_history", "incident_id", "incidents", None, "cascade"),
    ("status_history", "status_id", "catalogs", "status", "restrict"),
    ("status_history", "area_id", "catalogs", "area", "set_null"),
    ("status_history", "actor_id", "users", None, "set_null"),
    ("evidence", "incident_id", "incidents", None, "cascade"),
    ("ratings", "incident_id", "incidents", None, "cascade"),
    ("referrals", "incident_id", "incidents", None, "cascade"),
    ("referrals", "area_id", "catalogs", "area", "restrict"),
    ("messages", "incident_id", "incidents", None, "cascade"),
    ("messages", "author_id", "users", None, "cascade"),
    ("notifications", "user_id", "users", None, "cascade"),
)

# Unique keys besides the primary key: (table, column, compare ignoring case/accents/trailing spaces).
UNIQUE_KEYS: tuple[tuple[str, str, bool], ...] = (
    ("catalogs", "name", True),  # status names only; see quality.check_constraints
    ("locations", "qr_code", True),
    ("users", "email", True),
    ("users", "national_id", True),
    ("ratings", "incident_id", False),
)

MESSAGE_KINDS = ("text", "audio")
