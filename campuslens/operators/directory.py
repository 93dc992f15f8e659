"""Catalog pick-lists, places, user directory and profiles, access review, recovery-code audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.text import full_name, loose
from campuslens.operators.incidents import restrict
from campuslens.schema import STAFF_ROLES
from campuslens.sources.tables import Tables


def active_catalog(t: Tables) -> DataFrame:
    """Active entries of every catalog (``active`` exactly 1): ``catalog, id, name``."""
    return (t.catalogs.where(F.col("active") == 1)
            .dropDuplicates(["catalog", "id"])
            .select("catalog", "id", "name")
            .orderBy("catalog", "id"))


ACTIVE_CATALOG_SQL = """
SELECT DISTINCT catalog, id, name FROM catalogs WHERE active = 1
"""


def active_locations(t: Tables) -> DataFrame:
    """Active campus places: ``id, name, kind, qr_code, lat, lon``."""
    return (t.locations.where(F.col("active") == 1)
            .select("id", "name", "kind", "qr_code", "lat", "lon").orderBy("id"))


ACTIVE_LOCATIONS_SQL = """
SELECT id, name, kind, qr_code, lat, lon FROM locations WHERE active = 1
"""


def qr_locations(t: Tables) -> DataFrame:
    """Active places with a printable QR code (neither NULL nor empty)."""
    return active_locations(t).where(F.length("qr_code") > 0)


QR_LOCATIONS_SQL = """
SELECT id, name, kind, qr_code, lat, lon FROM locations WHERE active = 1 AND length(qr_code) > 0
"""


def user_profiles(t: Tables, ids=None) -> DataFrame:
    """Profile view of users; missing emergency contacts become ``''``."""
    return (restrict(t.users, "id", ids)
            .select("id", "first_name", "last_name", "email", "national_id", "phone", "role_id",
                    "photo", "active",
                    F.coalesce("emergency_name", F.lit("")).alias("emergency_name"),
                    F.coalesce("emergency_phone", F.lit("")).alias("emergency_phone")))


USER_PROFILES_SQL = """
SELECT id, first_name, last_name, email, national_id, phone, role_id, photo, active,
  coalesce(emergency_name, '') AS emergency_name, coalesce(emergency_phone, '') AS emergency_phone
FROM users
"""


def active_staff(t: Tables, roles=STAFF_ROLES) -> DataFrame:
    """Active users in ``roles`` (default staff roles 3 and 4): ``id, push_token``."""
    return (t.users.where(F.col("role_id").isin(*roles) & (F.col("active") == 1))
            .select("id", "push_token"))


ACTIVE_STAFF_SQL = """
SELECT id, push_token FROM users WHERE role_id IN (3, 4) AND active = 1
"""


def incident_ratings(t: Tables, ids=None) -> DataFrame:
    """Ratings of incidents: ``id, incident_id, score, comment``; unrated incidents have no row."""
    return restrict(t.ratings, "incident_id", ids).select("id", "incident_id", "score", "comment")


INCIDENT_RATINGS_SQL = "SELECT id, incident_id, score, comment FROM ratings"


def incident_evidence(t: Tables, ids=None) -> DataFrame:
    """Evidence file names per incident: ``id, incident_id, file_name, created_at``."""
    return (restrict(t.evidence, "incident_id", ids)
            .select("id", "incident_id", "file_name", "created_at")
            .orderBy("incident_id", "id"))


INCIDENT_EVIDENCE_SQL = "SELECT id, incident_id, file_name, created_at FROM evidence"


def notification_inbox(t: Tables, user_ids=None) -> DataFrame:
    """Every notification per user, newest first: ``id, user_id, body, created_at, is_read``."""
    return (restrict(t.notifications, "user_id", user_ids)
            .select("id", "user_id", "body", "created_at", "is_read")
            .orderBy("user_id", F.desc("created_at"), F.desc("id")))


NOTIFICATION_INBOX_SQL = "SELECT id, user_id, body, created_at, is_read FROM notifications"


def user_directory(t: Tables) -> DataFrame:
    """Users with a known role, inactive ones included: ``id, name, email, national_id, phone, role, active``."""
    roles = t.dim("role").select(F.col("id").alias("role_id"), F.col("name").alias("role"))
    return (t.users.join(roles, "role_id")
            .select("id", full_name().alias("name"), "email", "national_id", "phone", "role", "active")
            .orderBy("id"))


USER_DIRECTORY_SQL = """
SELECT u.id, u.first_name || ' ' || u.last_name AS name, u.email, u.national_id, u.phone,
  r.name AS role, u.active
FROM users u JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'role') r ON r.id = u.role_id
"""


def account_access(t: Tables, emails=None, staff_roles=STAFF_ROLES) -> DataFrame:
    """Access review: may each account use the staff web panel and the mobile app?

    ``emails`` (a list or a one-column DataFrame) selects accounts by email,
    ignoring case, accents and trailing spaces; by default every user is
    reviewed.  Web access needs a staff role and ``active = 1``; mobile access
    needs only a known role.  No password is read.
    """
    roles = t.dim("role").select(F.col("id").alias("role_id"), F.col("name").alias("role"))
    users = t.users.join(roles, "role_id")
    if emails is not None:
        if not isinstance(emails, DataFrame):
            emails = t.spark.createDataFrame([(e,) for e in emails], "email string")
        wanted = emails.select(loose(F.col(emails.columns[0])).alias("_e")).distinct()
        users = users.join(wanted, loose(F.col("email")) == F.col("_e"), "left_semi")
    return users.select(
        "id", "email", "role",
        (F.col("role_id").isin(*staff_roles) & F.coalesce(F.col("active") == 1, F.lit(False)))
        .alias("web_access"),
        F.lit(True).alias("mobile_access"))


ACCOUNT_ACCESS_SQL = """
SELECT u.id, u.email, r.name AS role,
  (u.role_id IN (3, 4) AND coalesce(u.active = 1, false)) AS web_access, true AS mobile_access
FROM users u JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'role') r ON r.id = u.role_id
"""


def incident_recipients(t: Tables, ids=None) -> DataFrame:
    """Reporter and push token per incident: ``incident_id, reporter_id, push_token``."""
    inc = restrict(t.incidents, "id", ids).select(F.col("id").alias("incident_id"), "reporter_id")
    return inc.join(t.users.select(F.col("id").alias("reporter_id"), "push_token"), "reporter_id") \
        .select("incident_id", "reporter_id", "push_token")


INCIDENT_RECIPIENTS_SQL = """
SELECT i.id AS incident_id, i.reporter_id, u.push_token FROM incidents i JOIN users u ON u.id = i.reporter_id
"""
