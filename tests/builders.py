"""Small in-memory tables for unit tests.

All names, emails, ids, codes and texts built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from campuslens.schema import SCHEMAS
from campuslens.sources.tables import Tables

T0 = dt.datetime(2026, 7, 1, 8, 0, 0)

CATALOG_ROWS = [
    ("role", 1, "Student", 1), ("role", 2, "Teacher", 1), ("role", 3, "Administrator", 1),
    ("role", 4, "Authorised staff", 1),
    ("area", 1, "Security", 1), ("area", 2, "Maintenance", 0),
    ("category", 1, "Medical", 1), ("category", 2, "Security", 1), ("category", 3, "security ", 1),
    ("category", 7, "Emergency", 1), ("category", 8, "Unused", 0),
    ("urgency", 1, "Low", 1), ("urgency", 4, "Critical", 1),
    ("status", 1, "Registered", 1), ("status", 3, "Referred", 1), ("status", 5, "Resolved", 1),
    ("status", 6, "Closed", 1), ("status", 7, "Rejected", 1), ("status", 8, "Reopened", None),
]


def user(uid, first="Ana", last="Pérez", email=None, nid=None, role=1, active=1, token=None, photo=None):
    return (uid, first, last, email or f"user{uid}@example.test", nid or f"{uid:010d}", None, role,
            photo, token, None, None, active, T0, T0)


def incident(iid, reporter=10, status=1, category=None, urgency=None, created=T0, lat=None, lon=None,
             panic=0, location=None, description="Broken lamp"):
    return (iid, description, category, urgency, status, reporter, location,
            None if lat is None else Decimal(lat), None if lon is None else Decimal(lon), panic, created, created)


def history(hid, incident_id, status, at, actor=None, area=None, comment=None):
    return (hid, incident_id, status, area, actor, comment, at)


def command(seq, kind, payload, at=None, channel="mobile"):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return (seq, at or T0 + dt.timedelta(minutes=seq), kind, channel, text)


def tables(spark, **rows) -> Tables:
    """A bundle of the given rows; missing tables are empty, catalogs default to a small set."""
    rows.setdefault("catalogs", CATALOG_ROWS)
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return Tables(spark, frames=frames)
