"""Time and rounding expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero (59 minutes is 0), in any session time zone."""
    passed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return passed.cast("interval hour").cast("long")


def as_date(value: str | dt.date | None) -> dt.date | None:
    """Parse an optional day parameter; ``None`` and ``''`` mean no bound."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_range(c: Column, date_from=None, date_to=None) -> Column:
    """``c`` within an inclusive range of days, each end optional.

    Expressed as a half-open range on the bare column so Parquet row groups
    can be skipped: ``c >= from 00:00`` and ``c < (to + 1 day) 00:00``.
    """
    cond = F.lit(True)
    lo, hi = as_date(date_from), as_date(date_to)
    # Days are given as text, because times made in Python would follow its time zone.
    if lo is not None:
        cond = cond & (c >= F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp_ntz"))
    if hi is not None:
        cond = cond & (c < F.lit(f"{(hi + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz"))
    return cond


def _floordiv(x: Column, y: Column) -> Column:
    """Exact floor of ``x / y`` for non-negative integral decimals, ``y > 0``.

    Decimal division rounds its quotient to a few places, so the estimate is
    corrected by one in either direction with exact products.
    """
    q = F.floor(x / y).cast("decimal(38,0)")
    q = F.when(q * y > x, q - 1).otherwise(q)
    return F.when((q + 1) * y <= x, q + 1).otherwise(q)


def mean_tenths_half_up(total: Column, n: Column) -> Column:
    """Mean ``total / n`` rounded half away from zero to one decimal, as a double.

    Exact integer arithmetic on the sum and count, so no binary or decimal
    precision limit can move a mean that lies on a rounding tie.
    """
    a = F.abs(total).cast("decimal(38,0)")
    nn = n.cast("decimal(38,0)")
    tenths = _floordiv(a * 20 + nn, nn * 2)
    return (F.signum(total) * tenths / 10).cast("double")


def pct_tenths_half_even(part: Column, total: Column) -> Column:
    """``100 * part / total`` rounded half to even to one decimal; 0.0 when total is 0."""
    p = part.cast("decimal(38,0)") * 1000
    t = total.cast("decimal(38,0)")
    q = _floordiv(p, t)
    r = p - q * t
    rounded = (F.when(r * 2 > t, q + 1)
               .when((r * 2 == t) & (F.pmod(q, F.lit(2)) == 1), q + 1)
               .otherwise(q))
    return F.when(total > 0, (rounded / 10).cast("double")).otherwise(F.lit(0.0))


def display_time(c: Column) -> Column:
    """Day-first display time, ``dd/MM/yyyy HH:mm``."""
    shown = c.cast("timestamp_ntz").cast("string")
    return F.regexp_replace(shown, r"^(\d+)-(\d\d)-(\d\d) (\d\d:\d\d).*$", "$3/$2/$1 $4")


def iso_time(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``."""
    shown = c.cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(shown, 1, 10), F.lit("T"), F.substring(shown, 12, 8))


def microseconds(c: Column) -> Column:
    """Microseconds from the start of 1970 to a time without zone."""
    passed = c.cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (passed.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")
