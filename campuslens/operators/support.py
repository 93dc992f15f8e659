"""The nearest support point of every located incident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.sources.tables import Tables

EARTH_RADIUS = 6_371_000
# Support points are compared in blocks of about this size, so that no row holds all of a large number of them.
BLOCK_POINTS = 1_000


def _direction() -> Column:
    """The point of the unit sphere at ``lat`` and ``lon``."""
    lat, lon = (F.radians(F.col(c).cast("double")) for c in ("lat", "lon"))
    return F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _squared(a: Column, b: Column, sign: int) -> Column:
    """Squared length of ``a + sign * b``."""
    parts = [a[k] + sign * b[k] for k in ("x", "y", "z")]
    return parts[0] * parts[0] + parts[1] * parts[1] + parts[2] * parts[2]


def nearest_support(t: Tables) -> DataFrame:
    """``id, location_id, metres``: the nearest active support point of every incident with coordinates of its own.

    Points are compared by the straight line through the sphere, which keeps
    all its digits for neighbours; the distance along the surface follows from
    the lengths of the difference and the sum of the two directions, which is
    exact near and far.  Ties go to the lowest location id.
    """
    points = (t.places().where((F.col("kind") == "support_point") & (F.col("active") == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .select("id", _direction().alias("at")))
    blocks = -(-points.count() // BLOCK_POINTS)
    grouped = (points.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).alias("block"))
               .agg(F.collect_list(F.struct("id", "at")).alias("points")))
    located = (t.incidents.where("lat is not null and lon is not null")
               .select("id", _direction().alias("here"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long"))).alias("block")))

    nearest = F.array_min(F.transform("points", lambda p: F.struct(
        _squared(F.col("here"), p["at"], -1).alias("apart"), p["id"].alias("location_id"), p["at"].alias("at"))))
    found = located.join(grouped, "block").select("id", "here", nearest.alias("nearest"))
    if blocks > 1:
        found = found.groupBy("id", "here").agg(F.min("nearest").alias("nearest"))
    angle = 2 * F.atan2(F.sqrt("nearest.apart"), F.sqrt(_squared(F.col("here"), F.col("nearest.at"), 1)))
    return found.select("id", "nearest.location_id", (angle * EARTH_RADIUS).alias("metres"))


NEAREST_SUPPORT_SQL = f"""
WITH p AS (
  SELECT id, radians(lat::DOUBLE) AS lat, radians(lon::DOUBLE) AS lon FROM locations
  WHERE kind = 'support_point' AND active = 1 AND lat IS NOT NULL AND lon IS NOT NULL),
d AS (
  SELECT i.id, p.id AS location_id, 2 * {EARTH_RADIUS} * asin(sqrt(least(1, sin((p.lat - radians(i.lat::DOUBLE)) / 2) ** 2
    + cos(p.lat) * cos(radians(i.lat::DOUBLE)) * sin((p.lon - radians(i.lon::DOUBLE)) / 2) ** 2))) AS metres
  FROM incidents i CROSS JOIN p WHERE i.lat IS NOT NULL AND i.lon IS NOT NULL)
SELECT id, arg_min(location_id, (metres, location_id)) AS location_id, min(metres) AS metres FROM d GROUP BY id
"""
