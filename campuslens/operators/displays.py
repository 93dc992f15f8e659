"""Export-ready views of incidents, rated resolutions and people, with labels for blanks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.text import dash_if_blank, full_name, shorten
from campuslens.functions.time import display_time
from campuslens.operators.incidents import listing
from campuslens.schema import FINISHED
from campuslens.sources.tables import Tables

NO_PLACE = "No especificada"
STARS = 5


def _stars(score: Column) -> Column:
    return F.concat(F.repeat(F.lit("★"), score), F.repeat(F.lit("☆"), STARS - score))


def incident_detail_display(t: Tables) -> DataFrame:
    """The header of every incident's page.

    Columns ``id, status, panic, description, category, urgency, reporter,
    location, created, coordinates``.  Coordinates need both parts, neither 0.
    """
    places = t.places().select(F.col("id").alias("location_id"), F.col("name").alias("place"))
    # Whole degrees have three digits at most, so no separators get in.
    coordinates = F.when((F.col("lat") != 0) & (F.col("lon") != 0),
                         F.concat(F.format_number("lat", 8), F.lit(", "), F.format_number("lon", 8)))
    return (listing(t, with_email=True).join(places, "location_id", "left")
            .select("id", "status", F.coalesce(F.col("is_panic") == 1, F.lit(False)).alias("panic"), "description",
                    dash_if_blank(F.col("category")).alias("category"), dash_if_blank(F.col("urgency")).alias("urgency"),
                    F.concat("reporter", F.lit(" ("), "reporter_email", F.lit(")")).alias("reporter"),
                    F.when(F.col("place") != "", F.col("place")).otherwise(F.lit(NO_PLACE)).alias("location"),
                    display_time(F.col("created_at")).alias("created"), coordinates.alias("coordinates")))


INCIDENT_DETAIL_DISPLAY_SQL = f"""
SELECT i.id, s.name AS status, coalesce(i.is_panic = 1, false) AS panic, i.description,
  coalesce(nullif(c.name, ''), '-') AS category, coalesce(nullif(u.name, ''), '-') AS urgency,
  r.first_name || ' ' || r.last_name || ' (' || r.email || ')' AS reporter,
  coalesce(nullif(l.name, ''), '{NO_PLACE}') AS location, strftime(i.created_at, '%d/%m/%Y %H:%M') AS created,
  CASE WHEN i.lat <> 0 AND i.lon <> 0 THEN i.lat::VARCHAR || ', ' || i.lon::VARCHAR END AS coordinates
FROM incidents i
JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'status') s ON s.id = i.status_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'category') c ON c.id = i.category_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'urgency') u ON u.id = i.urgency_id
JOIN users r ON r.id = i.reporter_id
LEFT JOIN locations l ON l.id = i.location_id
"""


def rated_resolutions_display(t: Tables) -> DataFrame:
    """Ratings of finished incidents: ``id, short, stars, comment``."""
    finished = (t.incidents.where(F.col("status_id").isin(*FINISHED))
                .join(t.dim("status").select(F.col("id").alias("status_id")), "status_id", "left_semi").select("id", "description"))
    return (t.ratings.select(F.col("incident_id").alias("id"), "score", "comment").join(finished, "id")
            .select("id", shorten(F.col("description"), 40).alias("short"), _stars(F.col("score")).alias("stars"),
                    dash_if_blank(F.col("comment")).alias("comment")))


RATED_RESOLUTIONS_DISPLAY_SQL = """
WITH d AS (SELECT id, description, left(description, 37) AS cut FROM incidents
  WHERE status_id IN (5, 6) AND status_id IN (SELECT id FROM catalogs WHERE catalog = 'status'))
SELECT d.id, CASE WHEN length(description) <= 45 THEN description
    WHEN contains(cut, ' ') THEN left(cut, length(cut) - strpos(reverse(cut), ' ')) || '...' ELSE cut || '...' END AS short,
  repeat('★', greatest(r.score, 0)) || repeat('☆', greatest(5 - r.score, 0)) AS stars, coalesce(nullif(r.comment, ''), '-') AS comment
FROM ratings r JOIN d ON d.id = r.incident_id
"""


def user_directory_display(t: Tables) -> DataFrame:
    """The people of the service with a known role: ``id, name, email, national_id, phone, role, active``."""
    roles = t.dim("role").select(F.col("id").alias("role_id"), F.col("name").alias("role"))
    return (t.users.join(roles, "role_id")
            .select("id", full_name().alias("name"), "email", "national_id", dash_if_blank(F.col("phone")).alias("phone"), "role",
                    F.when(F.col("active") == 1, F.lit("Activo")).otherwise(F.lit("Inactivo")).alias("active")))


USER_DIRECTORY_DISPLAY_SQL = """
SELECT u.id, u.first_name || ' ' || u.last_name AS name, u.email, u.national_id, coalesce(nullif(u.phone, ''), '-') AS phone,
  r.name AS role, CASE WHEN u.active = 1 THEN 'Activo' ELSE 'Inactivo' END AS active
FROM users u JOIN (SELECT DISTINCT id, name FROM catalogs WHERE catalog = 'role') r ON r.id = u.role_id
"""
