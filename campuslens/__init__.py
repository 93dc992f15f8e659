"""campuslens: incident-report analytics on Spark.

Reports, listings, timelines, validated command batches, data-quality checks,
notification feeds and streaming jobs over the tables of a campus incident
reporting service.  Every operator is a DataFrame transformation; nothing is
collected to the driver except bounded scalars.
"""

__all__ = ["Tables"]

from campuslens.sources.tables import Tables
