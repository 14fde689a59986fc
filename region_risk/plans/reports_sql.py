"""DuckDB reference SQL for the report queries."""

from region_risk.plans.incidents_sql import BUILD_PANEL_SQL
from region_risk.plans.merge_sql import MERGE_SIGNALS_SQL
from region_risk.plans.values_sql import normalize_whitespace


def series_sql(source_sql: str) -> str:
    """Build SQL that normalizes name whitespace and joins on the earliest non-null centroid."""
    return f"""
    WITH points AS (
        SELECT DISTINCT ON (1, 2)
               {normalize_whitespace("p.country")} AS country, {normalize_whitespace("p.admin1")} AS admin1,
               centroid_latitude AS lat, centroid_longitude AS lon
        FROM ({BUILD_PANEL_SQL}) p
        WHERE centroid_latitude IS NOT NULL AND centroid_longitude IS NOT NULL
        ORDER BY p.country, p.admin1, p.week
    ),
    tidy AS (
        SELECT * REPLACE ({normalize_whitespace("country")} AS country, {normalize_whitespace("admin1")} AS admin1)
        FROM ({source_sql})
    )
    SELECT * FROM tidy LEFT JOIN points USING (country, admin1)
    """


BUILD_REPORTS_SQL = series_sql(MERGE_SIGNALS_SQL)

LATEST_WEEK_SNAPSHOT_SQL = (
    f"SELECT * FROM ({BUILD_REPORTS_SQL}) QUALIFY week = max(week) OVER ()"
)

BUILD_DEMO_SUBSET_SQL = f"""
WITH recent AS (
    SELECT * FROM ({BUILD_REPORTS_SQL}) QUALIFY dense_rank() OVER (ORDER BY week DESC) <= 2
)
SELECT * FROM recent
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND country IN (SELECT country FROM recent GROUP BY ALL ORDER BY count(*) DESC, country LIMIT 12)
"""
