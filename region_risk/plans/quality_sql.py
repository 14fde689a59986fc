"""DuckDB reference SQL for the exact (non-approximate) data quality queries."""

from region_risk.plans.incidents_sql import (
    BUILD_PANEL_SQL,
    CLEAN_INCIDENTS_SQL,
    PARSED_INCIDENTS_SQL,
)
from region_risk.plans.merge_sql import MERGE_SIGNALS_SQL
from region_risk.plans.reports_sql import BUILD_REPORTS_SQL

INCIDENT_QUALITY_REPORT_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN week IS NULL THEN 'bad week'
                   WHEN country IS NULL OR admin1 IS NULL THEN 'blank key'
                   ELSE 'kept' END AS fate
    FROM ({PARSED_INCIDENTS_SQL})
)
SELECT source_region, count(*) AS n_rows,
       count(*) FILTER (fate = 'bad week') AS n_bad_week,
       count(*) FILTER (fate = 'blank key') AS n_blank_key,
       count(*) FILTER (fate = 'kept') AS n_kept,
       count(*) FILTER (fate = 'kept' AND events IS NULL) AS n_bad_events,
       count(*) FILTER (fate = 'kept' AND fatalities IS NULL) AS n_bad_fatalities,
       count(*) FILTER (fate = 'kept' AND population_exposure IS NULL) AS n_bad_exposure,
       count(*) FILTER (fate = 'kept' AND centroid_latitude + centroid_longitude IS NULL)
           AS n_unlocated
FROM judged
GROUP BY source_region
"""

DELIVERY_LAG_REPORT_SQL = f"""
WITH lags AS (
    SELECT source_region, floor((delivered_on - week) / 7)::INT AS weeks_late,
           count(*) AS n_rows, sum(coalesce(fatalities, 0)) AS fatalities
    FROM ({PARSED_INCIDENTS_SQL})
    WHERE week IS NOT NULL AND country IS NOT NULL AND admin1 IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(n_rows) OVER (PARTITION BY source_region ORDER BY weeks_late)
              / sum(n_rows) OVER (PARTITION BY source_region) AS share_in
FROM lags
"""

TARGET_GAP_REPORT_SQL = f"""
WITH gaps AS (
    SELECT *, lead(week) OVER (PARTITION BY country, admin1 ORDER BY week) - week AS days
    FROM ({BUILD_PANEL_SQL})
)
SELECT ceil(days / 7)::INT AS weeks_ahead, count(*) AS n_rows,
       count(*) FILTER (severity_band_next_week = 3) AS n_high
FROM gaps
WHERE severity_band_next_week IS NOT NULL
GROUP BY ALL
"""


def _profile_sql(
    stage: str, source_sql: str, latitude: str = "centroid_latitude"
) -> str:
    missing_targets_sql = "count(*) FILTER (is_newest AND fatalities_next_week IS NULL)"
    return f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT week) AS n_weeks,
           min(week) AS first_week, max(week) AS last_week,
           count(*) FILTER (is_newest) AS newest_rows,
           {"NULL" if stage == "clean" else missing_targets_sql} AS newest_missing_targets,
           count({latitude}) FILTER (is_newest) AS newest_with_lat
    FROM (SELECT *, week = max(week) OVER () AS is_newest FROM ({source_sql}))
    """


DATASET_PROFILE_SQL = " UNION ALL ".join(
    [
        _profile_sql("clean", CLEAN_INCIDENTS_SQL),
        _profile_sql("panel", BUILD_PANEL_SQL),
        _profile_sql("merged", MERGE_SIGNALS_SQL),
        _profile_sql("report", BUILD_REPORTS_SQL, latitude="lat"),
    ]
)

MERGED_FRESHNESS_SQL = f"""
SELECT *, coalesce(panel_week > merged_week, false) AS is_behind
FROM (
    SELECT (SELECT max(week) FROM ({BUILD_PANEL_SQL})) AS panel_week,
           (SELECT max(week) FROM ({MERGE_SIGNALS_SQL})) AS merged_week
)
"""
