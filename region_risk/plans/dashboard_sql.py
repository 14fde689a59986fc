"""DuckDB reference SQL for the dashboard queries."""

from region_risk.plans.forecasts_sql import FORECAST_FROM_PROBABILITIES_SQL
from region_risk.plans.reports_sql import BUILD_REPORTS_SQL, series_sql


def _view_sql(series_query: str, prefix: str = "") -> str:
    return f"""
    SELECT dense_rank() OVER (ORDER BY week)::INT AS week_index, week,
           week = max(week) OVER () AS is_default,
           upper(s.country) AS country, upper(s.admin1) AS admin1,
           {prefix}severity_label_next_week AS severity,
           {prefix}severity_band_next_week AS severity_rank,
           lat, lon, [s.country, s.admin1] AS spelling
    FROM ({series_query}) s
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    """


_VIEW_SQL = _view_sql(BUILD_REPORTS_SQL)

DASHBOARD_VIEW_SQL = f"SELECT * EXCLUDE (spelling) FROM ({_VIEW_SQL})"

FORECAST_DASHBOARD_VIEW_SQL = f"""
SELECT * EXCLUDE (spelling)
FROM ({_view_sql(series_sql(FORECAST_FROM_PROBABILITIES_SQL), prefix="predicted_")})
"""


def _search_predicate_sql(pattern: str) -> str:
    return f"(regexp_matches(country, '{pattern}', 'i') OR regexp_matches(admin1, '{pattern}', 'i'))"


_SEARCH_PATTERN = r"^south|coast$|zone \d"

DASHBOARD_SEARCH_SQL = f"""
SELECT request_no, week, country, admin1, severity, lat, lon
FROM (SELECT *, unnest([1, 2, 3, 4]) AS request_no FROM ({_VIEW_SQL}))
WHERE CASE request_no
      WHEN 1 THEN is_default
      WHEN 2 THEN week_index = 1 AND {_search_predicate_sql("korv")}
      WHEN 3 THEN is_default AND {_search_predicate_sql(_SEARCH_PATTERN)}
      WHEN 4 THEN week_index = 3 AND {_search_predicate_sql("a")} AND severity = 'high' END
"""

DASHBOARD_KPIS_SQL = f"""
SELECT week, week_index, strftime(week, '%b %d') AS week_label, count(*) AS n_regions,
       count(*) FILTER (severity = 'high') AS n_high,
       count(*) FILTER (severity IN ('low', 'medium', 'high')) AS n_at_risk
FROM ({_VIEW_SQL})
GROUP BY ALL
"""

DASHBOARD_TOP_REGIONS_SQL = f"""
SELECT week,
       row_number() OVER (PARTITION BY week ORDER BY severity_rank DESC NULLS LAST, spelling)::INT
           AS list_rank,
       country, admin1, severity, severity_rank
FROM ({_VIEW_SQL})
QUALIFY list_rank <= 10
"""

DASHBOARD_MARKERS_SQL = f"""
SELECT week, country || '|' || admin1 AS marker_id, lat, lon,
       CASE severity WHEN 'high' THEN 10 WHEN 'medium' THEN 8
                     WHEN 'low' THEN 6 ELSE 4 END AS radius,
       CASE severity WHEN 'high' THEN '#ef4444' WHEN 'medium' THEN '#f59e0b'
                     WHEN 'low' THEN '#3b82f6' ELSE '#52525b' END AS color,
       '<b>' || country || '</b><br>' || admin1 || '<br><b>Risk:</b> '
           || coalesce(upper(severity), 'NA') AS popup
FROM ({_VIEW_SQL})
"""

LOCATE_REGIONS_SQL = f"""
SELECT DISTINCT ON (country, admin1)
       country || '|' || admin1 AS marker_id, country, admin1, lat, lon
FROM ({_VIEW_SQL})
WHERE is_default AND len(string_split(marker_id, '|')) = 2
ORDER BY spelling
"""
