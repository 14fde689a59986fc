"""DuckDB reference SQL for the incident queries."""

from region_risk.plans.values_sql import band, label, number, ratio, trim_to_null, week

PARSED_INCIDENTS_SQL = f"""
SELECT {week("week")} AS week,
       {trim_to_null("country")} AS country,
       {trim_to_null("admin1")} AS admin1,
       {trim_to_null("event_type")} AS event_type,
       {number("events")} AS events,
       {number("fatalities")} AS fatalities,
       {number("population_exposure")} AS population_exposure,
       {number("centroid_latitude")} AS centroid_latitude,
       {number("centroid_longitude")} AS centroid_longitude,
       source_region, delivered_on
FROM incidents
"""


def _clean_sql(condition: str) -> str:
    return f"""
    SELECT week, country, admin1, event_type,
           coalesce(events, 0) AS events,
           coalesce(fatalities, 0) AS fatalities,
           coalesce(population_exposure, 0) AS population_exposure,
           centroid_latitude, centroid_longitude
    FROM ({PARSED_INCIDENTS_SQL})
    WHERE week IS NOT NULL AND {condition}
    """


def _with_window_columns_sql(weekly_table: str) -> str:
    return f"""
    SELECT *,
           coalesce(sum(total_events) OVER earlier, 0) AS events_4w_sum,
           coalesce(sum(total_fatalities) OVER earlier, 0) AS fatalities_4w_sum,
           lead(total_fatalities) OVER (PARTITION BY country, admin1 ORDER BY week)
               AS fatalities_next_week
    FROM {weekly_table}
    WINDOW earlier AS (
        PARTITION BY country, admin1 ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    )
    """


def _panel_sql(clean_sql: str) -> str:
    return f"""
    WITH weekly AS (
        SELECT country, admin1, week,
               sum(events) AS total_events,
               sum(fatalities) AS total_fatalities,
               max(population_exposure) AS population_exposure,
               avg(centroid_latitude) AS centroid_latitude,
               avg(centroid_longitude) AS centroid_longitude
        FROM ({clean_sql})
        WHERE country IS NOT NULL AND admin1 IS NOT NULL
        GROUP BY ALL
    )
    SELECT *,
           {label(band("fatalities_next_week"))} AS severity_label_next_week,
           {band("fatalities_next_week")} AS severity_band_next_week
    FROM ({_with_window_columns_sql("weekly")})
    """


CLEAN_INCIDENTS_SQL = _clean_sql("true")

BUILD_PANEL_SQL = _panel_sql(CLEAN_INCIDENTS_SQL)

_IS_OLDER_DELIVERY = """
delivered_on NOT IN (SELECT DISTINCT delivered_on FROM incidents ORDER BY 1 DESC LIMIT 3)
"""

UPSERT_PANEL_DELIVERIES_SQL = f"""
SELECT now.*,
       CASE WHEN start.week IS NULL THEN 'inserted'
            WHEN start.total_events <> now.total_events
              OR start.total_fatalities <> now.total_fatalities
              OR start.events_4w_sum <> now.events_4w_sum
              OR start.fatalities_4w_sum <> now.fatalities_4w_sum
              OR start.fatalities_next_week IS DISTINCT FROM now.fatalities_next_week
            THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM ({BUILD_PANEL_SQL}) AS now
LEFT JOIN ({_panel_sql(_clean_sql(_IS_OLDER_DELIVERY))}) AS start
       ON (now.country, now.admin1, now.week) = (start.country, start.admin1, start.week)
"""

CALENDAR_PANEL_SQL = f"""
WITH panel AS ({BUILD_PANEL_SQL}),
grid AS (
    SELECT country, admin1,
           unnest(generate_series((SELECT max(week) FROM panel), min(week), -INTERVAL 7 DAY))::DATE
               AS week
    FROM panel
    GROUP BY country, admin1
),
filled AS (
    SELECT g.country, g.admin1, g.week,
           count(p.week) > 0 AS is_observed,
           coalesce(sum(p.total_events), 0) AS total_events,
           coalesce(sum(p.total_fatalities), 0) AS total_fatalities
    FROM grid g
    LEFT JOIN panel p
           ON p.country = g.country AND p.admin1 = g.admin1 AND p.week BETWEEN g.week - 6 AND g.week
    GROUP BY g.country, g.admin1, g.week
)
SELECT *, {band("fatalities_next_week")} AS severity_band_next_week
FROM ({_with_window_columns_sql("filled")})
"""

REGION_CENTROIDS_SQL = f"""
WITH panel AS ({BUILD_PANEL_SQL}),
earliest AS (
    SELECT DISTINCT ON (country, admin1)
           country, admin1, week AS first_located_week,
           centroid_latitude AS first_lat, centroid_longitude AS first_lon
    FROM panel
    WHERE centroid_latitude IS NOT NULL AND centroid_longitude IS NOT NULL
    ORDER BY week
),
newest AS (
    SELECT DISTINCT ON (country, admin1)
           country, admin1, week AS latest_week,
           centroid_latitude AS latest_lat, centroid_longitude AS latest_lon
    FROM panel
    ORDER BY week DESC
)
SELECT * FROM earliest RIGHT JOIN newest USING (country, admin1)
"""

SEVERITY_TRANSITIONS_SQL = f"""
WITH moves AS (
    SELECT {band("total_fatalities")} AS from_band, severity_band_next_week AS to_band, week
    FROM ({BUILD_PANEL_SQL})
),
pairs AS (SELECT (n // 4)::INT AS from_band, (n % 4)::INT AS to_band FROM range(16) AS r(n)),
counts AS (
    SELECT from_band, to_band, count(week) AS n_rows
    FROM pairs LEFT JOIN moves USING (from_band, to_band)
    GROUP BY ALL
)
SELECT *, {ratio("n_rows", "sum(n_rows) OVER (PARTITION BY from_band)")} AS share FROM counts
"""

POINT_IN_TIME_FEATURES_SQL = f"""
WITH deliveries AS (
    SELECT country, admin1, week, delivered_on,
           sum(coalesce(events, 0)) AS events, sum(coalesce(fatalities, 0)) AS fatalities,
           max(coalesce(population_exposure, 0)) AS exposure
    FROM ({PARSED_INCIDENTS_SQL})
    WHERE week IS NOT NULL AND country IS NOT NULL AND admin1 IS NOT NULL
    GROUP BY ALL
),
firsts AS (
    SELECT country, admin1, week, min(delivered_on) AS known_on FROM deliveries GROUP BY ALL
),
known_then AS (
    SELECT f.country, f.admin1, f.week, f.known_on,
           sum(events) AS events, sum(fatalities) AS fatalities, max(exposure) AS exposure,
           row_number() OVER (PARTITION BY f.country, f.admin1, f.week ORDER BY d.week DESC) AS age
    FROM firsts f
    JOIN deliveries d ON d.country = f.country AND d.admin1 = f.admin1
                     AND d.week <= f.week AND d.delivered_on <= f.known_on
    GROUP BY f.country, f.admin1, f.week, f.known_on, d.week
)
SELECT country, admin1, week, known_on,
       sum(events) FILTER (age = 1) AS total_events,
       sum(fatalities) FILTER (age = 1) AS total_fatalities,
       sum(exposure) FILTER (age = 1) AS population_exposure,
       coalesce(sum(events) FILTER (age BETWEEN 2 AND 5), 0) AS events_4w_sum,
       coalesce(sum(fatalities) FILTER (age BETWEEN 2 AND 5), 0) AS fatalities_4w_sum,
       any_value(panel.total_fatalities) AS final_fatalities,
       any_value(severity_band_next_week) AS severity_band_next_week
FROM known_then JOIN ({BUILD_PANEL_SQL}) AS panel USING (country, admin1, week)
GROUP BY country, admin1, week, known_on
"""
