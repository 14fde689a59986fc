"""DuckDB reference SQL for the forecast queries."""

from region_risk.plans.evaluation_sql import HAS_ALL_PROBABILITIES, MOST_PROBABLE_BAND
from region_risk.plans.incidents_sql import (
    BUILD_PANEL_SQL,
    CALENDAR_PANEL_SQL,
    REGION_CENTROIDS_SQL,
)
from region_risk.plans.values_sql import band, label, trim_to_null

FORECAST_FROM_PROBABILITIES_SQL = f"""
SELECT country, admin1, week,
       {MOST_PROBABLE_BAND} AS predicted_severity_band_next_week,
       {label(MOST_PROBABLE_BAND)} AS predicted_severity_label_next_week,
       list_max(probabilities) AS predicted_confidence
FROM (
    SELECT * REPLACE ({trim_to_null("country")} AS country, {trim_to_null("admin1")} AS admin1)
    FROM forecast_scores
)
WHERE country IS NOT NULL AND admin1 IS NOT NULL AND week IS NOT NULL AND {HAS_ALL_PROBABILITIES}
QUALIFY row_number() OVER (PARTITION BY country, admin1, week ORDER BY score_id DESC) = 1
"""

_LATEST_FORECASTS_SQL = f"""
SELECT * FROM ({FORECAST_FROM_PROBABILITIES_SQL}) QUALIFY week = max(week) OVER ()
"""

FORECAST_MAP_LAYERS_SQL = f"""
WITH placed AS (
    SELECT unnest(['All', 'Medium + High', 'High only']) AS layer,
           country, admin1, week, latest_lat AS lat, latest_lon AS lon,
           predicted_severity_label_next_week AS label,
           least(greatest(predicted_confidence, 0), 1) AS confidence,
           confidence::VARCHAR::DECIMAL(30, 20) * 1000 AS mille,
           if(mille % 2 = 0.5, floor(mille), floor(mille + 0.5))::DOUBLE / 1000 AS shown
    FROM ({_LATEST_FORECASTS_SQL}) JOIN ({REGION_CENTROIDS_SQL}) USING (country, admin1)
    WHERE latest_lat IS NOT NULL AND latest_lon IS NOT NULL
)
SELECT * EXCLUDE (mille, shown), 4 + 10 * confidence AS radius,
       CASE label WHEN 'low' THEN 'yellow' WHEN 'medium' THEN 'orange' WHEN 'high' THEN 'red'
                  ELSE 'gray' END AS color,
       printf('<b>%s</b><br>%s<br>Input week: %s<br><b>Pred next-week risk:</b> %s'
                  || '<br>Confidence: %g',
              country, admin1, week::VARCHAR, label, shown) AS popup
FROM placed
WHERE layer = 'All' OR label = 'high' OR (layer = 'Medium + High' AND label = 'medium')
"""

FORECAST_WATCHLIST_SQL = f"""
SELECT country, admin1, week, total_fatalities, {band("total_fatalities")} AS current_band,
       predicted_severity_band_next_week, predicted_confidence,
       row_number() OVER (
           PARTITION BY country
           ORDER BY predicted_severity_band_next_week DESC, predicted_confidence DESC, admin1
       )::INT AS list_rank
FROM ({_LATEST_FORECASTS_SQL}) JOIN ({BUILD_PANEL_SQL}) USING (country, admin1, week)
WHERE predicted_severity_band_next_week > current_band
"""

FORECAST_BACKTEST_SQL = f"""
WITH paired AS (
    SELECT week, predicted_severity_band_next_week AS predicted, severity_band_next_week AS observed
    FROM ({FORECAST_FROM_PROBABILITIES_SQL})
    LEFT JOIN ({BUILD_PANEL_SQL}) USING (country, admin1, week)
)
SELECT week, count(*) AS n_forecasts, count(observed) AS n_judged,
       count(*) FILTER (predicted = observed) AS n_correct,
       count(*) FILTER (observed = 3) AS n_high,
       count(*) FILTER (observed = 3 AND predicted = 3) AS n_high_caught,
       count(*) FILTER (observed < 3 AND predicted = 3) AS n_false_alarms,
       n_correct / nullif(n_judged, 0) AS accuracy
FROM paired
GROUP BY week
"""

ESCALATION_EPISODES_SQL = f"""
WITH calendar AS (
    SELECT *, {band("total_fatalities")} = 3 AS is_high, max(week) OVER () AS newest_week
    FROM ({CALENDAR_PANEL_SQL})
),
runs AS (
    SELECT *, sum((NOT is_high)::INT) OVER (PARTITION BY country, admin1 ORDER BY week) AS run
    FROM calendar
),
episodes AS (
    SELECT country, admin1, min(week) AS first_week, max(week) AS last_week,
           count(*)::INT AS n_weeks, sum(runs.total_fatalities) AS total_fatalities,
           first(week ORDER BY runs.total_fatalities DESC, week) AS peak_week,
           max(runs.total_fatalities) AS peak_fatalities, bool_or(week = newest_week) AS is_ongoing
    FROM runs
    WHERE is_high
    GROUP BY country, admin1, run
)
SELECT e.*, predicted_severity_band_next_week AS forecast_band, forecast_band = 3 AS was_warned
FROM episodes e
LEFT JOIN ({FORECAST_FROM_PROBABILITIES_SQL}) f
       ON f.country = e.country AND f.admin1 = e.admin1 AND f.week = e.first_week - 7
"""
