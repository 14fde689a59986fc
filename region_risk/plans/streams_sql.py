"""DuckDB reference SQL for the streaming queries' results after all input is processed."""

from region_risk.plans.articles_sql import ARTICLE_MENTIONS_SQL
from region_risk.plans.incidents_sql import BUILD_PANEL_SQL, CLEAN_INCIDENTS_SQL
from region_risk.plans.signals_sql import (
    IS_LATEST_SIGNAL,
    RESOLVE_TOPIC_COUNTS_SQL,
    USABLE_SIGNALS_SQL,
)
from region_risk.plans.values_sql import TOPIC_LIST, format_per_topic

STREAM_WEEKLY_ROLLUP_SQL = f"""
SELECT country, admin1, week, total_events, total_fatalities, population_exposure,
       centroid_latitude, centroid_longitude, n_rows
FROM ({BUILD_PANEL_SQL})
JOIN (SELECT country, admin1, week, count(*) AS n_rows FROM ({CLEAN_INCIDENTS_SQL}) GROUP BY ALL)
     USING (country, admin1, week)
"""

STREAM_REGION_FEATURES_SQL = f"""
SELECT country, admin1, week, total_events, total_fatalities, population_exposure,
       events_4w_sum, fatalities_4w_sum
FROM ({BUILD_PANEL_SQL})
QUALIFY week = max(week) OVER (PARTITION BY country, admin1)
"""

STREAM_SIGNAL_UPSERT_SQL = f"""
SELECT * EXCLUDE (window_days) FROM ({USABLE_SIGNALS_SQL}) QUALIFY {IS_LATEST_SIGNAL}
"""

STREAM_RESPONSES_TO_SIGNALS_SQL = f"""
SELECT country, week, 30 AS window_days,
       {format_per_topic("coalesce(max(n_articles) FILTER (topic = '{topic}'), 0) AS {column}")},
       count(*) FILTER (status = 'ok')::INT AS n_ok
FROM ({RESOLVE_TOPIC_COUNTS_SQL})
WHERE topic IN ({TOPIC_LIST})
GROUP BY country, week
"""

STREAM_ARTICLE_WINDOWS_SQL = f"""
SELECT country, week, topic, count(*) AS n_articles
FROM (
    SELECT *, published_at::DATE + unnest(range(1, 31))::INT AS week FROM ({ARTICLE_MENTIONS_SQL})
)
WHERE dayname(week) = 'Saturday'
GROUP BY ALL
"""
