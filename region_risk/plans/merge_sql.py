"""DuckDB reference SQL for the merge queries."""

from region_risk.plans.incidents_sql import BUILD_PANEL_SQL
from region_risk.plans.signals_sql import (
    DEDUPE_SIGNALS_KEEP_LAST_SQL,
    IS_LATEST_SIGNAL,
    RESOLVE_TOPIC_COUNTS_SQL,
    USABLE_SIGNALS_SQL,
)
from region_risk.plans.values_sql import (
    TOPIC_LIST,
    normalize_whitespace,
    format_per_topic,
    tokenize_and_pad,
)

MERGE_SIGNALS_SQL = f"""
WITH current_signals AS ({DEDUPE_SIGNALS_KEEP_LAST_SQL})
SELECT *
FROM ({BUILD_PANEL_SQL}) LEFT JOIN current_signals USING (country, week)
WHERE week IN (SELECT week FROM current_signals)
"""

ADD_SIGNAL_TOPIC_SQL = f"""
SELECT m.*,
       CASE WHEN gdelt_violence_count_30d IS NOT NULL
            THEN coalesce(c.n_articles, r.n_articles, 0)::DOUBLE
            END AS gdelt_displacement_count_30d,
       CASE WHEN gdelt_violence_count_30d IS NULL THEN NULL
            WHEN c.n_articles IS NOT NULL THEN 'stored'
            WHEN r.n_articles IS NOT NULL THEN 'added'
            ELSE 'missing' END AS origin
FROM ({MERGE_SIGNALS_SQL}) m
LEFT JOIN (FROM topic_cache WHERE topic = 'displacement' AND window_days = 30) c
       ON c.country = {normalize_whitespace("m.country")} AND c.week = m.week
LEFT JOIN (FROM ({RESOLVE_TOPIC_COUNTS_SQL}) WHERE topic = 'displacement') r
       ON r.country = {normalize_whitespace("m.country")} AND r.week = m.week
"""


def _rename_countries_sql(source_sql: str) -> str:
    return f"""
    SELECT r.country AS source_country, r.* REPLACE (coalesce(new_name, r.country) AS country)
    FROM ({source_sql}) r LEFT JOIN country_renames ON r.country = old_name
    """


MERGE_WITH_RENAMES_SQL = f"""
WITH current_signals AS (
    SELECT country, week, {format_per_topic("{column}")}
    FROM ({_rename_countries_sql(USABLE_SIGNALS_SQL)})
    QUALIFY {IS_LATEST_SIGNAL}
)
SELECT *
FROM ({_rename_countries_sql(BUILD_PANEL_SQL)}) LEFT JOIN current_signals USING (country, week)
WHERE week IN (SELECT week FROM current_signals)
"""

MISSING_SIGNALS_BY_COUNTRY_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, country)::INT AS list_rank,
       country, count(*) AS n_missing, (sum(count(*)) OVER ())::BIGINT AS total_missing
FROM ({MERGE_SIGNALS_SQL})
WHERE gdelt_violence_count_30d IS NULL
GROUP BY country
QUALIFY list_rank <= 25
"""

SUGGEST_COUNTRY_RENAMES_SQL = f"""
WITH spellings AS (
    SELECT country, strip_accents({tokenize_and_pad("country")}) AS likeness, count(*) AS n_rows
    FROM (
        SELECT country FROM ({BUILD_PANEL_SQL}) UNION ALL SELECT country FROM ({USABLE_SIGNALS_SQL})
    )
    GROUP BY country
)
SELECT country AS old_name,
       first(country) OVER (PARTITION BY likeness ORDER BY n_rows DESC, country) AS new_name, n_rows
FROM spellings
WHERE likeness <> ' '
QUALIFY old_name <> new_name
"""

MISSING_SIGNALS_BY_WEEK_SQL = f"""
SELECT week, count(*) AS n_missing
FROM ({MERGE_SIGNALS_SQL})
WHERE gdelt_violence_count_30d IS NULL
GROUP BY week
"""

SIGNAL_LEAD_CORRELATION_SQL = f"""
WITH tolls AS (
    SELECT country, week, sum(total_fatalities) AS toll FROM ({BUILD_PANEL_SQL}) GROUP BY ALL
),
counts AS (
    SELECT country, week, unnest([{TOPIC_LIST}]) AS topic, unnest([{format_per_topic("{column}")}]) AS n
    FROM ({DEDUPE_SIGNALS_KEEP_LAST_SQL})
),
grid AS (
    SELECT unnest([{TOPIC_LIST}]) AS topic, lead_weeks::INT AS lead_weeks
    FROM range(5) r(lead_weeks)
)
SELECT topic, lead_weeks, count(toll) AS n_pairs, nullif(corr(n, toll), 'nan') AS correlation
FROM grid
LEFT JOIN counts c USING (topic)
LEFT JOIN tolls t ON t.country = c.country AND t.week = c.week + 7 * lead_weeks
GROUP BY topic, lead_weeks
"""
