"""DuckDB reference SQL for the signal queries."""

from region_risk.operators.responses import REJECTION_PHRASES
from region_risk.plans.incidents_sql import BUILD_PANEL_SQL
from region_risk.plans.values_sql import (
    TOPIC_LIST,
    normalize_whitespace,
    number,
    format_per_topic,
    trim_to_null,
    week,
)

TIMELINE_TOTALS_SQL = f"""
WITH replies AS (
    SELECT DISTINCT response_id, CASE WHEN json_valid(body) THEN body END AS body FROM responses
),
points AS (
    SELECT response_id,
           unnest(CASE WHEN json_exists(body, '$.timeline[0].data')
                       THEN json_extract(body, '$.timeline[*].data[*].value')
                       ELSE json_extract(body, '$.timeline[*].value') END) AS value
    FROM replies
),
volumes AS (
    SELECT response_id,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN trunc(value::DOUBLE)
                WHEN json_type(value) = 'BOOLEAN' THEN value::BOOLEAN::INT
                WHEN regexp_full_match({trim_to_null("value ->> '$'")}, '[+-]?[0-9]+')
                THEN {trim_to_null("value ->> '$'")}::BIGINT END AS volume
    FROM points
)
SELECT response_id,
       CASE WHEN any_value(body) IS NOT NULL THEN coalesce(sum(volume), 0) END::BIGINT AS total
FROM replies LEFT JOIN volumes USING (response_id)
GROUP BY response_id
"""

_IS_REJECTION = " OR ".join(
    f"contains(replace(lower(left(body, 240)), chr(10), ' '), $${phrase}$$)"
    for phrase in REJECTION_PHRASES
)

CLASSIFY_RESPONSES_SQL = f"""
SELECT DISTINCT response_id,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status = 429 THEN 'throttled'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN content_type ILIKE '%json%' THEN if(json_valid(body), 'ok', 'bad_json')
            WHEN {_IS_REJECTION} THEN 'rejected'
            ELSE 'not_json' END AS outcome,
       outcome IN ('no_reply', 'throttled', 'bad_json', 'not_json') AS retryable
FROM responses
"""

RESOLVE_TOPIC_COUNTS_SQL = f"""
WITH last_replies AS (
    SELECT {normalize_whitespace("country")} AS country, week, topic, candidate,
           max(response_id) AS response_id
    FROM responses
    WHERE {trim_to_null("country")} IS NOT NULL AND week IS NOT NULL AND topic IS NOT NULL
    GROUP BY ALL
)
SELECT country, week, topic,
       if(outcome = 'rejected', NULL, r.candidate) AS candidate,
       if(outcome IN ('ok', 'rejected'), outcome, 'failed') AS status,
       if(outcome = 'ok', total, 0) AS n_articles
FROM last_replies r
JOIN ({CLASSIFY_RESPONSES_SQL}) USING (response_id)
JOIN ({TIMELINE_TOTALS_SQL}) USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY country, week, topic ORDER BY outcome = 'rejected', r.candidate
) = 1
"""

COUNTRY_WEEKS_SQL = f"""
SELECT DISTINCT {normalize_whitespace("country")} AS country, week FROM ({BUILD_PANEL_SQL})
"""

RECENT_UNITS_SQL = f"""
SELECT country, week, 30 AS window_days
FROM ({COUNTRY_WEEKS_SQL})
QUALIFY dense_rank() OVER (ORDER BY week DESC) <= 8
"""

PENDING_SIGNAL_UNITS_SQL = f"""
SELECT *, country || '|' || week || '|30d' AS unit_key,
       strftime(week - 30, '%Y%m%d%H%M%S') AS window_start,
       strftime(week, '%Y%m%d%H%M%S') AS window_end
FROM ({RECENT_UNITS_SQL})
WHERE country || '|' || week || '|30d' NOT IN (SELECT unit_key FROM done_units WHERE done)
"""

UPDATE_TOPIC_CACHE_SQL = f"""
SELECT country, week, window_days, topic, n_articles, 'stored' AS origin FROM topic_cache
UNION ALL
SELECT country, week, window_days, topic, coalesce(n_articles, 0), 'added'
FROM (SELECT *, unnest([{TOPIC_LIST}]) AS topic FROM ({PENDING_SIGNAL_UNITS_SQL}))
ANTI JOIN topic_cache USING (country, week, window_days, topic)
LEFT JOIN ({RESOLVE_TOPIC_COUNTS_SQL}) USING (country, week, topic)
"""

_TOPIC_COLUMNS = format_per_topic(
    "max(n_articles) FILTER (topic = '{topic}') AS {column}"
)

INGEST_SIGNALS_SQL = f"""
SELECT country, week, window_days, {_TOPIC_COLUMNS}
FROM ({PENDING_SIGNAL_UNITS_SQL})
JOIN ({UPDATE_TOPIC_CACHE_SQL}) USING (country, week, window_days)
GROUP BY ALL
"""

PIVOT_CACHED_COUNTS_SQL = f"""
SELECT country, week, window_days, {_TOPIC_COLUMNS}, count(DISTINCT topic) = 3 AS is_complete
FROM topic_cache
WHERE window_days = 30 AND topic IN ({TOPIC_LIST})
GROUP BY country, week, window_days
"""

USABLE_SIGNALS_SQL = f"""
SELECT * FROM (
    SELECT {trim_to_null("country")} AS country, {week("week")} AS week, seq, window_days,
           {format_per_topic(f"coalesce({number('{column}')}, 0) AS {{column}}")}
    FROM signals
)
WHERE country IS NOT NULL AND week IS NOT NULL
"""

IS_LATEST_SIGNAL = (
    "row_number() OVER (PARTITION BY country, week ORDER BY seq DESC) = 1"
)

DEDUPE_SIGNALS_KEEP_LAST_SQL = f"""
SELECT * EXCLUDE (seq, window_days) FROM ({USABLE_SIGNALS_SQL}) QUALIFY {IS_LATEST_SIGNAL}
"""

DEDUPE_SIGNALS_SUM_SQL = f"""
SELECT country, week, {format_per_topic("sum({column}) AS {column}")}
FROM ({USABLE_SIGNALS_SQL})
GROUP BY ALL
"""

DUPLICATE_SIGNAL_KEYS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, country, week)::INT AS list_rank,
       country, week, count(*) AS n_rows
FROM ({USABLE_SIGNALS_SQL})
GROUP BY country, week
HAVING n_rows > 1
QUALIFY list_rank <= 15
"""

REPAIR_ZERO_SIGNALS_SQL = f"""
WITH known AS (
    SELECT country, week, {_TOPIC_COLUMNS}
    FROM ({RESOLVE_TOPIC_COUNTS_SQL})
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT s.country, s.week,
       {format_per_topic("if(s.{column} = 0 AND k.{column} > 0, k.{column}, s.{column}) AS {column}")},
       {format_per_topic("if(s.{column} = 0 AND k.{column} > 0, 1, 0)", " + ")} AS n_repaired
FROM ({DEDUPE_SIGNALS_KEEP_LAST_SQL}) s
JOIN known k ON k.country = {normalize_whitespace("s.country")} AND k.week = s.week
WHERE n_repaired > 0
"""

SIGNAL_STATE_AUDIT_SQL = f"""
WITH logged AS (
    SELECT DISTINCT {normalize_whitespace("country")} || '|' || week || '|30d' AS unit_key, true AS is_logged
    FROM ({USABLE_SIGNALS_SQL})
    WHERE window_days = 30
),
flagged AS (SELECT * FROM done_units WHERE done AND ends_with(unit_key, '|30d')),
cached AS (
    SELECT country || '|' || week || '|30d' AS unit_key, count(DISTINCT topic)::INT AS n
    FROM topic_cache
    WHERE window_days = 30 AND topic IN ({TOPIC_LIST})
    GROUP BY ALL
),
states AS (
    SELECT unit_key, coalesce(is_logged, false) AS is_logged, coalesce(done, false) AS is_done,
           coalesce(n, 0) AS n_cached
    FROM logged FULL JOIN flagged USING (unit_key) FULL JOIN cached USING (unit_key)
)
SELECT * FROM states WHERE NOT (is_logged AND is_done AND n_cached = 3)
"""
