"""DuckDB reference SQL for the article queries, implemented with plain substring matching."""

from region_risk.plans.signals_sql import COUNTRY_WEEKS_SQL, RECENT_UNITS_SQL
from region_risk.plans.values_sql import format_per_topic, tokenize_and_pad
from region_risk.schemas import TOPIC_TERMS

_ARTICLE_WORDS_SQL = (
    f"(SELECT DISTINCT article_id, {tokenize_and_pad('text')} AS words FROM articles)"
)
_TOPIC_TERM_VALUES = ", ".join(
    f"('{topic}', ' {term} ')" for topic, terms in TOPIC_TERMS.items() for term in terms
)

TAG_ARTICLE_TOPICS_SQL = f"""
SELECT DISTINCT article_id, topic
FROM {_ARTICLE_WORDS_SQL} JOIN (VALUES {_TOPIC_TERM_VALUES}) AS terms(topic, term) ON contains(words, term)
"""

TAG_ARTICLE_COUNTRIES_SQL = f"""
WITH phrases AS (
    SELECT DISTINCT country, {tokenize_and_pad("coalesce(alias, country)")} AS phrase
    FROM (SELECT DISTINCT country FROM ({COUNTRY_WEEKS_SQL}))
    LEFT JOIN country_aliases USING (country)
)
SELECT DISTINCT article_id, country
FROM {_ARTICLE_WORDS_SQL} JOIN phrases ON contains(words, phrase) AND phrase <> ' '
"""

ARTICLE_MENTIONS_SQL = f"""
SELECT article_id, published_at, country, topic
FROM (SELECT DISTINCT article_id, published_at FROM articles WHERE published_at IS NOT NULL)
JOIN ({TAG_ARTICLE_COUNTRIES_SQL}) USING (article_id)
JOIN ({TAG_ARTICLE_TOPICS_SQL}) USING (article_id)
"""

DAILY_TOPIC_VOLUME_SQL = f"""
SELECT country, topic, published_at::DATE AS published_on, count(*) AS n_articles
FROM ({ARTICLE_MENTIONS_SQL})
GROUP BY ALL
"""


def _window_counts_sql(units_query: str, alias_template: str) -> str:
    count_exprs = format_per_topic(
        "count(*) FILTER (topic = '{topic}') AS " + alias_template
    )
    return f"""
    SELECT u.country, week, window_days, {count_exprs}
    FROM ({units_query}) u
    LEFT JOIN ({ARTICLE_MENTIONS_SQL}) m
           ON m.country = u.country AND published_at >= week - window_days AND published_at < week
    GROUP BY ALL
    """


SIGNALS_FROM_ARTICLES_SQL = _window_counts_sql(RECENT_UNITS_SQL, "{column}")

BACKFILL_SIGNAL_HISTORY_SQL = _window_counts_sql(
    f"SELECT *, unnest([7, 30, 90]) AS window_days FROM ({COUNTRY_WEEKS_SQL})",
    "{topic}_count",
)
