"""Signal work units: a country, a week and a lookback window, with one count per topic."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_if,
    date_sub,
    explode,
    forall,
    lit,
    replace,
    when,
)

from region_risk.functions.text import collapsed
from region_risk.functions.values import or_zero
from region_risk.operators.columns import coerce_column, require_columns
from region_risk.operators.weeks import filter_last_n_weeks, filter_matching_weeks
from region_risk.schemas import (
    COUNTRY_WEEK_KEY,
    SIGNAL_WEEKS,
    TOPICS,
    WINDOW_DAYS,
    signal_column,
)

UNIT_KEY_COLUMNS = [*COUNTRY_WEEK_KEY, "window_days"]
CACHE_KEY_COLUMNS = [*UNIT_KEY_COLUMNS, "topic"]


def unit_key(country: Column, week: Column, window_days: Column) -> Column:
    """Build a unit key such as ``Norland|2026-01-03|30d``, or null if any component is null."""
    separator = lit("|")
    return concat(
        country,
        separator,
        week.cast("string"),
        separator,
        window_days.cast("string"),
        lit("d"),
    )


def unit_key_from_columns() -> Column:
    """Build ``unit_key`` from a row's ``country``, ``week`` and ``window_days`` columns."""
    return unit_key(*(col(name) for name in UNIT_KEY_COLUMNS)).alias("unit_key")


def get_logged_topics(columns: Sequence[str]) -> list[str]:
    """Extract the topics from the names of the count columns for the default lookback window."""
    matches = (re.fullmatch(signal_column(r"(\w+)"), name) for name in columns)
    return [match[1] for match in matches if match]


def get_country_weeks(panel_df: DataFrame) -> DataFrame:
    """Return the panel's distinct country-weeks, with whitespace collapsed in country names."""
    return (
        panel_df.select(COUNTRY_WEEK_KEY)
        .withColumn("country", collapsed(col("country")))
        .distinct()
    )


def build_recent_units(
    country_weeks_df: DataFrame,
    n_weeks: int = SIGNAL_WEEKS,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Build a unit, with its key and time bounds, for each country-week in the latest weeks.

    The bounds are UTC midnights formatted as ``yyyyMMddHHmmss``, as the news service expects.
    """

    def format_midnight(day: Column) -> Column:
        return concat(replace(day.cast("string"), lit("-")), lit("000000"))

    units_df = filter_last_n_weeks(country_weeks_df, n_weeks).withColumn(
        "window_days", lit(window_days)
    )
    return units_df.select(
        *UNIT_KEY_COLUMNS,
        unit_key_from_columns(),
        format_midnight(date_sub("week", window_days)).alias("window_start"),
        format_midnight(col("week")).alias("window_end"),
    )


def filter_pending_units(units_df: DataFrame, done_flags_df: DataFrame) -> DataFrame:
    """Return the units that are not flagged as done."""
    done_keys_df = done_flags_df.filter("done").select("unit_key")
    return units_df.join(done_keys_df, "unit_key", "left_anti").select(units_df.columns)


def get_uncached_counts(
    units_df: DataFrame,
    cache_df: DataFrame,
    resolved_df: DataFrame,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Return the units' missing cache rows, using the resolved count or defaulting to 0.

    A cached count is never replaced, even if it is 0.
    """
    required_keys_df = units_df.select(
        *UNIT_KEY_COLUMNS, explode(lit(list(topics))).alias("topic")
    )
    return (
        required_keys_df.join(
            filter_matching_weeks(cache_df, units_df), CACHE_KEY_COLUMNS, "left_anti"
        )
        .join(resolved_df, [*COUNTRY_WEEK_KEY, "topic"], "left")
        .select(*CACHE_KEY_COLUMNS, or_zero(col("n_articles")).alias("n_articles"))
    )


def topic_pivot_aggregates(
    window_days: int = WINDOW_DAYS, topics: Sequence[str] = TOPICS
) -> list[Column]:
    """Return aggregate expressions that pivot a unit's per-topic rows into one column per topic."""
    return [
        F.max(when(col("topic") == topic, col("n_articles"))).alias(
            signal_column(topic, window_days)
        )
        for topic in topics
    ]


def pivot_topics(
    counts_df: DataFrame, window_days: int = WINDOW_DAYS, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Pivot per-topic counts into one signal row per country-week, with null for missing topics."""
    return (
        counts_df.filter(col("topic").isin(list(topics)))
        .withColumn("window_days", lit(window_days))
        .groupBy(*UNIT_KEY_COLUMNS)
        .agg(*topic_pivot_aggregates(window_days, topics))
    )


def build_signals_from_cache(
    cache_df: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Build signal rows from the cache; ``is_complete`` flags rows with a count for every topic."""
    pivoted_df = pivot_topics(
        cache_df.filter(col("window_days") == window_days), window_days
    )
    counts = array(*(signal_column(topic, window_days) for topic in TOPICS))
    return pivoted_df.withColumn(
        "is_complete", forall(counts, lambda count: count.isNotNull())
    )


def find_inconsistent_units(
    log_df: DataFrame,
    done_flags_df: DataFrame,
    cache_df: DataFrame,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Find started units that lack a log entry, a done flag or a full set of cached counts.

    The three tables are unioned and aggregated once to avoid two outer joins.
    """
    require_columns(log_df, UNIT_KEY_COLUMNS, "the signals")
    matches_window = col("window_days") == window_days
    logged_key = unit_key(
        collapsed(col("country")),
        coerce_column(log_df, "week", "date"),
        col("window_days"),
    )
    logged_df = log_df.filter(matches_window).select(
        logged_key.alias("unit_key"), lit("log").alias("seen")
    )
    flagged_df = done_flags_df.filter(
        col("done") & col("unit_key").endswith(f"|{window_days}d")
    )
    cached_df = cache_df.filter(matches_window & col("topic").isin(TOPICS))
    combined_df = logged_df.union(flagged_df.select("unit_key", lit("flags"))).union(
        cached_df.select(unit_key_from_columns(), lit("cache"))
    )
    status_df = (
        combined_df.dropna(subset=["unit_key"])
        .groupBy("unit_key")
        .agg(
            bool_or(col("seen") == "log").alias("is_logged"),
            bool_or(col("seen") == "flags").alias("is_done"),
            count_if(col("seen") == "cache").cast("int").alias("n_cached"),
        )
    )
    is_consistent = col("is_logged") & col("is_done") & (col("n_cached") == len(TOPICS))
    return status_df.filter(~is_consistent)
