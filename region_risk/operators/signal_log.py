"""Operators for the signal log, an append-only table of news counts per country and week.

Corrections are also appended, so keys can be duplicated; ``seq`` gives the append order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    size,
    struct,
    when,
)

from region_risk.functions.text import collapsed, trimmed
from region_risk.functions.values import or_zero
from region_risk.operators.columns import (
    coerce_column,
    get_count_columns,
    require_columns,
    with_columns_no_pushdown,
)
from region_risk.operators.keys import (
    enforce_unique_keys,
    get_latest_per_key,
    find_duplicate_keys,
)
from region_risk.operators.ordering import get_top_n
from region_risk.operators.units import get_logged_topics, pivot_topics
from region_risk.schemas import COUNTRY_WEEK_KEY, WINDOW_DAYS, signal_column


def clean_signals(log_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop rows without a country or a valid week, and replace invalid counts with 0.

    A table without ``seq`` is assumed to have unique keys, which `deduplicate_keep_last` verifies.
    The ``keep`` columns are passed through.
    """
    require_columns(log_df, COUNTRY_WEEK_KEY, "the signals")
    count_cols = [
        or_zero(coerce_column(log_df, name)).alias(name)
        for name in get_count_columns(log_df)
    ]
    seq_cols = [col("seq").cast("bigint")] if "seq" in log_df.columns else []
    key_exprs = {
        "country": trimmed(col("country")),
        "week": coerce_column(log_df, "week", "date"),
    }
    valid_df = with_columns_no_pushdown(log_df, key_exprs).dropna(
        subset=COUNTRY_WEEK_KEY
    )
    return valid_df.select(*COUNTRY_WEEK_KEY, *seq_cols, *count_cols, *keep)


def deduplicate_keep_last(signals_df: DataFrame) -> DataFrame:
    """Deduplicate cleaned signals, keeping the latest record for each country and week."""
    if "seq" in signals_df.columns:
        signals_df = get_latest_per_key(signals_df, COUNTRY_WEEK_KEY, "seq").drop("seq")
    return enforce_unique_keys(signals_df, COUNTRY_WEEK_KEY)


def sum_partial_counts(signals_df: DataFrame) -> DataFrame:
    """Sum cleaned signals by country and week, treating each input row as a partial count."""
    sum_exprs = [F.sum(name).alias(name) for name in get_count_columns(signals_df)]
    return signals_df.groupBy(*COUNTRY_WEEK_KEY).agg(*sum_exprs)


def get_top_duplicate_keys(signals_df: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` duplicated country-week keys with the most rows."""
    return get_top_n(
        find_duplicate_keys(signals_df, COUNTRY_WEEK_KEY),
        [-col("n_rows"), *COUNTRY_WEEK_KEY],
        n,
    )


def filter_any_zero_count(signals_df: DataFrame) -> DataFrame:
    """Return rows where any count is 0, which may indicate a failed fetch."""
    return signals_df.filter(array_contains(array(*get_count_columns(signals_df)), 0))


def compute_zero_repairs(current_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Return corrected rows for current signals whose zero counts have since been resolved.

    A failed fetch is logged as 0. Only those zeros are replaced, and ``n_repaired`` counts them.
    """
    topics = get_logged_topics(current_df.columns)
    topic_columns = [signal_column(topic) for topic in topics]
    positive_counts_df = resolved_df.filter(
        (col("status") == "ok") & (col("n_articles") > 0)
    )
    lookup_df = pivot_topics(positive_counts_df, topics=topics).select(
        col("country").alias("_unit"), "week", struct(*topic_columns).alias("_known")
    )
    replacements = {
        name: when(col(name) == 0, col("_known")[name]) for name in topic_columns
    }
    repaired_cols = {
        name: coalesce(replacement, name) for name, replacement in replacements.items()
    }
    return (
        current_df.withColumn("_unit", collapsed(col("country")))
        .join(lookup_df, ["_unit", "week"])
        .withColumns(
            repaired_cols
            | {"n_repaired": size(array_compact(array(*replacements.values())))}
        )
        .select(*COUNTRY_WEEK_KEY, *get_count_columns(current_df), "n_repaired")
        .filter(col("n_repaired") > 0)
    )


def with_topic_count(
    current_df: DataFrame, topic: str, cache_df: DataFrame, resolved_df: DataFrame
) -> DataFrame:
    """Add a topic's count column and the ``origin`` of that count to the current signals.

    A cached count ('stored') takes precedence, even if it is 0. Otherwise the resolved count
    ('added') is used, regardless of its status. If neither exists, the count is null ('missing').
    """

    def select_topic_counts(counts_df: DataFrame, count_alias: str) -> DataFrame:
        columns = (
            col("country").alias("_unit"),
            "week",
            col("n_articles").alias(count_alias),
        )
        return counts_df.filter(col("topic") == topic).select(*columns)

    cached_count = col("_stored")
    resolved_count = col("_added")
    origin = when(cached_count.isNotNull(), "stored").when(
        resolved_count.isNotNull(), "added"
    )
    new_cols = {
        signal_column(topic): coalesce(cached_count, resolved_count),
        "origin": origin.otherwise("missing"),
    }
    window_cache_df = cache_df.filter(col("window_days") == WINDOW_DAYS)
    return (
        current_df.withColumn("_unit", collapsed(col("country")))
        .join(
            select_topic_counts(window_cache_df, "_stored"), ["_unit", "week"], "left"
        )
        .join(select_topic_counts(resolved_df, "_added"), ["_unit", "week"], "left")
        .withColumns(new_cols)
        .drop("_unit", "_stored", "_added")
    )
