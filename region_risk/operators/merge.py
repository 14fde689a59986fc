"""Join the panel to the news signals and report missing signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collate,
    count,
    min_by,
    struct,
)

from region_risk.functions.text import words
from region_risk.operators.columns import get_count_columns, require_columns
from region_risk.operators.ordering import get_top_n
from region_risk.operators.signal_log import deduplicate_keep_last
from region_risk.operators.weeks import filter_matching_weeks
from region_risk.schemas import COUNTRY_WEEK_KEY
from region_risk.sources.scratch import materialize


def rename_countries(df: DataFrame, renames: DataFrame) -> DataFrame:
    """Replace each country matching an ``old_name`` with its ``new_name``. Renames do not chain."""
    renames = renames.select("old_name", "new_name")
    joined = df.join(renames, col("country") == col("old_name"), "left")
    return joined.withColumn("country", coalesce("new_name", "country")).select(
        df.columns
    )


def suggest_renames(panel: DataFrame, signals: DataFrame) -> DataFrame:
    """Map each spelling of a country to its most frequent spelling across both inputs.

    Spellings match if they have the same words, ignoring case and accents.
    ``n_rows`` is the number of panel and signal rows that a rename would affect.
    """
    spellings = (
        panel.select("country")
        .union(signals.select("country"))
        .groupBy("country")
        .count()
    )
    match_key = collate(array_join(words(col("country")), " "), "UNICODE_CI_AI")
    spellings = spellings.withColumn("likeness", match_key).filter(
        col("likeness") != ""
    )
    most_frequent = min_by("country", struct(-col("count"), "country"))
    return (
        spellings.join(
            spellings.groupBy("likeness").agg(most_frequent.alias("new_name")),
            "likeness",
        )
        .filter(col("country") != col("new_name"))
        .select(
            col("country").alias("old_name"), "new_name", col("count").alias("n_rows")
        )
    )


def merge_signals(
    panel: DataFrame, signals: DataFrame, renames: DataFrame | None = None
) -> DataFrame:
    """Left join signal counts to the panel by country and week, keeping weeks with usable signals.

    Signals are deduplicated to the latest row, and unmatched countries get nulls, not zeros.
    ``renames`` is applied to both sides first, and ``source_country`` keeps the panel's original name.

    The deduplicated signals are materialized before the join. Spark can then broadcast them if they
    are small, or else split skewed country-weeks, which it cannot do when joining to an aggregate.
    """
    require_columns(panel, COUNTRY_WEEK_KEY, "the panel")
    if renames is not None:
        panel = panel.select(col("country").alias("source_country"), "*")
        panel = rename_countries(panel, renames)
        signals = rename_countries(signals, renames)
    latest_signals = materialize(deduplicate_keep_last(signals))
    merged = filter_matching_weeks(panel, latest_signals).join(
        latest_signals, COUNTRY_WEEK_KEY, "left"
    )
    return merged.select(
        *panel.columns, *latest_signals.drop(*COUNTRY_WEEK_KEY).columns
    )


def missing_by_country(merged: DataFrame, n: int = 25) -> DataFrame:
    """Return the ``n`` countries with the most rows missing signals, plus the overall total."""
    per_country = _count_missing(merged, "country")
    total = per_country.agg(F.sum("n_missing")).scalar()
    ranked = get_top_n(per_country, [-col("n_missing"), "country"], n)
    return ranked.withColumn("total_missing", total)


def missing_by_week(merged: DataFrame) -> DataFrame:
    """Count the rows missing signals per week, omitting weeks with none missing."""
    return _count_missing(merged, "week")


def _count_missing(merged: DataFrame, key: str) -> DataFrame:
    # Matched rows never have null counts, so checking one count column is enough.
    unmatched = merged.filter(col(get_count_columns(merged)[0]).isNull())
    return unmatched.groupBy(key).agg(count("*").alias("n_missing"))
