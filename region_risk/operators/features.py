"""Feature engineering for training and scoring the severity models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from region_risk.functions.text import collapsed
from region_risk.functions.values import or_zero, safe_divide
from region_risk.operators.columns import coerce_column, require_columns
from region_risk.operators.weeks import filter_latest_week, with_valid_week
from region_risk.schemas import (
    COUNTRY_WEEK_KEY,
    HISTORY_WINDOWS,
    REGION_WEEK_KEY,
    SIGNAL_COLUMNS,
    TARGET,
    TOPICS,
    WINDOW_DAYS,
    signal_column,
)
from region_risk.sources.scratch import materialize

# Features in model input order: incident history, news counts, then derived features.
HISTORY_FEATURES = [
    "total_events",
    "total_fatalities",
    "population_exposure",
    "events_4w_sum",
    "fatalities_4w_sum",
]
BASE_FEATURES = HISTORY_FEATURES + SIGNAL_COLUMNS
ALL_FEATURES = BASE_FEATURES + [
    "fatalities_per_event",
    "violence_per_capita",
    "events_x_gdelt",
]
NEWS_FEATURES = SIGNAL_COLUMNS + ["events_x_gdelt"]
LOOK_BACK_FEATURES = ALL_FEATURES + [
    signal_column(topic, n)
    for n in HISTORY_WINDOWS
    for topic in TOPICS
    if n != WINDOW_DAYS
]

# Offsets added to the population exposure in the denominator of the per-capita fatality rate.
TRAINING_EXPOSURE_OFFSET = 0
SCORING_EXPOSURE_OFFSET = 1


def labelled(df: DataFrame) -> DataFrame:
    """Keep rows with a valid week and a non-null target (next week's band)."""
    typed_df = with_valid_week(df).withColumn(TARGET, coerce_column(df, TARGET, "int"))
    return typed_df.filter(col(TARGET).isNotNull())


def feature_value(df: DataFrame, name: str) -> Column:
    """Cast a feature to double, defaulting to 0 if the value or column is missing."""
    return or_zero(coerce_column(df, name))


def with_numeric_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add or replace each feature column using `feature_value`."""
    return df.withColumns({name: feature_value(df, name) for name in features})


def build_history_examples(panel: DataFrame) -> DataFrame:
    """Return the labelled panel rows with the incident history features and the target."""
    columns = [*REGION_WEEK_KEY, *HISTORY_FEATURES, TARGET]
    require_columns(panel, columns, "the training data")
    return with_numeric_features(labelled(panel), HISTORY_FEATURES).select(columns)


def build_training_examples(merged: DataFrame) -> DataFrame:
    """Return the labelled rows of the merged table with all features and the target."""
    require_columns(
        merged, [*REGION_WEEK_KEY, TARGET, *BASE_FEATURES], "the training data"
    )
    base = with_numeric_features(labelled(merged), BASE_FEATURES)
    derived = base.withColumns(_derived_feature_exprs(TRAINING_EXPOSURE_OFFSET))
    return derived.select(*REGION_WEEK_KEY, *ALL_FEATURES, TARGET)


def look_back_features(panel: DataFrame, history: DataFrame) -> DataFrame:
    """Return every panel row with its target and `LOOK_BACK_FEATURES`, computed as in training.

    ``history`` holds the topic counts per normalized country, week and lookback window.
    """
    pivot_exprs = [
        F.max(when(col("window_days") == days, col(f"{topic}_count"))).alias(
            signal_column(topic, days)
        )
        for days in HISTORY_WINDOWS
        for topic in TOPICS
    ]
    pivoted = (
        history.groupBy(COUNTRY_WEEK_KEY)
        .agg(*pivot_exprs)
        .withColumnRenamed("country", "_unit")
    )
    # Materialize so that Spark can split skewed join keys (country-weeks with many provinces).
    joined = panel.withColumn("_unit", collapsed(col("country"))).join(
        materialize(pivoted), ["_unit", "week"], "left"
    )
    derived = with_numeric_features(joined, BASE_FEATURES).withColumns(
        _derived_feature_exprs(TRAINING_EXPOSURE_OFFSET)
    )
    features_df = with_numeric_features(derived, LOOK_BACK_FEATURES)
    return features_df.select(*REGION_WEEK_KEY, *LOOK_BACK_FEATURES, TARGET)


def build_scoring_features(
    merged: DataFrame, exposure_offset: int = SCORING_EXPOSURE_OFFSET
) -> DataFrame:
    """Build all features for the latest week, reusing any derived features already in the input.

    By default the per-capita rate divides by the exposure plus one, unlike in training. Pass
    `TRAINING_EXPOSURE_OFFSET` to match the training calculation exactly.
    """
    require_columns(merged, REGION_WEEK_KEY, "the merged table")
    base = with_numeric_features(
        filter_latest_week(with_valid_week(merged)), BASE_FEATURES
    )
    missing_features = {
        name: value
        for name, value in _derived_feature_exprs(exposure_offset).items()
        if name not in base.columns
    }
    return with_numeric_features(
        base.withColumns(missing_features), ALL_FEATURES
    ).select(*REGION_WEEK_KEY, *ALL_FEATURES)


def fatalities_per_capita(exposure_offset: int) -> Column:
    """Divide fatalities by population exposure plus the offset, or return 0 if that sum is 0."""
    return safe_divide(
        col("total_fatalities"), col("population_exposure") + exposure_offset
    )


def _derived_feature_exprs(exposure_offset: int) -> dict[str, Column]:
    events = col("total_events")
    fatalities = col("total_fatalities")
    return {
        "fatalities_per_event": safe_divide(fatalities, events + 1),
        "violence_per_capita": fatalities_per_capita(exposure_offset),
        "events_x_gdelt": events * col(signal_column("violence")),
    }
