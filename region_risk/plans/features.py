"""Queries for the features and splits used in model training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from region_risk.jobs.modelling import split_examples
from region_risk.operators import features, splits
from region_risk.operators.weeks import filter_matching_weeks
from region_risk.plans.inputs import Inputs
from region_risk.schemas import REGION_WEEK_KEY, TARGET
from region_risk.sources.scratch import materialize


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows with their eleven features, split into training and test weeks."""
    return split_examples(Inputs(spark, data_dir).merged())


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eleven features for each province in the latest merged week."""
    merged_df = (
        Inputs(spark, data_dir)
        .merged()
        .select(*REGION_WEEK_KEY, *features.BASE_FEATURES)
    )
    return features.build_scoring_features(materialize(merged_df))


def split_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled week with its train/test assignment and row count."""
    return splits.count_rows_per_week(_load_split_labels(spark, data_dir, "week"))


def split_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled panel rows 80/20 by position in the panel's sort order."""
    labelled_df = features.labelled(Inputs(spark, data_dir).panel())
    return splits.split_by_position(labelled_df.select(REGION_WEEK_KEY))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the four severity bands in the training and test sets."""
    return splits.compute_label_distribution(
        _load_split_labels(spark, data_dir, "week", TARGET)
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with sample weights that balance the severity bands."""
    train_df = splits.get_train_split(
        _load_split_labels(spark, data_dir, *REGION_WEEK_KEY, TARGET)
    )
    weight = splits.balanced_weight(col(TARGET), splits.count_rows_per_class(train_df))
    return train_df.select(*REGION_WEEK_KEY, TARGET, weight.alias("weight"))


def _load_split_labels(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``columns`` of the labelled rows, split by week, for queries that need no news counts."""
    inputs = Inputs(spark, data_dir)
    labelled_df = features.labelled(
        filter_matching_weeks(inputs.panel(), inputs.signals())
    )
    return splits.split_by_week(materialize(labelled_df.select(*columns)))
