"""Queries on data quality, coverage and distributions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from region_risk.jobs.modelling import split_examples
from region_risk.operators import quality
from region_risk.operators.features import ALL_FEATURES
from region_risk.operators.reports import build_report_series
from region_risk.operators.weeks import filter_matching_weeks
from region_risk.plans.inputs import Inputs
from region_risk.schemas import CENTROID_COLUMNS, REGION_WEEK_KEY
from region_risk.sources.scratch import materialize


def incident_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and invalid values replaced during cleaning, per source."""
    return quality.summarize_incident_quality(Inputs(spark, data_dir).read("incidents"))


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery lag in weeks per source, showing how long late data affects totals."""
    return quality.summarize_delivery_lags(Inputs(spark, data_dir).read("incidents"))


def target_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gap in weeks between each row and the row that supplies its label."""
    return quality.summarize_target_gaps(Inputs(spark, data_dir).panel())


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, week range and latest-week completeness of each stage's output."""
    inputs = Inputs(spark, data_dir)
    panel_df = materialize(
        inputs.panel().select(
            *REGION_WEEK_KEY, *CENTROID_COLUMNS, "fatalities_next_week"
        )
    )
    # Joining the signal counts neither adds nor drops rows, so profiling can skip that join.
    merged_df = filter_matching_weeks(panel_df, inputs.signals())
    stages = {
        "clean": inputs.clean(),
        "panel": panel_df,
        "merged": merged_df,
        "report": build_report_series(merged_df, panel_df),
    }
    profiles = (
        quality.profile_table(df).select(lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def merged_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the news signals lag behind the incidents, which would make forecasts stale."""
    inputs = Inputs(spark, data_dir)
    weeks_df = materialize(inputs.panel().select("week").distinct())
    return quality.check_freshness(
        weeks_df, filter_matching_weeks(weeks_df, inputs.signals())
    )


def approx_weekly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct countries and provinces per week, and cumulative distinct provinces."""
    return quality.estimate_coverage(Inputs(spark, data_dir).clean())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's percentiles in the train and test splits, to detect drift."""
    examples_df = split_examples(Inputs(spark, data_dir).merged())
    return quality.estimate_quantiles(examples_df, ALL_FEATURES, by=["split"])
