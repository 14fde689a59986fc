"""Queries that publish the report series and subsets of it."""

from pyspark.sql import DataFrame, SparkSession

from region_risk.jobs import reports as jobs
from region_risk.jobs.workspace import Workspace
from region_risk.operators.merge import merge_signals
from region_risk.plans.inputs import Inputs
from region_risk.sources.files import write_parquet


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map-ready time series, with one centroid per province."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.temporary(spark)
    panel_df = write_parquet(inputs.panel(), workspace.path("panel")).rows
    return jobs.build_reports(workspace, merge_signals(panel_df, inputs.signals())).rows


def latest_week_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest week of the series as JSON Lines and return the rows read back."""
    series_df = Inputs(spark, data_dir).series()
    return jobs.publish_latest_week(Workspace.temporary(spark), series_df).rows


def build_demo_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with coordinates for the top 12 countries by row count in the last two weeks."""
    series_df = Inputs(spark, data_dir).series()
    return jobs.build_demo_subset(Workspace.temporary(spark), series_df).rows
