"""Queries on incident rows and the panel built from them."""

from pyspark.sql import DataFrame, SparkSession

from region_risk.jobs import incidents as jobs
from region_risk.jobs.deliveries import PanelStore, upsert_deliveries
from region_risk.jobs.workspace import Workspace
from region_risk.operators import cleaning, escalation, locations, panel
from region_risk.operators.point_in_time import build_point_in_time_features
from region_risk.plans.inputs import Inputs
from region_risk.schemas import REGION_WEEK_KEY
from region_risk.sources.scratch import materialize, new_scratch_path


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed incident rows with valid weeks, trimmed names and numeric counts."""
    raw_df = Inputs(spark, data_dir).read("incidents")
    return jobs.clean_incidents(Workspace.temporary(spark), raw_df).rows


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, trailing sums and next week's severity per province and week."""
    return jobs.build_panel(
        Workspace.temporary(spark), Inputs(spark, data_dir).clean()
    ).rows


def upsert_panel_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the three latest deliveries and return the panel with each row's change type."""
    store = PanelStore(spark, new_scratch_path(spark, "panel"))
    return upsert_deliveries(store, Inputs(spark, data_dir).read("incidents")).rows


def calendar_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly series per province, with sums and target over calendar weeks."""
    weekly_df = (
        Inputs(spark, data_dir).panel().select(*REGION_WEEK_KEY, *panel.TOTAL_COLUMNS)
    )
    return panel.build_calendar_panel(materialize(weekly_df))


def region_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's earliest non-null coordinates and its latest coordinates."""
    return locations.get_region_centroids(Inputs(spark, data_dir).panel())


def severity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count province transitions between each pair of severity bands."""
    return escalation.count_severity_transitions(Inputs(spark, data_dir).panel())


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province-week's features as of its first delivery date."""
    raw_df = Inputs(spark, data_dir).read("incidents")
    return build_point_in_time_features(
        cleaning.clean_incidents(raw_df, keep=["delivered_on"])
    )
