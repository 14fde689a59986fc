"""Queries that back the risk dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from region_risk.jobs.reports import load_dashboard
from region_risk.jobs.workspace import Workspace
from region_risk.operators import dashboard, forecasts
from region_risk.operators.dashboard import Selection
from region_risk.operators.reports import build_report_series
from region_risk.operators.weeks import filter_matching_weeks
from region_risk.plans.inputs import Inputs
from region_risk.schemas import CENTROID_COLUMNS, REGION_WEEK_KEY, TARGET_LABEL
from region_risk.sources.files import write_parquet
from region_risk.sources.scratch import materialize

EXAMPLE_SELECTIONS = (
    Selection(),
    Selection(week_index=1, term=" korv "),
    Selection(term=r"^south|coast$|zone \d"),
    Selection(week_index=3, term="a", only_high=True),
)


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocoded series rows with display names, severity and slider position."""
    return _load_view(spark, data_dir).select(dashboard.VIEW_COLUMNS)


def dashboard_search(
    spark: SparkSession,
    data_dir: str,
    selections: Sequence[Selection] = EXAMPLE_SELECTIONS,
) -> DataFrame:
    """Return the rows matching each selection of week, search term and high-risk toggle."""
    return dashboard.apply_selections(_load_view(spark, data_dir), selections)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each week on the slider."""
    return dashboard.compute_weekly_kpis(_load_view(spark, data_dir))


def dashboard_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by severity for each week."""
    return dashboard.top_regions(_load_view(spark, data_dir))


def dashboard_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map markers for all weeks, with colour, size and popup."""
    return dashboard.build_markers(_load_view(spark, data_dir))


def locate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map zoom coordinates for each clickable region in the default week."""
    return dashboard.get_zoom_targets(
        _load_view(spark, data_dir).filter(Selection().matches())
    )


def forecast_dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard view from forecast severity, available before severity is observed."""
    inputs = Inputs(spark, data_dir)
    forecasts_df = forecasts.build_forecasts_from_scores(inputs.read("forecast_scores"))
    series_df = materialize(build_report_series(forecasts_df, inputs.panel()))
    return dashboard.dashboard_view(series_df, label=forecasts.LABEL_COLUMN).select(
        dashboard.VIEW_COLUMNS
    )


def _load_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the series columns that the dashboard reads, then load the view from them."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.temporary(spark)
    panel_df = materialize(
        inputs.panel().select(*REGION_WEEK_KEY, *CENTROID_COLUMNS, TARGET_LABEL)
    )
    series_df = build_report_series(
        filter_matching_weeks(panel_df, inputs.signals()).drop(*CENTROID_COLUMNS),
        panel_df,
    )
    write_parquet(series_df, workspace.path("series"))
    return load_dashboard(workspace)
