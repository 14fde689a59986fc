"""Jobs that publish the report series and risk map, and load the dashboard view."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from region_risk.jobs.workspace import Workspace, as_records, log_job_result, summarize
from region_risk.operators import dashboard, forecasts, reports
from region_risk.operators.columns import empty_table
from region_risk.operators.dashboard import Selection
from region_risk.operators.quality import profile_table
from region_risk.operators.weeks import filter_latest_week
from region_risk.schemas import REGION_WEEK_KEY, SERIES_SCHEMA
from region_risk.session import run_concurrently
from region_risk.sources import files
from region_risk.sources.files import WriteResult


def build_reports(workspace: Workspace, merged: DataFrame | None = None) -> WriteResult:
    """Publish the map-ready series and its latest week from the given or stored merged table."""
    merged = workspace.merged() if merged is None else merged
    series = reports.build_report_series(merged, workspace.panel_if_any())
    written = files.write_parquet(
        series.orderBy(*REGION_WEEK_KEY), workspace.path("series")
    ).rows
    (stats,), _ = run_concurrently(
        workspace.spark,
        lambda: as_records(profile_table(written)),
        lambda: publish_latest_week(workspace, written),
    )
    return log_job_result("reports", written, stats)


def publish_latest_week(workspace: Workspace, series: DataFrame) -> WriteResult:
    """Write the latest week as Parquet and JSON Lines; return the rows read back from the JSON."""
    latest = files.write_parquet(
        filter_latest_week(series), workspace.path("latest")
    ).rows
    stats = files.write_jsonl(latest, workspace.path("latest_jsonl"), n_rows=count("*"))
    jsonl_df = files.read_jsonl(
        workspace.spark, workspace.path("latest_jsonl"), latest.schema
    )
    return log_job_result("snapshot", jsonl_df, stats)


def build_demo_subset(
    workspace: Workspace, series: DataFrame | None = None
) -> WriteResult:
    """Write a small subset of ``series``. If it is omitted, the published series must exist."""
    if series is None:
        path = workspace.path("series")
        series = files.read_first_available(workspace.spark, path, schema=SERIES_SCHEMA)
    demo = reports.select_demo_subset(series)
    return log_job_result(
        "demo", *files.write_parquet(demo, workspace.path("demo"), n_rows=count("*"))
    )


def build_map_layers(workspace: Workspace) -> WriteResult:
    """Write the forecast as geocoded, styled markers for each layer of the risk map."""
    path = workspace.path("forecast")
    schema = forecasts.FORECAST_SCHEMA
    forecast = files.read_first_available(workspace.spark, path, schema=schema)
    markers = forecasts.build_forecast_markers(
        forecasts.geocode_latest_forecasts(forecast, workspace.panel())
    )
    layers = forecasts.explode_map_layers(markers)
    path = workspace.path("map_layers")
    return log_job_result("map", *files.write_parquet(layers, path, n_rows=count("*")))


def load_dashboard(workspace: Workspace) -> DataFrame:
    """Load the dashboard view from the published series, falling back to demo, then empty data."""
    paths = workspace.path("series"), workspace.path("demo")
    series = files.read_if_available(workspace.spark, *paths, schema=SERIES_SCHEMA)
    if series is None:
        series = empty_table(workspace.spark, SERIES_SCHEMA)
    return dashboard.dashboard_view(series, workspace.panel_if_any())


def build_dashboard_view(
    workspace: Workspace, selection: Selection = Selection()
) -> WriteResult:
    """Return the markers, KPIs and top ten regions for the selected dashboard filters."""
    filtered = load_dashboard(workspace).filter(selection.matches())
    stats = summarize(
        kpis=dashboard.compute_weekly_kpis(filtered),
        top_regions=dashboard.top_regions(filtered),
    )
    return WriteResult(dashboard.build_markers(filtered), stats)
