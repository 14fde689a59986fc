"""Check the weekly pipeline against references: pure Python for workbooks, SQL for later stages."""

import pyarrow as pa
import pytest

from region_risk.errors import StageError
from region_risk.functions.severity import LABELS
from region_risk.jobs import merge
from region_risk.jobs.weekly import run_weekly_pipeline
from region_risk.models.training import BoostingSettings
from region_risk.plans.inputs import Inputs
from region_risk.plans.merge_sql import MERGE_SIGNALS_SQL
from region_risk.plans.reports_sql import BUILD_REPORTS_SQL
from region_risk.plans.signals_sql import INGEST_SIGNALS_SQL
from region_risk.plans.weekly import weekly_run, workbooks_to_reports
from region_risk.schemas import INCIDENT_COLUMNS
from region_risk.sources.paths import has_data
from tests import plain_workbooks as plain
from tests.building import make_incident
from tests.comparing import assert_matches_sql, connect_duckdb


@pytest.fixture(scope="module")
def after_ingest(medium_tables):
    """Return a DuckDB connection with the merge inputs: workbook incidents and the updated log."""
    rows = plain.ingested(
        plain.load_snapshots(medium_tables, "raw", "downloads", "staging")
    )
    raw_incidents = [
        make_incident(week) | dict(zip(INCIDENT_COLUMNS[1:], cells))
        for _, _, week, *cells in rows
    ]
    connection = connect_duckdb(medium_tables)
    connection.register("ingested", pa.Table.from_pylist(raw_incidents))
    connection.execute(f"""
        CREATE OR REPLACE VIEW incidents AS FROM ingested;
        CREATE TABLE log AS FROM signals;
        INSERT INTO log SELECT (SELECT max(seq) + 1 FROM signals), * FROM ({INGEST_SIGNALS_SQL});
        CREATE OR REPLACE VIEW signals AS FROM log;
    """)
    return connection


def test_workbooks_to_reports_matches_reference_sql(spark, medium_tables, after_ingest):
    series_df = workbooks_to_reports(spark, medium_tables)
    assert_matches_sql(series_df, after_ingest.sql(BUILD_REPORTS_SQL))


def test_forecasts_every_row_in_latest_week(spark, medium_tables, after_ingest):
    forecast_df = weekly_run(spark, medium_tables, BoostingSettings(iterations=2))
    input_columns = forecast_df.columns[:-3]
    latest_week_sql = f"FROM ({MERGE_SIGNALS_SQL}) QUALIFY week = max(week) OVER ()"
    assert_matches_sql(
        forecast_df.select(input_columns),
        after_ingest.sql(f"SELECT {', '.join(input_columns)} {latest_week_sql}"),
    )
    for *_, band, label, confidence in forecast_df.collect():
        assert label == LABELS[band] and 0.25 <= confidence <= 1


def test_error_names_failed_stage_and_restart_is_idempotent(
    spark, medium_tables, workspace, after_ingest, monkeypatch
):
    inputs = Inputs(spark, medium_tables)
    store = inputs.signal_store(workspace)
    pipeline_args = workspace, inputs.landing(workspace), inputs.read("responses")

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StageError, match="'merge'"
    ) as exc_info:
        patch.setattr(merge, "merge_signals", raise_interrupted)
        run_weekly_pipeline(*pipeline_args, retrain=False)
    assert isinstance(exc_info.value.__cause__, InterruptedError)
    assert not has_data(spark, workspace.path("series"))
    n_landed = spark.read.parquet(workspace.path("landed")).count()

    results = run_weekly_pipeline(*pipeline_args, retrain=False)
    assert spark.read.parquet(workspace.path("landed")).count() == n_landed
    assert store.log.history().count() == len(after_ingest.sql("FROM log").fetchall())
    assert_matches_sql(results["reports"].rows, after_ingest.sql(BUILD_REPORTS_SQL))
