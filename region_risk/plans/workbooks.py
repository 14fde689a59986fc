"""Queries on incoming and landed workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from region_risk.jobs import incidents as jobs
from region_risk.jobs.workspace import Workspace
from region_risk.operators import snapshots
from region_risk.plans.inputs import Inputs


def workbook_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots in every folder, with the region and date parsed from each file name."""
    return snapshots.build_manifest(Inputs(spark, data_dir).read("workbooks"))


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed workbook for each region."""
    landed_df = snapshots.filter_raw_folder(Inputs(spark, data_dir).read("workbooks"))
    return snapshots.get_latest_snapshots(snapshots.build_manifest(landed_df))


def workbook_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook in the manifest is readable and has the required columns."""
    return jobs.validate_workbooks(Inputs(spark, data_dir).landing())


def sync_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy new incoming workbooks to the raw folder and report each as copied or skipped."""
    return jobs.sync_workbooks(Inputs(spark, data_dir).landing()).rows


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each region's latest landed workbook into a single raw table."""
    workspace = Workspace.temporary(spark)
    return jobs.ingest_workbooks(
        workspace, Inputs(spark, data_dir).landing(workspace)
    ).rows


def quarantine_workbook_rows(
    spark: SparkSession, data_dir: str, week_formats: Sequence[str] = jobs.WEEK_FORMATS
) -> DataFrame:
    """Return rows that standard ingestion would drop, marked recovered or with a reject reason."""
    workspace = Workspace.temporary(spark)
    landing = Inputs(spark, data_dir).landing(workspace)
    quarantine_df = jobs.ingest_with_quarantine(workspace, landing, week_formats).rows
    data_columns = ["week_text", "week", "country", "admin1", "events", "fatalities"]
    return quarantine_df.select("file_name", "sheet_row", *data_columns, "outcome")


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province-weeks added, removed or updated by each region's latest workbook."""
    return jobs.snapshot_revisions(Inputs(spark, data_dir).landing())
