"""Jobs that ingest incident workbooks, clean their rows and build the panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from region_risk.errors import NotEnoughDataError
from region_risk.functions.values import or_zero
from region_risk.jobs.workspace import Workspace, as_records, log, log_job_result
from region_risk.operators import cleaning, panel, snapshots
from region_risk.operators.quality import profile_table
from region_risk.schemas import CLEAN_SCHEMA, RAW_SCHEMA
from region_risk.sources.extracts import read_extracts
from region_risk.sources.files import (
    WriteResult,
    read_first_available,
    write_csv,
    write_parquet,
)
from region_risk.sources.landing import LandingArea
from region_risk.sources.scratch import (
    materialize,
    materialize_with_figures,
    own_scratch,
)
from region_risk.sources.workbooks import (
    SHEET_ROW_COLUMNS,
    get_file_statuses,
    classify_rows,
    parse_workbooks,
    get_sheet_rows,
)

# Fallback date formats observed in the week column of source data.
WEEK_FORMATS = ("yyyy/M/d", "M/d/yyyy", "d-MMMM-yyyy", "d MMM yyyy")


def validate_workbooks(landing: LandingArea) -> DataFrame:
    """Check that each incoming or landed workbook is readable and has the required columns."""
    files = landing.fetch(snapshots.build_manifest(landing.listing()))
    return get_file_statuses(parse_workbooks(files, with_rows=False))


def sync_workbooks(landing: LandingArea) -> WriteResult:
    """Copy incoming snapshots that are new or have changed in size to the raw folder."""
    listing = landing.listing()
    actions, metrics = materialize_with_figures(
        snapshots.plan_sync_actions(listing, landing.incoming),
        n_copied=count_if(col("action") == "copied"),
        n_skipped=count_if(col("action") == "skipped"),
        n_seen=count("*"),
    )
    if metrics["n_copied"]:
        to_copy = actions.filter("is_last_copy")
        landed = snapshots.filter_raw_folder(listing)
        same_size = landed.join(to_copy, ["file_name", "size_bytes"], "left_semi")
        with own_scratch(actions.sparkSession):
            landing.land(
                snapshots.exclude_landed_files(
                    landing.fetch(to_copy), landing.fetch(same_size)
                )
            )
    return log_job_result("sync", actions.drop("is_last_copy"), metrics)


def ingest_workbooks(
    workspace: Workspace, landing: LandingArea, week_formats: Sequence[str] = ()
) -> WriteResult:
    """Combine the rows of each region's latest landed workbook into the raw table.

    A workbook that is unreadable or missing a column is skipped and recorded with the reason; there
    is no fallback to an older one. If every workbook is skipped, the job fails and leaves the
    existing raw table unchanged. Weeks may be serial dates, ISO dates or any of ``week_formats``.
    """
    workbooks, metrics = _load_latest_workbooks(workspace, landing)
    rows = get_sheet_rows(workbooks, week_formats)
    metrics |= write_csv(
        rows, workspace.path("raw"), n_rows=count("*"), last_week=F.max("week")
    )
    return log_job_result("ingest", rows, metrics)


def ingest_with_quarantine(
    workspace: Workspace,
    landing: LandingArea,
    week_formats: Sequence[str] = WEEK_FORMATS,
) -> WriteResult:
    """Ingest like `ingest_workbooks`, but quarantine invalid rows instead of dropping them.

    Valid (``sound``) and recovered rows go to the raw table. The rest go to the quarantine table
    with their file name, row number and reason. Per-file outcome counts are also written. The
    result contains the recovered and quarantined rows.
    """
    workbooks, metrics = _load_latest_workbooks(workspace, landing)
    rows = classify_rows(workbooks, week_formats)
    outcome = col("outcome")
    is_usable = outcome.isin("sound", "recovered")
    write_csv(rows.filter(is_usable).select(SHEET_ROW_COLUMNS), workspace.path("raw"))
    write_parquet(rows.filter(~is_usable), workspace.path("quarantine"))

    count_exprs = {
        "n_sound": count_if(outcome == "sound"),
        "n_recovered": count_if(outcome == "recovered"),
        "n_quarantined": count_if(~is_usable),
    }
    outcome_counts = rows.groupBy("file_name").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    valid_files = (
        get_file_statuses(workbooks)
        .filter(col("status") == "ok")
        .select("file_name", "data_rows")
    )
    file_summary = valid_files.join(outcome_counts, "file_name", "left").fillna(0)
    totals = {name: or_zero(F.sum(name)) for name in count_exprs}
    metrics |= write_csv(file_summary, workspace.path("row_outcomes"), **totals)
    return log_job_result("quarantine", rows.filter(outcome != "sound"), metrics)


def ingest_extracts(
    workspace: Workspace, folder: str, optional_columns: Sequence[str] = ()
) -> WriteResult:
    """Read raw rows from CSV extracts, recording the files skipped for missing columns."""
    rows, skipped = read_extracts(workspace.spark, folder, optional=optional_columns)
    return log_job_result(
        "ingest", rows, {"n_skipped_files": _write_skipped_files(workspace, skipped)}
    )


def clean_incidents(workspace: Workspace, raw: DataFrame | None = None) -> WriteResult:
    """Clean ``raw``, which defaults to the stored raw table, and write the result as CSV.

    The returned rows are also materialized with their types, so the next stage avoids re-parsing.
    """
    if raw is None:
        raw = read_first_available(
            workspace.spark, workspace.path("raw"), schema=RAW_SCHEMA
        )
    clean = materialize(cleaning.clean_incidents(raw))
    return log_job_result(
        "clean", clean, write_csv(clean, workspace.path("clean"), n_rows=count("*"))
    )


def build_panel(workspace: Workspace, clean: DataFrame | None = None) -> WriteResult:
    """Build and write the panel from ``clean``, which defaults to the stored clean table."""
    if clean is None:
        clean = read_first_available(
            workspace.spark, workspace.path("clean"), schema=CLEAN_SCHEMA
        )
    panel_df = write_parquet(panel.build_panel(clean), workspace.path("panel")).rows
    return log_job_result("panel", panel_df, as_records(profile_table(panel_df))[0])


def snapshot_revisions(landing: LandingArea) -> DataFrame:
    """Diff each region's latest valid workbook against the previous valid one.

    Only a region's two latest workbooks are parsed, unless one of them is invalid.
    """
    manifest = snapshots.build_manifest(snapshots.filter_raw_folder(landing.listing()))
    workbooks = _load_raw_workbooks(
        landing, snapshots.get_latest_snapshot_pairs(manifest)
    )

    statuses = snapshots.parse_file_names(get_file_statuses(workbooks))
    invalid_files = statuses.filter(col("status") != "ok")
    unparsed_files = manifest.join(statuses, "file_name", "left_anti")
    workbooks = workbooks.union(
        _load_raw_workbooks(
            landing, unparsed_files.join(invalid_files, "region", "left_semi")
        )
    )

    valid_files = snapshots.parse_file_names(
        get_file_statuses(workbooks).filter(col("status") == "ok")
    )
    return snapshots.diff_snapshots(
        get_sheet_rows(workbooks).join(
            snapshots.get_latest_snapshot_pairs(valid_files), "file_name"
        )
    )


def _load_latest_workbooks(workspace: Workspace, landing: LandingArea) -> WriteResult:
    """Parse each region's latest landed workbook and report the number of skipped files."""
    manifest = snapshots.build_manifest(snapshots.filter_raw_folder(landing.listing()))
    workbooks = _load_raw_workbooks(landing, snapshots.get_latest_snapshots(manifest))
    statuses = get_file_statuses(workbooks)
    n_skipped = _write_skipped_files(workspace, statuses.filter(col("status") != "ok"))
    if n_skipped and statuses.filter(col("status") == "ok").isEmpty():
        raise NotEnoughDataError(f"all {n_skipped} chosen workbooks had to be skipped")
    return WriteResult(workbooks, {"n_skipped_files": n_skipped})


def _load_raw_workbooks(landing: LandingArea, manifest: DataFrame) -> DataFrame:
    with own_scratch(manifest.sparkSession) as persist:
        files = landing.fetch(manifest.withColumn("folder", lit(snapshots.RAW_FOLDER)))
        return persist(parse_workbooks(files))


def _write_skipped_files(workspace: Workspace, skipped: DataFrame) -> int:
    n_skipped = write_csv(skipped, workspace.path("skipped"), n=count("*"))["n"]
    if n_skipped:
        log.warning(
            "ingest: skipped %d files, listed in %s",
            n_skipped,
            workspace.path("skipped"),
        )
    return n_skipped
