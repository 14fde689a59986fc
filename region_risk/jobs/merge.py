"""Jobs that join news signals onto the panel and write the merged table."""

from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from region_risk.errors import MissingInputError
from region_risk.jobs.signals import SignalStore
from region_risk.jobs.workspace import Workspace, log_job_result, summarize
from region_risk.operators import merge
from region_risk.operators.columns import get_count_columns
from region_risk.operators.signal_log import get_top_duplicate_keys, clean_signals
from region_risk.schemas import PANEL_SCHEMA
from region_risk.sources.csv_log import read_csv_log, write_csv_log
from region_risk.sources.files import (
    Metrics,
    WriteResult,
    read_csv,
    read_first_available,
    write_csv,
)
from region_risk.sources.paths import has_data
from region_risk.sources.scratch import releasing_scratch


@releasing_scratch
def merge_signals(
    workspace: Workspace,
    panel: DataFrame | None = None,
    signals: DataFrame | None = None,
    renames: DataFrame | None = None,
) -> WriteResult:
    """Join signals onto the panel, write the result, and report duplicate and unmatched keys.

    Both inputs default to the stored tables. A country with no signals in most weeks is usually
    spelled differently on the two sides of the join, and should be added to ``renames``.
    """
    panel = workspace.panel() if panel is None else panel
    valid_signals = clean_signals(
        _load_signal_log(workspace) if signals is None else signals
    )
    joined = merge.merge_signals(panel, valid_signals, renames)
    merged, stats = workspace.store_merged(joined, n_rows=count("*"))
    stats |= summarize(
        repeated_signal_keys=get_top_duplicate_keys(valid_signals),
        missing_by_country=merge.missing_by_country(merged),
        missing_by_week=merge.missing_by_week(merged),
    )
    stats["missing_by_week"].sort(key=itemgetter("week"))
    return log_job_result("merge", merged, stats)


def export_csv_files(
    workspace: Workspace, panel: DataFrame | None = None, log: DataFrame | None = None
) -> Metrics:
    """Export the panel and signal log as CSV for other tools, defaulting to the stored tables."""
    panel = workspace.panel() if panel is None else panel
    log = _load_signal_log(workspace) if log is None else log
    key_cols = [
        name
        for name in ("seq", "country", "week", "window_days")
        if name in log.columns
    ]
    stats = write_csv(panel, workspace.path("panel_csv"), n_panel_rows=count("*"))
    write_csv_log(
        log.select(*key_cols, *get_count_columns(log)), workspace.path("signal_log_csv")
    )
    return stats


@releasing_scratch
def merge_csv_files(
    workspace: Workspace,
    panel_path: str | None = None,
    log_path: str | None = None,
    renames: DataFrame | None = None,
) -> WriteResult:
    """Join a CSV signal log onto a CSV panel and write the merged table as CSV.

    The paths default to the outputs of `export_csv_files`. Later log rows override earlier ones,
    and ``signal_position`` identifies the row that supplied the counts. An existing Parquet merged
    table is also overwritten, because readers prefer it to the CSV and would get stale data.
    """
    spark = workspace.spark
    path = workspace.path("merged_csv")
    panel_path = panel_path or workspace.path("panel_csv")
    panel = read_first_available(spark, panel_path, schema=PANEL_SCHEMA)
    log = read_csv_log(spark, log_path or workspace.path("signal_log_csv"))
    valid_signals = clean_signals(
        log.withColumn("signal_position", col("seq")), ["signal_position"]
    )
    joined = merge.merge_signals(panel, valid_signals, renames)
    stats = write_csv(
        joined, path, n_rows=count("*"), n_matched=count("signal_position")
    )
    merged = read_csv(spark, path, joined.schema.toDDL())
    if has_data(spark, workspace.path("merged")):
        workspace.store_merged(merged)
    return log_job_result("merge-csv", merged, stats)


def _load_signal_log(workspace: Workspace) -> DataFrame:
    log_table = SignalStore(workspace).log
    if not log_table.batches():
        raise MissingInputError(f"no signal log at {log_table.path}")
    return log_table.history()
