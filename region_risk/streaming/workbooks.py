"""Streaming job that maintains the rows of each region's latest valid workbook as files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit

from region_risk.jobs.workspace import log
from region_risk.operators import snapshots
from region_risk.operators.ordering import get_top_n_per_group
from region_risk.schemas import INCIDENT_COLUMNS, build_schema_fragment
from region_risk.sources.batches import BatchTable
from region_risk.sources.workbooks import (
    SHEET_ROW_COLUMNS,
    get_file_statuses,
    parse_workbooks,
    get_sheet_rows,
)
from region_risk.streaming.base import StreamingJob, cached


class WorkbookSnapshots(StreamingJob):
    """Replaces a region's rows when a newer snapshot arrives, ignoring older and invalid ones.

    ``leaders`` points to the current file of each region, and readers see only those files' rows.
    It is written last, so a region switches from one snapshot to the next atomically.
    ``skipped`` lists the invalid files and why they were rejected.
    """

    _LEADERS = "region string, file_name string, snapshot_date date, stored_in bigint"
    _ROWS = f"file_name string, sheet_row int, week date, {build_schema_fragment(INCIDENT_COLUMNS[1:], 'string')}"
    _SKIPPED = "file_name string, status string, missing_columns string"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.leaders = self._table("leaders", self._LEADERS, ["region"])
        self.rows = BatchTable(spark, f"{folder}/rows", self._ROWS)
        self.skipped = BatchTable(spark, f"{folder}/skipped", self._SKIPPED)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return parse_workbooks(
            snapshots.filter_raw_folder(stream_df).filter(snapshots.is_snapshot())
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df) as parsed_df, cached(
            self._winners(parsed_df, batch)
        ) as latest_files_df:
            invalid_df = get_file_statuses(parsed_df).filter(col("status") != "ok")
            if n_invalid := self.skipped.write(invalid_df, batch, n=count("*")).figures[
                "n"
            ]:
                log.warning(
                    "snapshots: skipped %d files, listed in %s",
                    n_invalid,
                    self.skipped.path,
                )
            self.rows.write(
                get_sheet_rows(parsed_df).join(
                    latest_files_df, "file_name", "left_semi"
                ),
                batch,
            )
            self.leaders.write(latest_files_df, batch)

    def read(self) -> DataFrame:
        latest_files_df = self.leaders.current()
        active_batch_ids = latest_files_df.agg(collect_set("stored_in")).first()[0]
        current_df = latest_files_df.join(
            self.rows.rows_of(active_batch_ids), "file_name"
        )
        return current_df.select("region", *SHEET_ROW_COLUMNS)

    def _winners(self, parsed_df: DataFrame, batch: int) -> DataFrame:
        """Return this batch's valid files that rank first in their region, across stored and new."""
        valid_df = (
            get_file_statuses(parsed_df)
            .filter(col("status") == "ok")
            .select("file_name")
        )
        incoming_df = snapshots.parse_file_names(valid_df).withColumn(
            "stored_in", lit(batch)
        )
        candidates_df = incoming_df.unionByName(self.leaders.current(before=batch))
        latest_files_df = get_top_n_per_group(
            candidates_df, ["region"], [snapshots.snapshot_sort_key(), "stored_in"], 1
        )
        return latest_files_df.filter(col("stored_in") == batch)
