"""Workspace directory layout for tables, models and reports, plus shared job helpers."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from region_risk.errors import StageError
from region_risk.schemas import MERGED_SCHEMA, PANEL_SCHEMA, REGION_WEEK_KEY
from region_risk.session import run_concurrently
from region_risk.sources.files import (
    Metrics,
    WriteResult,
    read_first_available,
    read_if_available,
    write_parquet,
)
from region_risk.sources.scratch import new_scratch_path

log = logging.getLogger("region_risk")

LAYOUT = {
    "landed": "incidents/landed_workbooks",
    "skipped": "incidents/skipped_files.csv",
    "raw": "incidents/raw.csv",
    "quarantine": "incidents/quarantine.parquet",
    "row_outcomes": "incidents/row_outcomes.csv",
    "clean": "incidents/clean.csv",
    "panel": "incidents/panel.parquet",
    "panel_csv": "incidents/panel.csv",
    "incremental_panel": "incidents/incremental_panel",
    "signal_log": "signals/log",
    "signal_log_csv": "signals/log.csv",
    "done_units": "signals/done_units",
    "topic_cache": "signals/topic_cache",
    "article_signals": "signals/from_articles.parquet",
    "signal_history": "signals/history.parquet",
    "merged": "merged.parquet",
    "merged_csv": "merged.csv",
    "forest_model": "models/forest",
    "boosted_model": "models/boosted",
    "flag_model": "models/high_risk_flag",
    "tuning": "models/tuning.csv",
    "look_back_features": "models/look_back_features.parquet",
    "look_back_model": "models/look_back",
    "test_predictions": "models/test_predictions.csv",
    "feature_importance": "models/feature_importance.csv",
    "forecast": "reports/forecast.csv",
    "look_back_forecast": "reports/look_back_forecast.csv",
    "explanations": "reports/explanations.parquet",
    "map_layers": "reports/map_layers.parquet",
    "series": "reports/series.parquet",
    "latest": "reports/latest.parquet",
    "latest_jsonl": "reports/latest.jsonl",
    "demo": "reports/demo_series.parquet",
    "streams": "streams",
}


@dataclass(frozen=True)
class Workspace:
    """A root directory on shared storage, organized according to `LAYOUT`."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in scratch storage that lasts until the application ends."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{LAYOUT[name]}"

    def panel(self) -> DataFrame:
        """Read the stored panel, which must exist."""
        return read_first_available(self.spark, self.path("panel"), schema=PANEL_SCHEMA)

    def panel_if_any(self) -> DataFrame | None:
        """Read the stored panel, or return None if it does not exist."""
        return read_if_available(self.spark, self.path("panel"), schema=PANEL_SCHEMA)

    def merged(self) -> DataFrame:
        """Read the merged table from Parquet, falling back to CSV; one of the two must exist."""
        paths = self.path("merged"), self.path("merged_csv")
        df = read_first_available(self.spark, *paths, schema=MERGED_SCHEMA)
        key_cols = [name for name in REGION_WEEK_KEY if name in df.columns]
        return df.select(*key_cols, *df.drop(*key_cols).columns)

    def store_merged(self, merged: DataFrame, **metric_exprs: Column) -> WriteResult:
        """Overwrite the merged table, partitioned by week so a forecast reads one partition."""
        return write_parquet(
            merged, self.path("merged"), partition_by=["week"], **metric_exprs
        )


class StageResults(dict[str, WriteResult]):
    """Results of a pipeline's completed stages, keyed by stage name."""

    def run(self, stage: str, job: Callable[[], WriteResult]) -> DataFrame:
        """Run a stage, record its result and return its rows. Wraps failures in `StageError`."""
        start_time = time.monotonic()
        try:
            self[stage] = job()
        except Exception as error:
            raise StageError(stage, error) from error
        log.info("%s: finished in %.1f s", stage, time.monotonic() - start_time)
        return self[stage].rows


def log_job_result(job_name: str, df: DataFrame, stats: Metrics) -> WriteResult:
    """Log a job's metrics and return them with its DataFrame as a `WriteResult`."""
    for name, value in stats.items():
        log.info("%s: %s = %s", job_name, name, value)
    return WriteResult(df, stats)


def as_records(summary: DataFrame) -> list[dict]:
    """Collect a summary to the driver as dicts. Its row count must not grow with the input."""
    return [row.asDict() for row in summary.collect()]


def summarize(**summaries: DataFrame) -> Metrics:
    """Collect several small summary DataFrames concurrently and return their records by name."""
    spark = next(iter(summaries.values())).sparkSession
    records = run_concurrently(
        spark, *(partial(as_records, df) for df in summaries.values())
    )
    return dict(zip(summaries, records))
