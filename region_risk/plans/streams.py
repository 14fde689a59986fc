"""Streaming queries that process all available input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from region_risk.operators.columns import get_count_columns
from region_risk.plans.inputs import Inputs
from region_risk.sources.scratch import new_scratch_path
from region_risk.streaming.incidents import RegionFeatures, WeeklyRollup
from region_risk.streaming.signals import ArticleWindows, CurrentSignals, ReplySignals
from region_risk.streaming.workbooks import WorkbookSnapshots


def stream_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the incident stream into weekly totals per province."""
    job = WeeklyRollup(spark, new_scratch_path(spark, "rollup"))
    return job.catch_up(Inputs(spark, data_dir).stream("incidents"))


def stream_region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each province's latest totals and rolling sums from the incident stream."""
    job = RegionFeatures(spark, new_scratch_path(spark, "features"))
    return job.catch_up(Inputs(spark, data_dir).stream("incidents"))


def stream_signal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed signal corrections, keeping the latest row per country and week."""
    log_df = Inputs(spark, data_dir).stream("signals")
    return CurrentSignals(
        spark, new_scratch_path(spark, "signals"), get_count_columns(log_df)
    ).catch_up(log_df)


def stream_responses_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the signal table from the stream of API responses."""
    job = ReplySignals(spark, new_scratch_path(spark, "replies"))
    return job.catch_up(Inputs(spark, data_dir).stream("responses"))


def stream_article_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed articles per country and topic in 30-day windows that slide weekly."""
    inputs = Inputs(spark, data_dir)
    job = ArticleWindows(
        spark, new_scratch_path(spark, "articles"), inputs.country_phrases()
    )
    return job.catch_up(inputs.stream("articles"))


def stream_workbook_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as they arrive, keeping the rows of each region's latest valid one."""
    job = WorkbookSnapshots(spark, new_scratch_path(spark, "snapshots"))
    return job.catch_up(Inputs(spark, data_dir).stream("workbooks"))
