"""Queries that join the panel with the news signals."""

from pyspark.sql import DataFrame, SparkSession

from region_risk.jobs import merge as jobs
from region_risk.jobs.signals import SignalStore, add_topic
from region_risk.jobs.workspace import Workspace
from region_risk.operators import merge
from region_risk.operators.escalation import compute_lead_correlation
from region_risk.operators.signal_log import deduplicate_keep_last
from region_risk.plans.inputs import Inputs
from region_risk.schemas import COUNTRY_WEEK_KEY


def merge_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join country-level news counts onto the panel, keeping only weeks that have signals."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.temporary(spark)
    return jobs.merge_signals(workspace, inputs.panel(), inputs.read("signals")).rows


def add_signal_topic(
    spark: SparkSession, data_dir: str, topic: str = "displacement"
) -> DataFrame:
    """Add a topic column to the log and return the merged rows with each new count's origin."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.temporary(spark)
    store = SignalStore(workspace).adopt(
        inputs.read("signals"), cache=inputs.read("topic_cache")
    )
    origins_df = add_topic(store, inputs.read("responses"), topic).rows
    merged_df = jobs.merge_signals(workspace, inputs.panel()).rows
    return merged_df.join(origins_df, COUNTRY_WEEK_KEY, "left").select(
        *merged_df.columns, "origin"
    )


def merge_with_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the panel and signals after applying the country rename mapping to both sides."""
    inputs = Inputs(spark, data_dir)
    return merge.merge_signals(
        inputs.panel(), inputs.signals(), inputs.read("country_renames")
    )


def missing_signals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 countries with the most rows missing signals, as rename candidates."""
    return merge.missing_by_country(Inputs(spark, data_dir).merged())


def suggest_country_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest renames for country spellings that differ only in case, accents or spacing."""
    inputs = Inputs(spark, data_dir)
    return merge.suggest_renames(inputs.panel(), inputs.signals())


def missing_signals_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows missing signals per week, to detect incomplete signal ingestion runs."""
    return merge.missing_by_week(Inputs(spark, data_dir).merged())


def signal_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each news topic's counts with fatalities zero to four weeks later."""
    inputs = Inputs(spark, data_dir)
    return compute_lead_correlation(
        inputs.panel(), deduplicate_keep_last(inputs.signals())
    )
