"""Queries on the signal log, done flags, topic cache and API responses."""

from pyspark.sql import DataFrame, SparkSession

from region_risk.jobs import signals as jobs
from region_risk.jobs.workspace import Workspace
from region_risk.operators import responses, signal_log, units
from region_risk.plans.inputs import Inputs
from region_risk.sources.scratch import materialize


def timeline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total article volume of each stored response."""
    return responses.compute_timeline_totals(Inputs(spark, data_dir).read("responses"))


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as a success, rejection or failure type, and flag retryable ones."""
    return responses.classify_responses(Inputs(spark, data_dir).read("responses"))


def resolve_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one count per country, week and topic, distinguishing failures from true zeros."""
    return responses.resolve_topic_counts(Inputs(spark, data_dir).read("responses"))


def pending_signal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-weeks in the last eight weeks that still need news counts."""
    inputs = Inputs(spark, data_dir)
    recent_units_df = units.build_recent_units(
        materialize(units.get_country_weeks(inputs.panel()))
    )
    return units.filter_pending_units(recent_units_df, inputs.read("done_units"))


def ingest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append signal rows for the pending country-weeks to the log, and return them."""
    inputs = Inputs(spark, data_dir)
    store = inputs.signal_store(Workspace.temporary(spark))
    return jobs.ingest_signals(store, inputs.panel(), inputs.read("responses")).rows


def update_topic_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing topic counts for pending units and return the updated cache."""
    inputs = Inputs(spark, data_dir)
    store = jobs.SignalStore(Workspace.temporary(spark))
    store.adopt(done=inputs.read("done_units"), cache=inputs.read("topic_cache"))
    return jobs.update_topic_cache(store, inputs.panel(), inputs.read("responses")).rows


def repair_zero_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append corrections where a failed fetch was logged as 0, and return them."""
    inputs = Inputs(spark, data_dir)
    store = jobs.SignalStore(Workspace.temporary(spark)).adopt(
        log=inputs.read("signals")
    )
    return jobs.repair_zero_signals(store, inputs.read("responses")).rows


def pivot_cached_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the signal table by pivoting the topic cache. The result may be incomplete."""
    return units.build_signals_from_cache(Inputs(spark, data_dir).read("topic_cache"))


def signal_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units whose state is inconsistent across the log, done flags and cache."""
    read = Inputs(spark, data_dir).read
    return units.find_inconsistent_units(
        read("signals"), read("done_units"), read("topic_cache")
    )


def dedupe_signals_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate signals by country and week, keeping the latest row."""
    return signal_log.deduplicate_keep_last(Inputs(spark, data_dir).signals())


def dedupe_signals_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate signals by country and week, summing the partial counts."""
    return signal_log.sum_partial_counts(Inputs(spark, data_dir).signals())


def duplicate_signal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 country-week keys with the most duplicate rows in the log."""
    return signal_log.get_top_duplicate_keys(Inputs(spark, data_dir).signals())
