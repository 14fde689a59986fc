"""End-to-end pipeline queries, from source data to forecasts and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from region_risk.jobs.weekly import run_corpus_pipeline, run_weekly_pipeline
from region_risk.jobs.workspace import Workspace
from region_risk.models.training import BoostingSettings
from region_risk.operators.panel import TOTAL_COLUMNS
from region_risk.plans.inputs import Inputs
from region_risk.plans.models import resolve_boosting_settings
from region_risk.schemas import (
    HISTORY_WINDOWS,
    REGION_WEEK_KEY,
    SIGNAL_COLUMNS,
    TARGET,
    signal_column,
)
from region_risk.sources.landing import LandingArea


def weekly_run(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None
) -> DataFrame:
    """Run the full weekly pipeline and return the new forecasts joined to their input features."""
    results = run_weekly_pipeline(
        *_prepare_initial_state(Inputs(spark, data_dir)),
        resolve_boosting_settings(boosting),
    )
    input_columns = [
        *REGION_WEEK_KEY,
        *TOTAL_COLUMNS,
        "fatalities_4w_sum",
        *SIGNAL_COLUMNS,
    ]
    return (
        results["merge"]
        .rows.select(input_columns)
        .join(results["forecast"].rows, REGION_WEEK_KEY)
    )


def workbooks_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the report series from new workbooks and API responses, without retraining."""
    return run_weekly_pipeline(
        *_prepare_initial_state(Inputs(spark, data_dir)), retrain=False
    )["reports"].rows


def articles_to_forecast(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None
) -> DataFrame:
    """Return predictions for the test weeks and the latest week, using incidents and articles."""
    source_dfs = map(
        Inputs(spark, data_dir).read, ("incidents", "articles", "country_aliases")
    )
    results = run_corpus_pipeline(
        Workspace.temporary(spark), *source_dfs, resolve_boosting_settings(boosting)
    )
    test_df = results["train"].rows.withColumn("split", lit("test"))
    predictions_df = test_df.union(
        results["forecast"].rows.withColumn("split", lit("forecast"))
    )
    violence_columns = (
        col(signal_column("violence", days))
        .cast("bigint")
        .alias(f"violence_count_{days}d")
        for days in HISTORY_WINDOWS
    )
    return predictions_df.join(
        results["features"].rows.drop(TARGET), REGION_WEEK_KEY
    ).select(
        *REGION_WEEK_KEY,
        "split",
        *violence_columns,
        TARGET,
        "predicted_severity",
        "high_risk_probability",
    )


def _prepare_initial_state(inputs: Inputs) -> tuple[Workspace, LandingArea, DataFrame]:
    workspace = Workspace.temporary(inputs.spark)
    inputs.signal_store(workspace)
    return workspace, inputs.landing(workspace), inputs.read("responses")
