"""Queries over the stored forecasts of a previous model run."""

from pyspark.sql import DataFrame, SparkSession

from region_risk.operators import forecasts
from region_risk.operators.escalation import find_high_severity_episodes
from region_risk.operators.panel import TOTAL_COLUMNS
from region_risk.plans.inputs import Inputs
from region_risk.schemas import REGION_WEEK_KEY
from region_risk.sources.scratch import materialize


def forecast_from_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one forecast band, label and confidence per province and week."""
    return forecasts.build_forecasts_from_scores(
        Inputs(spark, data_dir).read("forecast_scores")
    )


def forecast_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecasts as geocoded, styled markers for the three risk map layers."""
    geocoded_df = forecasts.geocode_latest_forecasts(
        *_load_forecasts_and_panel(spark, data_dir)
    )
    return forecasts.explode_map_layers(forecasts.build_forecast_markers(geocoded_df))


def forecast_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provinces whose severity is forecast to increase, ranked within each country."""
    return forecasts.build_watchlist(*_load_forecasts_and_panel(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's forecasts with the severity that was later observed."""
    return forecasts.backtest_forecasts(*_load_forecasts_and_panel(spark, data_dir))


def escalation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive high-severity weeks per province, flagging predicted onsets."""
    forecasts_df, panel_df = _load_forecasts_and_panel(spark, data_dir)
    return find_high_severity_episodes(
        materialize(panel_df.select(*REGION_WEEK_KEY, *TOTAL_COLUMNS)), forecasts_df
    )


def _load_forecasts_and_panel(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return forecast_from_probabilities(spark, data_dir), Inputs(spark, data_dir).panel()
