"""Build the published time series and its demo subset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from region_risk.functions.text import collapsed
from region_risk.operators.columns import require_columns
from region_risk.operators.locations import drop_missing_coordinates, with_coordinates
from region_risk.operators.weeks import filter_last_n_weeks, with_valid_week
from region_risk.schemas import REGION_KEY, REGION_WEEK_KEY


def build_report_series(merged: DataFrame, panel: DataFrame | None) -> DataFrame:
    """Return the merged rows with normalized names and one fixed location per province.

    Rows whose names normalize to the same key are not combined. Rows without coordinates are kept.
    """
    require_columns(merged, REGION_WEEK_KEY, "the merged table")
    normalized = with_valid_week(merged).withColumns(
        {name: collapsed(col(name)) for name in REGION_KEY}
    )
    return with_coordinates(normalized, panel, collapsed)


def filter_top_countries(df: DataFrame, n: int) -> DataFrame:
    """Filter to the top ``n`` countries by row count, breaking ties by name."""
    top_countries = (
        df.groupBy("country").count().orderBy(desc("count"), "country").limit(n)
    )
    return df.join(broadcast(top_countries), "country", "left_semi").select(df.columns)


def select_demo_subset(
    series: DataFrame, n_weeks: int = 2, n_countries: int = 12
) -> DataFrame:
    """Select the latest weeks' top countries by row count, then drop rows without coordinates."""
    recent = filter_last_n_weeks(with_valid_week(series), n_weeks)
    return drop_missing_coordinates(filter_top_countries(recent, n_countries))
