"""Selecting and numbering the weeks of a table.

However large a table is, the calendar bounds its distinct weeks. Lists of weeks are therefore
safe to gather in one row and to broadcast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_set,
    posexplode,
    reverse,
    size,
    sort_array,
)

from region_risk.operators.columns import coerce_column


def with_valid_week(rows: DataFrame) -> DataFrame:
    """Turn ``week`` into a date and drop the rows where that fails."""
    return rows.withColumn("week", coerce_column(rows, "week", "date")).filter(
        col("week").isNotNull()
    )


def newest_week(rows: DataFrame) -> Column:
    """The table's newest week, as a value that any plan can use."""
    return rows.agg(F.max("week")).scalar()


def filter_latest_week(rows: DataFrame) -> DataFrame:
    """The rows of the newest week overall, which need not be each region's own newest."""
    return rows.filter(col("week") == newest_week(rows))


def filter_last_n_weeks(rows: DataFrame, n: int) -> DataFrame:
    """The rows of the ``n`` newest distinct weeks; all rows if there are fewer."""
    first_kept = array_min(F.slice(reverse(_sorted_weeks()), 1, n))
    return rows.filter(col("week") >= rows.agg(first_kept).scalar())


def filter_matching_weeks(rows: DataFrame, other: DataFrame) -> DataFrame:
    """The rows whose week occurs anywhere in the other table."""
    weeks = broadcast(other.select("week").distinct())
    return rows.join(weeks, "week", "left_semi").select(rows.columns)


def build_week_index(rows: DataFrame) -> DataFrame:
    """Each distinct ``week`` with its ``week_index``, from 1 for the oldest, and ``n_weeks``."""
    weeks = rows.agg(_sorted_weeks().alias("weeks"))
    listed = weeks.select(size("weeks").alias("n_weeks"), posexplode("weeks"))
    return listed.select(
        col("col").alias("week"), (col("pos") + 1).alias("week_index"), "n_weeks"
    )


def list_weeks(rows: DataFrame) -> list[date]:
    """The distinct weeks, oldest first. Runs a job."""
    return rows.agg(_sorted_weeks()).first()[0]


def _sorted_weeks() -> Column:
    return sort_array(collect_set("week"))
