"""Key-based deduplication, duplicate detection and uniqueness checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import assert_true, col, concat_ws, count, lit, max_by


def get_latest_per_key(df: DataFrame, keys: list[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key. Supports streaming input.

    Rows with the same key and version must be identical. Partial aggregation reduces hot keys
    within each task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(max_by(name, version_col).alias(name) for name in value_cols)
    )


def find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``n_rows``."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)


def enforce_unique_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the same rows with a lazy assertion that fails the query on a duplicate key.

    After an aggregation on the same keys, the check adds no extra shuffle or job.
    """
    key_count = count("*").over(Window.partitionBy(*keys))
    error_message = concat_ws(
        " ", lit(f"more than one row per {', '.join(keys)}:"), *keys
    )
    unique_check = assert_true(col("_copies") == 1, error_message).isNull()
    return df.withColumn("_copies", key_count).filter(unique_check).drop("_copies")
