"""Bin features and aggregate training rows that are indistinguishable to a tree after binning."""

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, least, lit, log2, sequence

from region_risk.operators.columns import explode_records
from region_risk.operators.features import feature_value

# Log-scale histogram buckets are 0.3% wide, so the range of a double bounds the bucket count.
_RANGES_PER_DOUBLING = 256


def bin_edges(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Compute ascending, approximately equal-frequency bin edges per feature, using all rows."""
    value = col("value")
    values_df = df.select(
        explode_records({"name": f, "value": feature_value(df, f)} for f in features)
    )
    buckets = (
        values_df.groupBy(
            "name", value > 0, floor(log2(F.abs(value)) * _RANGES_PER_DOUBLING)
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count("*").alias("n_rows"),
        )
        .collect()
    )
    buckets.sort(key=lambda bucket: bucket.low)
    return {
        f: _equal_frequency_edges([b for b in buckets if b.name == f], max_bins)
        for f in features
    }


def add_bin_columns(
    df: DataFrame, edges: dict[str, list[float]], output_cols: list[str]
) -> DataFrame:
    """Add each feature's zero-based bin index, named by the matching entry of ``output_cols``."""
    value_cols = {
        f"_value_{i}": feature_value(df, name) for i, name in enumerate(edges)
    }
    # A Bucketizer needs an edge even for a feature that has a single bin.
    splits = [
        [-math.inf, *(feature_edges or [sys.float_info.max]), math.inf]
        for feature_edges in edges.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(value_cols), outputCols=output_cols
    )
    return bucketizer.transform(df.withColumns(value_cols).drop(*output_cols)).drop(
        *value_cols
    )


def locality_sort_keys(bin_cols: Sequence[str]) -> list[Column]:
    """Return sort keys that make adjacent rows visit the same tree nodes, for CPU cache locality."""
    return [floor(col(name) / width) for width in (8, 2, 1) for name in bin_cols]


def aggregate_by_bins(
    df: DataFrame, edges: dict[str, list[float]], target_col: str, max_group_size: int
) -> DataFrame:
    """Count rows as ``n_rows`` by bin indices and target, in groups of at most ``max_group_size``.

    Each row belongs to exactly one group. ``pool`` numbers the groups with the same bins and target.
    """
    last_group_idx = floor((col("count") - 1) / max_group_size)
    return (
        add_bin_columns(df, edges, list(edges))
        .groupBy(*edges, target_col)
        .count()
        .withColumn("pool", explode(sequence(lit(0), last_group_idx)))
        .withColumn(
            "n_rows",
            least(col("count") - col("pool") * max_group_size, lit(max_group_size)),
        )
        .drop("count")
    )


def _equal_frequency_edges(buckets: list[Row], max_bins: int) -> list[float]:
    """Compute equal-frequency bin edges from sorted histogram buckets.

    If one value is frequent enough to fill several bins, the unused edges go to subsequent values.
    """
    rows_per_bin = (
        sum(bucket.n_rows for bucket in buckets) / max_bins
        if len(buckets) > max_bins
        else 0
    )
    edges, cumulative_rows = [], 0
    for lower, upper in zip(buckets, buckets[1:]):
        cumulative_rows += lower.n_rows
        if cumulative_rows + upper.n_rows / 2 > rows_per_bin * (len(edges) + 1):
            edges.append(lower.high / 2 + upper.low / 2)
    return sorted(set(edges))
