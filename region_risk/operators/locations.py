"""Province centroid lookups. A centroid can be missing in some weeks, or change over time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct, when

from region_risk.operators.columns import coerce_column
from region_risk.schemas import CENTROID_COLUMNS, REGION_KEY, REGION_WEEK_KEY

COORDINATE_COLUMNS = ["lat", "lon"]


def get_region_centroids(panel: DataFrame) -> DataFrame:
    """Return each province's earliest complete centroid and its latest one, which may be null."""
    latitude, longitude = (col(name) for name in CENTROID_COLUMNS)
    located_week = when(latitude.isNotNull() & longitude.isNotNull(), col("week"))
    return panel.groupBy(*REGION_KEY).agg(
        F.min(located_week).alias("first_located_week"),
        min_by(latitude, located_week).alias("first_lat"),
        min_by(longitude, located_week).alias("first_lon"),
        F.max("week").alias("latest_week"),
        max_by(latitude, "week").alias("latest_lat"),
        max_by(longitude, "week").alias("latest_lon"),
    )


def with_coordinates(
    df: DataFrame, panel: DataFrame | None, normalize_name: Callable[[Column], Column]
) -> DataFrame:
    """Fill ``lat`` and ``lon`` from the earliest complete centroid of each row's province.

    ``normalize_name`` converts the panel's join keys to the format used in ``df``. If several names
    normalize to the same key, the one that sorts first supplies the centroid. The lookup is skipped
    if ``lat`` and ``lon`` each already have a non-null value, or if there is no panel with centroids.
    """
    coerced = df.withColumns(
        {name: coerce_column(df, name) for name in COORDINATE_COLUMNS}
    )
    has_lookup = panel is not None and {*REGION_WEEK_KEY, *CENTROID_COLUMNS} <= set(
        panel.columns
    )
    if not has_lookup or (
        _has_coordinate_columns(df) and _has_coordinate_values(coerced)
    ):
        return coerced
    point = struct(col("first_lat").alias("lat"), col("first_lon").alias("lon"))
    centroids = (
        get_region_centroids(panel)
        .filter(col("first_located_week").isNotNull())
        .groupBy(*(normalize_name(col(name)).alias(name) for name in REGION_KEY))
        .agg(min_by(point, struct(*REGION_KEY)).alias("_point"))
    )
    fill_exprs = {
        name: coalesce(name, col("_point")[name]) for name in COORDINATE_COLUMNS
    }
    return (
        coerced.join(centroids, REGION_KEY, "left")
        .withColumns(fill_exprs)
        .select(coerced.columns)
    )


def drop_missing_coordinates(df: DataFrame) -> DataFrame:
    """Drop rows with a null coordinate. Return ``df`` unchanged if it lacks either column."""
    return df.dropna(subset=COORDINATE_COLUMNS) if _has_coordinate_columns(df) else df


def _has_coordinate_columns(df: DataFrame) -> bool:
    return set(COORDINATE_COLUMNS) <= set(df.columns)


def _has_coordinate_values(df: DataFrame) -> bool:
    return not any(
        df.filter(col(name).isNotNull()).isEmpty() for name in COORDINATE_COLUMNS
    )
