"""Data quality checks: rows dropped by cleaning, freshness of each stage, and coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    percentile_approx,
    when,
    xxhash64,
)

from region_risk.functions.severity import HIGH
from region_risk.functions.values import or_zero
from region_risk.operators.cleaning import (
    clean_incidents,
    parse_incidents,
    filter_valid_regions,
)
from region_risk.operators.columns import explode_records
from region_risk.operators.weeks import newest_week
from region_risk.schemas import REGION_KEY, TARGET

PERCENTILES = (5, 25, 50, 75, 95, 99)


def summarize_incident_quality(
    raw: DataFrame, source: str = "source_region"
) -> DataFrame:
    """Count, per source, the rows excluded from the panel and the invalid values in retained rows."""
    has_week = col("week").isNotNull()
    has_region_key = col("country").isNotNull() & col("admin1").isNotNull()
    is_valid = has_week & has_region_key
    is_missing_centroid = isnull("centroid_latitude") | isnull("centroid_longitude")
    return (
        parse_incidents(raw, keep=[source])
        .groupBy(source)
        .agg(
            count("*").alias("n_rows"),
            count_if(~has_week).alias("n_bad_week"),
            count_if(has_week & ~has_region_key).alias("n_blank_key"),
            count_if(is_valid).alias("n_kept"),
            count_if(is_valid & isnull("events")).alias("n_bad_events"),
            count_if(is_valid & isnull("fatalities")).alias("n_bad_fatalities"),
            count_if(is_valid & isnull("population_exposure")).alias("n_bad_exposure"),
            count_if(is_valid & is_missing_centroid).alias("n_unlocated"),
        )
    )


def summarize_delivery_lags(raw: DataFrame, source: str = "source_region") -> DataFrame:
    """Count rows and fatalities by source and delivery lag, in whole weeks.

    ``share_in`` is the cumulative share of the source's rows delivered within that lag. While it is
    well below 1, the totals for the latest weeks, and the labels derived from them, are too low.
    """
    weeks_late = (
        floor(datediff("delivered_on", "week") / 7).cast("int").alias("weeks_late")
    )
    lags = (
        filter_valid_regions(clean_incidents(raw, keep=[source, "delivered_on"]))
        .groupBy(source, weeks_late)
        .agg(count("*").alias("n_rows"), F.sum("fatalities").alias("fatalities"))
    )
    source_window = Window.partitionBy(source)
    cumulative_rows = F.sum("n_rows").over(source_window.orderBy("weeks_late"))
    return lags.withColumn(
        "share_in", cumulative_rows / F.sum("n_rows").over(source_window)
    )


def summarize_target_gaps(panel: DataFrame) -> DataFrame:
    """Count labelled rows, and high-severity ones, by the number of weeks to their target week.

    The panel omits weeks without incidents, so a "next week" label may refer to a week months later.
    """
    next_week = lead("week").over(Window.partitionBy(*REGION_KEY).orderBy("week"))
    return (
        panel.withColumn(
            "weeks_ahead", ceil(datediff(next_week, "week") / 7).cast("int")
        )
        .dropna(subset="weeks_ahead")
        .groupBy("weeks_ahead")
        .agg(count("*").alias("n_rows"), count_if(col(TARGET) == HIGH).alias("n_high"))
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the table's row count, week range and completeness of its latest week.

    ``newest_missing_targets`` is null if the table has no target column.
    """
    has_target = "fatalities_next_week" in df.columns
    is_missing_target = isnull("fatalities_next_week") if has_target else lit(False)
    weekly = df.groupBy("week").agg(
        count("*").alias("n_rows"),
        count_if(is_missing_target).alias("n_missing"),
        count("lat" if "lat" in df.columns else "centroid_latitude").alias(
            "n_with_lat"
        ),
    )
    latest_counts = {name: or_zero(max_by(name, "week")) for name in weekly.columns[1:]}
    return weekly.agg(
        or_zero(F.sum("n_rows")).alias("n_rows"),
        count("week").alias("n_weeks"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        latest_counts["n_rows"].alias("newest_rows"),
        when(lit(has_target), latest_counts["n_missing"]).alias(
            "newest_missing_targets"
        ),
        latest_counts["n_with_lat"].alias("newest_with_lat"),
    )


def check_freshness(panel: DataFrame, merged: DataFrame) -> DataFrame:
    """Return one row with each table's latest week and whether the merged table lags the panel."""
    weeks = panel.agg(F.max("week").alias("panel_week"))
    is_behind = coalesce(col("panel_week") > col("merged_week"), lit(False))
    return weeks.withColumn("merged_week", newest_week(merged)).withColumn(
        "is_behind", is_behind
    )


def estimate_coverage(incidents: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct countries and provinces per week, and cumulative distinct provinces.

    One pass builds a HyperLogLog sketch per week, with a standard error of 0.8% by default. The
    cumulative count is a running union of those sketches, over a window with one row per date.
    """
    weekly = (
        filter_valid_regions(incidents)
        .groupBy("week")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("country"), precision_bits).alias("countries"),
            hll_sketch_agg(xxhash64(*REGION_KEY), precision_bits).alias("regions"),
        )
    )
    cumulative_regions = hll_union_agg("regions").over(Window.orderBy("week"))
    return weekly.select(
        "week",
        "n_rows",
        hll_sketch_estimate("countries").alias("approx_countries"),
        hll_sketch_estimate("regions").alias("approx_regions"),
        hll_sketch_estimate(cumulative_regions).alias("approx_regions_to_date"),
    )


def estimate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate each feature's percentiles, with a relative rank error of at most ``1 / accuracy``."""
    fractions = [pct / 100 for pct in percentiles]
    quantiles = df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        *(
            percentile_approx(name, fractions, accuracy).alias(name)
            for name in features
        ),
    )
    per_feature = explode_records(
        {"feature": name, "approx_value": col(name)} for name in features
    )
    per_percentile = inline(
        arrays_zip(lit(list(percentiles)).alias("pct"), "approx_value")
    )
    return (
        quantiles.select(*by, "n_rows", per_feature)
        .select(*by, "feature", "n_rows", per_percentile)
        .select(*by, "feature", "pct", "n_rows", "approx_value")
    )
