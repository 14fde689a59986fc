"""The panel: one row per province and week, with its recent history and next week's outcome.

Incident rows are reduced to weeks before any window runs. A window therefore holds at most one
row per date, however many incidents its province has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from region_risk.functions.severity import band_of, label_of
from region_risk.functions.values import or_zero
from region_risk.operators.cleaning import filter_valid_regions
from region_risk.operators.weeks import newest_week
from region_risk.schemas import (
    CENTROID_COLUMNS,
    REGION_KEY,
    REGION_WEEK_KEY,
    TARGET,
    TARGET_LABEL,
)
from region_risk.session import get_partition_count, get_partition_count_for_rows

TRAILING_WEEKS = 4
TOTAL_COLUMNS = ["total_events", "total_fatalities"]
WEEKLY_COLUMNS = [
    *REGION_WEEK_KEY,
    *TOTAL_COLUMNS,
    "population_exposure",
    *CENTROID_COLUMNS,
]
WINDOW_DERIVED_COLUMNS = ["events_4w_sum", "fatalities_4w_sum", "fatalities_next_week"]
PANEL_COLUMNS = [*WEEKLY_COLUMNS, *WINDOW_DERIVED_COLUMNS, TARGET_LABEL, TARGET]

PARTIAL_AGGREGATE_SCHEMA = (
    "country string, admin1 string, week date, total_events double, total_fatalities double, "
    "population_exposure double, latitude_sum double, n_latitudes bigint, "
    "longitude_sum double, n_longitudes bigint, n_rows bigint"
)
_ADDITIVE_COLUMNS = [
    *TOTAL_COLUMNS,
    "latitude_sum",
    "n_latitudes",
    "longitude_sum",
    "n_longitudes",
    "n_rows",
]


def compute_weekly_aggregates(
    incidents: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Clean incidents per province and week, in a form to which later rows can be added."""
    return (
        filter_valid_regions(incidents)
        .groupBy(*REGION_WEEK_KEY, *by)
        .agg(
            F.sum("events").alias("total_events"),
            F.sum("fatalities").alias("total_fatalities"),
            F.max("population_exposure").alias("population_exposure"),
            F.sum("centroid_latitude").alias("latitude_sum"),
            count("centroid_latitude").alias("n_latitudes"),
            F.sum("centroid_longitude").alias("longitude_sum"),
            count("centroid_longitude").alias("n_longitudes"),
            count("*").alias("n_rows"),
        )
    )


def with_centroids(tallies: DataFrame) -> DataFrame:
    """Add each coordinate as the plain mean of the values that were given."""
    return tallies.withColumns(
        {
            "centroid_latitude": try_divide("latitude_sum", "n_latitudes"),
            "centroid_longitude": try_divide("longitude_sum", "n_longitudes"),
        }
    )


def weekly_rollup(incidents: DataFrame) -> DataFrame:
    """Summed events and fatalities, peak exposure and mean centroid per province and week."""
    return with_centroids(compute_weekly_aggregates(incidents)).select(WEEKLY_COLUMNS)


def with_trailing_sums(weekly: DataFrame, n: int = TRAILING_WEEKS) -> DataFrame:
    """Add the totals of up to ``n`` earlier rows of the province, however far back they lie."""

    def trailing_sum(name: str) -> Column:
        # A sliding frame would copy each row and aggregate afresh; lags only look values up.
        earlier = (lag(name, back).over(_region_window()) for back in range(n, 0, -1))
        return sum(map(or_zero, earlier), lit(0).cast("bigint"))

    return weekly.withColumns(
        {
            f"events_{n}w_sum": trailing_sum("total_events"),
            f"fatalities_{n}w_sum": trailing_sum("total_fatalities"),
        }
    )


def with_target(weekly: DataFrame) -> DataFrame:
    """Add the fatalities and severity of the province's next row; null on its last row."""
    ahead = lead("total_fatalities").over(_region_window())
    return with_severity(weekly.withColumn("fatalities_next_week", ahead))


def with_severity(weekly: DataFrame) -> DataFrame:
    """Add the label and the band of ``fatalities_next_week``."""
    band = band_of(col("fatalities_next_week"))
    return weekly.withColumns({TARGET_LABEL: label_of(band), TARGET: band})


def build_panel(incidents: DataFrame) -> DataFrame:
    """The panel of clean incidents.

    Weeks without incidents have no row, so "the past four weeks" and "next week" mean a
    province's neighbouring rows. `calendar_panel` follows the calendar instead.
    """
    return with_target(with_trailing_sums(weekly_rollup(incidents)))


def align_to_weekly_grid(weekly: DataFrame) -> DataFrame:
    """The totals on a seven-day grid that ends at the newest week, which is added as ``last_week``.

    An off-grid date moves forward onto the grid. Runs a job to count the rows.
    """
    days_to_grid = datediff("last_week", "week") % 7
    return (
        weekly.withColumn("last_week", newest_week(weekly))
        .repartition(
            get_partition_count_for_rows(weekly.sparkSession, weekly.count()),
            *REGION_KEY,
        )
        .groupBy(*REGION_KEY, "last_week", date_add("week", days_to_grid).alias("week"))
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )


def build_calendar_panel(weekly: DataFrame) -> DataFrame:
    """A gap-free series per province, from its first week to the newest week of any province.

    Weeks lie `on_weekly_grid`. One without incidents has totals of 0 and ``is_observed`` false.

    Quiet weeks can far outnumber observed ones, so they are never sorted or held. Each observed
    week looks up its observed neighbours, and then yields itself and the quiet weeks after it.
    """
    totals = struct("week", *TOTAL_COLUMNS)
    step = col("step")
    recent = {
        f"back_{n}": lag(totals, n).over(_region_window())
        for n in range(TRAILING_WEEKS, 0, -1)
    }
    recent["back_0"] = totals
    gap_end = coalesce(
        date_sub(lead("week").over(_region_window()), 7), col("last_week")
    )
    ahead = {
        "n_quiet": (datediff(gap_end, "week") / 7).cast("int"),
        "next_observed": lead("total_fatalities").over(_region_window()),
    }
    week = date_add("week", step * 7)
    is_observed = step == 0

    def trailing_sum(name: str) -> Column:
        ages = {row: datediff(week, col(row)["week"]) for row in recent}
        reached = (
            when(ages[r].between(1, 7 * TRAILING_WEEKS), col(r)[name]) for r in recent
        )
        return sum(map(or_zero, reached), lit(0.0))

    next_toll = when(step < col("n_quiet"), 0.0).otherwise(col("next_observed"))
    stretched = align_to_weekly_grid(weekly).withColumns(recent | ahead)
    filled = stretched.withColumn("step", explode(sequence(lit(0), "n_quiet"))).select(
        *REGION_KEY,
        week.alias("week"),
        is_observed.alias("is_observed"),
        *(
            when(is_observed, col(name)).otherwise(0.0).alias(name)
            for name in TOTAL_COLUMNS
        ),
        trailing_sum("total_events").alias("events_4w_sum"),
        trailing_sum("total_fatalities").alias("fatalities_4w_sum"),
        next_toll.alias("fatalities_next_week"),
    )
    return with_severity(filled).drop(TARGET_LABEL)


def compute_panel_upserts(
    stored: DataFrame, tallies: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """The rows to insert or replace when new tallies are added to a stored panel of tallies.

    These are the weeks that gain incidents, and the neighbours whose sums or target change.
    The provinces are shared among ``n_tasks`` tasks.
    """
    watched = ["n_rows", *WINDOW_DERIVED_COLUMNS]
    remembered = {f"stored_{name}": col(name) for name in watched}
    weekly = (
        stored.withColumns(remembered)
        .unionByName(tallies, allowMissingColumns=True)
        .repartition(n_tasks or get_partition_count(stored.sparkSession), *REGION_KEY)
        .groupBy(*REGION_WEEK_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
            *(F.max(name).alias(name) for name in ["population_exposure", *remembered]),
        )
    )
    return with_target(with_trailing_sums(weekly)).filter(
        struct(watched) != struct(*remembered)
    )


def with_change_type(panel: DataFrame, earlier: DataFrame) -> DataFrame:
    """Mark each row as 'inserted', 'updated' or 'unchanged' since an earlier panel.

    Only totals, trailing sums and the target are compared.
    """
    compared = struct(*TOTAL_COLUMNS, *WINDOW_DERIVED_COLUMNS)
    before = col("_before")
    kind = (
        when(before.isNull(), "inserted")
        .when(before.eqNullSafe(compared), "unchanged")
        .otherwise("updated")
    )
    earlier = earlier.select(*REGION_WEEK_KEY, compared.alias("_before"))
    paired = panel.join(earlier, REGION_WEEK_KEY, "left")
    return paired.select(*panel.columns, kind.alias("change_kind"))


def _region_window() -> WindowSpec:
    return Window.partitionBy(*REGION_KEY).orderBy("week")
