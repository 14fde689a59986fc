"""Point-in-time panel features, as of each week's first delivery.

Rows can arrive weeks late, so the final panel includes data that was unavailable at forecast time.
Backtesting on these features avoids that look-ahead bias.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from region_risk.functions.severity import band_of
from region_risk.operators.panel import (
    TOTAL_COLUMNS,
    TRAILING_WEEKS,
    compute_weekly_aggregates,
)
from region_risk.schemas import REGION_KEY, REGION_WEEK_KEY, TARGET


def build_point_in_time_features(incidents: DataFrame) -> DataFrame:
    """Compute each panel row's features as of ``known_on``, its first delivery date.

    The cleaned incidents must include ``delivered_on``. Weeks not yet delivered do not count toward
    the trailing window. ``final_fatalities`` and the target match the final panel.

    Incidents are aggregated per week and delivery first, so a province's history is bounded by the
    number of dates and fits in one row, regardless of how many incidents it has.
    """
    delivery = struct("delivered_on", *TOTAL_COLUMNS, "population_exposure")
    week = struct(
        "week",
        F.min("delivered_on").alias("known_on"),
        F.sum("total_fatalities").alias("final_fatalities"),
        sort_array(collect_list(delivery)).alias("deliveries"),
    )
    histories = (
        compute_weekly_aggregates(incidents, by=["delivered_on"])
        .repartition(*REGION_KEY)
        .groupBy(*REGION_WEEK_KEY)
        .agg(week.alias("entry"))
        .groupBy(*REGION_KEY)
        .agg(sort_array(collect_list("entry"), asc=False).alias("weeks"))
    )
    exploded = histories.select(
        *REGION_KEY, inline(transform("weeks", _point_in_time_features_expr))
    )
    return exploded.select(
        *REGION_WEEK_KEY,
        "known_on",
        *(
            col("first_delivery")[name].alias(name)
            for name in [*TOTAL_COLUMNS, "population_exposure"]
        ),
        _trailing_sum("total_events").alias("events_4w_sum"),
        _trailing_sum("total_fatalities").alias("fatalities_4w_sum"),
        "final_fatalities",
        band_of(col("fatalities_next_week")).alias(TARGET),
    )


def _point_in_time_features_expr(week: Column, position: Column) -> Column:
    """Build the feature struct for one element of ``weeks``, which is sorted newest first."""
    earlier_weeks = F.slice("weeks", position + 2, size("weeks"))
    known_weeks = F.filter(
        earlier_weeks, lambda other: other["known_on"] <= week["known_on"]
    )
    return struct(
        *(week[name].alias(name) for name in ("week", "known_on", "final_fatalities")),
        week["deliveries"][0].alias("first_delivery"),
        flatten(F.slice(known_weeks, 1, TRAILING_WEEKS)["deliveries"]).alias(
            "trailing"
        ),
        get("weeks", position - 1)["final_fatalities"].alias("fatalities_next_week"),
    )


def _trailing_sum(field: str) -> Column:
    known_deliveries = F.filter(
        "trailing", lambda delivery: delivery["delivered_on"] <= col("known_on")
    )
    return aggregate(
        known_deliveries, lit(0.0), lambda acc, delivery: acc + delivery[field]
    )
