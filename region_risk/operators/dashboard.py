"""Build the risk dashboard's tables from a single view of the time series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_format,
    desc_nulls_last,
    explode,
    format_string,
    lit,
    lower,
    min_by,
    struct,
    upper,
    when,
)

from region_risk.functions.severity import band_of_label
from region_risk.functions.text import display_name, trimmed
from region_risk.functions.values import map_lookup
from region_risk.operators.locations import (
    COORDINATE_COLUMNS,
    drop_missing_coordinates,
    with_coordinates,
)
from region_risk.operators.ordering import get_top_n_per_group
from region_risk.operators.weeks import build_week_index, with_valid_week
from region_risk.schemas import REGION_KEY, TARGET_LABEL

VIEW_COLUMNS = [
    "week_index",
    "week",
    "is_default",
    *REGION_KEY,
    "severity",
    "severity_rank",
    *COORDINATE_COLUMNS,
]

# Marker radius and colour by severity, with defaults for any other value.
MARKER_RADII = {"high": 10, "medium": 8, "low": 6}
MARKER_COLORS = {"high": "#ef4444", "medium": "#f59e0b", "low": "#3b82f6"}
OTHER_RADIUS, OTHER_COLOR = 4, "#52525b"
# Marker popup HTML. Placeholders: country, province, severity.
POPUP_TEMPLATE = "<b>%s</b><br>%s<br><b>Risk:</b> %s"


@dataclass(frozen=True)
class Selection:
    """The dashboard's filter state.

    ``week_index`` is the slider position and defaults to the latest week. ``term`` is a
    case-insensitive regular expression matched against the country and province.
    """

    week_index: int | None = None
    term: str = ""
    only_high: bool = False

    def matches(self) -> Column:
        """Build the filter predicate for this selection."""
        is_default = self.week_index is None
        predicate = (
            col("is_default") if is_default else col("week_index") == self.week_index
        )
        if self.term.strip():
            pattern = f"(?iu){self.term.strip()}"
            predicate &= col("country").rlike(pattern) | col("admin1").rlike(pattern)
        if self.only_high:
            predicate &= col("severity") == "high"
        return predicate


def dashboard_view(
    series: DataFrame, panel: DataFrame | None = None, label: str = TARGET_LABEL
) -> DataFrame:
    """Return the geocoded series rows with display names, severity and a week index.

    ``label`` is the column shown as severity; if it is missing, every row gets 'none'. ``panel``
    supplies coordinates when the series has none. The output contains `VIEW_COLUMNS` plus
    ``series_order``, which holds the original region names for use as a tiebreaker.
    """
    severity = lower(trimmed(col(label))) if label in series.columns else lit("none")
    formatted = with_valid_week(series).withColumns(
        {"series_order": struct(*REGION_KEY), "severity": severity}
        | {name: display_name(col(name)) for name in REGION_KEY}
    )
    geocoded = drop_missing_coordinates(
        with_coordinates(formatted, panel, display_name)
    )
    return (
        geocoded.join(broadcast(build_week_index(geocoded)), "week")
        .withColumn("is_default", col("week_index") == col("n_weeks"))
        .withColumn("severity_rank", band_of_label(col("severity")))
        .select(*VIEW_COLUMNS, "series_order")
    )


def apply_selections(view: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """Apply all selections in one pass, tagging each match with a 1-based ``request_no``."""
    matches = [
        when(selection.matches(), i) for i, selection in enumerate(selections, start=1)
    ]
    filtered = view.withColumn("request_no", explode(array(*matches))).dropna(
        subset="request_no"
    )
    return filtered.select(
        "request_no", "week", *REGION_KEY, "severity", *COORDINATE_COLUMNS
    )


def compute_weekly_kpis(view: DataFrame) -> DataFrame:
    """Compute the KPIs for each week. A null severity counts as neither high nor at risk."""
    return view.groupBy("week", "week_index").agg(
        date_format("week", "MMM dd").alias("week_label"),
        count("*").alias("n_regions"),
        count_if(col("severity") == "high").alias("n_high"),
        count_if(col("severity") != "none").alias("n_at_risk"),
    )


def top_regions(view: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most severe rows per week, breaking ties by ``series_order``."""
    ranked = get_top_n_per_group(
        view, ["week"], [desc_nulls_last("severity_rank"), "series_order"], n
    )
    return ranked.select("week", "list_rank", *REGION_KEY, "severity", "severity_rank")


def build_markers(view: DataFrame) -> DataFrame:
    """Build a map marker for each row. Names in the popup are not HTML-escaped."""
    severity = col("severity")
    popup = format_string(
        POPUP_TEMPLATE, *REGION_KEY, coalesce(upper(severity), lit("NA"))
    )
    return view.select(
        "week",
        _marker_id(),
        *COORDINATE_COLUMNS,
        map_lookup(severity, MARKER_RADII, OTHER_RADIUS).alias("radius"),
        map_lookup(severity, MARKER_COLORS, OTHER_COLOR).alias("color"),
        popup.alias("popup"),
    )


def get_zoom_targets(view: DataFrame) -> DataFrame:
    """Return the click-to-zoom coordinates for each marker id, from the region's first row.

    Regions whose names contain the ``|`` separator are excluded because their ids are ambiguous.
    """
    first_point = min_by(struct(*COORDINATE_COLUMNS), "series_order")
    return (
        view.filter(~concat(*REGION_KEY).contains("|"))
        .groupBy(*REGION_KEY)
        .agg(first_point.alias("point"))
        .select(_marker_id(), *REGION_KEY, "point.*")
    )


def _marker_id() -> Column:
    return concat_ws("|", *REGION_KEY).alias("marker_id")
