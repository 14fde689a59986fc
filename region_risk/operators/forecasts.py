"""Build forecasts from class probabilities, then geocode, rank and backtest them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    format_string,
    lit,
    lower,
    try_divide,
    when,
)

from region_risk.functions.severity import (
    HIGH,
    band_of,
    has_valid_probabilities,
    label_of,
    argmax_probability,
)
from region_risk.functions.text import trimmed
from region_risk.functions.values import map_lookup, short_decimal
from region_risk.operators.keys import get_latest_per_key
from region_risk.operators.locations import (
    COORDINATE_COLUMNS,
    drop_missing_coordinates,
    get_region_centroids,
)
from region_risk.operators.ordering import with_row_numbers
from region_risk.operators.weeks import filter_latest_week, filter_matching_weeks
from region_risk.schemas import REGION_KEY, REGION_WEEK_KEY, TARGET

BAND_COLUMN = "predicted_severity_band_next_week"
LABEL_COLUMN = "predicted_severity_label_next_week"
CONFIDENCE_COLUMN = "predicted_confidence"
FORECAST_SCHEMA = f"country string, admin1 string, week date, {BAND_COLUMN} int, {LABEL_COLUMN} string, {CONFIDENCE_COLUMN} double"

# Marker colours by label, and the labels included in each map layer other than 'All'.
MARKER_COLORS = {"low": "yellow", "medium": "orange", "high": "red"}
DEFAULT_MARKER_COLOR = "gray"
MAP_LAYERS = {"Medium + High": ["medium", "high"], "High only": ["high"]}
# Marker radius at confidence 0, its increase at confidence 1, and the default without confidence.
MIN_RADIUS = 4.0
RADIUS_GROWTH = 10.0
PLAIN_RADIUS = 7.0
# Marker popup HTML. Placeholders: country, province, week, label.
POPUP_TEMPLATE = "<b>%s</b><br>%s<br>Input week: %s<br><b>Pred next-week risk:</b> %s"


def to_forecast(scored: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each row's most probable band, its label, and its probability as the confidence."""
    band = argmax_probability(col("probabilities"))
    return scored.select(
        *REGION_WEEK_KEY,
        band.alias(BAND_COLUMN),
        label_of(band, keep_unknown=True).alias(LABEL_COLUMN),
        array_max("probabilities").alias(CONFIDENCE_COLUMN),
        *keep_cols,
    )


def build_forecasts_from_scores(scores: DataFrame) -> DataFrame:
    """Build one forecast per province and week from the latest valid row in a raw score log."""
    valid_df = (
        scores.filter(has_valid_probabilities(col("probabilities")))
        .withColumns({name: trimmed(col(name)) for name in REGION_KEY})
        .dropna(subset=REGION_WEEK_KEY)
    )
    # Drop the string label so the aggregation buffer is fixed-width, avoiding a sort aggregate.
    latest = get_latest_per_key(
        to_forecast(valid_df, "score_id").drop(LABEL_COLUMN),
        REGION_WEEK_KEY,
        "score_id",
    )
    return latest.select(
        *REGION_WEEK_KEY,
        BAND_COLUMN,
        label_of(col(BAND_COLUMN)).alias(LABEL_COLUMN),
        CONFIDENCE_COLUMN,
    )


def geocode_latest_forecasts(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Join the latest week's forecasts to each province's latest centroid.

    Provinces whose centroid is missing a coordinate are dropped.
    """
    centroids = get_region_centroids(panel).select(
        *REGION_KEY, col("latest_lat").alias("lat"), col("latest_lon").alias("lon")
    )
    return filter_latest_week(forecasts).join(
        drop_missing_coordinates(centroids), REGION_KEY
    )


def build_forecast_markers(geocoded: DataFrame) -> DataFrame:
    """Build a map marker for each geocoded forecast, sized by confidence if that column exists."""
    label = lower(LABEL_COLUMN)
    popup = format_string(
        POPUP_TEMPLATE, *REGION_KEY, col("week").cast("string"), label
    )
    confidence = lit(None).cast("double")
    radius = lit(PLAIN_RADIUS)
    if CONFIDENCE_COLUMN in geocoded.columns:
        raw_confidence = col(CONFIDENCE_COLUMN)
        confidence = (
            when(raw_confidence <= 0, 0.0)
            .when(raw_confidence > 1, 1.0)
            .otherwise(raw_confidence)
        )
        radius = MIN_RADIUS + RADIUS_GROWTH * confidence
        confidence_text = coalesce(short_decimal(confidence), lit("NA"))
        popup = concat(popup, lit("<br>Confidence: "), confidence_text)
    return geocoded.select(
        *REGION_WEEK_KEY,
        *COORDINATE_COLUMNS,
        label.alias("label"),
        confidence.alias("confidence"),
        radius.alias("radius"),
        map_lookup(label, MARKER_COLORS, DEFAULT_MARKER_COLOR).alias("color"),
        popup.alias("popup"),
    )


def explode_map_layers(markers: DataFrame) -> DataFrame:
    """Explode each marker into one row per map layer that includes it."""
    layer_matches = [
        when(col("label").isin(labels), layer) for layer, labels in MAP_LAYERS.items()
    ]
    layer = explode(array(lit("All"), *layer_matches))
    return markers.select(layer.alias("layer"), "*").dropna(subset="layer")


def build_watchlist(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Return provinces whose latest forecast exceeds their current band, ranked per country."""
    latest = filter_latest_week(forecasts).drop(LABEL_COLUMN)
    current = panel.select(
        *REGION_WEEK_KEY,
        "total_fatalities",
        band_of(col("total_fatalities")).alias("current_band"),
    )
    escalating = current.join(latest, REGION_WEEK_KEY).filter(
        col(BAND_COLUMN) > col("current_band")
    )
    order_by = [desc(BAND_COLUMN), desc(CONFIDENCE_COLUMN), "admin1"]
    ranked = with_row_numbers(escalating, order_by, "list_rank", within=["country"])
    return ranked.select(*escalating.columns, col("list_rank").cast("int"))


def backtest_forecasts(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute accuracy metrics per forecast week against the outcomes known so far."""
    outcomes = filter_matching_weeks(panel.select(*REGION_WEEK_KEY, TARGET), forecasts)
    predicted = col(BAND_COLUMN)
    observed = col(TARGET)
    return (
        forecasts.join(outcomes, REGION_WEEK_KEY, "left")
        .groupBy("week")
        .agg(
            count("*").alias("n_forecasts"),
            count(observed).alias("n_judged"),
            count_if(predicted == observed).alias("n_correct"),
            count_if(observed == HIGH).alias("n_high"),
            count_if((predicted == HIGH) & (observed == HIGH)).alias("n_high_caught"),
            count_if((predicted == HIGH) & (observed < HIGH)).alias("n_false_alarms"),
        )
        .withColumn("accuracy", try_divide("n_correct", "n_judged"))
    )
