"""Column names and schemas shared across pipeline stages."""

REGION_KEY = ["country", "admin1"]
REGION_WEEK_KEY = ["country", "admin1", "week"]
COUNTRY_WEEK_KEY = ["country", "week"]

NAME_COLUMNS = ["country", "admin1", "event_type"]
COUNT_COLUMNS = ["events", "fatalities", "population_exposure"]
CENTROID_COLUMNS = ["centroid_latitude", "centroid_longitude"]
INCIDENT_COLUMNS = ["week", *NAME_COLUMNS, *COUNT_COLUMNS, *CENTROID_COLUMNS]

TARGET = "severity_band_next_week"
TARGET_LABEL = "severity_label_next_week"

# The news topics and the search terms that define them.
TOPIC_TERMS = {
    "violence": [
        "attack",
        "bombing",
        "airstrike",
        "shelling",
        "clashes",
        "fighting",
        "gunfire",
    ],
    "protest": ["protest", "demonstration", "rally", "riot", "strike", "unrest"],
    "rebellion": ["insurgency", "militia", "separatist", "armed group", "rebellion"],
}
TOPICS = list(TOPIC_TERMS)

SIGNAL_PREFIX = "gdelt_"
WINDOW_DAYS = 30
HISTORY_WINDOWS = (7, 30, 90)
SIGNAL_WEEKS = 8


def signal_column(topic: str, window_days: int = WINDOW_DAYS) -> str:
    """Return the column name for a topic's article count over a lookback window."""
    return f"{SIGNAL_PREFIX}{topic}_count_{window_days}d"


SIGNAL_COLUMNS = [signal_column(topic) for topic in TOPICS]


def build_schema_fragment(names: list[str], data_type: str) -> str:
    """Build a DDL schema fragment in which all the named columns have the same type."""
    return ", ".join(f"`{name}` {data_type}" for name in names)


RAW_SCHEMA = build_schema_fragment(INCIDENT_COLUMNS, "string")
CLEAN_SCHEMA = f"week date, {build_schema_fragment(NAME_COLUMNS, 'string')}, {build_schema_fragment(COUNT_COLUMNS + CENTROID_COLUMNS, 'double')}"
PANEL_SCHEMA = (
    "country string, admin1 string, week date, total_events double, total_fatalities double, "
    "population_exposure double, centroid_latitude double, centroid_longitude double, "
    "events_4w_sum double, fatalities_4w_sum double, fatalities_next_week double, "
    f"{TARGET_LABEL} string, {TARGET} int"
)
SIGNAL_SCHEMA = f"country string, week date, window_days int, {build_schema_fragment(SIGNAL_COLUMNS, 'bigint')}"
MERGED_SCHEMA = f"{PANEL_SCHEMA}, {build_schema_fragment(SIGNAL_COLUMNS, 'double')}"
SERIES_SCHEMA = f"{MERGED_SCHEMA}, lat double, lon double"

INPUT_SCHEMAS = {
    "incidents": f"{RAW_SCHEMA}, source_region string, delivered_on date, notes string",
    "workbooks": (
        "file_name string, folder string, size_bytes bigint, modified_at timestamp_ntz, "
        "content binary"
    ),
    "signals": (
        "seq bigint, country string, week string, window_days int, "
        + build_schema_fragment(SIGNAL_COLUMNS, "string")
    ),
    "done_units": "unit_key string, done boolean",
    "topic_cache": "country string, week date, window_days int, topic string, n_articles bigint",
    "responses": (
        "response_id bigint, country string, week date, topic string, candidate int, "
        "attempt int, http_status int, content_type string, body string"
    ),
    "articles": "article_id bigint, published_at timestamp_ntz, text string",
    "forecast_scores": (
        "score_id bigint, country string, admin1 string, week date, probabilities array<double>"
    ),
    "holdout_scores": (
        "case_id bigint, model_run string, actual_band int, probabilities array<double>"
    ),
    "country_aliases": "country string, alias string",
    "country_renames": "old_name string, new_name string",
}

# Columns that may be missing from an input table. Jobs that require one fail if it is missing.
OPTIONAL_COLUMNS = {
    "incidents": ["source_region", "delivered_on", "notes"],
    "signals": ["seq", "window_days", *SIGNAL_COLUMNS],
    "responses": ["attempt"],
    "holdout_scores": ["case_id"],
}
