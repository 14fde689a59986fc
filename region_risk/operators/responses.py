"""Reduce the news-volume service's response log to one article count per request.

A request is keyed by country, week and topic. It may be tried with several query variants for the
country (candidates), and each variant may be retried. Response bodies are parsed in the scan stage,
so only the resulting statuses are shuffled.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    lower,
    min_by,
    substring,
    translate,
    when,
)

from region_risk.functions.text import collapsed
from region_risk.functions.timelines import (
    allow_duplicate_json_keys,
    parse_response,
    timeline_total,
)
from region_risk.functions.values import or_zero
from region_risk.operators.columns import with_columns_no_pushdown
from region_risk.operators.keys import get_latest_per_key
from region_risk.operators.units import UNIT_KEY_COLUMNS, topic_pivot_aggregates
from region_risk.operators.weeks import filter_matching_weeks
from region_risk.schemas import COUNTRY_WEEK_KEY, SIGNAL_COLUMNS, TOPICS, WINDOW_DAYS
from region_risk.session import MAX_BROADCAST_ROWS

REQUEST_KEY = [*COUNTRY_WEEK_KEY, "topic"]
QUERY_VARIANT_KEY = [*REQUEST_KEY, "candidate"]
RESPONSE_STATUS_SCHEMA = (
    "country string, week date, topic string, candidate int, response_id bigint, "
    "is_ok boolean, is_rejected boolean, n_articles bigint"
)

# Error messages the service returns for a rejected query, and how much of the body to search.
REJECTION_PHRASES = [
    "the specified phrase is too short",
    "boolean or's may only appear inside of a () clause",
    "parentheses may only be used around or'd statements",
    "query is invalid",
]
REJECTION_PREFIX_LENGTH = 240

RETRYABLE_OUTCOMES = ["no_reply", "throttled", "bad_json", "not_json"]


def compute_timeline_totals(responses: DataFrame) -> DataFrame:
    """Return each response's article volume regardless of status; null if its body is not JSON."""
    parsed = _with_payload(responses, lit(True))
    return parsed.select(
        "response_id", timeline_total(col("payload")).alias("total")
    ).distinct()


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome and whether it is retryable."""
    outcomes = _with_outcome(responses).select("response_id", "outcome").distinct()
    return outcomes.withColumn("retryable", col("outcome").isin(RETRYABLE_OUTCOMES))


def get_latest_response_statuses(responses: DataFrame) -> DataFrame:
    """Return the latest response status per request and query variant. Supports streaming input."""
    normalized = responses.withColumn("country", collapsed(col("country"))).dropna(
        subset=REQUEST_KEY
    )
    statuses = _with_outcome(normalized).select(
        *QUERY_VARIANT_KEY,
        "response_id",
        (col("outcome") == "ok").alias("is_ok"),
        (col("outcome") == "rejected").alias("is_rejected"),
        or_zero(timeline_total(col("payload"))).alias("n_articles"),
    )
    return get_latest_per_key(statuses, QUERY_VARIANT_KEY, "response_id")


def resolve_requests(statuses: DataFrame) -> DataFrame:
    """Return one count per request, taken from its first query variant that was not rejected.

    ``status`` distinguishes a true zero ('ok') from a 'failed' fetch and from a request whose
    variants were all 'rejected'. The last two have a count of 0.
    """
    accepted_candidate = when(~col("is_rejected"), col("candidate"))
    is_ok = min_by("is_ok", accepted_candidate)
    return statuses.groupBy(*REQUEST_KEY).agg(
        F.min(accepted_candidate).alias("candidate"),
        when(is_ok, "ok").when(~is_ok, "failed").otherwise("rejected").alias("status"),
        or_zero(min_by("n_articles", accepted_candidate)).alias("n_articles"),
    )


def resolve_topic_counts(responses: DataFrame) -> DataFrame:
    """Return one count per normalized country, week and topic in the response log."""
    return resolve_requests(get_latest_response_statuses(responses))


def prefilter_responses(
    responses: DataFrame, units: DataFrame, n_units: int
) -> DataFrame:
    """Drop responses that cannot match the given country-weeks, before parsing any bodies.

    If there are too many units to broadcast, filter by week only to avoid shuffling the bodies.
    """
    if n_units > MAX_BROADCAST_ROWS:
        return filter_matching_weeks(responses, units)
    country = collapsed(col("country"))
    unit_keys = broadcast(units.select(country.alias("country"), "week"))
    normalized = with_columns_no_pushdown(responses, {"country": country})
    return normalized.join(unit_keys, COUNTRY_WEEK_KEY, "left_semi")


def pivot_requests_to_signals(resolved_requests: DataFrame) -> DataFrame:
    """Pivot resolved requests to signal rows, counting successfully fetched topics in ``n_ok``."""
    return (
        resolved_requests.filter(col("topic").isin(TOPICS))
        .withColumn("window_days", lit(WINDOW_DAYS))
        .groupBy(*UNIT_KEY_COLUMNS)
        .agg(
            *topic_pivot_aggregates(),
            count_if(col("status") == "ok").cast("int").alias("n_ok"),
        )
        .fillna(0, SIGNAL_COLUMNS)
    )


def _with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, and the parsed ``payload`` for responses whose outcome is 'ok'."""
    status = col("http_status")
    has_json_content_type = lower("content_type").contains("json")
    outcome = (
        when(status.isNull(), "no_reply")
        .when(status == 429, "throttled")
        .when(status >= 400, "http_error")
        .when(col("payload").isNotNull(), "ok")
        .when(has_json_content_type, "bad_json")
        .when(_is_rejection(col("body")), "rejected")
        .otherwise("not_json")
    )
    return _with_payload(responses, (status < 400) & has_json_content_type).withColumn(
        "outcome", outcome
    )


def _with_payload(responses: DataFrame, should_parse: Column) -> DataFrame:
    allow_duplicate_json_keys(responses.sparkSession)
    return with_columns_no_pushdown(
        responses, {"payload": when(should_parse, parse_response(col("body")))}
    )


def _is_rejection(body: Column) -> Column:
    prefix = translate(lower(substring(body, 1, REJECTION_PREFIX_LENGTH)), "\n", " ")
    return reduce(
        operator.or_, (prefix.contains(phrase) for phrase in REJECTION_PHRASES)
    )
