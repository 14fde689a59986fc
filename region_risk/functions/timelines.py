"""Parsing of the JSON timeline responses from the news-volume service."""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    lit,
    try_add,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from region_risk.functions.values import or_zero, parse_integer

# Covers both nested and flat timelines. Casting a variant to it nulls only the mismatched parts.
_TIMELINE_SCHEMA = "array<struct<value: variant, data: array<struct<value: variant>>>>"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Let `parse_response` use the last value of a duplicate key, which Spark rejects by default.

    The setting must stay enabled, because it is read whenever a plan is re-analysed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_response(body: Column) -> Column:
    """Parse the body for `timeline_total`; null unless it is exactly one complete JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    body is wrapped in an array with its own hash as a sentinel, which must be the second element.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = try_parse_json(concat(lit("["), body, lit(',"'), sentinel, lit('"]')))
    valid = F.filter(
        array(wrapped), lambda x: try_variant_get(x, "$[1]", "string") == sentinel
    )
    return get(valid, 0)


def timeline_total(response: Column) -> Column:
    """Sum the article volume in a parsed response; 0 if it has no points, null if it is null.

    A timeline is either a list of series with their points nested under ``data``, or a flat list
    of points. The format is detected from the first element.
    """
    timeline = try_variant_get(response, "$[0].timeline", _TIMELINE_SCHEMA)
    is_nested = try_variant_get(
        response, "$[0].timeline[0].data", "variant"
    ).isNotNull()
    nested_total = _array_sum(
        timeline, lambda series: _array_sum(series["data"], _point_volume)
    )
    return when(is_nested, nested_total).when(
        response.isNotNull(), _array_sum(timeline, _point_volume)
    )


def _point_volume(point: Column) -> Column:
    """Truncate a point's value toward zero. Accepts integer text and ``true``; all else is 0."""
    value = point["value"]
    return coalesce(
        value.try_cast("bigint"), or_zero(parse_integer(value.try_cast("string")))
    )


def _array_sum(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    items = coalesce(items, array())
    zero = lit(0).cast("bigint")
    return aggregate(items, zero, lambda acc, x: try_add(acc, value_fn(x)))
