"""Parse and clean raw incident data, where any field may contain arbitrary text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from region_risk.functions.text import trimmed
from region_risk.functions.values import or_zero, parse_date_with_formats
from region_risk.operators.columns import (
    coerce_column,
    normalize_headers,
    require_columns,
    with_columns_no_pushdown,
)
from region_risk.schemas import (
    CENTROID_COLUMNS,
    COUNT_COLUMNS,
    INCIDENT_COLUMNS,
    REGION_KEY,
)


def normalize_week_formats(raw_df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Raw rows from a source that also writes weeks in other patterns, such as ``dd-MMMM-yyyy``."""
    raw_df = normalize_headers(raw_df)
    fallback = parse_date_with_formats(
        trimmed(coerce_column(raw_df, "week", "string")), formats
    )
    return raw_df.withColumn(
        "week", coalesce(coerce_column(raw_df, "week", "date"), fallback)
    )


def parse_incidents(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse every raw row into typed columns, setting blank or invalid values to null.

    Header case and surrounding whitespace are ignored. The ``keep`` columns are passed through.
    """
    raw_df = normalize_headers(raw_df)
    require_columns(raw_df, [*INCIDENT_COLUMNS, *keep], "the incident rows")
    keys = {name: trimmed(coerce_column(raw_df, name, "string")) for name in REGION_KEY}
    keys["week"] = coerce_column(raw_df, "week", "date")
    values = {
        name: coerce_column(raw_df, name) for name in COUNT_COLUMNS + CENTROID_COLUMNS
    }
    values["event_type"] = trimmed(coerce_column(raw_df, "event_type", "string"))
    return with_columns_no_pushdown(
        raw_df.select(*keep, *INCIDENT_COLUMNS), keys
    ).withColumns(values)


def clean_incidents(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse incidents and drop rows without a valid week.

    Names are trimmed, invalid counts become 0 and invalid coordinates become null. Rows are not
    deduplicated and values are not range-checked.
    """
    valid_df = parse_incidents(raw_df, keep).filter(col("week").isNotNull())
    return valid_df.withColumns({name: or_zero(col(name)) for name in COUNT_COLUMNS})


def filter_valid_regions(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null country and province."""
    return df.filter(col("country").isNotNull() & col("admin1").isNotNull())
