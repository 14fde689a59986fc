"""Parse numbers and dates from untrusted text. Invalid values become null and never fail a job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    date_add,
    lit,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_to_date,
    when,
    year,
)

# Spark's casts also accept 'nan', '1d', '0x1p3' or '2026', so text is validated before casting.
# The plain patterns are a fast path that covers almost every value.
_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]{1,30}+(?:\.[0-9]*+)?+\z"
_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_INTEGER_PATTERN = r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z"
_PLAIN_DATE_PATTERN = r"\A[12]\d\d\d-\d\d-\d\d\z"
_TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PATTERN = rf"(?U)\A\s*+((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:[ T]{_TIME_OF_DAY_PATTERN})?\s*+\z"

# Epoch of spreadsheet serial dates; the serial range covers the years 1 to 9999.
_SERIAL_EPOCH = "1899-12-30"
_FIRST_SERIAL, _LAST_SERIAL = -693_593, 2_958_465


def is_finite(number: Column) -> Column:
    """Return false for NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def or_zero(number: Column) -> Column:
    """Replace null with a zero of the column's type."""
    return coalesce(number, lit(0))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if the divisor is 0."""
    return or_zero(try_divide(dividend, divisor))


def map_lookup(key: Column, mapping: dict, default: object) -> Column:
    """Look up the key in a small static mapping, falling back to the default."""
    matches = (when(key == map_key, value) for map_key, value in mapping.items())
    return coalesce(*matches, lit(default))


def date_literal(day: date) -> Column:
    """Build a date literal. Plain ``lit`` rejects years before 1000, which typos can produce."""
    return lit(day.isoformat()).cast("date")


def parse_number(text: Column) -> Column:
    """Parse finite decimal text such as ``3``, ``-.5`` or ``1e1`` as a double."""
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.cast("double")).otherwise(
        finite_or_null(_extract_or_null(text, _NUMBER_PATTERN).cast("double"))
    )


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint."""
    return _extract_or_null(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, discarding an optional trailing time of day."""
    date_text = when(text.rlike(_PLAIN_DATE_PATTERN), text).otherwise(
        _extract_or_null(text, _DATE_PATTERN)
    )
    return date_text.try_cast("date")


def parse_date_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a valid date with the first format, such as ``M/d/yyyy``, that matches the whole text.

    Month names are English and case-insensitive.
    """
    parsed = coalesce(
        *(try_to_date(text, fmt) for fmt in formats), lit(None).cast("date")
    )
    return when(year(parsed).between(1, 9999), parsed)


def parse_day_serial(text: Column) -> Column:
    """Parse a spreadsheet serial date, discarding the fractional part."""
    days = parse_number(text).try_cast("int")
    return when(
        days.between(_FIRST_SERIAL, _LAST_SERIAL),
        date_add(lit(_SERIAL_EPOCH).cast("date"), days),
    )


def short_decimal(share: Column, places: int = 3) -> Column:
    """Format a value from 0 to 1 as text, rounded half to even and without trailing zeros."""
    formatted = (
        bround(share, places).cast(f"decimal({places + 1},{places})").cast("string")
    )
    return regexp_replace(formatted, r"\.?0+\z", "")


def _extract_or_null(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), regexp_extract(text, pattern, 1))
