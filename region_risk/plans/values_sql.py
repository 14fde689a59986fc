"""DuckDB SQL expression builders for names, numbers, weeks and severity bands."""

from region_risk.schemas import SIGNAL_COLUMNS, TOPICS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_WEEK_PATTERN = r"\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"

TOPIC_LIST = ", ".join(f"'{topic}'" for topic in TOPICS)


def trim_to_null(expr: str) -> str:
    """Trim leading and trailing whitespace, converting blank strings to null."""
    return f"nullif(regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


def normalize_whitespace(expr: str) -> str:
    """Trim a string and collapse internal whitespace to single spaces."""
    return f"regexp_replace({trim_to_null(expr)}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def tokenize_and_pad(expr: str) -> str:
    """Normalize a string to lowercase tokens, each surrounded by single spaces."""
    return rf"regexp_replace(' ' || lower({expr}) || ' ', '[^\p{{L}}\p{{M}}\p{{Nd}}]+', ' ', 'g')"


def number(expr: str) -> str:
    """Parse a decimal string as a double, or null if it is invalid or not finite."""
    value = f"try_cast({trim_to_null(expr)} AS DOUBLE)"
    is_number = f"regexp_full_match({trim_to_null(expr)}, '{_NUMBER_PATTERN}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


def week(expr: str) -> str:
    """Parse a date or timestamp string as a date, or null if it is invalid."""
    is_week = f"regexp_full_match({trim_to_null(expr)}, '{_WEEK_PATTERN}') AND {trim_to_null(expr)} NOT LIKE '0000%'"
    return (
        f"CASE WHEN {is_week} THEN try_cast(left({trim_to_null(expr)}, 10) AS DATE) END"
    )


def band(fatalities: str) -> str:
    """Bucket a fatality count into a severity band."""
    return (
        f"CASE WHEN {fatalities} = 0 THEN 0 WHEN {fatalities} BETWEEN 1 AND 5 THEN 1 "
        f"WHEN {fatalities} BETWEEN 6 AND 20 THEN 2 WHEN {fatalities} IS NOT NULL THEN 3 END"
    )


def label(band_code: str) -> str:
    """Map a severity band code to its label."""
    return f"['none', 'low', 'medium', 'high'][{band_code} + 1]"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def format_per_topic(template: str, separator: str = ", ") -> str:
    """Render the template for each ``{topic}`` and its count ``{column}``, and join the results."""
    return separator.join(
        template.replace("{topic}", topic).replace("{column}", column)
        for topic, column in zip(TOPICS, SIGNAL_COLUMNS)
    )
