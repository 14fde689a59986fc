"""Text normalization and tokenization. Whitespace is Unicode-aware and includes no-break spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrays_overlap,
    concat,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring,
    upper,
    when,
)

_TRIMMED_TEXT_PATTERN = r"(?Us)\S(?:.*\S)?"
# Fast path for short ASCII names that are already normalized: matching is cheaper than rewriting.
_NORMALIZED_ASCII_PATTERN = r"\A[!-~]++(?: [!-~]++){0,8}+\z"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{Nd}]+"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace, returning null for blank text."""
    # Nearly all values start and end in printable ASCII, so a byte comparison avoids the regex.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(
        regexp_substr(text, lit(_TRIMMED_TEXT_PATTERN))
    )


def collapsed(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    normalized = regexp_replace(trimmed(text), r"(?U)\s+", " ")
    return when(text.rlike(_NORMALIZED_ASCII_PATTERN), text).otherwise(normalized)


def display_name(text: Column) -> Column:
    """Trim and uppercase a name for display on the dashboard."""
    return upper(trimmed(text))


def words(text: Column) -> Column:
    """Tokenize the text into lowercase runs of letters, marks and digits, preserving order."""
    # Capital sigma has two lowercase forms depending on what follows it, so normalize to one.
    casefolded = replace(lower(text), lit("ς"), lit("σ"))
    return array_remove(split(casefolded, _WORD_SEPARATOR_PATTERN), "")


def has_any_phrase(tokens: Column, phrases: list[str]) -> Column:
    """Check whether any phrase occurs as a contiguous sequence in ``tokens``."""
    single_tokens = [words(lit(phrase))[0] for phrase in phrases if phrase.isalpha()]
    has_match = arrays_overlap(tokens, array(*single_tokens).cast("array<string>"))
    for phrase_tokens in (
        words(lit(phrase)) for phrase in phrases if not phrase.isalpha()
    ):
        has_first_token = arrays_overlap(tokens, F.slice(phrase_tokens, 1, 1))
        has_match |= has_first_token & _join_and_pad(tokens).contains(
            _join_and_pad(phrase_tokens)
        )
    return has_match


def _join_and_pad(tokens: Column) -> Column:
    return concat(lit(" "), array_join(tokens, " "), lit(" "))
