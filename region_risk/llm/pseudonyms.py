"""Replacing personal data in text by pseudonyms of the same format, with built-in functions only.

A value is replaced by its image under a keyed permutation of all valid values of its format. So a
pseudonym passes the same checks, equal values stay linked across documents and runs, different
values stay different, and whoever holds the key can get the original back. There is no table of
values, and so no shuffle.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from region_risk.llm.feistel import FeistelCipher, let

# Dates from 1900 to 2099 are permuted among themselves: 17 * 4,297 days.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADIXES = (17, 4297)
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# The shapes of a date, each with its pattern.
_DATE_FORMATS = {
    r"(?:19|20)\d\d-\d\d-\d\d": "yyyy-MM-dd",
    r"\d\d\.\d\d\.(?:19|20)\d\d": "dd.MM.yyyy",
    r"\d\d/\d\d/(?:19|20)\d\d": "MM/dd/yyyy",
    r"(?:19|20)\d\d/\d\d/\d\d": "yyyy/MM/dd",
    rf"\d\d {_MONTH_PATTERN} (?:19|20)\d\d": "dd MMM yyyy",
    rf"{_MONTH_PATTERN} \d\d, (?:19|20)\d\d": "MMM dd, yyyy",
}
# The lengths of an IBAN, each with its countries. They tell an IBAN from a number that follows it.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
# What stands before a secret: an assignment to a telling name, or the prefix of a kind of key.
_SECRET_PREFIX_PATTERN = (
    r"""(?:[A-Za-z_]{0,24}_)?(?i:password|passwd|secret|token|api_?key) ?(?:= ?["']?|: ?["'])"""
    r"|AKIA(?=[A-Z0-9]{16})|gh[pos]_(?=[A-Za-z0-9]{36})"
)
# A number ends here, and does not go on after a dot or a dash.
_END_BOUNDARY_PATTERN = r"(?!\w|[.-]\d)"


class PiiType(NamedTuple):
    """A kind of personal data: its pattern, and its pseudonym, which is null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """The documents with every valid value of `KINDS` in their ``text`` replaced by its pseudonym.

    ``pii_kinds`` lists the kind of each replaced value in text order, in place of any namesake.
    A pseudonym is as long as its value, so offsets into the text stay right. A lookalike that fails
    its check, such as a wrong check digit or 30 February, stays as it is, and so does all other
    text. Where patterns overlap, the leftmost wins, and then the first in `KINDS`.

    A null text stays null and lists nothing. Texts of any length are read in full. Each row is
    treated on its own, so repeated rows stay equal; other columns pass through.
    """
    return _replace(docs, FeistelCipher(key))


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """The documents with the original values in place of the pseudonyms of the same key."""
    return _replace(docs, FeistelCipher(key, inverse=True))


def _replace(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    text = col("text").cast("string")
    any_kind = rf"(?<![A-Za-z0-9_])(?<!\d[.-])(?:{'|'.join(kind.pattern for kind in PII_TYPES)})"
    # Every pattern needs one of these, and most texts hold none.
    may_hold_any = text.rlike("""[0-9@=:_]|AKIA""")

    def replacement(value: Column) -> Column:
        def of_kind(kind: PiiType) -> Column:
            found = let(
                kind.pseudonym(value, cipher),
                lambda pseudonym: struct(
                    when(pseudonym.isNotNull(), kind.name).alias("kind"),
                    coalesce(pseudonym, value).alias("text"),
                ),
            )
            return when(value.rlike(rf"\A(?:{kind.pattern})\z"), found)

        unchanged = struct(lit(None).cast("string").alias("kind"), value.alias("text"))
        return coalesce(*map(of_kind, PII_TYPES), unchanged)

    values = when(may_hold_any, regexp_extract_all(text, lit(any_kind), 0))
    # The replacements wait in the column of the result, so that no other column is touched.
    found = col("pii_kinds")
    parts = zip_with(
        split(text, any_kind), found["text"], lambda a, b: concat_ws("", a, b)
    )
    results = {
        "text": when(size(found) > 0, array_join(parts, "")).otherwise(text),
        "pii_kinds": array_compact(found["kind"]),
    }
    replacements = transform(
        coalesce(values, array().cast("array<string>")), replacement
    )
    return docs.withColumn("pii_kinds", replacements).withColumns(results)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """The ASCII letters and digits of the mailbox are permuted; the domain stays."""
    mailbox = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat_ws("@", cipher.characters(mailbox, lower(domain)), domain)


def _pseudonymize_secret(value: Column, cipher: FeistelCipher) -> Column:
    return _transform_after_prefix(
        value,
        _SECRET_PREFIX_PATTERN,
        lambda rest: cipher.characters(rest, lit("secret")),
    )


def _iban_pattern() -> str:
    """An IBAN of its country's length or, failing that, of any length."""
    known = "|".join(
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    other = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{known}|{other}){_END_BOUNDARY_PATTERN}"


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """The country stays, and the two check digits are worked out anew."""
    compact = replace(value, lit(" "))
    country = substring(compact, 1, 2)
    account = substr(compact, lit(5))

    def checked(account: Column) -> Column:
        characters = split(concat(account, country, lit("00")), "")
        numbers = transform(characters, lambda each: conv(each, 36, 10).cast("int"))
        rest = aggregate(
            numbers,
            lit(0),
            lambda rest, n: (rest * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return concat(country, format_string("%02d", 98 - rest), account)

    pseudonym = let(cipher.characters(account, lit("iban")), checked)
    return when(checked(account) == compact, _format_like(value, pseudonym))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """The digit of the network stays, and the Luhn check digit is worked out anew."""
    digits = _extract_digits(value)
    network = substring(digits, 1, 1)
    account = substr(digits, lit(2), F.length(digits) - 2)

    def checked(account: Column) -> Column:
        backwards = split(reverse(concat(network, account)), "").cast("array<int>")
        doubled = transform(
            backwards, lambda digit, position: digit * (2 - position % 2)
        )
        total = aggregate(
            doubled, lit(0), lambda t, n: t + when(n > 9, n - 9).otherwise(n)
        )
        return concat(network, account, pmod(-total, lit(10)).cast("string"))

    pseudonym = let(cipher.characters(account, lit("card")), checked)
    return when(checked(account) == digits, _format_like(value, pseudonym))


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """No part may be zero, and the area is neither 666 nor above 899."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    pseudonym = let(
        cipher.numbers(ranks, (898, 99, 9999), lit("ssn")),
        lambda n: format_string(
            "%03d-%02d-%04d", n[0] + 1 + (n[0] >= 665).cast("int"), n[1] + 1, n[2] + 1
        ),
    )
    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), pseudonym
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """The country code stays; a number gets the same digits however it is laid out."""
    country_code = r"\+(?:1|\d{1,3}(?=\D)|\d\d)"
    return _transform_after_prefix(
        value,
        country_code,
        lambda rest: _format_like(
            rest, cipher.characters(_extract_digits(rest), lit("phone"))
        ),
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Each of the four numbers stays below 256 and keeps its count of digits."""
    numbers = split(value, r"\.").cast("array<int>")
    lowest = transform(
        numbers, lambda n: when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radixes = transform(
        numbers, lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    ranks = zip_with(numbers, lowest, lambda n, low: n - low)
    moved = zip_with(
        cipher.numbers(ranks, radixes, lit("ip")), lowest, lambda n, low: n + low
    )
    return when(array_max(numbers) < 256, array_join(moved.cast("array<string>"), "."))


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """A day becomes the same other day in whichever format it is written."""
    _, low_radix = _DAY_RADIXES

    def by_format(convert: Callable[[str], Column]) -> Column:
        formats = _DATE_FORMATS.items()
        return coalesce(
            *(when(value.rlike(shape), convert(form)) for shape, form in formats)
        )

    def permuted(number: Column) -> Column:
        digits = array(floor(number / low_radix), number % low_radix)
        moved = cipher.numbers(digits, _DAY_RADIXES, lit("date"))
        days = let(moved, lambda n: n[0] * low_radix + n[1]).cast("int")
        return when(number.isNotNull(), date_add(lit(_MIN_DATE), days))

    day = by_format(lambda form: try_to_date(value, form))
    moved_day = let(datediff(day, lit(_MIN_DATE)), permuted)
    return let(
        moved_day, lambda moved: by_format(lambda form: date_format(moved, form))
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _transform_after_prefix(
    value: Column, pattern: str, change: Callable[[Column], Column]
) -> Column:
    """The value with ``change`` applied to what follows a leading match of the pattern, if any."""
    lead = rf"\A(?:{pattern})"
    return concat(
        regexp_extract(value, lead, 0), change(regexp_replace(value, lead, ""))
    )


def _format_like(model: Column, characters: Column) -> Column:
    """The characters in the places of the model's digits and letters, between its separators."""
    separators = split(model, "[A-Z0-9]")
    pairs = zip_with(
        separators, split(characters, ""), lambda a, b: concat_ws("", a, b)
    )
    return array_join(pairs, "")


PII_TYPES = [
    PiiType(
        "email",
        r"[\w.%+\p{L}-]{1,64}+@(?:[\p{L}0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiType(
        "secret",
        rf"(?:{_SECRET_PREFIX_PATTERN})[\w+/!#$%*-]{{8,}}+",
        _pseudonymize_secret,
    ),
    PiiType("iban", _iban_pattern(), _pseudonymize_iban),
    PiiType(
        "card",
        rf"\d{{16}}{_END_BOUNDARY_PATTERN}|\d{{4}}(?:[ -]\d{{4}}){{3}}{_END_BOUNDARY_PATTERN}"
        rf"|[2-6]\d{{3}}(?:\d{{9,15}}|[ -]\d{{6}}[ -]\d{{5}}){_END_BOUNDARY_PATTERN}",
        _pseudonymize_card,
    ),
    PiiType("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY_PATTERN}", _pseudonymize_ssn),
    PiiType(
        "phone",
        rf"(?:\+1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}{_END_BOUNDARY_PATTERN}"
        rf"|\+[1-9](?:[ .()-]{{0,2}}\d){{7,14}}{_END_BOUNDARY_PATTERN}",
        _pseudonymize_phone,
    ),
    PiiType(
        "ip",
        rf"(?:(?:0|[1-9]\d{{0,2}})\.){{3}}(?:0|[1-9]\d{{0,2}}){_END_BOUNDARY_PATTERN}",
        _pseudonymize_ip_address,
    ),
    PiiType(
        "date",
        rf"(?:{'|'.join(_DATE_FORMATS)})(?:{_END_BOUNDARY_PATTERN}|(?=T\d\d:))",
        _pseudonymize_date,
    ),
]
