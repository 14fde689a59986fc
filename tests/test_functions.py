"""Test column functions against hand-computed values. The malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from region_risk.functions import severity, text, values
from region_risk.functions.timelines import parse_response, timeline_total


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, table, setting):
    setting("spark.sql.ansi.enabled", request.param)

    def assert_outputs(column_fn, expected, input_type="string"):
        df = table(f"given {input_type}", [(value,) for value in expected]).repartition(
            1
        )
        assert dict(df.select("given", column_fn(col("given"))).collect()) == expected

    return assert_outputs


def test_trimmed_strips_unicode_whitespace(check):
    check(
        text.trimmed,
        {
            "a": "a",
            "\u00a0A  b\t": "A  b",
            "\u3000é\u2028": "é",
            "~x~": "~x~",
            "\u200bx": "\u200bx",
        }
        | {"a\nb\n": "a\nb", "NA": "NA", " \u00a0\n": None, "": None, None: None},
    )


def test_collapsed_normalizes_whitespace_to_single_spaces(check):
    check(
        text.collapsed,
        {
            "A b": "A b",
            "\u00a0A  b\t": "A b",
            "a\tb": "a b",
            "a \u00a0\nb": "a b",
            " ": None,
        }
        | {"w " * 50_000: "w " * 49_999 + "w"},
    )


def test_words_tokenizes_runs_of_letters_marks_and_digits(check):
    check(
        text.words,
        {
            "Côte d'Or_9!": ["côte", "d", "or", "9"],
            "e\u0301X": ["e\u0301x"],
            "--": [],
            None: None,
        }
        | {"ΟΔΟΣ οδος": ["οδοσ", "οδοσ"]},
    )


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {
        "3": 3,
        "3.0": 3,
        ".5": 0.5,
        "-2": -2,
        "+3": 3,
        "007": 7,
        "1e1": 10,
        "\u00a02 ": 2,
    }
    invalid = [
        "1,000",
        "nan",
        "inf",
        "1e999",
        "9" * 400,
        "1d",
        "0x1p3",
        "1 2",
        ".",
        "-",
        "",
        "٣",
        None,
    ]
    check(values.parse_number, valid | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_complete_dates(check):
    expected_date = date(2026, 1, 3)
    valid = dict.fromkeys(
        ["2026-01-03", " 2026-01-03\t", "2026-01-03T23:59:59"], expected_date
    )
    invalid = [
        "2025-02-29",
        "2026-1-3",
        "2026",
        "2026-01-03 10:00",
        "2026-01-03 25:00:00",
    ]
    invalid += ["0000-01-01", "2026-01-03\nx", "soon", None]
    check(values.parse_date, valid | dict.fromkeys(invalid))


def test_parse_day_serial_uses_excel_epoch(check):
    check(
        values.parse_day_serial,
        {
            "46025": date(2026, 1, 3),
            "46025.99": date(2026, 1, 3),
            "0": date(1899, 12, 30),
        }
        | {"2958466": None, "1e30": None, "x": None},
    )


def test_short_decimal_rounds_half_to_even(check):
    expected = {
        0.0: "0",
        0.5: "0.5",
        1.0: "1",
        0.4125: "0.412",
        0.4135: "0.414",
        0.0001: "0",
    }
    check(values.short_decimal, expected, "double")


def test_fatalities_outside_lower_bands_map_to_high(check):
    expected = {
        0.0: 0,
        1.0: 1,
        5.0: 1,
        6.0: 2,
        20.0: 2,
        21.0: 3,
        -1.0: 3,
        0.5: 3,
        5.5: 3,
    }
    check(severity.band_of, expected | {None: None}, "double")


def test_unknown_bands_map_to_null_or_numeric_label(check):
    check(
        severity.label_of, {0: "none", 3: "high", 4: None, -1: None, None: None}, "int"
    )
    check(
        lambda band: severity.label_of(band, keep_unknown=True),
        {1: "low", 7: "7"},
        "int",
    )
    check(severity.band_of_label, {"none": 0, "high": 3, "dire": None, None: None})


def test_timeline_total_skips_invalid_points_and_is_null_for_malformed_json(check):
    nested_json = '{"timeline":[{"data":[{"value":2.9},{"value":"3"},{"value":"2.9"},{"value":null}]}]}'
    check(
        lambda body: timeline_total(parse_response(body)),
        {
            nested_json: 5,
            '{"timeline":[{"value":4},7,{"value":true},{"value":-2.7},{"Value":9}]}': 3,
            '{"timeline":[{"data":null,"value":4},{"data":[{"value":1},{"value":[2]}]}]}': 1,
            '{"timeline":{"value":4}}': 0,
            "{}": 0,
            "null": 0,
        }
        | dict.fromkeys(
            ["{} x", "{}]", '{},"1"]', '{"timeline":[', "{'a':1}", "", None]
        ),
    )
