"""Parsers against plain Python, on thousands of made-up and deliberately corrupted inputs."""

import json
import math
import random
from datetime import datetime

import pytest
import regex
from pyspark.sql.functions import col

from region_risk.functions import text, values
from region_risk.functions.timelines import parse_response, timeline_total
from region_risk.sources.workbooks import get_file_statuses, parse_workbooks
from tests.building import make_workbook_row
from tests.plain_workbooks import load_snapshots

WHITESPACE_CHARS = [
    " ",
    "\t",
    "\n",
    "\r",
    "\x85",
    "\u00a0",
    "\u2009",
    "\u2028",
    "\u3000",
]


@pytest.fixture
def draw():
    return random.Random(13)


@pytest.fixture
def agree(table):
    def compare(function, in_python, texts):
        rows = table("given string", [(given,) for given in set(texts)]).repartition(2)
        found = dict(rows.select("given", function(col("given"))).collect())
        assert len(set(found.values())) > 10
        assert found == {given: in_python(given) for given in found}

    return compare


def trim(given):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", given)


def mutate(draw, given, pieces):
    start = draw.randint(0, len(given))
    return given[:start] + draw.choice(pieces) + given[start + draw.randint(0, 1) :]


def test_names(agree, draw):
    pieces = [*WHITESPACE_CHARS, "a", "~", "!", "\x7f", "\x1f", "é", "à", "\u200b", "🕊"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 5))) for _ in range(4000)]
    agree(text.trimmed, lambda given: trim(given) or None, texts)
    agree(
        text.collapsed,
        lambda t: regex.sub(r"\p{White_Space}+", " ", trim(t)) or None,
        texts,
    )


def test_numbers(agree, draw):
    def number(given):
        try:
            value = float(trim(given))
        except ValueError:
            return None
        return value if math.isfinite(value) else None

    pieces = [*"0179" * 3, *"+-..eEdfx,", "nan", "inf", " ", "\u00a0", "\x00"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 6))) for _ in range(8000)]
    agree(values.parse_number, number, texts)


def test_dates(agree, draw):
    def day(given):
        try:
            moment = datetime.fromisoformat(trim(given))
        except ValueError:
            return None
        plain = moment.replace(tzinfo=None, microsecond=0)
        spellings = str(plain.date()), plain.isoformat(" "), plain.isoformat("T")
        return plain.date() if trim(given) in spellings else None

    starts = ["2024-02-29", "2025-10-30 23:59:50", "0001-01-01T00:00:00"]
    pieces = [*"0123456789-:TZ+", "", *WHITESPACE_CHARS]
    agree(
        values.parse_date,
        day,
        [mutate(draw, draw.choice(starts), pieces) for _ in range(6000)],
    )


def test_timelines(agree, draw):
    def items(holder, key):
        found = holder.get(key) if isinstance(holder, dict) else None
        return found if isinstance(found, list) else []

    def volume(point):
        value = point.get("value") if isinstance(point, dict) else None
        if isinstance(value, str):
            return (
                int(trim(value)) if regex.fullmatch(r"[+-]?[0-9]+", trim(value)) else 0
            )
        return int(value) if isinstance(value, (int, float)) else 0

    def total(body):
        try:
            points = items(json.loads(body), "timeline")
        except ValueError:
            return None
        if points and isinstance(points[0], dict) and "data" in points[0]:
            points = [point for series in points for point in items(series, "data")]
        return sum(map(volume, points))

    scalars = [
        7,
        120,
        -3,
        2.9,
        -0.5,
        1e3,
        1e-7,
        True,
        False,
        None,
        "4",
        " -5\u00a0",
        "6.",
        "",
        [8],
    ]

    def element(depth):
        fields = {"value": draw.choice(scalars), "Value": 1}
        fields["data"] = (
            [element(0) for _ in range(3)] if depth else draw.choice(scalars)
        )
        chosen = {
            key: fields[key] for key in draw.sample(list(fields), draw.randint(1, 3))
        }
        return chosen if draw.random() < 0.9 else draw.choice(scalars)

    bodies = [
        json.dumps({"timeline": [element(1) for _ in range(2)]}) for _ in range(1500)
    ]
    damaged = [mutate(draw, body, [*'{}[],:"\\ 0', ""]) for body in bodies]
    agree(lambda body: timeline_total(parse_response(body)), total, bodies + damaged)


def test_no_damage_to_a_workbook_fails_the_job(table, small_tables, draw):
    good = min(load_snapshots(small_tables, "raw").values(), key=len)
    pieces = [bytes([value]) for value in (0, 1, 9, 12, 14, 99, 255)]
    files = [
        make_workbook_row("raw", f"{n}.xlsx", mutate(draw, good, pieces))
        for n in range(2000)
    ]
    checks = get_file_statuses(parse_workbooks(table("workbooks", files))).collect()
    assert len(checks) == len(files)
    assert {check.status for check in checks} == {"ok", "unreadable"}
