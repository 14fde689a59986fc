"""Edge-case rows to append to the sample tables. All are synthetic and deliberately malformed."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from region_risk.schemas import INPUT_SCHEMAS
from tests.building import (
    make_incident,
    make_workbook_row,
    make_reply,
    saturday,
    snapshot_name,
    make_workbook,
)

NAN, INFINITY = float("nan"), float("inf")
LATEST_SIGNAL_WEEK = saturday(8)

_WEEKS = [
    None,
    "",
    "2025-02-30",
    "2025-1-4",
    "2025-11-01 24:00:00",
    "2025",
    "2025-11-01Z",
]
_NUMBERS = [
    ".5",
    "5.",
    "+3",
    "-0",
    "1e1",
    "1e999",
    "1d",
    "0x10",
    "Infinity",
    "٣",
    "\u00a04\u3000",
]
_NAMES = ["Nor  land", "Nor\u00a0land", "Nor land", "NOR LAND", "\u2003Nor land\n"]
_NAMES += ["NA", "\u00a0", "?!"]
_BODIES = [
    None,
    "",
    "null",
    '"text"',
    '{"timeline": [{"value": 3}]} and more',
    '{"timeline": [{"value": 3}]}]',
    '{"timeline": []}, {"timeline": []}',
    '\n {"timeline": [{"value": "\u00a0+7 "}, {"value": -2.7}, {"value": false}, {"value": 1e2}]} ',
    '{"timeline": [[{"data": []}], {"data": [{"value": 5}]}, {"value": {"value": 1}}]}',
    '{"timeline": [{"data": {"value": 4}}, {"data": [{"value": "1e1"}, {"value": true}]}]}',
    '{"Timeline": [{"value": 9}]}',
]
_TEXTS = [
    None,
    "",
    "ARMED\n-\tGROUP in nor-land; air-strike near NA",
    "unarmed group, Strike9, protests, strike\u0301 in Nor land",
    "calm " * 20_000 + "until a riot in Nor land",
    "riot in Nor",
]

EDGE_CASE_ROWS = {
    "incidents": [
        *(make_incident(week) for week in _WEEKS),
        *(
            make_incident(saturday(n - 2), text, text)
            for n, text in enumerate(_NUMBERS)
        ),
        *(
            make_incident(
                saturday(week), n, 3 * n, country=name, centroid_latitude=str(n)
            )
            for n, name in enumerate(_NAMES)
            for week in (7, 8, 9)
        ),
        make_incident(
            "\t2025-12-22T09:30:00\u00a0", admin1='Odd, "quoted" | barred\r\nname'
        ),
        make_incident(LATEST_SIGNAL_WEEK, admin1='Odd, "quoted" | barred\r\nname'),
        make_incident(
            LATEST_SIGNAL_WEEK, -1, 4, admin1="Void", population_exposure="-1"
        ),
        make_incident(LATEST_SIGNAL_WEEK, admin1="Half", centroid_longitude=None),
        make_incident(saturday(9), admin1=None),
    ],
    "workbooks": [
        make_workbook_row(
            "raw",
            snapshot_name("", "2026-01-03"),
            make_workbook([make_incident(saturday(9))]),
        ),
        make_workbook_row(
            "raw", snapshot_name("up_to-2020-01-04 x", "2026-01-03"), b""
        ),
        make_workbook_row(
            "raw",
            snapshot_name("Twice", snapshot_name("2026-02-30", "2026-01-03")),
            b"PK",
        ),
        make_workbook_row(
            "staging", snapshot_name("a/b:c", "line\nbreak"), b"no archive"
        ),
        make_workbook_row(
            "spare", "notes up_to-2025-12-27.xlsx.xlsx", make_workbook([])
        ),
    ],
    "signals": [
        (
            10**6 + 2,
            " Nor land",
            f"{LATEST_SIGNAL_WEEK} 00:00:00",
            30,
            "0",
            None,
            "-2.5",
        ),
        (10**6 + 1, "Nor land", str(LATEST_SIGNAL_WEEK), 7, "9", "9", "9"),
        (10**6 + 3, "Nor  land", str(LATEST_SIGNAL_WEEK), None, "nan", "1e2", "0"),
        (10**6 + 4, "\t", str(saturday(9)), 30, "1", "1", "1"),
        (10**6 + 5, "Norland", None, 30, "1", "1", "1"),
    ],
    "done_units": [
        (f"Nor land|{saturday(7)}|30d", True),
        (f"Nor land|{saturday(8)}|30d", None),
        (f"Nor land|{saturday(9)}|7d", True),
        ("no key at all", True),
    ],
    "topic_cache": [
        ("Nor land", saturday(9), 30, "violence", 0),
        ("Nor land", saturday(9), 7, "protest", 4),
        ("Nor land ", saturday(9), 30, "Protest", 4),
    ],
    "responses": [
        *(
            make_reply(10**6 + n, body, week=saturday(n))
            for n, body in enumerate(_BODIES)
        ),
        *[make_reply(10**6 + 50, 6, country="Nor\u00a0 land", week=LATEST_SIGNAL_WEEK)]
        * 3,
        make_reply(10**6 + 51, 8, country="Nor land", week=saturday(9)),
        make_reply(
            10**6 + 52,
            " " * 224 + "Query is\ninvalid",
            content_type=None,
            topic="protest",
        ),
        make_reply(
            10**6 + 53,
            " " * 225 + "query is invalid",
            content_type="text/html",
            topic="other",
        ),
        make_reply(
            10**6 + 54, 5, country=None, topic=None, week=None, http_status=None
        ),
    ],
    "articles": [
        *((10**6 + n, datetime(2025, 12, 4), text) for n, text in enumerate(_TEXTS)),
        *[(10**6 + 50, datetime(2026, 1, 2, 23, 59, 59), "Gunfire in Nor land")] * 3,
        (10**6 + 51, datetime(2026, 1, 3), "Gunfire in Nor land"),
        (10**6 + 52, None, "Gunfire in Nor land"),
        (10**6 + 53, datetime(1969, 12, 30, 12), "Gunfire in the Isles of Norland"),
    ],
    "forecast_scores": [
        (10**6, " Nor land", "Coast\u00a0", saturday(9), [0.1, 0.1, 0.1, 1.3]),
        (10**6 + 1, "Nor land", "Coast", saturday(9), [0.1, INFINITY, 0.1, 0.1]),
        (10**6 + 2, "NOR LAND", "Coast", saturday(9), [-0.3, -0.2, -0.2, -0.4]),
        (10**6 + 3, "NA", "Coast", saturday(9), [0.1, 0.1, 0.4125, 0.1]),
        (10**6 + 4, "Nor  land", "Coast", saturday(9), [0.1, 0.1, 0.4135, 0.1]),
        (10**6 + 5, "NA", " ", date(2030, 1, 5), [0.1, 0.1, 0.7, 0.1]),
    ],
    "holdout_scores": [
        (10**6, "only severe", 3, [0.0, 0.0, 0.0, 0.3]),
        (10**6 + 1, "only severe", 3, [0.5, 0.5, 0.0, -0.5]),
        (10**6 + 2, "no case", 3, [0.1, None, 0.1, 0.1]),
        (10**6 + 3, "no case", 4, [0.1, 0.1, 0.1, 0.1]),
        (10**6 + 4, "no case", 0, [0.1, 0.1, NAN, 0.1]),
        (10**6 + 5, "no case", 0, [0.1, 0.1, 0.1, 0.1, 0.6]),
    ],
    "country_aliases": [
        ("Norland", "Isles of Norland"),
        ("Norland", "--"),
        ("Nowhere", "calm"),
    ],
    "country_renames": [("Nor  land", "Nor land"), ("Nor land", "Norland")],
}


def write_with_edge_cases(source_dir, target_dir):
    """Copy every input table from `source_dir` to `target_dir`, appending its edge-case rows."""
    for name in INPUT_SCHEMAS:
        sample = pq.read_table(f"{source_dir}/{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(sample.column_names, row))
            for row in EDGE_CASE_ROWS[name]
        ]
        extended = pa.concat_tables(
            [sample, pa.Table.from_pylist(records, sample.schema)]
        )
        pq.write_table(extended, f"{target_dir}/{name}.parquet")
