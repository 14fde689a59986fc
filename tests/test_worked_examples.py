"""Test the predefined queries on small synthetic datasets against hand-computed results."""

from datetime import date

from region_risk.plans import (
    dashboard,
    evaluation,
    features,
    forecasts,
    incidents,
    merge,
    quality,
    signals,
    workbooks,
)
from tests.building import (
    make_incident,
    make_workbook_row,
    make_reply,
    saturday,
    signal,
)
from tests.comparing import assert_rows_equal

WEEKS = [saturday(n) for n in range(20)]
NONE = [0.7, 0.1, 0.1, 0.1]
LOW = [0.1, 0.7, 0.1, 0.1]
HIGH = [0.1, 0.1, 0.1, 0.7]

# (actual, predicted) labels: (0, 0) twice (once by tie-break), (0, 1), (1, 1), (3, 1) and (3, 3).
VALID_CASES = [
    (0, NONE),
    (0, [0.4, 0.4, 0.1, 0.1]),
    (0, LOW),
    (1, LOW),
    (3, LOW),
    (3, HIGH),
]
INVALID_CASES = [
    (None, LOW),
    (-1, LOW),
    (2, [0.5, 0.5]),
    (2, [None, 0.1, 0.1, 0.1]),
    (2, None),
]
HOLDOUT = [(n, "a", *case) for n, case in enumerate(VALID_CASES + INVALID_CASES)] + [
    (99, "b", -1, LOW)
]


def make_fatality_rows(admin1, *fatalities, **overrides):
    """Build weekly incident rows for one province, starting at WEEKS[0]; None skips a week."""
    weekly_fatalities = [
        (week, count) for week, count in zip(WEEKS, fatalities) if count is not None
    ]
    return [
        make_incident(week, 1, count, admin1=admin1, **overrides)
        for week, count in weekly_fatalities
    ]


def logged(n_weeks):
    return [signal(n, week) for n, week in enumerate(WEEKS[:n_weeks])]


def make_score_rows(*rows):
    return [(n, "Norland", *row) for n, row in enumerate(rows)]


def test_confusion_matrix(answer):
    counts = {(0, 0): 2, (0, 1): 1, (1, 1): 1, (3, 1): 1, (3, 3): 1}
    expected = [("a", a, p, counts.get((a, p), 0)) for a in range(4) for p in range(4)]
    assert_rows_equal(
        answer(evaluation.confusion_matrix, holdout_scores=HOLDOUT), expected
    )


def test_classification_report(answer):
    expected = [
        ("a", "none", 1.0, 2 / 3, 4 / 5, 3),
        ("a", "low", 1 / 3, 1.0, 1 / 2, 1),
        ("a", "medium", 0.0, 0.0, 0.0, 0),
        ("a", "high", 1.0, 1 / 2, 2 / 3, 2),
        ("a", "accuracy", 4 / 6, 4 / 6, 4 / 6, 6),
        ("a", "macro avg", 7 / 12, 13 / 24, 59 / 120, 6),
        ("a", "weighted avg", 8 / 9, 4 / 6, 127 / 180, 6),
    ]
    assert_rows_equal(
        answer(evaluation.classification_report, holdout_scores=HOLDOUT), expected
    )


# Training set: the first four weeks (six 'none', two 'high'). Test set: the fifth ('low', 'none').
LABELLED_ROWS = make_fatality_rows("A", 0, 0, 30, 0, 0, 2) + make_fatality_rows(
    "B", 0, 0, 0, 0, 21, 0
)


def test_balanced_class_weights(answer):
    weights_df = answer(
        features.balanced_class_weights, incidents=LABELLED_ROWS, signals=logged(6)
    )
    high_keys = [("A", WEEKS[1]), ("B", WEEKS[3])]
    keys = [(admin1, week) for admin1 in "AB" for week in WEEKS[:4]]
    expected = [
        (*key, 3, 2.0) if key in high_keys else (*key, 0, 2 / 3) for key in keys
    ]
    assert_rows_equal(weights_df.drop("country"), expected)


def test_label_distribution(answer):
    assert_rows_equal(
        answer(features.label_distribution, incidents=LABELLED_ROWS, signals=logged(6)),
        [
            ("train", 0, "none", 6, 0.75),
            ("train", 3, "high", 2, 0.25),
            ("test", 0, "none", 1, 0.5),
            ("test", 1, "low", 1, 0.5),
        ],
    )


def test_split_by_position(answer):
    rows = (
        make_fatality_rows("É", 0, 0, 0, 0)
        + make_fatality_rows("a", 0, 0)
        + make_fatality_rows("Z", 0, 0, 0)
        + make_fatality_rows("lone", 0)
    )
    assert_rows_equal(
        answer(features.split_by_position, incidents=rows).drop("country"),
        [
            ("Z", WEEKS[0], 1, "train"),
            ("Z", WEEKS[1], 2, "train"),
            ("a", WEEKS[0], 3, "train"),
            ("É", WEEKS[0], 4, "train"),
            ("É", WEEKS[1], 5, "test"),
            ("É", WEEKS[2], 6, "test"),
        ],
    )


def test_merge_with_renames(answer):
    merged_df = answer(
        merge.merge_with_renames,
        incidents=[
            make_incident(WEEKS[0], country=name)
            for name in ("Old", " Older ", "Mid", "old")
        ],
        signals=[
            signal(n, WEEKS[0], 10 * n, c)
            for n, c in enumerate(["Older", "Old", "New"], 1)
        ],
        country_renames=[("Old", "Mid"), ("Older", "Mid"), ("Mid", "New")],
    )
    assert_rows_equal(
        merged_df.select("source_country", "country", "gdelt_violence_count_30d"),
        [
            ("Old", "Mid", 20),
            ("Older", "Mid", 20),
            ("Mid", "New", 30),
            ("old", "old", None),
        ],
    )


def test_suggest_country_renames(answer):
    names = ["Côte Verte", "Côte Verte", "COTE  VERTE", "Côte Verde"]
    rows = [make_incident(week, country=name) for week, name in zip(WEEKS, names)]
    signal_rows = [signal(1, WEEKS[0], country="cote-verte")]
    assert_rows_equal(
        answer(merge.suggest_country_renames, incidents=rows, signals=signal_rows),
        [("COTE  VERTE", "Côte Verte", 1), ("cote-verte", "Côte Verte", 1)],
    )


def test_duplicate_signal_keys(answer):
    keys = [("b", WEEKS[0])] * 2 + [
        (" b", f"{WEEKS[0]} 10:00:00"),
        ("a", WEEKS[0]),
        ("", WEEKS[0]),
        ("", WEEKS[0]),
    ]
    keys += [("B", week) for week in WEEKS[:16]] * 2
    signal_rows = [
        signal(n, week, country=country) for n, (country, week) in enumerate(keys)
    ]
    expected = [(1, "b", WEEKS[0], 3)] + [(n + 2, "B", WEEKS[n], 2) for n in range(14)]
    assert_rows_equal(
        answer(signals.duplicate_signal_keys, signals=signal_rows), expected
    )


def test_classify_responses(answer):
    html_fields = {"content_type": "text/html"}
    parentheses_error = "Parentheses may only be used around OR'd statements"
    cases = [
        (make_reply(1, 5, http_status=None), "no_reply", True),
        (make_reply(2, 5, http_status=429), "throttled", True),
        (make_reply(3, 5, http_status=400), "http_error", False),
        (make_reply(4, "[]", content_type="Text/JSON", http_status=399), "ok", False),
        (make_reply(5, '{"timeline": ['), "bad_json", True),
        (make_reply(6, "query is invalid"), "bad_json", True),
        (
            make_reply(7, "The specified phrase is\ntoo short", **html_fields),
            "rejected",
            False,
        ),
        (
            make_reply(
                8, "Boolean OR's may only appear inside of a () clause", **html_fields
            ),
            "rejected",
            False,
        ),
        (make_reply(9, parentheses_error, **html_fields), "rejected", False),
        (
            make_reply(10, "x" * 224 + "query is invalid", **html_fields),
            "rejected",
            False,
        ),
        (
            make_reply(11, "x" * 225 + "query is invalid", **html_fields),
            "not_json",
            True,
        ),
        (make_reply(12, None, content_type=None), "not_json", True),
    ]
    response_rows = [row for row, *_ in cases] * 2
    expected = [(row["response_id"], *classification) for row, *classification in cases]
    assert_rows_equal(
        answer(signals.classify_responses, responses=response_rows), expected
    )


def test_signal_state_audit(answer):
    audit_df = answer(
        signals.signal_state_audit,
        signals=[
            signal(1, WEEKS[0], country="In  Order"),
            signal(2, WEEKS[0], country="Logged"),
            signal(3, WEEKS[0], country="Short", window_days=7),
        ],
        done_units=[
            ("In Order|2025-11-01|30d", True),
            ("Flagged|2025-11-01|30d", True),
            ("Logged|2025-11-01|30d", False),
            ("Short|2025-11-01|7d", True),
        ],
        topic_cache=[
            *(
                ("In Order", WEEKS[0], 30, topic, 0)
                for topic in ("violence", "protest", "rebellion")
            ),
            *(("Cached", WEEKS[0], 30, topic, 1) for topic in ("violence", "floods")),
        ],
    )
    expected = [
        ("Logged|2025-11-01|30d", True, False, 0),
        ("Flagged|2025-11-01|30d", False, True, 0),
        ("Cached|2025-11-01|30d", False, False, 1),
    ]
    assert_rows_equal(audit_df, expected)


def test_severity_transitions(answer):
    rows = make_fatality_rows("A", 0, 0, None, 5, 5.5, 20) + make_fatality_rows(
        "B", 0, 0
    )
    transitions = {
        (0, 0): (2, 2 / 3),
        (0, 1): (1, 1 / 3),
        (1, 3): (1, 1.0),
        (3, 2): (1, 1.0),
    }
    expected = [
        (a, b, *transitions.get((a, b), (0, 0.0))) for a in range(4) for b in range(4)
    ]
    assert_rows_equal(answer(incidents.severity_transitions, incidents=rows), expected)


def test_point_in_time_features(answer):
    def make_delivery(week, fatalities, day, **overrides):
        return make_incident(
            WEEKS[week], 1, fatalities, delivered_on=date(2026, 2, day), **overrides
        )

    # Late-arriving data: week 3 is delivered on the 20th, and a second week 0 row on the 5th.
    rows = [make_delivery(week, 10**week, week + 1) for week in (0, 1, 2, 4, 5, 6)]
    rows += [
        make_delivery(3, 1000, 20),
        make_delivery(0, 2, 5, population_exposure="900"),
    ]
    features_df = answer(incidents.point_in_time_features, incidents=rows).drop(
        "country", "admin1"
    )
    assert_rows_equal(
        features_df,
        [
            (WEEKS[0], date(2026, 2, 1), 1, 1, 100, 0, 0, 3, 2),
            (WEEKS[1], date(2026, 2, 2), 1, 10, 100, 1, 1, 10, 3),
            (WEEKS[2], date(2026, 2, 3), 1, 100, 100, 2, 11, 100, 3),
            (WEEKS[3], date(2026, 2, 20), 1, 1000, 100, 4, 113, 1000, 3),
            (WEEKS[4], date(2026, 2, 5), 1, 10_000, 100, 4, 113, 10_000, 3),
            (WEEKS[5], date(2026, 2, 6), 1, 100_000, 100, 5, 10_113, 100_000, 3),
            (
                WEEKS[6],
                date(2026, 2, 7),
                1,
                1_000_000,
                100,
                4,
                110_110,
                1_000_000,
                None,
            ),
        ],
    )


def test_incident_quality_report(answer):
    rows = [
        make_incident("soon", "bad", admin1=None),
        make_incident(WEEKS[0], "bad", country=" "),
        make_incident(WEEKS[0], "1,000", "nan", centroid_longitude=None),
        make_incident(WEEKS[0], "x", -2.5, population_exposure=None),
        *[make_incident(WEEKS[0], source_region="South")] * 2,
    ]
    expected = [("North", 4, 1, 1, 2, 2, 1, 1, 1), ("South", 2, 0, 0, 2, 0, 0, 0, 0)]
    assert_rows_equal(answer(quality.incident_quality_report, incidents=rows), expected)


def test_delivery_lag_report(answer):
    deliveries = [(1, 1), (7, 2), (8, 4), (29, 8)]
    rows = [
        make_incident(WEEKS[0], 1, fatalities, delivered_on=date(2025, 11, day))
        for day, fatalities in deliveries
    ]
    expected = [
        ("North", 0, 2, 3, 0.5),
        ("North", 1, 1, 4, 0.75),
        ("North", 4, 1, 8, 1.0),
    ]
    assert_rows_equal(
        answer(quality.delivery_lag_report, incidents=[*rows, make_incident("soon")]),
        expected,
    )


def test_target_gap_report(answer):
    rows = make_fatality_rows("A", 0, 30, 1, None, None, 40) + make_fatality_rows(
        "B", 50
    )
    assert_rows_equal(
        answer(quality.target_gap_report, incidents=rows), [(1, 2, 1), (3, 1, 1)]
    )


def test_forecast_from_probabilities(answer):
    score_rows = make_score_rows(
        ("Tie", WEEKS[0], [0.4, 0.4, 0.1, 0.1]),
        ("Again", WEEKS[0], HIGH),
        (" Again\t", WEEKS[0], [0.0, -1.0, 1.5, 0.2]),
        ("Again", WEEKS[0], [float("nan"), 0.1, 0.1, 0.1]),
        (" ", WEEKS[0], HIGH),
        ("Undated", None, HIGH),
    )
    assert_rows_equal(
        answer(forecasts.forecast_from_probabilities, forecast_scores=score_rows).drop(
            "country"
        ),
        [("Tie", WEEKS[0], 0, "none", 0.4), ("Again", WEEKS[0], 2, "medium", 1.5)],
    )


def test_forecast_watchlist(answer):
    current_fatalities = {"b": 0, "Z": 20, "Sure": 1, "Low": 0, "Same": 5, "Past": 0}
    rows = [
        row
        for admin1, fatalities in current_fatalities.items()
        for row in make_fatality_rows(admin1, 0, fatalities)
    ]
    latest_scores = {
        "b": HIGH,
        "Z": HIGH,
        "Sure": [0, 0, 0, 0.9],
        "Low": LOW,
        "Same": LOW,
        "New": HIGH,
    }
    score_rows = make_score_rows(
        ("Past", WEEKS[0], HIGH),
        *((admin1, WEEKS[1], p) for admin1, p in latest_scores.items()),
    )
    watchlist_df = answer(
        forecasts.forecast_watchlist, incidents=rows, forecast_scores=score_rows
    )
    assert_rows_equal(
        watchlist_df.drop("country", "week"),
        [
            ("Sure", 1, 1, 3, 0.9, 1),
            ("Z", 20, 2, 3, 0.7, 2),
            ("b", 0, 0, 3, 0.7, 3),
            ("Low", 0, 0, 1, 0.7, 4),
        ],
    )


def test_forecast_backtest(answer):
    outcomes = {
        "Caught": (30, HIGH),
        "Missed": (30, LOW),
        "Alarm": (0, HIGH),
        "Calm": (0, NONE),
    }
    rows = [
        row
        for admin1, (fatalities, _) in outcomes.items()
        for row in make_fatality_rows(admin1, 0, fatalities)
    ]
    scores_with_actuals = [
        (admin1, WEEKS[0], probabilities)
        for admin1, (_, probabilities) in outcomes.items()
    ]
    score_rows = make_score_rows(
        *scores_with_actuals, ("Unknown", WEEKS[0], HIGH), ("Caught", WEEKS[1], HIGH)
    )
    assert_rows_equal(
        answer(forecasts.forecast_backtest, incidents=rows, forecast_scores=score_rows),
        [(WEEKS[0], 5, 4, 2, 2, 1, 1, 0.5), (WEEKS[1], 1, 0, 0, 0, 0, 0, None)],
    )


def test_escalation_episodes(answer):
    rows = make_fatality_rows("A", 21, 40, 40, None, 30, 20, 15) + make_fatality_rows(
        "B", 0, 50
    )
    rows.append(make_incident(date(2025, 12, 8), 1, 10, admin1="A"))
    score_rows = make_score_rows(
        ("A", WEEKS[3], HIGH), ("B", WEEKS[0], LOW), ("A", WEEKS[6], HIGH)
    )
    assert_rows_equal(
        answer(
            forecasts.escalation_episodes, incidents=rows, forecast_scores=score_rows
        ).drop("country"),
        [
            ("A", WEEKS[0], WEEKS[2], 3, 101, WEEKS[1], 40, False, None, None),
            ("A", WEEKS[4], WEEKS[4], 1, 30, WEEKS[4], 30, False, 3, True),
            ("A", WEEKS[6], WEEKS[6], 1, 25, WEEKS[6], 25, True, None, None),
            ("B", WEEKS[1], WEEKS[1], 1, 50, WEEKS[1], 50, False, 1, False),
        ],
    )


def test_dashboard_markers(answer):
    rows = make_fatality_rows("a|<b>", 0, 21, 6, 1, 0) + make_fatality_rows(
        "Nowhere", 0, centroid_latitude=None
    )
    styles = [
        (10, "#ef4444", "HIGH"),
        (8, "#f59e0b", "MEDIUM"),
        (6, "#3b82f6", "LOW"),
        (4, "#52525b", "NONE"),
        (4, "#52525b", "NA"),
    ]
    popup_prefix = "<b>NORLAND</b><br>A|<B><br><b>Risk:</b> "
    expected = [
        (week, "NORLAND|A|<B>", 1.5, 2.5, radius, color, popup_prefix + risk_label)
        for week, (radius, color, risk_label) in zip(WEEKS, styles)
    ]
    assert_rows_equal(
        answer(dashboard.dashboard_markers, incidents=rows, signals=logged(5)), expected
    )


def test_locate_regions(answer):
    rows = make_fatality_rows(
        "coast", 0, 0, centroid_latitude="1"
    ) + make_fatality_rows("Coast", 0, 0, centroid_latitude="2")
    rows += make_fatality_rows("East|West", 0, 0) + make_fatality_rows("Earlier", 0)
    regions_df = answer(dashboard.locate_regions, incidents=rows, signals=logged(2))
    assert_rows_equal(regions_df, [("NORLAND|COAST", "NORLAND", "COAST", 2, 2.5)])


def test_forecast_dashboard_view(answer):
    score_rows = make_score_rows(
        ("Coast", WEEKS[0], LOW),
        ("Coast", WEEKS[3], HIGH),
        ("Unplaced", WEEKS[5], HIGH),
    )
    assert_rows_equal(
        answer(
            dashboard.forecast_dashboard_view,
            incidents=make_fatality_rows("Coast", 0),
            forecast_scores=score_rows,
        ),
        [
            (1, WEEKS[0], False, "NORLAND", "COAST", "low", 1, 1.5, 2.5),
            (2, WEEKS[3], True, "NORLAND", "COAST", "high", 3, 1.5, 2.5),
        ],
    )


def test_workbook_manifest_applies_fallback_per_folder(answer):
    valid_date_name = "N_aggregated_data_up_to-2026-01-03.xlsx"
    invalid_date_name = "_aggregated_data_up_to-2026-02-30.xlsx"
    names_by_folder = {
        "raw": [valid_date_name, invalid_date_name, "stray.xlsx"],
        "manual": ["a.b.xlsx", "a.XLSX", "a.csv"],
    }
    workbook_rows = [
        make_workbook_row(folder, name, b"12")
        for folder in names_by_folder
        for name in names_by_folder[folder]
    ]
    assert_rows_equal(
        answer(workbooks.workbook_manifest, workbooks=workbook_rows),
        [
            ("raw", valid_date_name, 2, False, "N", date(2026, 1, 3)),
            ("raw", invalid_date_name, 2, False, "", None),
            ("manual", "a.b.xlsx", 2, True, "a.b", None),
        ],
    )
