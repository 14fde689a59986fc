"""Test that the built-in queries validate the stored schema of their input tables."""

import pyarrow as pa
import pytest

from region_risk.errors import MissingColumnsError
from region_risk.plans import incidents, merge, quality, signals, streams
from tests.building import make_arrow_table, make_incident, make_reply, saturday, signal
from tests.comparing import assert_rows_equal

COUNT_COLUMNS = [
    "gdelt_violence_count_30d",
    "gdelt_protest_count_30d",
    "gdelt_rebellion_count_30d",
]


@pytest.fixture
def raw(spark):
    return make_arrow_table("incidents", [make_incident(saturday(0), 2, 7)])


@pytest.fixture
def log(spark):
    return make_arrow_table("signals", [signal(1, saturday(0))])


@pytest.mark.parametrize(
    "query, column",
    [
        (incidents.clean_incidents, "fatalities"),
        (incidents.build_panel, "fatalities"),
        (streams.stream_weekly_rollup, "fatalities"),
        (incidents.upsert_panel_deliveries, "delivered_on"),
        (quality.incident_quality_report, "source_region"),
    ],
)
def test_missing_column_raises_instead_of_defaulting_to_zero(
    answer, raw, query, column
):
    with pytest.raises(MissingColumnsError, match=column):
        answer(query, incidents=raw.drop_columns(column))


def test_column_names_are_normalized_and_optional_columns_may_be_missing(answer, raw):
    unnormalized_table = raw.drop_columns(["notes", "delivered_on"]).rename_columns(
        {"fatalities": " Fatalities ", "week": "WEEK", "admin1": "admin1\t"}
    )
    assert_rows_equal(
        answer(incidents.clean_incidents, incidents=unnormalized_table).select(
            "fatalities"
        ),
        [(7,)],
    )
    rollup_df = answer(streams.stream_weekly_rollup, incidents=unnormalized_table)
    assert_rows_equal(
        rollup_df.select("admin1", "week", "total_fatalities"),
        [("Coast", saturday(0), 7)],
    )


def test_accepts_columns_stored_as_other_types(answer, raw):
    typed_table = raw.drop_columns(["week", "events"]).append_column(
        "week", pa.array([saturday(1)])
    )
    clean_df = answer(
        incidents.clean_incidents, incidents=typed_table.append_column("events", [[4]])
    )
    assert_rows_equal(clean_df.select("week", "events"), [(saturday(1), 4)])


@pytest.mark.parametrize(
    "query",
    [
        signals.dedupe_signals_keep_last,
        merge.merge_signals,
        streams.stream_signal_upsert,
    ],
)
def test_preserves_all_count_columns_and_requires_at_least_one(answer, raw, log, query):
    with pytest.raises(MissingColumnsError, match="gdelt_"):
        answer(query, incidents=raw, signals=log.drop_columns(COUNT_COLUMNS))
    modified_log = log.drop_columns(COUNT_COLUMNS[1]).append_column(
        " GDELT_floods", [["9"]]
    )
    row = answer(query, incidents=raw, signals=modified_log).first().asDict()
    counts = {name: count for name, count in row.items() if name.startswith("gdelt_")}
    assert counts == {COUNT_COLUMNS[0]: 1, COUNT_COLUMNS[2]: 3, "gdelt_floods": 9}


@pytest.mark.parametrize(
    "query, expected",
    [
        (signals.timeline_totals, (1, 4)),
        (signals.classify_responses, (1, "ok", False)),
        (
            signals.resolve_topic_counts,
            ("Norland", saturday(0), "violence", 0, "ok", 4),
        ),
    ],
)
def test_accepts_duplicate_json_keys_with_default_session_config(
    answer, setting, query, expected
):
    setting("spark.sql.variant.allowDuplicateKeys", "false")
    # The response is synthetic.
    responses = [make_reply(1, '{"q":1,"q":2,"timeline":[{"value":9,"value":4}]}')]
    assert_rows_equal(answer(query, responses=responses), [expected])
