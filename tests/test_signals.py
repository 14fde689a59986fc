"""Tests for response resolution, resumable signal ingestion, repairs and the merge.

The API responses are synthetic.
"""

import pytest
from pyspark.errors import SparkRuntimeException

from region_risk.errors import (
    MissingColumnsError,
    MissingInputError,
    NotEnoughDataError,
)
from region_risk.jobs import signals as jobs
from region_risk.jobs.merge import export_csv_files, merge_csv_files, merge_signals
from region_risk.operators import responses, signal_log, units
from region_risk.operators.escalation import compute_lead_correlation
from region_risk.schemas import SIGNAL_SCHEMA
from region_risk.sources.batches import BatchTable
from region_risk.sources.csv_log import read_csv_log, write_csv_log
from tests.building import make_reply, saturday, signal
from tests.comparing import assert_rows_equal

PANEL_SCHEMA = "country string, week date"
REJECTED_REPLY = {
    "body": "The specified phrase is too short.",
    "content_type": "text/html",
}


def test_topic_count_uses_first_non_rejected_query_candidate(table):
    response_rows = [
        make_reply(1, topic="second wording", **REJECTED_REPLY),
        make_reply(2, 9, topic="second wording", candidate=1),
        make_reply(3, "error", topic="failure", http_status=500),
        make_reply(4, 9, topic="failure", candidate=1),
        make_reply(6, 4, topic="retry"),
        make_reply(5, "slow down", topic="retry", http_status=429),
        make_reply(7, topic="refusal", **REJECTED_REPLY),
    ]
    assert_rows_equal(
        responses.resolve_topic_counts(table("responses", response_rows)).drop(
            "country", "week"
        ),
        [
            ("second wording", 1, "ok", 9),
            ("failure", 0, "failed", 0),
            ("retry", 0, "ok", 4),
            ("refusal", None, "rejected", 0),
        ],
    )


def test_work_unit_includes_key_and_window_bounds(table):
    units_df = units.build_recent_units(table(PANEL_SCHEMA, [("Norland", saturday(9))]))
    bounds = "20251204000000", "20260103000000"
    assert_rows_equal(
        units_df, [("Norland", saturday(9), 30, "Norland|2026-01-03|30d", *bounds)]
    )


@pytest.fixture
def store(workspace, table):
    return jobs.SignalStore(workspace).adopt(
        table("signals", [(40, "Norland", str(saturday(0)), 30, "0", "2", "0")]),
        table("done_units", [(f"Norland|{saturday(2)}|30d", True)]),
        table("topic_cache", [("Norland", saturday(0), 30, "protest", 0)]),
    )


@pytest.fixture
def sources(table):
    panel_df = table(PANEL_SCHEMA, [("Norland", saturday(n)) for n in range(3)])
    response_rows = [
        make_reply(1, 7),
        make_reply(2, 8, topic="protest"),
        make_reply(3, 5, week=saturday(1)),
    ]
    return panel_df, table("responses", response_rows)


FIRST = ("Norland", saturday(0), 30, 7, 0, 0)
SECOND = ("Norland", saturday(1), 30, 5, 0, 0)


def assert_complete(store):
    log_rows = store.log.history().orderBy("seq").collect()
    assert [(row.week, row.gdelt_violence_count_30d) for row in log_rows] == [
        ("2025-11-01", "0"),
        ("2025-11-01", "7"),
        ("2025-11-08", "5"),
    ]
    assert len({row.seq for row in log_rows}) == 3
    assert (store.cache.history().count(), store.done.history().count()) == (6, 3)


def test_ingest_runs_in_chunks_and_is_idempotent(store, sources):
    appended_df, metrics = jobs.ingest_signals(
        store, *sources, chunk_size=1, max_chunks=1
    )
    assert_rows_equal(appended_df, [FIRST])
    assert metrics == {"n_appended": 1, "n_left": 1}
    assert_rows_equal(jobs.ingest_signals(store, *sources).rows, [SECOND])
    assert jobs.ingest_signals(store, *sources).rows.isEmpty()
    assert_complete(store)


@pytest.mark.parametrize("stopped_before", ["log", "done"])
def test_failure_between_writes_causes_no_data_loss_or_duplicates(
    store, sources, monkeypatch, stopped_before
):
    original_write = BatchTable.write

    def write_or_fail(self, *args):
        if self == getattr(store, stopped_before):
            raise InterruptedError
        return original_write(self, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", write_or_fail)
        jobs.ingest_signals(store, *sources, chunk_size=1)
    jobs.ingest_signals(store, *sources, chunk_size=1)
    assert_complete(store)


@pytest.mark.parametrize(
    "adopted", [{}, {"done": "done_units"}, {"log": "signals"}], ids=str
)
def test_ingest_is_idempotent_regardless_of_imported_tables(
    workspace, table, sources, adopted
):
    existing_tables = {role: table(name, []) for role, name in adopted.items()}
    store = jobs.SignalStore(workspace).adopt(**existing_tables)
    assert jobs.ingest_signals(store, *sources).figures["n_appended"] == 3
    assert jobs.ingest_signals(store, *sources).figures["n_appended"] == 0


def test_ingest_raises_on_empty_panel(workspace, table):
    with pytest.raises(NotEnoughDataError):
        jobs.ingest_signals(
            jobs.SignalStore(workspace), table(PANEL_SCHEMA, []), table("responses", [])
        )


@pytest.mark.parametrize("broadcast_limit", [0, responses.MAX_BROADCAST_ROWS])
def test_topic_cache_update_is_idempotent(store, sources, monkeypatch, broadcast_limit):
    monkeypatch.setattr(responses, "MAX_BROADCAST_ROWS", broadcast_limit)
    assert jobs.update_topic_cache(store, *sources).figures == {"n_added": 5}
    assert jobs.update_topic_cache(store, *sources).figures == {"n_added": 0}
    assert store.cache.batches() == [0, 1]
    assert_rows_equal(units.pivot_topics(store.cache.history()), [FIRST, SECOND])


def test_repair_updates_only_zero_counts_and_is_idempotent(store, sources):
    repaired_row = ("Norland", saturday(0), 7, 2, 0)
    assert_rows_equal(
        jobs.repair_zero_signals(store, sources[1]).rows, [(*repaired_row, 1)]
    )
    assert jobs.repair_zero_signals(store, sources[1]).rows.isEmpty()
    assert store.log.history().count() == 2
    assert_rows_equal(
        signal_log.deduplicate_keep_last(signal_log.clean_signals(store.log.history())),
        [repaired_row],
    )


def get_current_signals(store):
    return signal_log.deduplicate_keep_last(
        signal_log.clean_signals(store.log.history())
    )


def test_late_arriving_external_rows_are_imported_once(
    workspace, table, store, sources
):
    jobs.ingest_signals(store, *sources, chunk_size=1, max_chunks=1)
    log_df = table("signals", [signal(40, saturday(0), 0), signal(41, saturday(0), 99)])
    done_df = table(
        "done_units", [(f"Norland|{saturday(n)}|30d", True) for n in (1, 2)]
    )
    cache_df = table(
        "topic_cache", [("Norland", saturday(n), 30, "protest", 6) for n in (0, 5)]
    )
    for _ in range(2):
        store = jobs.SignalStore(workspace).adopt(log_df, done_df, cache_df)
    assert_rows_equal(get_current_signals(store), [("Norland", saturday(0), 99, 2, 3)])
    assert [
        batch_table.history().count()
        for batch_table in (store.log, store.done, store.cache)
    ] == [3, 3, 4]
    assert jobs.ingest_signals(store, *sources).rows.isEmpty()


def test_new_topic_is_backfilled_once_and_included_in_later_runs(
    workspace, table, store, sources
):
    panel_df, responses_df = sources
    flood_rows = [
        make_reply(10 + n, 4 + n, topic="floods", week=saturday(n)) for n in (0, 1)
    ]
    responses_df = responses_df.union(table("responses", flood_rows))
    metrics = jobs.add_topic(store, responses_df, "floods").figures
    assert metrics == {"n_stored": 0, "n_added": 1, "n_missing": 0, "n_appended": 1}

    store = jobs.SignalStore(workspace)
    assert jobs.add_topic(store, responses_df, "floods").figures["n_appended"] == 0
    assert store.log.history().count() == 2
    jobs.repair_zero_signals(store, responses_df)
    assert_rows_equal(
        get_current_signals(store), [("Norland", saturday(0), 7, 2, 0, 4)]
    )
    assert_rows_equal(
        jobs.ingest_signals(store, panel_df, responses_df).rows,
        [(*FIRST, 4), (*SECOND, 5)],
    )


def test_csv_merge_deduplicates_by_file_and_row_order(workspace, table, tmp_path):
    (tmp_path / "log.csv").mkdir()
    header = " Country ,week,gdelt_n\n"
    quoted_country = '"A,\n""b"""'
    (tmp_path / "log.csv" / "b.csv").write_text(
        f"{header}NA,2025-11-01,4\n" + "x,soon,0\n" * 50
    )
    first_rows = f"NA,2025-11-01,1\n,,\n{quoted_country},2025-11-01,3\n"
    (tmp_path / "log.csv" / "a.csv").write_text(header + first_rows)
    panel_df = table(
        PANEL_SCHEMA, [(country, saturday(0)) for country in ("NA", 'A,\n"b"', "Other")]
    )
    stale_log_df = table("signals", [signal(1, saturday(0))])
    merge_signals(workspace, panel_df, stale_log_df)
    export_csv_files(workspace, panel_df, stale_log_df)

    merged_df, _ = merge_csv_files(workspace, log_path=str(tmp_path / "log.csv"))
    assert_rows_equal(
        merged_df.drop("week"), [("NA", 4, 4), ('A,\n"b"', 3, 3), ("Other", None, None)]
    )
    assert_rows_equal(workspace.merged(), merged_df)
    with pytest.raises(MissingInputError, match="absent"):
        merge_csv_files(workspace, log_path=str(tmp_path / "absent.csv"))


def test_csv_log_preserves_order_across_part_files(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log_df = spark.range(1, 500).selectExpr("-7 * id AS seq", "500 - id AS place")
    write_csv_log(log_df, str(tmp_path / "log.csv"))
    assert len(list((tmp_path / "log.csv").glob("*.csv"))) > 1
    expected = [(n, str(n)) for n in range(1, 500)]
    assert_rows_equal(read_csv_log(spark, str(tmp_path / "log.csv")), expected)


def test_count_columns_are_detected_by_prefix(table):
    rows = [(2, "A", "2025-11-01", "4"), (1, "A ", "2025-11-01", "10")]
    log_df = table("seq int, country string, week string, gdelt_floods string", rows)
    assert_rows_equal(
        signal_log.deduplicate_keep_last(signal_log.clean_signals(log_df)),
        [("A", saturday(0), 4)],
    )
    assert_rows_equal(
        signal_log.sum_partial_counts(signal_log.clean_signals(log_df)),
        [("A", saturday(0), 14)],
    )
    with pytest.raises(MissingColumnsError):
        signal_log.clean_signals(log_df.drop("gdelt_floods"))
    with pytest.raises(SparkRuntimeException, match="more than one row"):
        signal_log.deduplicate_keep_last(
            signal_log.clean_signals(log_df.drop("seq"))
        ).collect()


def test_merge_keeps_and_reports_unmatched_rows_with_null_counts(workspace, table):
    matched_key = ("Norland", saturday(0))
    unmatched_key = ("Sudland", saturday(0))
    panel_df = table(
        PANEL_SCHEMA, [matched_key, unmatched_key, ("Norland", saturday(5))]
    )
    merged_df, metrics = merge_signals(
        workspace, panel_df, table(SIGNAL_SCHEMA, [FIRST, SECOND])
    )
    assert_rows_equal(
        merged_df, [(*matched_key, 7, 0, 0), (*unmatched_key, None, None, None)]
    )
    assert metrics["missing_by_week"] == [{"week": saturday(0), "n_missing": 1}]
    assert [row["country"] for row in metrics["missing_by_country"]] == ["Sudland"]


def test_merge_requires_panel_and_signal_log(workspace, table):
    with pytest.raises(MissingInputError, match="panel"):
        merge_signals(workspace)
    with pytest.raises(MissingInputError, match="signal log"):
        merge_signals(workspace, table(PANEL_SCHEMA, []))


def test_correlation_is_null_for_constant_counts_and_unpaired_leads(table):
    fatality_rows = [("Norland", saturday(n), n) for n in (0, 1)]
    panel_df = table(f"{PANEL_SCHEMA}, total_fatalities double", fatality_rows)
    correlations_df = compute_lead_correlation(
        panel_df, table(SIGNAL_SCHEMA, [FIRST, SECOND])
    )
    actual = {row[:2]: row[2:] for row in correlations_df.collect()}
    assert len(actual) == 15
    assert actual["violence", 0] == (2, pytest.approx(-1))
    assert [actual["protest", 0], actual["violence", 1], actual["violence", 4]] == [
        (2, None),
        (1, None),
        (0, None),
    ]
