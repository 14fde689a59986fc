"""Check that streaming matches batch results across micro-batch splits, restarts and replays."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from region_risk.operators import articles
from region_risk.plans import streams, streams_sql
from region_risk.plans.inputs import Inputs
from region_risk.streaming.incidents import RegionFeatures, WeeklyRollup
from region_risk.streaming.signals import ArticleWindows, CurrentSignals, ReplySignals
from region_risk.streaming.workbooks import WorkbookSnapshots
from tests.building import (
    make_incident,
    make_workbook_row,
    saturday,
    snapshot_name,
    make_workbook,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb


def fail_before_checkpoint_commit(job, stream_df):
    """Fail between the micro-batch write and its checkpoint commit, so a restart replays it."""
    original_store = job.store

    def store_and_fail(changes_df, batch_id):
        original_store(changes_df, batch_id)
        raise InterruptedError

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    "kind, name, sql",
    [
        (WeeklyRollup, "incidents", streams_sql.STREAM_WEEKLY_ROLLUP_SQL),
        (RegionFeatures, "incidents", streams_sql.STREAM_REGION_FEATURES_SQL),
        (CurrentSignals, "signals", streams_sql.STREAM_SIGNAL_UPSERT_SQL),
        (ReplySignals, "responses", streams_sql.STREAM_RESPONSES_TO_SIGNALS_SQL),
        (ArticleWindows, "articles", streams_sql.STREAM_ARTICLE_WINDOWS_SQL),
    ],
    ids=["rollup", "features", "signals", "replies", "articles"],
)
def test_stream_matches_sql_with_out_of_order_rows_and_replay(
    spark, odd_tables, tmp_path, kind, name, sql
):
    source_table = pq.read_table(f"{odd_tables}/{name}.parquet")
    shuffled_indices = random.Random(11).sample(
        range(len(source_table)), len(source_table)
    )
    (tmp_path / f"{name}.parquet").mkdir()
    lookups = (
        [Inputs(spark, odd_tables).country_phrases()] if kind is ArticleWindows else []
    )

    def append_and_recreate_job(part):
        pq.write_table(
            source_table.take(shuffled_indices[part::3]),
            tmp_path / f"{name}.parquet" / f"{part}.parquet",
        )
        stream_df = Inputs(spark, str(tmp_path)).stream(name)
        return kind(spark, str(tmp_path / "job"), *lookups), stream_df

    kind.catch_up(*append_and_recreate_job(0))
    fail_before_checkpoint_commit(*append_and_recreate_job(1))
    connection = connect_duckdb(odd_tables)
    assert_matches_sql(kind.catch_up(*append_and_recreate_job(2)), connection.sql(sql))


def test_article_counts_match_sql_when_phrases_exceed_broadcast_limit(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(articles, "MAX_BROADCAST_ROWS", 0)
    connection = connect_duckdb(odd_tables)
    expected = connection.sql(streams_sql.STREAM_ARTICLE_WINDOWS_SQL)
    assert_matches_sql(streams.stream_article_windows(spark, odd_tables), expected)


def test_dedupe_state_stores_one_row_for_duplicate_articles(spark, table, tmp_path):
    duplicate_rows = [(1, datetime(2025, 11, 3), "A riot in Norland")] * 500
    stream_df = Inputs(spark, write_tables(tmp_path, articles=duplicate_rows)).stream(
        "articles"
    )
    phrases_df = table("country string, phrase string", [("Norland", "norland")])
    query = ArticleWindows(spark, str(tmp_path / "job"), phrases_df).start(stream_df)
    query.awaitTermination()
    state_row_counts = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert (
        len(query.lastProgress.stateOperators) == 2 and state_row_counts["dedupe"] == 1
    )


def test_only_newer_valid_snapshot_replaces_region_rows(spark, table, tmp_path):
    def make_snapshot_row(region, week, n_rows):
        content = make_workbook([make_incident(saturday(week))] * n_rows)
        return make_workbook_row("raw", snapshot_name(region, saturday(week)), content)

    def append_and_recreate_job(*files):
        table("workbooks", files).write.mode("append").parquet(
            str(tmp_path / "workbooks.parquet")
        )
        stream_df = Inputs(spark, str(tmp_path)).stream("workbooks")
        return WorkbookSnapshots(spark, str(tmp_path / "job")), stream_df

    WorkbookSnapshots.catch_up(
        *append_and_recreate_job(*(make_snapshot_row(region, 1, 2) for region in "ABC"))
    )
    # The corrupt file is synthetic test data.
    corrupt_file = make_workbook_row("raw", snapshot_name("B", saturday(3)), b"cut off")
    fail_before_checkpoint_commit(
        *append_and_recreate_job(
            make_snapshot_row("A", 2, 1), corrupt_file, make_snapshot_row("C", 2, 0)
        )
    )
    job, stream_df = append_and_recreate_job(
        make_snapshot_row("B", 0, 5), make_snapshot_row("A", 2, 1)
    )
    assert_rows_equal(
        job.catch_up(stream_df).select("region", "week"),
        [("A", saturday(2)), ("B", saturday(1)), ("B", saturday(1))],
    )
    assert_rows_equal(
        job.skipped.history(), [(corrupt_file["file_name"], "unreadable", None)]
    )
