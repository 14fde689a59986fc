"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from region_risk import session
from region_risk.jobs import incidents
from region_risk.operators import articles, calibration, responses, snapshots
from region_risk.operators.cleaning import clean_incidents
from region_risk.operators.features import build_scoring_features
from region_risk.operators.merge import merge_signals
from region_risk.operators.panel import (
    TOTAL_COLUMNS,
    build_panel,
    build_calendar_panel,
    with_trailing_sums,
)
from region_risk.plans.dashboard import dashboard_top_regions
from region_risk.plans.inputs import Inputs
from region_risk.sources import tables
from region_risk.sources.landing import FolderLanding, TableLanding
from tests.building import saturday
from tests.comparing import assert_rows_equal


@pytest.fixture
def read(spark, small_tables, setting, monkeypatch):
    """Return a reader that treats every table as too large to broadcast or repartition on read."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(tables, "stored_bytes", lambda *_: 2**50)
    monkeypatch.setattr(tables, "splits_into", lambda *_: True)
    return Inputs(spark, small_tables).read


@pytest.fixture
def skew_is_visible(setting):
    """Disable auto-broadcast and lower the AQE skew threshold to 1 KB, without forcing skew join splits."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


def has_skew_join_split(df):
    """Execute the DataFrame and return whether AQE split a skewed join partition across tasks."""
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def steps(capsys):
    """Return a function that lists the formatted physical plan nodes matching a node type pattern."""

    def find_plan_nodes(df, node_type):
        df.explain("formatted")
        return re.findall(
            rf"^\(\d+\) {node_type}\b.*?\n\n", capsys.readouterr().out, re.M | re.S
        )

    return find_plan_nodes


def test_panel_shuffles_only_aggregated_rows_and_sorts_once(read, steps):
    panel_df = build_panel(clean_incidents(read("incidents")))
    (scan,) = steps(panel_df, "Scan")
    assert "notes" not in scan and "event_type" not in scan
    shuffles = steps(panel_df, "Exchange")
    assert len(shuffles) == 2 and not any(
        re.search(r"\bevents#", shuffle) for shuffle in shuffles
    )
    assert len(steps(panel_df, "Window")) == len(steps(panel_df, "Sort")) == 1


@pytest.mark.parametrize("n", [1, 4])
def test_trailing_sums_match_sliding_window_without_window_aggregate(table, steps, n):
    schema = "country string, admin1 string, week date, total_events int, total_fatalities double"
    fatalities = [0.1, 0.2, None, 0.3, 1e16, -1e16, 0.7, 1.0, 0.0]
    rows = [
        ("Norland", "P", saturday(week), 2**31 - 1, value)
        for week, value in enumerate(fatalities)
    ]
    weekly_df = table(schema, [*rows, ("Sudland", "P", saturday(3), 1, 1.0)])
    trailing_window = (
        Window.partitionBy("country", "admin1").orderBy("week").rowsBetween(-n, -1)
    )
    expected_sums = (
        coalesce(F.sum(name).over(trailing_window), lit(0)) for name in TOTAL_COLUMNS
    )
    actual_df = with_trailing_sums(weekly_df, n)
    assert sorted(actual_df.collect()) == sorted(
        weekly_df.select("*", *expected_sums).collect()
    )
    (window_node,) = steps(with_trailing_sums(weekly_df, n), "Window")
    assert "sum(" not in window_node


def test_calendar_panel_sorts_only_observed_weeks_and_bounds_partition_size(
    table, steps, monkeypatch
):
    schema = "country string, admin1 string, week date, total_events int, total_fatalities int"
    weekly_df = table(
        schema, [("Norland", f"P{n}", saturday(n), 1, 1) for n in range(30)]
    )
    assert len(steps(build_calendar_panel(weekly_df), "Sort")) == 1
    monkeypatch.setattr(session, "ROWS_PER_TASK", 3)
    assert build_calendar_panel(weekly_df).rdd.getNumPartitions() == 10


def test_merge_broadcasts_only_week_column(spark, small_tables, read, steps):
    inputs = Inputs(spark, small_tables)
    (broadcast,) = steps(
        merge_signals(inputs.panel(), inputs.signals()), "BroadcastExchange"
    )
    assert re.search(r"Input \[1\]: \[week#\d+\]", broadcast)


def test_merge_splits_skewed_country_week_key(spark, table, skew_is_visible):
    country = when(col("id") % 10 > 0, "Hot").otherwise(
        (col("id") % 100).cast("string")
    )
    panel_df = spark.range(20_000).withColumns(
        {"country": country, "week": lit(saturday(0))}
    )
    signal_rows = [
        ("Hot", saturday(0), 2, 7),
        ("Hot", saturday(0), 1, 5),
        ("10", saturday(0), 3, 1),
    ]
    merged_df = merge_signals(
        panel_df, table("country string, week date, seq int, gdelt_n int", signal_rows)
    )
    assert has_skew_join_split(merged_df)
    assert_rows_equal(
        merged_df.groupBy("gdelt_n").count(), [(7, 18_000), (1, 200), (None, 1800)]
    )


def test_calibration_splits_skewed_run_key(spark, skew_is_visible, monkeypatch):
    score = pmod(xxhash64("id"), lit(1000)) / 1000
    predictions_df = spark.range(20_000).select(
        when(col("id") % 10 > 0, -1).otherwise(col("id") % 30).alias("run"),
        score.alias("score"),
        when(F.abs(F.hash("id") % 1000) / 1000 < score, 3)
        .otherwise(0)
        .alias("actual_band"),
    )
    broadcast_rows = sorted(
        calibration.calibrate_scores(predictions_df, ["run"]).collect()
    )
    was_split = []
    original_materialize = calibration.materialize_with_figures

    def materialize_spy(df, **metrics):
        if "n_moving" in metrics:
            was_split.append(has_skew_join_split(df))
        return original_materialize(df, **metrics)

    monkeypatch.setattr(calibration, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(calibration, "materialize_with_figures", materialize_spy)
    shuffle_rows = sorted(
        calibration.calibrate_scores(predictions_df, ["run"]).collect()
    )
    assert len(was_split) > 2 and all(was_split)
    assert [tuple(row) for row in shuffle_rows] == [
        pytest.approx(tuple(row)) for row in broadcast_rows
    ]


def test_scoring_features_prune_to_single_week_partition(workspace, table, steps):
    rows = [("Norland", "Coast", saturday(n), 1.0) for n in range(3)]
    schema = "country string, admin1 string, week date, total_events double"
    workspace.store_merged(table(schema, rows))
    scans = steps(build_scoring_features(workspace.merged()), "Scan")
    (scan,) = [scan for scan in scans if "total_events" in scan]
    assert re.search(r"PartitionFilters: .*week#\d+ = Subquery", scan)


def test_workbook_content_scan_pushes_down_folder_and_file_name_filters(
    spark, medium_tables, workspace, steps, monkeypatch
):
    original_fetch, scans = TableLanding.fetch, []

    def fetch_spy(self, selected_df):
        files_df = original_fetch(self, selected_df)
        scans.extend(scan for scan in steps(files_df, "Scan") if "content#" in scan)
        return files_df

    monkeypatch.setattr(TableLanding, "fetch", fetch_spy)
    landing = Inputs(spark, medium_tables).landing(workspace)
    ingest = partial(incidents.ingest_workbooks, workspace)
    for job in incidents.sync_workbooks, ingest, incidents.snapshot_revisions:
        scans.clear()
        job(landing)
        pushed_filters = [re.search("PushedFilters: .*", scan)[0] for scan in scans]
        assert pushed_filters
        for column in "folder", "file_name":
            assert all(
                re.search(rf"(In|EqualTo)\({column},", filters)
                for filters in pushed_filters
            )


def test_snapshot_selection_prunes_content_column(read, steps):
    for df in snapshots.plan_sync_actions(read("workbooks")), snapshots.build_manifest(
        read("workbooks")
    ):
        scans = steps(df, "Scan")
        assert scans and not any("content" in scan for scan in scans)


def test_folder_landing_reads_content_only_after_file_selection(
    spark, table, tmp_path, steps
):
    (tmp_path / "any.xlsx").write_text("any")
    selected_df = table("folder string, file_name string", [("raw", "any.xlsx")])
    fetched_df = FolderLanding(spark, [], str(tmp_path)).fetch(selected_df)
    *upstream_nodes, final_node = steps(fetched_df, r"(?!Adaptive)\w+")
    assert "content#" in final_node and "content#" not in "".join(upstream_nodes)


def test_response_bodies_are_parsed_once_and_never_shuffled(read, steps):
    resolved_df = responses.resolve_topic_counts(read("responses"))
    assert "".join(steps(resolved_df, r"\w+")).count("parseJson") == 1
    assert not re.search("body|payload", "".join(steps(resolved_df, "Exchange")))


def test_article_text_is_never_shuffled(read, steps):
    phrases_df = articles.country_phrases(
        clean_incidents(read("incidents")), read("country_aliases")
    )
    daily_df = articles.count_daily_articles(read("articles"), phrases_df)
    assert not re.search("text#|words#", "".join(steps(daily_df, "Exchange")))
    (broadcast,) = steps(daily_df, "BroadcastExchange")
    assert re.search(r"Input \[2\]: \[slot#\w+, lengths#\d+\]", broadcast)


def test_top_regions_applies_window_group_limit_before_shuffle(
    spark, small_tables, steps
):
    limits = steps(dashboard_top_regions(spark, small_tables), "WindowGroupLimit")
    assert any("Partial" in limit for limit in limits)
