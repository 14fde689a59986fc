"""Tests for incident cleaning, panel construction and incremental panel upserts."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from region_risk import session
from region_risk.errors import MissingColumnsError, MissingInputError
from region_risk.jobs import incidents as jobs
from region_risk.jobs.deliveries import PanelStore, upsert_deliveries
from region_risk.operators.cleaning import clean_incidents
from region_risk.operators.locations import get_region_centroids
from region_risk.operators.panel import (
    WINDOW_DERIVED_COLUMNS,
    WEEKLY_COLUMNS,
    build_panel,
    build_calendar_panel,
)
from region_risk.schemas import TARGET_LABEL
from region_risk.sources.batches import UpsertTable
from tests.building import make_incident, saturday
from tests.comparing import assert_rows_equal


@pytest.fixture
def panel_of(table):
    return lambda rows: build_panel(clean_incidents(table("incidents", rows)))


def test_cleaning_normalizes_column_name_case_and_whitespace(table):
    raw_df = table("incidents", [make_incident(saturday(0), "x", "2", admin1=" NA ")])
    uppercase_df = raw_df.toDF(*(f" {name.upper()}\t" for name in raw_df.columns))
    duplicate_column_df = uppercase_df.withColumn("Events", lit("99"))
    expected = [(saturday(0), "Norland", "NA", "Clash", 0.0, 2.0, 100.0, 1.5, 2.5)]
    assert_rows_equal(clean_incidents(duplicate_column_df), expected)


def test_cleaning_accepts_typed_columns(table):
    typed_df = table("incidents", [make_incident(None)]).withColumns(
        {
            "week": lit(str(datetime(2025, 11, 1, 23))).cast("timestamp_ntz"),
            "events": lit(3),
            "fatalities": lit(float("nan")),
        }
    )
    clean_df = clean_incidents(typed_df)
    assert_rows_equal(
        clean_df.select("week", "events", "fatalities"), [(saturday(0), 3, 0)]
    )


def test_missing_column_error_includes_column_name(table):
    with pytest.raises(MissingColumnsError, match="admin1"):
        clean_incidents(table("incidents", []).drop("admin1"))


def test_trailing_sums_and_target_use_adjacent_rows_across_gaps(panel_of):
    weekly_counts = [
        (0, 1, 1),
        (0, 2, 2),
        (1, 1, 0),
        (2, 2, 5),
        (6, 4, 6),
        (7, 5, 20),
        (8, 6, 21),
    ]
    panel_df = panel_of(
        [make_incident(saturday(week), *counts) for week, *counts in weekly_counts]
    )
    assert_rows_equal(
        panel_df.select("week", *WINDOW_DERIVED_COLUMNS, TARGET_LABEL),
        [
            (saturday(0), 0, 0, 0, "none"),
            (saturday(1), 3, 3, 5, "low"),
            (saturday(2), 4, 3, 6, "medium"),
            (saturday(6), 6, 8, 20, "medium"),
            (saturday(7), 10, 14, 21, "high"),
            (saturday(8), 12, 31, None, None),
        ],
    )


def test_panel_preserves_totals_and_features_do_not_leak_future_data(table, panel_of):
    rng = random.Random(4)
    provinces = ["Coast"] * 5 + ["Hills", "Lakes", "coast"]
    rows = [
        make_incident(
            saturday(rng.randrange(30)),
            1,
            rng.randrange(9),
            admin1=rng.choice(provinces),
        )
        for _ in range(300)
    ]
    full_panel_df = build_panel(
        clean_incidents(table("incidents", rows).repartition(7))
    )
    totals_df = full_panel_df.agg(F.sum("total_events"), F.sum("total_fatalities"))
    assert_rows_equal(
        totals_df, [(len(rows), sum(int(row["fatalities"]) for row in rows))]
    )

    point_in_time_cols = [*WEEKLY_COLUMNS, "events_4w_sum", "fatalities_4w_sum"]
    past_panel_df = panel_of([row for row in rows if row["week"] < str(saturday(15))])
    filtered_panel_df = full_panel_df.filter(col("week") < saturday(15))
    assert_rows_equal(
        filtered_panel_df.select(point_in_time_cols),
        past_panel_df.select(point_in_time_cols),
    )


def test_calendar_panel_fills_gaps_and_rolls_midweek_dates_forward(panel_of):
    rows = [
        make_incident(saturday(0), 1, 7),
        make_incident(date(2025, 11, 10), 2, 1),
        make_incident(saturday(2), 3, 1),
        make_incident(saturday(3), admin1="Hills"),
    ]
    coast_df = (
        build_calendar_panel(panel_of(rows))
        .filter("admin1 = 'Coast'")
        .drop("country", "admin1")
    )
    assert_rows_equal(
        coast_df,
        [
            (saturday(0), True, 1, 7, 0, 0, 0, 0),
            (saturday(1), False, 0, 0, 1, 7, 2, 1),
            (saturday(2), True, 5, 2, 1, 7, 0, 0),
            (saturday(3), False, 0, 0, 6, 9, None, None),
        ],
    )


def test_latest_centroid_is_not_forward_filled(panel_of):
    coordinates = [("9", None), ("1", "1"), ("2", "2"), (None, "3")]
    rows = [
        make_incident(saturday(n), centroid_latitude=lat, centroid_longitude=lon)
        for n, (lat, lon) in enumerate(coordinates)
    ]
    expected = [("Norland", "Coast", saturday(1), 1, 1, saturday(3), None, 3)]
    assert_rows_equal(get_region_centroids(panel_of(rows)), expected)


def test_panel_job_reads_stored_clean_table(workspace, table, panel_of):
    with pytest.raises(MissingInputError):
        jobs.build_panel(workspace)
    rows = [make_incident(saturday(n), admin1='A, "b"\r\n\\c') for n in range(3)] + [
        make_incident("soon")
    ]
    assert jobs.clean_incidents(workspace, table("incidents", rows)).figures == {
        "n_rows": 3
    }
    panel_df, metrics = jobs.build_panel(workspace)
    assert_rows_equal(panel_df, panel_of(rows))
    assert (metrics["last_week"], metrics["newest_missing_targets"]) == (saturday(2), 1)


DELIVERED_INCIDENTS = [
    *(
        make_incident(saturday(2 * n), n, n, delivered_on=date(2026, 3, 3))
        for n in range(9)
    ),
    make_incident(saturday(0), admin1="Hills", delivered_on=date(2026, 3, 3)),
    make_incident(saturday(1), 5, 30, delivered_on=date(2026, 3, 10)),
    make_incident(
        saturday(0),
        0,
        0,
        admin1="Hills",
        centroid_latitude="3",
        delivered_on=date(2026, 3, 17),
    ),
]


def test_upsert_writes_only_changed_rows_and_is_idempotent(
    spark, table, panel_of, tmp_path
):
    store = PanelStore(spark, str(tmp_path))
    incidents_df = table("incidents", DELIVERED_INCIDENTS)
    panel_df, metrics = upsert_deliveries(store, incidents_df, n_newest=2)
    assert_rows_equal(panel_df.drop("change_kind"), panel_of(DELIVERED_INCIDENTS))
    change_counts = dict(panel_df.groupBy("change_kind").count().collect())
    assert change_counts == {"inserted": 1, "updated": 5, "unchanged": 5}
    assert metrics["n_rows_written"] == 10 + 6 + 1

    rerun_df, metrics = upsert_deliveries(store, incidents_df, n_newest=2)
    assert metrics["n_rows_written"] == 0
    assert_rows_equal(rerun_df, panel_df)


def test_upsert_partition_count_scales_with_row_count(
    spark, table, panel_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    delivery_dates = [date(2026, 3, 3), date(2026, 3, 10)]
    rows = [
        make_incident(saturday(0), admin1=f"P{n}", delivered_on=d)
        for n in range(90)
        for d in delivery_dates
    ]
    store = PanelStore(spark, str(tmp_path))
    panel_df = upsert_deliveries(store, table("incidents", rows), n_newest=1).rows
    assert_rows_equal(panel_df.drop("change_kind"), panel_of(rows))
    assert [len(store.table.rows_of([batch]).inputFiles()) for batch in (0, 1)] == [
        5,
        9,
    ]
    assert store.read().rdd.getNumPartitions() == 9


def test_upsert_resumes_after_interruption(
    spark, table, panel_of, tmp_path, monkeypatch
):
    store = PanelStore(spark, str(tmp_path))
    incidents_df = table("incidents", DELIVERED_INCIDENTS)
    original_write = UpsertTable.write

    def write_until_interrupted(self, df, batch, **metrics):
        if batch == 2:
            raise InterruptedError
        return original_write(self, df, batch, **metrics)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(UpsertTable, "write", write_until_interrupted)
        upsert_deliveries(store, incidents_df, n_newest=2)
    assert sorted(store.applied()) == [date(2026, 3, 3), date(2026, 3, 10)]
    upsert_deliveries(store, incidents_df, n_newest=1)
    assert_rows_equal(store.read(), panel_of(DELIVERED_INCIDENTS))


def test_upsert_applies_late_arriving_delivery(
    spark, table, panel_of, tmp_path, caplog
):
    store = PanelStore(spark, str(tmp_path))
    on_time_rows = [
        row for row in DELIVERED_INCIDENTS if row["delivered_on"] != date(2026, 3, 10)
    ]
    upsert_deliveries(store, table("incidents", on_time_rows))
    panel_df, metrics = upsert_deliveries(
        store, table("incidents", DELIVERED_INCIDENTS)
    )
    assert_rows_equal(panel_df.drop("change_kind"), panel_of(DELIVERED_INCIDENTS))
    assert (metrics["n_rows_written"], metrics["resized_deliveries"]) == (6, [])

    _, metrics = upsert_deliveries(
        store, table("incidents", [*DELIVERED_INCIDENTS, DELIVERED_INCIDENTS[0]])
    )
    assert (
        metrics["resized_deliveries"] == [date(2026, 3, 3)]
        and "left out" in caplog.text
    )
