"""Tests for published reports, the dashboard and the risk map."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, substring_index

from region_risk.errors import MissingColumnsError, MissingInputError
from region_risk.jobs import reports as jobs
from region_risk.operators import dashboard, forecasts
from region_risk.operators.dashboard import Selection
from region_risk.operators.quality import check_freshness, profile_table
from region_risk.operators.reports import select_demo_subset, build_report_series
from region_risk.schemas import PANEL_SCHEMA, TARGET_LABEL
from region_risk.sources.files import write_csv, write_parquet
from tests.building import saturday
from tests.comparing import assert_rows_equal

KEYS_SCHEMA = "country string, admin1 string, week date"
SERIES_SCHEMA = f"{KEYS_SCHEMA}, {TARGET_LABEL} string, lat double, lon double"
CENTROIDS_SCHEMA = f"{KEYS_SCHEMA}, centroid_latitude double, centroid_longitude double"
WEEK = saturday(1)


@pytest.fixture
def panel(table):
    rows = [
        ("Nor land", "Coast", saturday(0), 1, 1),
        ("Nor  land", "Coast", WEEK, 2, 2),
    ]
    return table(
        CENTROIDS_SCHEMA, [*rows, ("Nor  land", "Coast", saturday(0), 9, None)]
    )


def test_centroid_lookup_uses_first_spelling_in_sort_order(table, panel):
    merged_df = table(
        KEYS_SCHEMA, [("Nor\u00a0land", "Coast", WEEK), ("Nor land", "Hills", WEEK)]
    )
    expected = [
        ("Nor land", "Coast", WEEK, 2, 2),
        ("Nor land", "Hills", WEEK, None, None),
    ]
    assert_rows_equal(build_report_series(merged_df, panel), expected)
    with pytest.raises(MissingColumnsError, match="admin1"):
        build_report_series(merged_df.drop("admin1"), panel)


@pytest.mark.parametrize("other_lon, expected", [(8.0, (5, None)), (None, (5, 2))])
def test_centroid_lookup_is_skipped_when_lat_and_lon_both_have_values(
    table, panel, other_lon, expected
):
    rows = [
        ("Nor land", "Coast", WEEK, None, 5, None),
        ("X", "Y", WEEK, None, None, other_lon),
    ]
    coast_df = build_report_series(table(SERIES_SCHEMA, rows), panel).filter(
        "admin1 = 'Coast'"
    )
    assert_rows_equal(coast_df.select("lat", "lon"), [expected])


def test_reports_fall_back_to_csv_and_write_sorted_output(spark, workspace, table):
    with pytest.raises(MissingInputError):
        jobs.build_reports(workspace)
    keys = [(country, "Coast", saturday(n)) for n in (2, 0, 1) for country in "bCa"]
    write_csv(table(KEYS_SCHEMA, keys), workspace.path("merged_csv"))
    metrics = jobs.build_reports(workspace).figures
    assert (metrics["newest_rows"], metrics["newest_with_lat"]) == (3, 0)
    written_rows = pq.read_table(workspace.path("series")).to_pylist()
    assert [tuple(row.values())[:3] for row in written_rows] == sorted(keys)
    assert spark.read.parquet(workspace.path("latest")).count() == 3
    assert spark.read.text(workspace.path("latest_jsonl")).count() == 3


def test_demo_subset_selects_countries_before_dropping_null_coordinates(
    workspace, table
):
    rows = [("Busy", "A", WEEK, None, None, None)] * 2 + [
        (c, "A", WEEK, None, 1, 1) for c in "ba"
    ]
    assert_rows_equal(
        select_demo_subset(table(SERIES_SCHEMA, rows), n_countries=2).select("country"),
        [("a",)],
    )
    with pytest.raises(MissingInputError):
        jobs.build_demo_subset(workspace)


def test_dashboard_falls_back_from_series_to_demo_to_empty(workspace, table, panel):
    def load_dashboard_df():
        return jobs.load_dashboard(workspace).select("country", "severity", "lat")

    assert load_dashboard_df().isEmpty()
    write_parquet(panel, workspace.path("panel"))
    write_parquet(
        table(KEYS_SCHEMA, [(" nor land", "coast", WEEK)]), workspace.path("demo")
    )
    assert_rows_equal(load_dashboard_df(), [("NOR LAND", "none", 1)])
    write_parquet(
        table(SERIES_SCHEMA, [("Straße", "A", WEEK, " HIGH ", 3, 4)]),
        workspace.path("series"),
    )
    assert_rows_equal(load_dashboard_df(), [("STRASSE", "high", 3)])


@pytest.fixture
def view(table):
    labels = {"Zone 1": "high", "Zone x": "low", "Île": "none", "A|B": None}
    rows = [("Norland", name, WEEK, label, 1, 2) for name, label in labels.items()]
    null_lat_rows = [("Norland", "Lost", saturday(n), "high", None, 2) for n in (0, 2)]
    return dashboard.dashboard_view(table(SERIES_SCHEMA, rows + null_lat_rows))


def test_null_severity_is_not_counted_as_high_or_at_risk(view):
    assert_rows_equal(
        dashboard.compute_weekly_kpis(view), [(WEEK, 1, "Nov 08", 4, 1, 2)]
    )


@pytest.mark.parametrize(
    "selection, expected",
    [
        (Selection(term=r" zone \d "), ["ZONE 1"]),
        (Selection(term="^île$"), ["ÎLE"]),
        (Selection(term="norland", only_high=True), ["ZONE 1"]),
        (Selection(term="norland.zone"), []),
        (Selection(week_index=2), []),
    ],
)
def test_selection_filters_dashboard_rows(view, selection, expected):
    assert [
        row.admin1 for row in view.filter(selection.matches()).collect()
    ] == expected


def test_marker_radius_scales_with_clamped_confidence(table):
    rows = [
        ("N", "A", WEEK, 3, "HIGH", confidence) for confidence in (-0.2, 0.5, 1.3, None)
    ]
    forecast_df = table(forecasts.FORECAST_SCHEMA, rows).withColumns(
        {"lat": lit(1), "lon": lit(2)}
    )
    last_popup_line = substring_index("popup", "<br>", -1)
    assert_rows_equal(
        forecasts.build_forecast_markers(forecast_df).select("radius", last_popup_line),
        [
            (4, "Confidence: 0"),
            (9, "Confidence: 0.5"),
            (14, "Confidence: 1"),
            (None, "Confidence: NA"),
        ],
    )
    default_markers_df = forecasts.build_forecast_markers(
        forecast_df.drop(forecasts.CONFIDENCE_COLUMN)
    )
    expected = [(7, "red", "<b>Pred next-week risk:</b> high")]
    assert_rows_equal(
        default_markers_df.select("radius", "color", last_popup_line).distinct(),
        expected,
    )


def test_builds_map_layers_from_stored_forecast(workspace, table, panel):
    write_parquet(panel, workspace.path("panel"))
    forecast_df = table(
        forecasts.FORECAST_SCHEMA, [("Nor land", "Coast", WEEK, 2, "medium", 0.5)]
    )
    write_csv(forecast_df, workspace.path("forecast"))
    layers_df = jobs.build_map_layers(workspace).rows.select("layer", "lat", "color")
    assert_rows_equal(layers_df, [("All", 1, "orange"), ("Medium + High", 1, "orange")])


def test_empty_table_has_null_week_range_and_is_not_stale(table, panel):
    empty_df = table(PANEL_SCHEMA, [])
    assert_rows_equal(profile_table(empty_df), [(0, 0, None, None, 0, 0, 0)])
    assert_rows_equal(check_freshness(panel, empty_df), [(WEEK, None, False)])
