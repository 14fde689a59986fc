"""Tests for workbook landing, validation and parsing. The corrupt files are synthetic."""

import pytest

from region_risk.errors import NotEnoughDataError
from region_risk.jobs import incidents as jobs
from region_risk.plans import workbooks as plans
from region_risk.plans.streams import stream_workbook_snapshots
from region_risk.schemas import INCIDENT_COLUMNS
from region_risk.sources.files import read_csv
from region_risk.sources.landing import FolderLanding, TableLanding
from region_risk.sources.workbooks import (
    get_file_statuses,
    parse_workbooks,
    get_sheet_rows,
)
from tests import plain_workbooks as plain
from tests.building import (
    make_incident,
    make_workbook_row,
    saturday,
    snapshot_name,
    make_workbook,
    make_workbook_from_xml,
)
from tests.comparing import assert_rows_equal, connect_duckdb

OLD = snapshot_name("North", "2025-12-27")
NEW = snapshot_name("North", "2026-01-03")


def test_schema_check_matches_python_reference(spark, medium_tables):
    connection = connect_duckdb(medium_tables)
    files = connection.sql(
        "SELECT folder, file_name, content FROM workbooks"
    ).fetchall()
    manifest = {
        row[:2] for row in plans.workbook_manifest(spark, medium_tables).collect()
    }
    expected = [
        (*file[:2], *plain.validate_workbook(file[2]))
        for file in files
        if file[:2] in manifest
    ]
    assert {row[2] for row in expected} == {"ok", "missing_columns", "unreadable"}
    assert_rows_equal(plans.workbook_schema_check(spark, medium_tables), expected)


def test_ingest_matches_python_reference(spark, medium_tables):
    expected = plain.ingested(plain.load_snapshots(medium_tables, "raw"))
    assert_rows_equal(plans.ingest_workbooks(spark, medium_tables), expected)


@pytest.fixture
def good_files(medium_tables):
    files = plain.load_snapshots(medium_tables, "raw")
    return {
        name: content
        for name, content in files.items()
        if plain.validate_workbook(content)[0] == "ok"
    }


def test_revisions_match_python_reference(spark, medium_tables, good_files):
    expected, null_totals = [], (None, None)
    for region, names in plain.rank_snapshots_by_region(good_files).items():
        if len(names) > 1:
            new_totals, old_totals = (
                plain.totals(good_files[name]) for name in names[:2]
            )
            for key in new_totals.keys() | old_totals.keys():
                change_type = (
                    "added"
                    if key not in old_totals
                    else "removed" if key not in new_totals else "revised"
                )
                if old_totals.get(key) != new_totals.get(key):
                    totals = old_totals.get(key, null_totals) + new_totals.get(
                        key, null_totals
                    )
                    expected.append((region, *key, change_type, *totals))
    assert {row[4] for row in expected} == {"added", "removed", "revised"}
    assert_rows_equal(plans.snapshot_revisions(spark, medium_tables), expected)


def test_streamed_snapshots_match_python_reference(spark, medium_tables, good_files):
    expected = [
        (region, *row)
        for region, names in plain.rank_snapshots_by_region(good_files).items()
        for row in plain.read_dated_rows(names[0], good_files[names[0]])
    ]
    assert_rows_equal(stream_workbook_snapshots(spark, medium_tables), expected)


@pytest.fixture
def landing_of(table, workspace):
    return lambda files: TableLanding(
        table("workbooks", files), workspace.path("landed")
    )


def test_revisions_skip_invalid_workbooks(landing_of):
    contents = [make_workbook([make_incident(saturday(0), n)]) for n in (1, 2, 3)] + [
        b"damaged",
        b"",
    ]
    files = [
        make_workbook_row("raw", snapshot_name("North", saturday(n)), c)
        for n, c in enumerate(contents)
    ]
    expected = [("North", "Norland", "Coast", saturday(0), "revised", 2, 0, 3, 0)]
    assert_rows_equal(jobs.snapshot_revisions(landing_of(files)), expected)


def test_parser_preserves_raw_cell_values(table):
    column_names = [" WEEK\u00a0", *INCIDENT_COLUMNS[1:], "events"]
    shared_strings_xml = "".join(f"<si><t>{name}</t></si>" for name in column_names)
    shared_strings_xml += (
        "<si><r><t> Nor</t></r><r><t>land</t></r><rPh><t>hint</t></rPh></si>"
    )
    header = "".join(f'<c t="s"><v>{n}</v></c>' for n in range(len(column_names)))
    sheet_xml = f"""
        <row r="1">{header}</row>
        <row r="2"><c r="A2"><v>45962.75</v></c><c r="B2" t="s"><v>10</v></c><c r="C2"/>
                   <c r="E2"><v>3.0</v></c><c r="J2"><v>99</v></c><c r="AE2"><v>98</v></c></row>
        <row r="3"/>
        <row r="7"><c r="A7" t="str"><v> 2025-11-08 00:00:00</v></c></row>
        <row r="8"><c r="A8" t="e"><v>#VALUE!</v></c></row>
        <row r="9"><c r="A9" t="inlineStr"><is><t>45962</t></is></c></row>
    """
    file = make_workbook_row(
        "raw", NEW, make_workbook_from_xml(sheet_xml, shared_strings_xml)
    )
    parsed_df = parse_workbooks(table("workbooks", [file]))
    assert_rows_equal(get_file_statuses(parsed_df), [("raw", NEW, "ok", None, 4)])
    assert_rows_equal(
        get_sheet_rows(parsed_df).select(
            "sheet_row", "week", "country", "admin1", "events"
        ),
        [(2, saturday(0), " Norland", None, "3.0"), (7, saturday(1), None, None, None)],
    )


def test_every_row_is_valid_recovered_or_quarantined(spark, workspace, landing_of):
    weeks = [
        "2025-11-01",
        "11/01/2025",
        " 2025/11/1 ",
        "1-NOVEMBER-2025",
        "01 nov 2025",
    ]
    invalid_weeks = [
        "31/10/2025",
        "2/30/2025",
        "11/1/25",
        "1 Nov 2025 or so",
        "0000/1/1",
        None,
    ]
    rows = [make_incident(week) for week in weeks + invalid_weeks]
    rows += [
        make_incident("11/8/2025", admin1=" "),
        make_incident("soon", country=None),
    ]
    landing = landing_of([make_workbook_row("raw", NEW, make_workbook(rows))])
    for _ in range(2):
        flagged_df, metrics = jobs.ingest_with_quarantine(workspace, landing)

    recovered = [
        (n, text, saturday(0), "recovered") for n, text in enumerate(weeks[1:], start=3)
    ]
    quarantined = [
        (n, text, None, "bad_week") for n, text in enumerate(invalid_weeks, start=7)
    ]
    quarantined += [
        (13, "11/8/2025", saturday(1), "blank_key"),
        (14, "soon", None, "bad_week"),
    ]
    columns = ["sheet_row", "week_text", "week", "outcome"]
    assert_rows_equal(flagged_df.select(columns), recovered + quarantined)
    assert_rows_equal(
        spark.read.parquet(workspace.path("quarantine")).select(columns), quarantined
    )
    assert_rows_equal(
        read_csv(spark, workspace.path("row_outcomes")), [(NEW, "13", "1", "4", "8")]
    )
    assert metrics == {
        "n_skipped_files": 0,
        "n_sound": 1,
        "n_recovered": 4,
        "n_quarantined": 8,
    }
    assert jobs.clean_incidents(workspace).figures == {"n_rows": 5}
    assert (
        jobs.ingest_workbooks(workspace, landing, ["M/d/yyyy"]).figures["n_rows"] == 3
    )


def test_quarantine_lists_exactly_the_rows_ingest_would_drop(spark, medium_tables):
    files = plain.load_snapshots(medium_tables, "raw")
    ingested_rows = plain.ingested(files)
    valid_ids = {
        row[:2]
        for row in ingested_rows
        if (row[3] or "").strip() and (row[4] or "").strip()
    }
    n_rows = sum(
        plain.validate_workbook(files[name])[2]
        for name in {row[0] for row in ingested_rows}
    )
    flagged_rows = plans.quarantine_workbook_rows(spark, medium_tables).collect()
    assert (
        valid_ids.isdisjoint(row[:2] for row in flagged_rows)
        and len(valid_ids) + len(flagged_rows) == n_rows
    )
    blank_key_ids = {row[:2] for row in ingested_rows} - valid_ids
    assert (
        {row[:2] for row in flagged_rows if row.outcome == "blank_key"}
        == blank_key_ids
        != set()
    )


def test_corruption_at_end_of_sheet_yields_no_rows(table):
    valid_content = make_workbook([make_incident(saturday(0))] * 400)
    corrupt_content = valid_content.replace(b"</sheetData>", b"</sheetDatX>")
    parsed_df = parse_workbooks(
        table("workbooks", [make_workbook_row("raw", NEW, corrupt_content)])
    )
    assert_rows_equal(
        get_file_statuses(parsed_df), [("raw", NEW, "unreadable", None, None)]
    )
    assert get_sheet_rows(parsed_df).isEmpty()


def test_ingest_does_not_fall_back_to_older_snapshot(spark, workspace, landing_of):
    rows = [make_incident(saturday(0))]
    incomplete_workbook = make_workbook(rows, INCIDENT_COLUMNS[2:])
    files = [
        make_workbook_row("raw", OLD, make_workbook(rows)),
        make_workbook_row("raw", NEW, incomplete_workbook),
    ]
    with pytest.raises(NotEnoughDataError):
        jobs.ingest_workbooks(workspace, landing_of(files))
    skipped_df = read_csv(spark, workspace.path("skipped"), "data_rows bigint")
    assert_rows_equal(skipped_df, [("raw", NEW, "missing_columns", "week,country", 1)])


def test_sync_and_ingest_succeed_without_workbooks(spark, workspace, tmp_path):
    landing = FolderLanding(spark, [str(tmp_path / "absent")], str(tmp_path / "raw"))
    assert jobs.sync_workbooks(landing).figures == {
        "n_copied": 0,
        "n_skipped": 0,
        "n_seen": 0,
    }
    assert jobs.ingest_workbooks(workspace, landing).rows.isEmpty()


def test_folder_sync_is_idempotent(spark, workspace, tmp_path):
    special_name = snapshot_name("Süd 100%+", "2026-01-03 (1)")
    latest_content = make_workbook([make_incident(saturday(0))])
    content_by_path = {
        f"raw/{OLD}": b"12",
        f"down loads/{OLD}": b"ab",
        f"down loads/{NEW}": b"first try",
        f"staging/{NEW}": latest_content,
        f"staging/{special_name}": latest_content,
        "staging/notes.xlsx": b"stray",
    }
    for path, content in content_by_path.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)
    source_dirs = [str(tmp_path / name) for name in ("down loads", "absent", "staging")]
    landing = FolderLanding(spark, source_dirs, str(tmp_path / "raw"))

    def read_raw_files(read_fn):
        return {path.name: read_fn(path) for path in (tmp_path / "raw").iterdir()}

    assert jobs.sync_workbooks(landing).figures == {
        "n_copied": 3,
        "n_skipped": 1,
        "n_seen": 4,
    }
    assert read_raw_files(lambda path: path.read_bytes()) == {
        OLD: b"12",
        NEW: latest_content,
        special_name: latest_content,
    }
    mtimes = read_raw_files(lambda path: path.stat().st_mtime_ns)
    jobs.sync_workbooks(landing)
    assert read_raw_files(lambda path: path.stat().st_mtime_ns) == mtimes

    ingested_df = jobs.ingest_workbooks(workspace, landing).rows
    assert_rows_equal(ingested_df.select("file_name"), [(NEW,), (special_name,)])


def test_empty_file_in_folder_supersedes_older_snapshots(spark, workspace, tmp_path):
    (tmp_path / OLD).write_bytes(make_workbook([make_incident(saturday(0))]))
    (tmp_path / NEW).touch()
    with pytest.raises(NotEnoughDataError):
        jobs.ingest_workbooks(workspace, FolderLanding(spark, [], str(tmp_path)))


def test_table_sync_upserts_by_file_name(landing_of):
    for content in (b"newer", b"newest"):
        landing = landing_of(
            [
                make_workbook_row("raw", NEW, b"old"),
                make_workbook_row("downloads", NEW, content),
            ]
        )
        assert jobs.sync_workbooks(landing).figures["n_copied"] == 1
    assert jobs.sync_workbooks(landing).figures["n_copied"] == 0
    raw_df = landing.fetch(landing.listing().filter("folder = 'raw'"))
    assert_rows_equal(raw_df.select("file_name", "content"), [(NEW, b"newest")])
