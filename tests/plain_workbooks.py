"""Independent pure-Python reference implementation of the workbook rules for testing Spark jobs."""

import io
import re
import zipfile
from collections import defaultdict
from datetime import date, timedelta
from xml.dom import minidom

import pyarrow.parquet as pq

from region_risk.schemas import INCIDENT_COLUMNS

SNAPSHOT_PATTERN = re.compile(r"(?s)(.*?)_aggregated_data_up_to-.*\.xlsx")


def load_snapshots(tables_dir, *folders):
    """Return snapshot contents by file name after syncing the folders in the given order."""
    files = pq.read_table(f"{tables_dir}/workbooks.parquet").to_pylist()
    snapshots = {}
    for folder in folders:
        for file in files:
            name, content = file["file_name"], file["content"]
            needs_copy = name not in snapshots or len(snapshots[name]) != len(content)
            if (
                file["folder"] == folder
                and SNAPSHOT_PATTERN.fullmatch(name)
                and needs_copy
            ):
                snapshots[name] = content
    return snapshots


def rank_snapshots_by_region(file_names):
    """Group snapshot file names by region, newest first, breaking ties by name."""

    def get_age(name):
        match = re.search(r"up_to-(\d{4}-\d\d-\d\d)", name)
        return date.max - (match and _parse_date(match[1]) or date.min)

    names_by_region = defaultdict(list)
    for name in sorted(file_names, key=lambda name: (get_age(name), name)):
        names_by_region[SNAPSHOT_PATTERN.fullmatch(name)[1]].append(name)
    return names_by_region


def validate_workbook(content):
    """Return a workbook's status, missing columns and data row count."""
    try:
        header, *rows = _read_sheet(content)
    except zipfile.BadZipFile:
        return "unreadable", None, None
    missing = ",".join(
        name for name in INCIDENT_COLUMNS if name not in _map_column_letters(header)
    )
    return "missing_columns" if missing else "ok", missing or None, len(rows)


def read_dated_rows(file_name, content):
    """Yield the file name, row number, week and other cells of each row with a parseable week.

    Yields nothing if the workbook fails validation.
    """
    if validate_workbook(content)[0] != "ok":
        return
    header, *rows = _read_sheet(content)
    for row_number, cells in rows:
        (cell_type, week), *other_cells = (
            cells.get(_map_column_letters(header)[c], ("", ""))
            for c in INCIDENT_COLUMNS
        )
        if cell_type == "" and week:
            week = date(1899, 12, 30) + timedelta(int(float(week)))
        else:
            match = re.fullmatch(
                r"(\d{4}-\d\d-\d\d)([ T]\d\d:\d\d:\d\d)?", week.strip()
            )
            week = match and _parse_date(match[1])
        if week:
            yield file_name, row_number, week, *(
                text or None for _, text in other_cells
            )


def ingested(snapshots):
    """Return the dated rows from each region's latest snapshot."""
    latest_names = (names[0] for names in rank_snapshots_by_region(snapshots).values())
    return [
        row for name in latest_names for row in read_dated_rows(name, snapshots[name])
    ]


def totals(content):
    """Sum events and fatalities by country, province and week."""

    def parse_number(text):
        return (
            float(text)
            if re.fullmatch(r"\s*[+-]?[\d.]+(e\d+)?\s*", text or "")
            else 0.0
        )

    sums = defaultdict(lambda: (0.0, 0.0))
    for _, _, week, country, admin1, _, events, fatalities, *_ in read_dated_rows(
        "", content
    ):
        key = (country or "").strip(), (admin1 or "").strip(), week
        if all(key):
            sums[key] = sums[key][0] + parse_number(events), sums[key][
                1
            ] + parse_number(fatalities)
    return dict(sums)


def _parse_date(text):
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def _map_column_letters(header):
    return {
        text.strip().lower(): letter
        for letter, (_, text) in reversed(header[1].items())
    }


def _read_sheet(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(member, tag):
        if member not in archive.namelist():
            return []
        return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

    def get_text(element, tag):
        descendants = element.getElementsByTagName(tag)
        return "".join(
            node.data for descendant in descendants for node in descendant.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        text = get_text(cell, "v") + get_text(cell, "t")
        return cell_type, shared_strings[int(text)] if cell_type == "s" else text

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    return [
        (
            int(row.getAttribute("r")),
            {
                re.sub(r"\d", "", cell.getAttribute("r")): parse_cell(cell)
                for cell in row.childNodes
            },
        )
        for row in find_elements(f"xl/{first_sheet_path}", "row")
        if row.childNodes
    ]
