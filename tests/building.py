"""Builders for small test inputs. All places, counts and files in the tests are synthetic."""

import io
import zipfile
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from region_risk.schemas import INCIDENT_COLUMNS, INPUT_SCHEMAS


def saturday(n):
    """Return the Saturday ``n`` weeks after 2025-11-01."""
    return date(2025, 11, 1) + timedelta(weeks=n)


def make_table(spark, schema, rows):
    """Build a DataFrame from tuples or dicts, given a DDL schema or the name of an input table."""
    struct = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), struct)


def make_arrow_table(schema, rows):
    """Like `make_table`, but return an Arrow table."""
    struct = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def write_tables(folder, **tables):
    """Write input tables, each given as rows or an Arrow table, to Parquet and return the folder."""
    for name, rows in tables.items():
        arrow_table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        )
        pq.write_table(arrow_table, f"{folder}/{name}.parquet")
    return str(folder)


def make_incident(week, events=1, fatalities=0, **overrides):
    """Build a raw incident row, with ``overrides`` replacing the default values."""
    defaults = {
        "week": None if week is None else str(week),
        "country": "Norland",
        "admin1": "Coast",
        "event_type": "Clash",
        "events": str(events),
        "fatalities": str(fatalities),
        "population_exposure": "100",
        "centroid_latitude": "1.5",
        "centroid_longitude": "2.5",
        "source_region": "North",
        "delivered_on": date(2026, 1, 6),
    }
    return defaults | overrides


def signal(seq, week, violence=1, country="Norland", window_days=30):
    """Build a signal log row."""
    return seq, country, str(week), window_days, str(violence), "2", "3"


def make_reply(response_id, body, **overrides):
    """Build a response log row. An integer ``body`` is shorthand for a timeline with that total."""
    defaults = {
        "response_id": response_id,
        "country": "Norland",
        "week": saturday(0),
        "topic": "violence",
        "candidate": 0,
        "attempt": 1,
        "http_status": 200,
        "content_type": "application/json",
        "body": (
            f'{{"timeline": [{{"value": {body}}}]}}' if isinstance(body, int) else body
        ),
    }
    return defaults | overrides


def make_workbook_row(folder, file_name, content):
    """Build a row of the workbooks table."""
    return {
        "file_name": file_name,
        "folder": folder,
        "size_bytes": len(content),
        "modified_at": datetime(2026, 1, 6),
        "content": content,
    }


def snapshot_name(region, snapshot_date):
    return f"{region}_aggregated_data_up_to-{snapshot_date}.xlsx"


def make_workbook(incidents, header=INCIDENT_COLUMNS):
    """Build a workbook that stores the incident rows as inline strings."""

    def render_row(values):
        cells = (
            f'<c t="inlineStr"><is><t>{escape(value or "")}</t></is></c>'
            for value in values
        )
        return f"<row>{''.join(cells)}</row>"

    return make_workbook_from_xml(
        render_row(header)
        + "".join(render_row(map(incident.get, header)) for incident in incidents)
    )


def make_workbook_from_xml(rows_xml, shared_strings=""):
    """Build a workbook with the given row elements in its first tab, which is not ``sheet1.xml``."""

    def render_relationships(*targets):
        elements = (
            f'<Relationship Id="r{n}" Type="urn:test/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return (
            f'<Relationships xmlns="urn:test:links">{"".join(elements)}</Relationships>'
        )

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            '<workbook xmlns="urn:test" xmlns:r="urn:test:r"><sheets>'
            '<sheet sheetId="2" r:id="r1"/><sheet sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": '<worksheet xmlns="urn:test"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": (
            f'<worksheet xmlns="urn:test"><sheetData>{rows_xml}</sheetData></worksheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="urn:test">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()
