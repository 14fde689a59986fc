"""Parse workbooks on the executors, one file at a time.

A workbook is not splittable, but the format limits a sheet to 1,048,576 rows, so the work per
file is bounded. Python tasks only extract cell values; Spark derives the statuses and dates.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, col, isnull, size, when
from pyspark.sql.pandas.types import from_arrow_schema

from region_risk.functions.text import trimmed
from region_risk.functions.values import (
    parse_date,
    parse_date_with_formats,
    parse_day_serial,
)
from region_risk.operators.snapshots import FILE_KEY
from region_risk.schemas import INCIDENT_COLUMNS
from region_risk.session import get_partition_count
from region_risk.sources import xlsx

SHEET_ROW_COLUMNS = ["file_name", "sheet_row", *INCIDENT_COLUMNS]

cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000
_EMPTY_CELL = None, False
_PARSED_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in FILE_KEY),
        ("lacking", pa.list_(pa.string())),
        ("data_rows", pa.int64()),
        ("sheet_row", pa.int32()),
        ("week_is_serial", pa.bool_()),
        *((name, pa.string()) for name in INCIDENT_COLUMNS),
    ]
)


def parse_workbooks(files_df: DataFrame, with_rows: bool = True) -> DataFrame:
    """Parse workbook files into the input for `get_file_statuses` and `get_sheet_rows`.

    Persist the result if both will read it. An invalid file never fails the job.
    """
    content_df = files_df.select(*FILE_KEY, "content").repartition(
        get_partition_count(files_df.sparkSession), *FILE_KEY
    )
    return content_df.mapInArrow(
        partial(_parse_batches, with_rows=with_rows), from_arrow_schema(_PARSED_SCHEMA)
    )


def get_file_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return each file's ``status``: 'ok', 'missing_columns' (with their names) or 'unreadable'."""
    has_missing_columns = size("lacking") > 0
    status = (
        when(isnull("lacking"), "unreadable")
        .when(has_missing_columns, "missing_columns")
        .otherwise("ok")
    )
    return parsed_df.where(isnull("sheet_row")).select(
        *FILE_KEY,
        status.alias("status"),
        when(has_missing_columns, array_join("lacking", ",")).alias("missing_columns"),
        "data_rows",
    )


def get_sheet_rows(parsed_df: DataFrame, week_formats: Sequence[str] = ()) -> DataFrame:
    """Return the rows with a valid week from 'ok' files, leaving other cells as raw strings."""
    return (
        classify_rows(parsed_df, week_formats)
        .dropna(subset="week")
        .select(SHEET_ROW_COLUMNS)
    )


def classify_rows(parsed_df: DataFrame, week_formats: Sequence[str] = ()) -> DataFrame:
    """Return all rows from 'ok' files, with the raw ``week_text`` and a validation ``outcome``.

    A row is 'sound' if it has a week, country and admin1, or 'recovered' if its week only parsed
    with a fallback from ``week_formats``. Otherwise it is 'bad_week' or else 'blank_key'.
    """
    week_text = col("week_text")
    standard_week = when(col("week_is_serial"), parse_day_serial(week_text)).otherwise(
        parse_date(week_text)
    )
    outcome = (
        when(isnull("week"), "bad_week")
        .when(
            trimmed(col("country")).isNull() | trimmed(col("admin1")).isNull(),
            "blank_key",
        )
        .when(standard_week.isNull(), "recovered")
        .otherwise("sound")
    )
    return (
        parsed_df.where(col("sheet_row").isNotNull())
        .withColumnRenamed("week", "week_text")
        .withColumn(
            "week",
            coalesce(
                standard_week, parse_date_with_formats(trimmed(week_text), week_formats)
            ),
        )
        .select(*SHEET_ROW_COLUMNS, "week_text", outcome.alias("outcome"))
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], with_rows: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            file_key = {name: batch[name][row_index].as_py() for name in FILE_KEY}
            try:
                parsed_batches = _parse_workbook(
                    file_key, batch["content"][row_index].as_py(), with_rows
                )
            except xlsx.READ_ERRORS:
                parsed_batches = [_to_record_batch([file_key])]
            yield from parsed_batches


def _parse_workbook(
    file_key: dict, content: bytes, with_rows: bool
) -> list[pa.RecordBatch]:
    """Return a file's rows and then a summary row, buffered so a read error emits no partial data."""
    rows = xlsx.iter_first_sheet_rows(content)
    _, header = next(rows, (0, {}))
    column_numbers = {}
    for column_number, (name, _) in sorted(header.items()):
        column_numbers.setdefault((name or "").strip().lower(), column_number)
    missing_columns = [name for name in INCIDENT_COLUMNS if name not in column_numbers]

    parsed_batches, records, n_rows = [], [], 0
    for n_rows, (row_number, cells) in enumerate(rows, start=1):
        if with_rows and not missing_columns:
            record = {
                name: cells.get(column_numbers[name], _EMPTY_CELL)[0]
                for name in INCIDENT_COLUMNS
            }
            _, is_serial = cells.get(column_numbers["week"], _EMPTY_CELL)
            records.append(
                dict(record, **file_key, sheet_row=row_number, week_is_serial=is_serial)
            )
        if len(records) == _ROWS_PER_BATCH:
            parsed_batches.append(_to_record_batch(records))
            records = []
    summary = file_key | {"lacking": missing_columns, "data_rows": n_rows}
    return [*parsed_batches, _to_record_batch([*records, summary])]


def _to_record_batch(records: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(records, pa.struct(_PARSED_SCHEMA))
    )
