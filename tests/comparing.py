"""Assertions that compare a DataFrame with expected rows or a DuckDB query on the same tables."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from region_risk.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB relation."""
    spark_types = [
        _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} is not {expected_dtypes}"
    assert_rows_equal(actual, expected.fetchall())


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_numeric = [
            repr(value) for value in row if not isinstance(value, (int, float))
        ]
        return non_numeric, [
            float(f"{value:.11g}") for value in row if isinstance(value, (int, float))
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
