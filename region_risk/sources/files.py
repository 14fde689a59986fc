"""Parquet, CSV and JSON Lines I/O. Existing output is replaced only after a write succeeds.

Writers take aggregate expressions as keyword arguments and return their values. These metrics are
observed during the write, so reporting on a table does not require a second scan.
"""

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from region_risk.errors import MissingInputError
from region_risk.functions.values import finite_or_null
from region_risk.operators.columns import coerce_column, column_types, normalize_headers
from region_risk.sources.paths import (
    escape_glob,
    has_data,
    is_write_incomplete,
    replacing,
)

Metrics = dict[str, Any]

# Use RFC 4180 quoting and preserve whitespace so that any string round-trips unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class WriteResult(NamedTuple):
    """The written rows and their metrics."""

    rows: DataFrame
    figures: Metrics


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **figures: Column
) -> WriteResult:
    """Write the rows as Parquet, casting a timestamp ``week`` to a date, and read them back."""
    if dict(rows.dtypes).get("week", "").startswith("timestamp"):
        rows = rows.withColumn("week", col("week").cast("date"))
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    metrics = _write(
        rows, path, figures, lambda w: w.format("parquet").partitionBy(*partition_by)
    )
    if partition_by and not has_data(rows.sparkSession, path):
        # An empty partitioned write creates no data files, so add one to preserve the schema.
        rows.limit(0).write.mode("append").parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
    return WriteResult(
        written_df.select(rows.columns) if partition_by else written_df, metrics
    )


def write_csv(rows: DataFrame, path: str, **figures: Column) -> Metrics:
    """Write the rows as CSV files, each with a header."""
    return _write(rows, path, figures, lambda w: w.format("csv").options(**CSV_OPTIONS))


def write_jsonl(rows: DataFrame, path: str, **figures: Column) -> Metrics:
    """Write JSON Lines with ISO dates and explicit nulls for missing or non-finite values."""
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("double", "float")
    ]
    rows = rows.withColumns({name: finite_or_null(col(name)) for name in float_columns})
    return _write(
        rows,
        path,
        figures,
        lambda w: w.format("json").option("ignoreNullFields", False),
    )


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines, failing on any record that does not match the schema."""
    return spark.read.schema(schema).json(escape_glob(path), mode="FAILFAST")


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a common header, resolving columns by trimmed, lowercase name.

    Columns in ``schema`` are cast to its types, with null for invalid values; others stay strings.
    """
    path = escape_glob(path)
    string_schema = spark.read.options(**CSV_OPTIONS).csv(path, multiLine=False).schema
    reader = spark.read.schema(string_schema).options(
        **CSV_OPTIONS, enforceSchema=False
    )
    raw_df = normalize_headers(reader.csv(path))
    types = column_types(schema) if schema else {}
    return raw_df.withColumns(
        {n: coerce_column(raw_df, n, types[n]) for n in raw_df.columns if n in types}
    )


def read_if_available(
    spark: SparkSession, *paths: str, schema: str
) -> DataFrame | None:
    """Read the first path with data, skipping missing, zero-byte and partially written ones.

    Paths ending in ``.csv`` are read as CSV with the types in ``schema``, all others as Parquet.
    Returns None if no path has data.
    """
    for path in paths:
        if not has_data(spark, path) or is_write_incomplete(spark, path):
            continue
        if path.endswith(".csv"):
            return read_csv(spark, path, schema)
        return spark.read.parquet(escape_glob(path))
    return None


def read_first_available(spark: SparkSession, *paths: str, schema: str) -> DataFrame:
    """Like `read_if_available`, but raise ``MissingInputError`` if no path has data."""
    rows = read_if_available(spark, *paths, schema=schema)
    if rows is None:
        raise MissingInputError(f"no data at {' or '.join(paths)}")
    return rows


def _write(
    rows: DataFrame,
    path: str,
    figures: dict[str, Column],
    configure_writer: Callable[[DataFrameWriter], DataFrameWriter],
) -> Metrics:
    observation = Observation()
    if figures:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in figures.items())
        )
    # Readers rely on the _SUCCESS marker, so write it regardless of cluster configuration.
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    with replacing(rows.sparkSession, path) as output_path:
        configure_writer(writer).save(output_path)
    return observation.get if figures else {}
