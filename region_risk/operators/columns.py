"""Helpers for validating, renaming and casting DataFrame columns."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from region_risk.errors import MissingColumnsError
from region_risk.functions.values import finite_or_null, parse_date, parse_number
from region_risk.schemas import SIGNAL_PREFIX


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, keeping the first column when names collide."""
    names = [name.strip().lower() for name in df.columns]
    if names == df.columns and len(set(names)) == len(names):
        return df
    positional_df = df.toDF(*(f"_{position}" for position in range(len(names))))
    return positional_df.select(
        [col(f"_{names.index(name)}").alias(name) for name in dict.fromkeys(names)]
    )


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError`, naming the table and columns, if required ones are missing."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"missing from {table_name}: {', '.join(missing)}")


def get_count_columns(signals: DataFrame) -> list[str]:
    """Return the news count column names, identified by prefix. Raise if there are none."""
    names = [name for name in signals.columns if name.startswith(SIGNAL_PREFIX)]
    if not names:
        raise MissingColumnsError(
            f"the signals have no column that starts with {SIGNAL_PREFIX}"
        )
    return names


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain dots or spaces."""
    return f"`{name.replace('`', '``')}`"


def coerce_column(df: DataFrame, name: str, data_type: str = "double") -> Column:
    """Cast a column to a string, date or numeric type, regardless of its source type.

    Returns null for invalid values, NaN or a missing column.
    """
    if name not in df.columns:
        return lit(None).cast(data_type)
    return _build_cast_expr(name, df.schema[name].dataType, data_type)


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown through expensive expressions.

    Catalyst pushes a filter or join predicate below a projection by inlining the projected
    expressions, so they are evaluated more than once. It does not push the predicate below a
    generator, even one that emits a single row.
    """
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    exploded = df.select("*", explode(array(computed)).alias("_computed"))
    fields = {name: col("_computed")[name] for name in columns}
    return exploded.withColumns(fields).drop("_computed")


def explode_records(records: Iterable[dict[str, object]]) -> Column:
    """Build a generator expression that emits one row per record of columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


@cache
def column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema string into a mapping of column names to types."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to its types."""
    types = column_types(schema).items()
    return df.selectExpr(
        [f"{quoted(name)}::{dtype} AS {quoted(name)}" for name, dtype in types]
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    nulls = (
        f"NULL::{dtype} AS {quoted(name)}"
        for name, dtype in column_types(schema).items()
    )
    return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


@cache
def _build_cast_expr(name: str, stored: DataType, data_type: str) -> Column:
    """Build a cast expression. Cached because parsing expressions take hundreds of JVM calls."""
    column = col(quoted(name))
    text = column.cast("string")
    if data_type == "string":
        return text
    if data_type == "date":
        is_temporal = isinstance(stored, (DateType, TimestampType, TimestampNTZType))
        return column.cast("date") if is_temporal else parse_date(text)
    if isinstance(stored, IntegralType):
        return column.try_cast(data_type)
    is_numeric = isinstance(stored, NumericType)
    number = finite_or_null(column.cast("double")) if is_numeric else parse_number(text)
    return number if data_type == "double" else number.try_cast(data_type)
