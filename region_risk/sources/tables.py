"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from region_risk.errors import MissingInputError
from region_risk.operators.columns import (
    column_types,
    get_count_columns,
    normalize_headers,
    quoted,
    require_columns,
)
from region_risk.schemas import INPUT_SCHEMAS, OPTIONAL_COLUMNS
from region_risk.sources.paths import escape_glob, has_data, splits_into, stored_bytes

# Spark's default for spark.sql.files.maxPartitionBytes.
_FULL_SPLIT_BYTES = 128 * 2**20


@dataclass(frozen=True)
class InputTables:
    """Reader for a folder of input tables that validates columns and casts them to declared types.

    All files of a table must have the same columns.
    """

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return has_data(self.spark, self._path(name))

    def scan(self, name: str) -> DataFrame:
        """Read the full table without repartitioning it."""
        return conform_to_schema(self._as_stored(name), name)

    def read(self, name: str) -> DataFrame:
        """Read the full table, repartitioning if needed so that all cores can parse it."""
        return self._spread(name, self.scan(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up each file added to its folder.

        At least one file must already exist so that the schema can be validated.
        """
        reader = self.spark.readStream.schema(self._as_stored(name).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream rejects the path of a single file, but accepts a glob that matches one.
        stream_df = reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")
        return self._spread(name, conform_to_schema(stream_df, name))

    def _as_stored(self, name: str) -> DataFrame:
        if not self.has(name):
            raise MissingInputError(f"no data at {self._path(name)}")
        return self.spark.read.parquet(escape_glob(self._path(name)))

    def _spread(self, name: str, rows: DataFrame) -> DataFrame:
        """Repartition a table that is expensive to parse but too small to parallelize by scanning.

        Input splits are balanced by bytes, and duplicate text compresses to almost nothing, so with
        only one split per core the skew would not even out. Large tables are never shuffled here.
        """
        spark, path = self.spark, self._path(name)
        cores = spark.sparkContext.defaultParallelism
        if (
            name in ("articles", "responses")
            and stored_bytes(spark, path) < cores * _FULL_SPLIT_BYTES
        ):
            return rows.repartition(cores)
        if name == "incidents" and not splits_into(spark, path, cores // 2):
            return rows.repartition(cores, "admin1", "week")
        return rows

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of an input table and cast them to their declared types.

    Names are matched ignoring case and surrounding whitespace. A missing column is an error unless
    it is optional, and is never filled in. The signals table keeps all of its count columns and
    must have at least one.
    """
    df, target_types = normalize_headers(df), column_types(INPUT_SCHEMAS[name])
    optional_columns = OPTIONAL_COLUMNS.get(name, ())
    require_columns(
        df,
        [column for column in target_types if column not in optional_columns],
        f"the {name}",
    )
    if name == "signals":
        target_types = target_types | dict.fromkeys(get_count_columns(df), "string")
    source_types = dict(df.dtypes)
    return df.select(
        [
            (
                quoted(column)
                if source_types[column] == target_type
                else col(quoted(column)).try_cast(target_type).alias(column)
            )
            for column, target_type in target_types.items()
            if column in source_types
        ]
    )
