"""Read regional CSV extracts whose headers differ in case, whitespace, order and completeness.

Spark maps columns by position across all files in a CSV scan. The files are therefore read as
positional string columns, and each row is joined to the column positions from its file's header.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    size,
    when,
)

from region_risk.errors import NotEnoughDataError
from region_risk.schemas import INCIDENT_COLUMNS, build_schema_fragment
from region_risk.sources.files import CSV_OPTIONS
from region_risk.sources.paths import escape_glob
from region_risk.sources.scratch import materialize_with_figures
from region_risk.sources.task_files import read_csv_header


class Extracts(NamedTuple):
    """The rows from valid files, and each skipped ``file`` with its ``missing_columns``."""

    rows: DataFrame
    skipped: DataFrame


def read_extracts(
    spark: SparkSession,
    folder: str,
    required: Sequence[str] = INCIDENT_COLUMNS,
    optional: Sequence[str] = (),
) -> Extracts:
    """Recursively read the CSV files in a directory as strings, resolving columns by header name.

    Files missing a required column are skipped. Raises ``NotEnoughDataError`` if none remain.
    """
    listing_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{csv,csv.gz}"}
    file_path = col("_metadata.file_path").alias("file")
    files_df = (
        spark.read.format("binaryFile")
        .options(**listing_options)
        .load(escape_glob(folder))
    )

    @arrow_udf("array<string>")
    def read_headers(uris: pa.Array) -> pa.Array:
        return pa.array(map(read_csv_header, uris.to_pylist()), pa.list_(pa.string()))

    missing_columns = array_except(lit(list(required)), "header")
    is_valid = size(missing_columns) == 0
    headers_df, metrics = materialize_with_figures(
        files_df.select(file_path).withColumn("header", read_headers("file")),
        width=F.max(when(is_valid, size("header"))),
    )
    if metrics["width"] is None:
        raise NotEnoughDataError(
            f"no file under {folder} has all of: {', '.join(required)}"
        )

    columns = [*optional, *required]
    positional_columns = [f"_{position}" for position in range(metrics["width"])]
    reader = spark.read.schema(
        build_schema_fragment(positional_columns, "string")
    ).options(**CSV_OPTIONS, **listing_options)
    raw_df = reader.csv(escape_glob(folder)).select(
        file_path, array(*positional_columns).alias("cells")
    )
    positions_df = headers_df.filter(is_valid).select(
        "file",
        *(
            (array_position("header", name) - 1).cast("int").alias(name)
            for name in columns
        ),
    )
    return Extracts(
        raw_df.join(positions_df, "file").select(
            [get("cells", name).alias(name) for name in columns]
        ),
        headers_df.filter(~is_valid).select(
            "file", array_join(missing_columns, ",").alias("missing_columns")
        ),
    )
