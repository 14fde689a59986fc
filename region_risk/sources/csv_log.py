"""Read and write CSV logs in which row position alone determines the sequence order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    monotonically_increasing_id,
)

from region_risk.errors import MissingInputError
from region_risk.operators.columns import quoted, require_columns
from region_risk.operators.ordering import with_running_totals
from region_risk.sources.files import read_csv, write_csv
from region_risk.sources.paths import has_data
from region_risk.sources.scratch import materialize


def write_csv_log(log_df: DataFrame, path: str) -> None:
    """Sort by ``seq``, drop it, and write CSV files whose names sort in the same order."""
    require_columns(log_df, ["seq"], "the log")
    write_csv(log_df.orderBy("seq").drop("seq"), path)


def read_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as strings, adding a 1-based ``seq`` across all files.

    Files are ordered by name. Each is read unsplit by a single task, so its generated row IDs are
    consecutive and only one offset per file needs to be computed.
    """
    if not has_data(spark, path):
        raise MissingInputError(f"no data at {path}")
    raw_df = read_csv(spark, path).drop("seq")
    position_columns = {
        "_file": input_file_name(),
        "_id": monotonically_increasing_id(),
    }
    indexed_df = materialize(raw_df.withColumns(position_columns))
    file_stats_df = indexed_df.groupBy("_file").agg(
        F.max("_id").alias("_last_id"), count("*").alias("_n_rows")
    )
    cumulative_df = with_running_totals(
        file_stats_df, ["_file"], {"_last_seq": col("_n_rows")}
    )
    offsets_df = cumulative_df.select(
        "_file", (col("_last_seq") - col("_last_id")).alias("_offset")
    )
    seq = (col("_id") + col("_offset")).alias("seq")
    return indexed_df.join(materialize(offsets_df), "_file").select(
        seq, *map(quoted, raw_df.columns)
    )
