"""Input tables and settings for the built-in corpus queries and stages."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from region_risk.sources.paths import escape_glob, splits_into, stored_bytes

PSEUDONYM_KEY_CONF = "spark.region_risk.pseudonyms.secret"
# For demos only: this key is public, so anyone can reverse the pseudonyms generated with it.
DEMO_KEY = "demonstration"

_ID_COLUMNS = {"documents": "doc_id", "embeddings": "vec_id", "pages": "page_id"}
_MIN_TASK_BYTES = 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets its own limit.

    Each task holds several copies of its batch off-heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table, repartitioning it if it has too few input splits to keep the cores busy."""
    limit_arrow_batch_size(spark)
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.parquet(escape_glob(path))
    parallelism = spark.sparkContext.defaultParallelism
    if splits_into(spark, path, parallelism // 2):
        return df
    n_partitions = min(parallelism, stored_bytes(spark, path) // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions, _ID_COLUMNS[table_name])
        if n_partitions > 1
        else df
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the 50,257-token byte-level BPE tokenizer.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to the demo key with a warning."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    logging.getLogger(__name__).warning(
        "anyone can undo these pseudonyms: set %s", PSEUDONYM_KEY_CONF
    )
    return DEMO_KEY
