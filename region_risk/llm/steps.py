"""Run an operator as a chain of materialized steps, each of which survives executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from region_risk.sources.scratch import materialize_with_figures, own_scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like `own_scratch`, but also delete each step's shuffle files once it is materialized.

    Later steps read the materialized table, so those files would only waste executor disk space.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with own_scratch(spark) as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count."""
    materialized = materialize_with_figures(df, n_rows=count("*"))
    return materialized.rows, materialized.figures["n_rows"]
