"""Spark session configuration, partition sizing and concurrent execution of actions."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Tables that grow with the input are broadcast only if their row count is within this limit.
MAX_BROADCAST_ROWS = 100_000
# Target row count for tasks that hold all their rows in memory to sort or group them.
ROWS_PER_TASK = 250_000

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # There is one sketch per week; by default, aggregation falls back to sorting above 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Late rows are never dropped, so streaming state is unbounded and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Checkpoints are no longer needed once model training finishes.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Pipeline stages share most of their generated code; the default cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("region_risk").config(
        map=SPARK_CONFIG | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy step that AQE must not coalesce."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    # A cluster may scale up beyond its current core count.
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_partition_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that bounds task size for a step that holds its rows in memory.

    By default Spark sizes partitions by compressed bytes, a fraction of the in-memory size.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    ``at_once`` limits concurrency; by default all actions run at the same time.
    """
    with ThreadPoolExecutor(max_workers=at_once or len(actions) or 1) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
