"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession

from region_risk.session import is_local
from region_risk.sources.files import WriteResult, write_parquet
from region_risk.sources.paths import make_temporary_folder, temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``.

    It lasts until the enclosing `own_scratch` block ends, or else until the application does.
    Only a local session may leave that setting unset; it then uses the temporary folder.
    """
    return f"{make_temporary_folder(spark, _get_current_folder(spark))}/{label}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope that deletes all scratch tables created inside it on exit.

    Yields a function like `materialize` for DataFrames that must outlive the scope.
    """
    parent_folder = _get_current_folder(spark)

    def materialize_in_parent(rows: DataFrame) -> DataFrame:
        return write_parquet(
            rows, f"{make_temporary_folder(spark, parent_folder)}/table"
        ).rows

    with temporary_folder(spark, parent_folder) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield materialize_in_parent
        finally:
            _scoped_folder.reset(token)


def releasing_scratch(job: Callable[..., WriteResult]) -> Callable[..., WriteResult]:
    """Decorate a job to run in `own_scratch`. Its result must be read from permanent storage.

    The job's first argument, such as its workspace, must expose the session as ``spark``.
    """

    @wraps(job)
    def wrapper(owner, *args, **kwargs) -> WriteResult:
        with own_scratch(owner.spark):
            return job(owner, *args, **kwargs)

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table so that it is computed once and can be reused.

    Unlike caching, this truncates the lineage, uses no executor memory, and gives the planner
    accurate size statistics for choosing between a broadcast and a shuffle.
    """
    return materialize_with_figures(rows).rows


def materialize_with_figures(rows: DataFrame, **figures: Column) -> WriteResult:
    """Like `materialize`, but also collect aggregate metrics in the same pass."""
    return write_parquet(rows, new_scratch_path(rows.sparkSession, "table"), **figures)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving partitioning and row order for MLlib.

    The SparkContext keeps its checkpoint directory, which long fits also use to truncate lineage.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            make_temporary_folder(spark, _get_shared_folder(spark))
        )
    return rows.checkpoint()


def _get_current_folder(spark: SparkSession) -> str:
    return _scoped_folder.get() or _get_shared_folder(spark)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return checkpoint_dir or f"file://{tempfile.gettempdir()}"
