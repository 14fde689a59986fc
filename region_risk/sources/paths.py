"""Path utilities built on the same Hadoop FileSystem API that Spark reads through."""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import islice

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's default for spark.sql.files.openCostInBytes.
_MIN_SPLIT_BYTES = 4 * 2**20
_SMALL_FILE_COUNT = 8


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a non-empty file or a directory with a non-empty data file."""
    return any(True for _ in _iter_data_files(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory, or 0 if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getLength()


def splits_into(spark: SparkSession, parquet_path: str, n_tasks: int) -> bool:
    """Return whether a Parquet scan yields at least ``n_tasks`` input splits.

    Splits have a minimum size and never divide a row group. A table with more than
    ``_SMALL_FILE_COUNT`` files is assumed to split well, and its footers are not read.
    """
    files = list(islice(_iter_data_files(spark, parquet_path), _SMALL_FILE_COUNT + 1))
    parquet_reader = spark.sparkContext._jvm.org.apache.parquet.hadoop.ParquetFileReader

    def count_splits(file: JavaObject) -> int:
        n_row_groups = (
            parquet_reader.readFooter(_hadoop_conf(spark), file.getPath())
            .getBlocks()
            .size()
        )
        return min(n_row_groups, math.ceil(file.getLen() / _MIN_SPLIT_BYTES))

    return len(files) > _SMALL_FILE_COUNT or sum(map(count_splits, files)) >= n_tasks


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/region_risk-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory that is deleted when the context exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` on success, or ``path`` itself if it is new.

    Existing output stays in place until the block succeeds. It is then archived in a sibling
    ``_superseded`` directory, from which it can be restored or expired.
    """
    file_system, target = _resolve_hadoop_path(spark, path)
    if not file_system.exists(target):
        yield path
        return
    parent = file_system.makeQualified(target).getParent()
    archive_dir = f"{parent.toString().rstrip('/')}/_superseded"
    with temporary_folder(spark, archive_dir) as staging_dir:
        yield f"{staging_dir}/output"
        _, staging_path = _resolve_hadoop_path(spark, f"{staging_dir}/output")
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        _, archive_path = _resolve_hadoop_path(
            spark, f"{archive_dir}/{timestamp}/{target.getName()}"
        )
        file_system.mkdirs(archive_path.getParent())
        if not file_system.rename(target, archive_path):
            raise OSError(f"the earlier output at {path} could not be moved aside")
        if not file_system.rename(staging_path, target):
            file_system.rename(archive_path, target)
            raise OSError(f"the new output could not be moved to {path}")


def is_write_incomplete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a Spark write that was started but not committed."""
    return exists(spark, f"{path}/_temporary") and not exists(spark, f"{path}/_SUCCESS")


def _iter_data_files(spark: SparkSession, path: str) -> Iterator[JavaObject]:
    """Lazily yield the non-empty, non-hidden files at or under a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile():
        if status.getLen() > 0:
            yield status
        return
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next().getPath()
        is_hidden = entry.getName().startswith((".", "_"))
        if not is_hidden:
            yield from _iter_data_files(spark, entry.toString())


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def _hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark.sparkContext._jsc.hadoopConfiguration()
