"""The landing area, where delivered workbooks are copied from incoming folders to the raw folder.

It is backed either by file system directories or, for large file counts, by a table with one row
per file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from region_risk.operators.snapshots import FILE_KEY, INCOMING_FOLDERS, RAW_FOLDER
from region_risk.schemas import INPUT_SCHEMAS
from region_risk.session import get_partition_count
from region_risk.sources.batches import UpsertTable
from region_risk.sources.paths import to_uri
from region_risk.sources.scratch import materialize
from region_risk.sources.task_files import list_folders, read_files, write_files

_MAX_LITERALS = 1000


class LandingArea(Protocol):
    """Landing area interface that lets jobs select files by name before reading their content."""

    @property
    def incoming(self) -> Sequence[str]:
        """Names of the incoming folders, in sync order."""

    def listing(self) -> DataFrame:
        """Return the ``folder``, ``file_name`` and ``size_bytes`` of every file."""

    def fetch(self, selected_df: DataFrame) -> DataFrame:
        """Return the files selected by ``folder`` and ``file_name``, with their ``content``."""

    def land(self, files_df: DataFrame) -> None:
        """Copy fetched files unchanged to the raw folder, overwriting any with the same name."""


@dataclass(frozen=True)
class FolderLanding:
    """A landing area backed by directories, any of which may be missing.

    Files are listed, read and copied on the executors.
    """

    spark: SparkSession
    incoming_paths: Sequence[str]
    raw_path: str

    @property
    def incoming(self) -> list[str]:
        return [to_uri(self.spark, path) for path in self.incoming_paths]

    def listing(self) -> DataFrame:
        uris = self._uris()
        folders_df = (
            self.spark.tvf.explode(lit(list(uris)))
            .toDF("folder")
            .repartition(len(uris))
        )
        schema = "folder string, file_name string, size_bytes bigint"
        return materialize(folders_df.mapInArrow(partial(list_folders, uris), schema))

    def fetch(self, selected_df: DataFrame) -> DataFrame:
        keys_df = selected_df.select(FILE_KEY).repartition(
            get_partition_count(self.spark), *FILE_KEY
        )
        schema = "folder string, file_name string, content binary"
        return keys_df.mapInArrow(partial(read_files, self._uris()), schema)

    def land(self, files_df: DataFrame) -> None:
        write_partition = partial(write_files, self._uris()[RAW_FOLDER])
        written_df = files_df.select("file_name", "content").mapInArrow(
            write_partition, "file_name string"
        )
        written_df.write.format("noop").mode("append").save()

    def _uris(self) -> dict[str, str]:
        """Map folder names to URIs. Incoming folders use their URI as their name."""
        return {uri: uri for uri in self.incoming} | {
            RAW_FOLDER: to_uri(self.spark, self.raw_path)
        }


@dataclass(frozen=True)
class TableLanding:
    """A read-only table of delivered files, overlaid by an upsert table of newly landed files."""

    delivered: DataFrame
    landed_path: str
    incoming: Sequence[str] = INCOMING_FOLDERS

    def listing(self) -> DataFrame:
        return _overlay_landed_files(self.delivered, self._landed().current()).select(
            *FILE_KEY, "size_bytes"
        )

    def fetch(self, selected_df: DataFrame) -> DataFrame:
        # Materialize the keys so Spark knows their size and can avoid shuffling unselected files.
        keys_df = materialize(selected_df.select(FILE_KEY))
        pushdown_filter = _build_pushdown_filter(keys_df)
        delivered_df = self.delivered.filter(pushdown_filter).join(
            keys_df, FILE_KEY, "left_semi"
        )
        return _overlay_landed_files(
            delivered_df, self._landed().current(among=keys_df).filter(pushdown_filter)
        )

    def land(self, files_df: DataFrame) -> None:
        self._landed().append(files_df.withColumn("folder", lit(RAW_FOLDER)))

    def _landed(self) -> UpsertTable:
        spark = self.delivered.sparkSession
        return UpsertTable(
            spark, self.landed_path, INPUT_SCHEMAS["workbooks"], FILE_KEY
        )


def _build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a predicate that matches at least the given files and lets Parquet skip row groups.

    It filters on folder and file name, falling back to folder only and then to no filter when
    there are more than ``_MAX_LITERALS`` values.
    """
    key_rows = keys_df.take(_MAX_LITERALS + 1)
    if len(key_rows) <= _MAX_LITERALS:
        folders, file_names = (
            sorted({row[column] for row in key_rows}) for column in FILE_KEY
        )
        return col("folder").isin(folders) & col("file_name").isin(file_names)
    folders = [
        row.folder
        for row in keys_df.select("folder").distinct().take(_MAX_LITERALS + 1)
    ]
    return col("folder").isin(folders) if len(folders) <= _MAX_LITERALS else lit(True)


def _overlay_landed_files(delivered_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    return delivered_df.join(landed_df, FILE_KEY, "left_anti").unionByName(landed_df)
