"""Parquet tables that incremental jobs append to in numbered batches.

Each batch is a ``batch=<number>`` partition that becomes visible only once Spark commits it.
Interrupted writes are therefore ignored, and rewriting a batch overwrites it instead of
duplicating rows. Each table assumes a single writer at a time.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from region_risk.operators.columns import (
    cast_to_schema,
    column_types,
    empty_table,
    quoted,
)
from region_risk.operators.keys import get_latest_per_key
from region_risk.sources.files import WriteResult, write_parquet
from region_risk.sources.paths import escape_glob, exists, list_names


@dataclass(frozen=True)
class BatchTable:
    """An append-only table consisting of the union of its committed batches."""

    spark: SparkSession
    path: str
    schema: str

    def with_stored_schema(self) -> "BatchTable":
        """Return the table with its schema merged with that of the latest batch."""
        if (latest_batch := self.next_batch() - 1) < 0:
            return self
        latest_df = self.spark.read.parquet(
            escape_glob(f"{self.path}/batch={latest_batch}")
        )
        types = column_types(self.schema) | dict(latest_df.dtypes)
        return replace(
            self,
            schema=", ".join(
                f"{quoted(name)} {dtype}" for name, dtype in types.items()
            ),
        )

    def batches(self, since: int = 0, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._finished("batch", since, before))

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 if there are none."""
        return next(self._finished("batch"), -1) + 1

    def write(self, rows: DataFrame, batch: int, **metrics: Column) -> WriteResult:
        """Cast the rows to the table's schema and write them as the given batch."""
        return write_parquet(
            cast_to_schema(rows, self.schema), f"{self.path}/batch={batch}", **metrics
        )

    def append(self, rows: DataFrame) -> WriteResult:
        """Write the rows as the next batch."""
        return self.write(rows, self.next_batch())

    def rows_of(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the rows of the given batches."""
        return self._read("batch", batch_ids).drop("batch")

    def history(self, since: int = 0) -> DataFrame:
        """Read all rows written in batch ``since`` or later."""
        return self.rows_of(self.batches(since))

    def _finished(
        self, partition_column: str, since: int = 0, before: float = math.inf
    ) -> Iterator[int]:
        """Yield committed partition IDs in a range, latest first, checking each one lazily."""
        name_parts = (name.partition("=") for name in list_names(self.spark, self.path))
        for batch_id in sorted(
            (int(n) for prefix, _, n in name_parts if prefix == partition_column),
            reverse=True,
        ):
            marker = f"{self.path}/{partition_column}={batch_id}/_SUCCESS"
            if since <= batch_id < before and exists(self.spark, marker):
                yield batch_id

    def _read(self, partition_column: str, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return empty_table(self.spark, f"{self.schema}, batch bigint")
        paths = [
            escape_glob(f"{self.path}/{partition_column}={batch_id}")
            for batch_id in batch_ids
        ]
        reader = self.spark.read.schema(f"{self.schema}, {partition_column} bigint")
        df = reader.option("basePath", self.path).parquet(*paths)
        return df.withColumnRenamed(partition_column, "batch")


@dataclass(frozen=True)
class UpsertTable(BatchTable):
    """A merge-on-read table in which each batch holds one row per inserted or updated key.

    Write cost is proportional to the changed rows. To keep reads fast, the current state is
    compacted into ``snapshot=<number>`` every ``snapshot_every`` batches. Older partitions are
    not read after that and may be expired by the storage retention policy.
    """

    keys: list[str]
    snapshot_every: int = 25

    def write(self, rows: DataFrame, batch: int, **metrics: Column) -> WriteResult:
        """Upsert the rows as the given batch."""
        delta_ids = self.batches(since=self._last_snapshot(batch) + 1, before=batch)
        if len(delta_ids) >= self.snapshot_every:
            write_parquet(
                self.current(before=batch), f"{self.path}/snapshot={delta_ids[-1]}"
            )
        return super().write(rows, batch, **metrics)

    def current(
        self,
        before: float = math.inf,
        among: DataFrame | None = None,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Return the latest row for each key.

        ``before`` reads the table as it was before that batch. ``among`` holds a subset of the key
        columns and filters the table with a semi join before deduplication. ``n_tasks`` first
        repartitions by key into that many partitions, avoiding map-side deduplication in the scan.
        """
        snapshot_id = self._last_snapshot(before)
        delta_ids = self.batches(since=snapshot_id + 1, before=before)
        df = self._read("batch", delta_ids)
        if snapshot_id >= 0:
            df = df.unionByName(self._read("snapshot", [snapshot_id]))
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        if n_tasks:
            df = df.repartition(n_tasks, *self.keys)
        if snapshot_id >= 0 or len(delta_ids) > 1:
            df = get_latest_per_key(df, self.keys, "batch")
        return df.select(*column_types(self.schema))

    def _last_snapshot(self, before: float) -> int:
        """Return the last batch ID covered by the latest usable snapshot, or -1 if none exists."""
        return next(self._finished("snapshot", before=before), -1)
