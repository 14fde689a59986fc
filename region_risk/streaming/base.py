"""Base class for streaming jobs, each of which keeps its checkpoint and tables in one folder.

No job sets a watermark, because late rows must be counted however old their week is. Writes are
idempotent: each micro-batch is stored under its batch ID and reads only the state of earlier
batches, so a replay after a failure writes the same rows to the same location.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from region_risk.sources.batches import UpsertTable


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a micro-batch. Scratch tables would accumulate over time."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamingJob(ABC):
    """Maintains a table from a stream. A job on the same folder resumes from the checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, which processes the available data and then stops.

        With a ``trigger_interval`` such as '5 minutes', it keeps running instead.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def _table(self, name: str, schema: str, keys: list[str]) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", schema, keys)
