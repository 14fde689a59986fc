"""Streaming jobs that maintain signal tables from log rows, service responses or articles."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, to_date

from region_risk.operators import responses
from region_risk.operators.articles import extract_country_mentions
from region_risk.operators.columns import require_columns
from region_risk.operators.keys import get_latest_per_key
from region_risk.operators.signal_log import clean_signals
from region_risk.schemas import (
    COUNTRY_WEEK_KEY,
    SIGNAL_COLUMNS,
    SIGNAL_SCHEMA,
    WINDOW_DAYS,
    build_schema_fragment,
)
from region_risk.streaming.base import StreamingJob

_MENTION_KEYS = ["article_id", "country"]


class CurrentSignals(StreamingJob):
    """Keeps the row with the highest ``seq`` per country and week, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        count_columns: Sequence[str] = SIGNAL_COLUMNS,
    ):
        super().__init__(spark, folder)
        schema = f"country string, week date, seq bigint, {build_schema_fragment(count_columns, 'double')}"
        self.signals = self._table("signals", schema, COUNTRY_WEEK_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        require_columns(stream_df, ["seq"], "the signals")
        return get_latest_per_key(clean_signals(stream_df), COUNTRY_WEEK_KEY, "seq")

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.signals.write(batch_df, batch)

    def read(self) -> DataFrame:
        return self.signals.current()


class ReplySignals(StreamingJob):
    """Maintains a signal row per country and week, updated on each response to one of its requests.

    The stream tracks the latest response status for each query variant. The country-weeks affected
    by a batch are then recomputed from all of their statuses.
    """

    _SCHEMA = f"{SIGNAL_SCHEMA}, n_ok int"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.verdicts = self._table(
            "verdicts", responses.RESPONSE_STATUS_SCHEMA, responses.QUERY_VARIANT_KEY
        )
        self.signals = self._table("signals", self._SCHEMA, COUNTRY_WEEK_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return responses.get_latest_response_statuses(stream_df)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        affected_keys_df = self.verdicts.write(batch_df, batch).rows.select(
            *COUNTRY_WEEK_KEY
        )
        statuses_df = self.verdicts.current(before=batch + 1, among=affected_keys_df)
        resolved_df = responses.resolve_requests(statuses_df)
        self.signals.write(responses.pivot_requests_to_signals(resolved_df), batch)

    def read(self) -> DataFrame:
        return self.signals.current()


class ArticleWindows(StreamingJob):
    """Counts articles per country and topic in the 30 days before each Saturday.

    ``phrases_df`` lists the phrases that identify each country. It must not change between runs
    that use the same folder.
    """

    _SCHEMA = "country string, week date, topic string, n_articles bigint"

    def __init__(self, spark: SparkSession, folder: str, phrases_df: DataFrame):
        super().__init__(spark, folder)
        self.phrases = phrases_df
        self.counts = self._table("counts", self._SCHEMA, [*COUNTRY_WEEK_KEY, "topic"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        mentions_df = _deduplicate_within_batches(
            extract_country_mentions(stream_df, self.phrases), _MENTION_KEYS
        ).dropDuplicates(_MENTION_KEYS)
        # Windows are aligned to 1970-01-01, a Thursday; this offset makes them end on Saturdays.
        offset = f"{(2 - WINDOW_DAYS) % 7} days"
        event_time = col("published_on").cast("timestamp_ntz")
        window = F.window(event_time, f"{WINDOW_DAYS} days", "7 days", offset)
        return (
            mentions_df.withColumn("topic", explode("topics"))
            .groupBy("country", window, "topic")
            .agg(count("*").alias("n_articles"))
            .withColumn("week", to_date("window.end"))
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.counts.write(batch_df, batch)

    def read(self) -> DataFrame:
        return self.counts.current()


def _deduplicate_within_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, so that a hot key cannot overload one task.

    Streaming ``dropDuplicates`` has no map-side step before its shuffle; this adds a stateless one.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.arange(0, len(batch))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return df.mapInArrow(keep_first_per_key, df.schema)
