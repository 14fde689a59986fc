"""Jobs that maintain the news signal log, the done flags and the per-topic cache."""

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, monotonically_increasing_id

from region_risk.errors import NotEnoughDataError
from region_risk.jobs.workspace import Workspace, log_job_result
from region_risk.operators import articles as corpus
from region_risk.operators import units
from region_risk.operators.columns import coerce_column, column_types, require_columns
from region_risk.operators.ordering import with_row_numbers
from region_risk.operators.responses import prefilter_responses, resolve_topic_counts
from region_risk.operators.signal_log import (
    deduplicate_keep_last,
    clean_signals,
    filter_any_zero_count,
    with_topic_count,
    compute_zero_repairs,
)
from region_risk.schemas import (
    COUNTRY_WEEK_KEY,
    HISTORY_WINDOWS,
    INPUT_SCHEMAS,
    SIGNAL_PREFIX,
    SIGNAL_WEEKS,
    TOPICS,
    WINDOW_DAYS,
    signal_column,
    build_schema_fragment,
)
from region_risk.session import run_concurrently
from region_risk.sources.batches import BatchTable
from region_risk.sources.files import WriteResult, write_parquet
from region_risk.sources.scratch import (
    materialize,
    materialize_with_figures,
    own_scratch,
    releasing_scratch,
)

# An interrupted run loses at most one chunk. Each is processed in parallel, so it can be large.
CHUNK_SIZE = 1_000_000

# Base schema of the signal log, excluding the count columns.
_LOG_SCHEMA = (
    "seq bigint, country string, week string, window_days int, "
    "completes_unit boolean, adopted_seq bigint"
)


class SignalStore:
    """A workspace's three append-only signal tables: log, done flags and topic cache.

    The log schema evolves when rows introduce a new count column. Each batch includes all columns
    known at write time, and new columns read as null for older rows.
    """

    def __init__(self, workspace: Workspace):
        spark, path = workspace.spark, workspace.path
        self.spark = spark
        self.log = BatchTable(
            spark, path("signal_log"), _LOG_SCHEMA
        ).with_stored_schema()
        self.done = BatchTable(spark, path("done_units"), INPUT_SCHEMAS["done_units"])
        self.cache = BatchTable(
            spark, path("topic_cache"), INPUT_SCHEMAS["topic_cache"]
        )

    def topics(self) -> list[str]:
        """Return the default topics, followed by any others added to the log."""
        return list(
            dict.fromkeys(
                [*TOPICS, *units.get_logged_topics(column_types(self.log.schema))]
            )
        )

    def adopt(
        self,
        log: DataFrame | None = None,
        done: DataFrame | None = None,
        cache: DataFrame | None = None,
    ) -> "SignalStore":
        """Import the state of external runs, skipping records that are already in the store.

        New log rows are identified by their ``seq`` and ordered after all existing rows.
        Cached counts are never overwritten.
        """
        imports = [(self._adopt_log, log), (self._adopt_counts, cache)]
        if not self.done.batches():
            imports, done = [*imports, (self.done.append, done)], None
        run_concurrently(
            self.spark,
            *(partial(import_fn, df) for import_fn, df in imports if df is not None),
        )
        if done is not None:
            self._adopt_later_flags(done)
        return self

    def append_signals(self, df: DataFrame, completes_unit: bool = False) -> None:
        """Append rows to the log, assigning each a unique ``seq`` above the current maximum."""
        seq = self._last_seq() + 1 + monotonically_increasing_id()
        log_rows = df.withColumns({"seq": seq, "completes_unit": lit(completes_unit)})
        # Batch 0 of the log and of the done flags is reserved for the initial import.
        self._write_log(log_rows, max(self.log.next_batch(), 1))

    def flag_logged_units(self) -> None:
        """Write done flags for the units completed in the log since flags were last written.

        Each flag batch uses the ID of the last log batch it covers. This recovers from a run that
        was interrupted between writing the log and the flags, before any work is repeated.
        """
        first_batch = max(self.done.next_batch(), 1)
        last_batch = self.log.next_batch() - 1
        if first_batch <= last_batch:
            completed = self.log.history(since=first_batch).filter("completes_unit")
            self.done.write(
                completed.select(
                    units.unit_key_from_columns(), lit(True).alias("done")
                ),
                last_batch,
            )

    def _write_log(self, df: DataFrame, batch_id: int) -> None:
        existing_cols = column_types(self.log.schema)
        if new_cols := [
            c
            for c in df.columns
            if c.startswith(SIGNAL_PREFIX) and c not in existing_cols
        ]:
            self.log = replace(
                self.log,
                schema=f"{self.log.schema}, {build_schema_fragment(new_cols, 'string')}",
            )
        missing_cols = {
            name: lit(None) for name in existing_cols if name not in df.columns
        }
        self.log.write(df.withColumns(missing_cols), batch_id)

    def _last_seq(self) -> int:
        """Return the maximum ``seq`` from the latest non-empty batch, avoiding a full scan."""
        for batch_id in reversed(self.log.batches()):
            if (
                max_seq := self.log.rows_of([batch_id]).agg(F.max("seq")).first()[0]
            ) is not None:
                return max_seq
        return 0

    def _adopt_log(self, log: DataFrame) -> None:
        require_columns(log, ["seq"], "the signals")
        incoming = log.withColumns(
            {"adopted_seq": col("seq"), "completes_unit": lit(False)}
        )
        if not self.log.batches():
            return self._write_log(incoming, 0)
        unmatched = incoming.join(self.log.history(), "adopted_seq", "left_anti")
        with own_scratch(self.spark):
            new_rows, stats = materialize_with_figures(unmatched, first=F.min("seq"))
            if stats["first"] is not None:
                seq = col("seq") - stats["first"] + self._last_seq() + 1
                self._write_log(new_rows.withColumn("seq", seq), self.log.next_batch())

    def _adopt_counts(self, cache: DataFrame) -> None:
        new_counts = cache.join(
            self.cache.history(), units.CACHE_KEY_COLUMNS, "left_anti"
        )
        if not self.cache.batches() or not new_counts.isEmpty():
            self.cache.append(new_counts)

    def _adopt_later_flags(self, done: DataFrame) -> None:
        self.flag_logged_units()
        new_flags = done.filter("done").join(
            self.done.history().filter("done"), "unit_key", "left_anti"
        )
        if not new_flags.isEmpty():
            # Flag batch IDs track log batch IDs, so write an empty log batch to keep them aligned.
            self.append_signals(self.log.rows_of([]))
            self.done.write(new_flags, self.log.next_batch() - 1)


@releasing_scratch
def ingest_signals(
    store: SignalStore,
    panel: DataFrame,
    responses: DataFrame,
    chunk_size: int = CHUNK_SIZE,
    max_chunks: int | None = None,
    n_weeks: int = SIGNAL_WEEKS,
) -> WriteResult:
    """Append a signal row for each pending country-week in the panel's latest weeks.

    Counts come from the cache, falling back to the responses. Each chunk writes the cache, then the
    log, then the flags, so the job can resume after any interruption without duplicating rows.
    ``max_chunks`` limits the chunks processed. The result contains the rows appended by this run.
    """
    if chunk_size < 1:
        raise ValueError("a chunk must hold at least one unit")
    store.flag_logged_units()
    pending, stats = _pending_units(store, panel, n_weeks)
    if stats["last_week"] is None:
        raise NotEnoughDataError("the panel has no weeks to find signals for")
    n_pending = stats["n_pending"]
    n_appended = (
        n_pending if max_chunks is None else min(n_pending, max_chunks * chunk_size)
    )
    resolved = resolve_topic_counts(prefilter_responses(responses, pending, n_pending))
    cached = store.cache.history().join(pending, units.UNIT_KEY_COLUMNS, "left_semi")
    if n_pending > chunk_size:
        pending = materialize(
            with_row_numbers(pending, ["week", "country"], "position")
        )
        resolved = materialize(resolved)
        cached = materialize(cached)
    else:
        pending = pending.withColumn("position", lit(1))

    first_batch = store.log.next_batch()
    topics = store.topics()
    for start in range(0, n_appended, chunk_size):
        chunk = pending.filter(col("position").between(start + 1, start + chunk_size))
        new_counts = store.cache.append(
            units.get_uncached_counts(chunk, cached, resolved, topics)
        ).rows
        counts = cached.join(chunk, units.UNIT_KEY_COLUMNS, "left_semi").unionByName(
            new_counts
        )
        store.append_signals(
            units.pivot_topics(counts, topics=topics), completes_unit=True
        )
        store.flag_logged_units()

    log_rows = store.log.history(since=first_batch)
    counts = [
        coerce_column(log_rows, name, "bigint").alias(name)
        for name in map(signal_column, topics)
    ]
    appended = log_rows.select(
        "country", col("week").cast("date"), "window_days", *counts
    )
    stats = {"n_appended": n_appended, "n_left": n_pending - n_appended}
    return log_job_result("signals", appended, stats)


def update_topic_cache(
    store: SignalStore, panel: DataFrame, responses: DataFrame
) -> WriteResult:
    """Cache missing counts for pending units; return all cache rows tagged 'stored' or 'added'."""
    cached = store.cache.history()
    pending, stats = _pending_units(store, panel, SIGNAL_WEEKS)
    resolved = resolve_topic_counts(
        prefilter_responses(responses, pending, stats["n_pending"])
    )
    new_counts, stats = materialize_with_figures(
        units.get_uncached_counts(pending, cached, resolved), n_added=count("*")
    )
    if stats["n_added"]:
        store.cache.append(new_counts)
    cache = cached.withColumn("origin", lit("stored")).unionByName(
        new_counts.withColumn("origin", lit("added"))
    )
    return log_job_result("cache", cache, stats)


def add_topic(store: SignalStore, responses: DataFrame, topic: str) -> WriteResult:
    """Add a topic column to the log and backfill it from the cache and the responses.

    The latest row for each key is re-appended only if its count is new or has changed, so the job
    is idempotent. Later signal runs populate the topic like any other. The result gives the
    ``origin`` of the count for each country-week.
    """
    if not re.fullmatch(r"\w+", topic):
        raise ValueError(f"a topic's name must be a single word: {topic!r}")
    count_col = signal_column(topic)
    history = store.log.history()
    with_logged_count = history.withColumn(
        "logged", coerce_column(history, count_col, "bigint")
    )
    latest = deduplicate_keep_last(clean_signals(with_logged_count, keep=["logged"]))
    resolved = resolve_topic_counts(responses.filter(col("topic") == topic))
    is_changed = col(count_col).isNotNull() & ~col(count_col).eqNullSafe(col("logged"))
    enriched, stats = materialize_with_figures(
        with_topic_count(latest, topic, store.cache.history(), resolved),
        n_stored=count_if(col("origin") == "stored"),
        n_added=count_if(col("origin") == "added"),
        n_missing=count_if(col("origin") == "missing"),
        n_appended=count_if(is_changed),
    )
    if stats["n_appended"] or count_col not in history.columns:
        store.append_signals(
            enriched.filter(is_changed).withColumn("window_days", lit(WINDOW_DAYS))
        )
    return log_job_result(
        "add-topic", enriched.select(*COUNTRY_WEEK_KEY, "origin"), stats
    )


def repair_zero_signals(store: SignalStore, responses: DataFrame) -> WriteResult:
    """Append a correction for each signal row with a zero count that is now non-zero upstream."""
    latest = deduplicate_keep_last(clean_signals(store.log.history()))
    zero_count_rows, stats = materialize_with_figures(
        filter_any_zero_count(latest), n=count("*")
    )
    resolved = resolve_topic_counts(
        prefilter_responses(responses, zero_count_rows, stats["n"])
    )
    repairs, stats = materialize_with_figures(
        compute_zero_repairs(zero_count_rows, resolved), n_corrections=count("*")
    )
    if stats["n_corrections"]:
        store.append_signals(repairs.withColumn("window_days", lit(WINDOW_DAYS)))
    return log_job_result("repair", repairs, stats)


@releasing_scratch
def signals_from_articles(
    workspace: Workspace, panel: DataFrame, articles: DataFrame, aliases: DataFrame
) -> WriteResult:
    """Write a signal table for the panel's latest weeks by counting articles in a corpus."""
    country_weeks, phrases = _country_lookups(panel, aliases)
    recent_units = units.build_recent_units(country_weeks)
    recent_articles = corpus.filter_to_lookback_range(
        articles, recent_units, WINDOW_DAYS
    )
    daily_counts = corpus.count_daily_articles(recent_articles, phrases)
    signals = corpus.count_articles_in_windows(
        recent_units, daily_counts, [WINDOW_DAYS]
    ).withColumnsRenamed({f"{topic}_count": signal_column(topic) for topic in TOPICS})
    result = write_parquet(
        signals, workspace.path("article_signals"), n_rows=count("*")
    )
    return log_job_result("article-signals", *result)


@releasing_scratch
def backfill_signal_history(
    workspace: Workspace,
    panel: DataFrame,
    articles: DataFrame,
    aliases: DataFrame,
    lengths: Sequence[int] = HISTORY_WINDOWS,
) -> WriteResult:
    """Write article counts for every country-week in the panel and each lookback window."""
    country_weeks, phrases = _country_lookups(panel, aliases)
    counts = corpus.count_articles_in_windows(
        country_weeks, corpus.count_daily_articles(articles, phrases), lengths
    )
    result = write_parquet(counts, workspace.path("signal_history"), n_rows=count("*"))
    return log_job_result("backfill", *result)


def _country_lookups(
    panel: DataFrame, aliases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the panel's country-weeks and country search phrases, materialized for reuse."""
    country_weeks = materialize(units.get_country_weeks(panel))
    return country_weeks, materialize(corpus.country_phrases(country_weeks, aliases))


def _pending_units(store: SignalStore, panel: DataFrame, n_weeks: int) -> WriteResult:
    """Return the latest weeks' pending units, with ``n_pending`` and the panel's ``last_week``."""
    require_columns(panel, COUNTRY_WEEK_KEY, "the panel")
    country_weeks, panel_stats = materialize_with_figures(
        units.get_country_weeks(panel), last_week=F.max("week")
    )
    unprocessed = units.filter_pending_units(
        units.build_recent_units(country_weeks, n_weeks), store.done.history()
    )
    pending, pending_stats = materialize_with_figures(unprocessed, n_pending=count("*"))
    return WriteResult(pending, panel_stats | pending_stats)
