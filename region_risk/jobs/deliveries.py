"""Incremental upserts of weekly deliveries into a stored panel, avoiding a full rebuild."""

import math
import operator
from datetime import date
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from region_risk.functions.values import date_literal
from region_risk.jobs.workspace import log, log_job_result
from region_risk.operators import panel
from region_risk.operators.cleaning import clean_incidents
from region_risk.operators.columns import require_columns
from region_risk.schemas import REGION_KEY, REGION_WEEK_KEY, build_schema_fragment
from region_risk.session import get_partition_count_for_rows
from region_risk.sources.batches import BatchTable, UpsertTable
from region_risk.sources.files import WriteResult
from region_risk.sources.scratch import materialize, releasing_scratch


class DeliveryReceipt(NamedTuple):
    """The id of the batch that applied a delivery, and the delivery's raw row count at the time."""

    batch: int
    n_rows: int


class PanelStore:
    """A panel that applies each delivery exactly once, regardless of arrival order.

    Upsert batches are numbered in the order they are applied. A batch's receipts are written just
    before it and take effect only once it commits, so no delivery can be lost, partially applied
    or applied twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{panel.PARTIAL_AGGREGATE_SCHEMA}, {build_schema_fragment(panel.WINDOW_DERIVED_COLUMNS, 'double')}"
        receipt_schema = "delivered_on date, applied_in bigint, n_rows bigint"
        self.spark = spark
        self.table = UpsertTable(spark, f"{path}/rows", schema, REGION_WEEK_KEY)
        self._receipts = BatchTable(spark, f"{path}/receipts", receipt_schema)

    def applied(self) -> dict[date, DeliveryReceipt]:
        """Return the receipts of applied deliveries. With one per date, collecting them is safe."""
        receipts = self._receipts.rows_of(
            self._receipts.batches(before=self.table.next_batch())
        )
        return {day: DeliveryReceipt(*receipt) for day, *receipt in receipts.collect()}

    def apply(self, aggregates: DataFrame, row_counts: dict[date, int]) -> int:
        """Upsert the weekly aggregates of new deliveries and return the number of changed rows.

        ``row_counts`` maps each delivery date to its raw row count. Only the provinces in the
        deliveries are recomputed, and only their changed rows are written.
        """
        batch_id = self.table.next_batch()
        n_partitions = self._task_count(sum(row_counts.values()))
        receipts = pa.table(
            {"delivered_on": list(row_counts), "n_rows": list(row_counts.values())}
        )
        receipts_df = self.spark.createDataFrame(receipts).withColumn(
            "applied_in", lit(batch_id)
        )
        self._receipts.write(receipts_df.coalesce(1), batch_id)
        affected = self.table.current(
            among=aggregates.select(*REGION_KEY), n_tasks=n_partitions
        )
        upserts = panel.compute_panel_upserts(affected, aggregates, n_partitions)
        n_changed = self.table.write(upserts, batch_id, n=count("*")).figures["n"]
        log.info(
            "deliveries: up to %s inserted or updated %d rows",
            max(row_counts),
            n_changed,
        )
        return n_changed

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the current panel, or its state before the given batch id."""
        df = self.table.current(before=before, n_tasks=self._task_count())
        return panel.with_severity(panel.with_centroids(df)).select(panel.PANEL_COLUMNS)

    def _task_count(self, n_incoming: int = 0) -> int:
        """Return the panel's partition count, using delivered rows as an upper bound on size."""
        n_applied = sum(receipt.n_rows for receipt in self.applied().values())
        return get_partition_count_for_rows(self.spark, n_applied + n_incoming)


@releasing_scratch
def upsert_deliveries(
    store: PanelStore, incidents: DataFrame, n_newest: int = 3
) -> WriteResult:
    """Upsert pending deliveries into the store from raw rows with a ``delivered_on`` column.

    Older deliveries are applied in a single batch, followed by the ``n_newest`` latest in one batch
    each. Returns the panel with a ``change_kind`` column that compares each row with the panel
    before those latest deliveries.

    A delivery must be complete when it is first applied. Later changes to its row count, and rows
    without a delivery date, are skipped with a warning because neither can be applied exactly once.
    """
    require_columns(incidents, ["delivered_on"], "the incident rows")
    row_counts = dict(incidents.groupBy("delivered_on").count().collect())
    n_undated = row_counts.pop(None, 0)
    applied, latest = store.applied(), sorted(row_counts)[-n_newest:]
    resized = sorted(
        day
        for day in row_counts.keys() & applied
        if row_counts[day] != applied[day].n_rows
    )
    if resized or n_undated:
        log.warning(
            "deliveries: left out %d undated rows and changes to %s", n_undated, resized
        )

    backlog = [day for day in row_counts if day not in applied and day not in latest]
    steps = ([backlog] if backlog else []) + [
        [day] for day in latest if day not in applied
    ]
    n_changed = _apply_steps(
        store, incidents, [{d: row_counts[d] for d in step} for step in steps]
    )

    applied = store.applied()
    start_batch = min((applied[day].batch for day in latest), default=math.inf)
    metrics = {
        "deliveries": latest,
        "n_rows_written": n_changed,
        "resized_deliveries": resized,
    }
    return log_job_result(
        "deliveries",
        panel.with_change_type(store.read(), store.read(start_batch)),
        metrics,
    )


def _apply_steps(
    store: PanelStore, incidents: DataFrame, steps: list[dict[date, int]]
) -> int:
    """Aggregate the deliveries of all steps in one pass, then apply each step as one batch."""
    if not steps:
        return 0
    step_filters = [
        col("delivered_on").isin([*map(date_literal, days)]) for days in steps
    ]
    step_index = coalesce(
        *(when(condition, i) for i, condition in enumerate(step_filters))
    )
    pending = incidents.filter(reduce(operator.or_, step_filters)).withColumn(
        "step", step_index
    )
    aggregates = materialize(
        panel.compute_weekly_aggregates(clean_incidents(pending, ["step"]), by=["step"])
    )
    return sum(
        store.apply(aggregates.filter(col("step") == i), days)
        for i, days in enumerate(steps)
    )
