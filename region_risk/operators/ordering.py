"""Ranks and running totals that avoid processing a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from region_risk.functions.values import or_zero
from region_risk.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def get_top_n(df: DataFrame, ascending_key: SortOrder, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest sort key, with a 1-based ``list_rank``."""
    keyed_row = struct(struct(*ascending_key).alias("key"), struct("*").alias("row"))
    collected = (
        df.orderBy(*ascending_key).limit(n).agg(sort_array(collect_list(keyed_row)))
    )
    numbered = collected.select(posexplode(collected[0]))
    return numbered.select((col("pos") + 1).alias("list_rank"), "col.row.*")


def get_top_n_per_group(
    df: DataFrame, within: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``list_rank``.

    Spark limits each task to ``n`` rows per group before the shuffle, so large groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn("list_rank", rank).filter(col("list_rank") <= n)


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    amounts: dict[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total within each group for every entry in ``amounts``.

    ``<name>_overall`` is the total of the whole group. Amounts must not be null.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned evenly,
    regardless of group size. Each partition computes local running totals, then adds the group's
    total from earlier partitions as an offset. This needs at most one row per group and partition.
    """
    group = struct(*within) if within else lit("all")
    part_key = struct(group.alias("group"), spark_partition_id().alias("slice"))
    # Range bounds are sampled, so materialize to give both sides of the join the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*within, *order).withColumn("_part", part_key)
    )

    group_window = Window.partitionBy("_part.group")
    offset_window = group_window.orderBy("_part.slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets, totals = [], []
    for name, amount in amounts.items():
        offsets.append(
            or_zero(F.sum(F.sum(amount)).over(offset_window)).alias(f"_{name}_before")
        )
        offsets.append(F.sum(F.sum(amount)).over(group_window).alias(f"{name}_overall"))
        totals.append(
            (col(f"_{name}_before") + F.sum(amount).over(running_window)).alias(name)
        )
        totals.append(f"{name}_overall")
    partition_offsets = partitioned.groupBy("_part").agg(*offsets)
    return partitioned.join(partition_offsets, "_part").select(*df.columns, *totals)


def with_row_numbers(
    df: DataFrame, order: SortOrder, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers within each group, and the group size as ``<name>_overall``."""
    return with_running_totals(df, order, {name: lit(1)}, within)
