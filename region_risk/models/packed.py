"""Training rows packed into NumPy blocks on the executors, with MLlib-compatible bin edges.

Task code is pickled by value, so this module must not import anything from this package.
"""

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BLOCK = 200_000
# MLlib computes bin edges from a sample of max_bins**2 rows, or this many if that is larger.
_MIN_EDGE_SAMPLE = 10_000


@dataclass(frozen=True)
class PackedRows:
    """Training rows as columnar blocks, with their partitioning and order preserved.

    Each block is a 2D array with one array row per feature, followed by one of class labels.
    """

    spark: SparkSession
    blocks: RDD
    partition_sizes: list[int]

    def bin_edges(
        self,
        class_counts: dict[int, int],
        class_weights: dict[int, float],
        max_bins: int,
        seed: int,
    ) -> list[np.ndarray]:
        """Compute each feature's bin edges as MLlib does, for the classes in ``class_counts``.

        Matching MLlib ensures that a seed gives the same trees whether or not the rows are packed.
        """
        n_rows = sum(class_counts.values())
        max_bins = min(max_bins, n_rows)
        fraction = min(1.0, max(max_bins**2, _MIN_EDGE_SAMPLE) / n_rows)
        *features, labels = self._sample(list(class_counts), fraction, seed)
        sample_weights = np.array([class_weights[label] for label in labels])
        expected_weight = fraction * sum(
            class_weights[label] * n for label, n in class_counts.items()
        )
        return [
            _quantile_edges(values, sample_weights, expected_weight, max_bins)
            for values in features
        ]

    def _sample(self, classes: list[int], fraction: float, seed: int) -> np.ndarray:
        positions = _sample_positions(self.spark, self.partition_sizes, fraction, seed)

        def sample_partition(
            partition_id: int, blocks: Iterator[np.ndarray]
        ) -> Iterator[np.ndarray]:
            offsets = positions[partition_id]
            for block in blocks:
                row_indices = np.flatnonzero(np.isin(block[-1], classes))
                yield block[:, row_indices[offsets[offsets < len(row_indices)]]]
                offsets = offsets[offsets >= len(row_indices)] - len(row_indices)

        return np.hstack(self.blocks.mapPartitionsWithIndex(sample_partition).collect())


@contextmanager
def packed(
    rows: DataFrame, features: Sequence[str], target: str
) -> Iterator[PackedRows]:
    """Pack the feature and target columns, persisting them on executor disk until the context exits.

    The columns must not contain nulls.
    """
    n_columns = len(features) + 1
    numeric_df = rows.select(
        [rows[name].cast("double") for name in (*features, target)]
    )
    serialized = numeric_df.mapInArrow(_to_blocks, "block binary").rdd
    blocks = serialized.map(lambda row: np.frombuffer(row.block).reshape(n_columns, -1))
    blocks.persist(StorageLevel.DISK_ONLY)
    try:
        partition_sizes = blocks.mapPartitions(
            lambda part: [sum(b.shape[1] for b in part)]
        ).collect()
        yield PackedRows(
            rows.sparkSession, blocks.mapPartitions(_coalesce_blocks), partition_sizes
        )
    finally:
        blocks.unpersist()


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = np.stack([column.to_numpy() for column in batch.columns])
        yield pa.record_batch({"block": [block.tobytes()]})


def _coalesce_blocks(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate adjacent blocks to amortize NumPy's per-call overhead."""
    buffer = []
    for block in blocks:
        buffer.append(block)
        if sum(b.shape[1] for b in buffer) >= _ROWS_PER_BLOCK:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


def _sample_positions(
    spark: SparkSession, partition_sizes: list[int], fraction: float, seed: int
) -> list[np.ndarray]:
    """Return the row positions MLlib samples per partition. Only the JVM sampler reproduces them."""
    max_size = max(partition_sizes)
    ids_jdf = (
        spark.range(len(partition_sizes) * max_size, numPartitions=len(partition_sizes))
        .toDF("id")
        ._jdf
    )
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_jrdd = ids_jdf.javaRDD().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_jrdd, ids_jdf.schema()), spark
    )
    partition_ids, positions = np.divmod(sample_df.toArrow()["id"].to_numpy(), max_size)
    return [positions[partition_ids == i] for i in range(len(partition_sizes))]


def _quantile_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, max_bins: int
) -> np.ndarray:
    """Return the midpoints that split a sample into bins of approximately equal weight.

    As in MLlib, the weight of the value 0 is ``expected_weight`` minus that of all nonzero values.
    """
    values, weights = values[values != 0], weights[values != 0]
    zero_weight = expected_weight - weights.sum()
    if zero_weight > 100 * len(values) * np.finfo(float).eps:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    edges = []
    target_weight = expected_weight / max_bins
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target_weight) < abs(next_cum_weight - target_weight):
            edges.append(midpoint)
            target_weight += expected_weight / max_bins
    return np.array(edges)
