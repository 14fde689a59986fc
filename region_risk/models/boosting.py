"""Histogram-based gradient boosting that reproduces MLlib's ``GBTClassifier`` on `PackedRows`.

MLlib caches several objects per row and aggregates every row at every level of every tree. This
implementation stores only one byte per feature and a margin for each row, and uses histogram
subtraction: only the smaller of two sibling nodes is aggregated, and the other is derived from
their parent. Each level runs one Spark job that sums histograms, whose size is independent of the
row count. Node 1 is the root; node n has children 2n and 2n + 1.

Task code is pickled by value, so it must not use anything else from this package.
"""

import json
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from region_risk.models.classifier import binary_class_splits
from region_risk.models.packed import PackedRows
from region_risk.sources.scratch import own_scratch, new_scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below the minimum, Python task startup costs more than the aggregation itself.
_MIN_ROWS_PER_TASK = 600_000
_MAX_ROWS_PER_TASK = 4_000_000
# Above this many tasks, histograms are partially reduced on the executors first.
_MAX_DIRECT_TASKS = 64
# Recompute margins from the binned rows at this interval to keep the RDD lineage short.
_TREES_PER_LINEAGE = 20
# Gains within this relative tolerance are tied, so summation order never decides a split.
_TIE_TOLERANCE = 1e-12
# Blocks are already bytes. A serialized storage level would decompress them on every pass.
_DESERIALIZED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class _Block(NamedTuple):
    """Binned rows of one class, with their binary label (``side``, -1 or 1) and per-row weight."""

    side: int
    weight: float
    bins: np.ndarray
    margins: np.ndarray | None = None

    def only(self, indices: np.ndarray) -> "_Block":
        margins = None if self.margins is None else self.margins[indices]
        return self._replace(bins=self.bins.take(indices, axis=1), margins=margins)


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    gain: float


@dataclass
class _Tree:
    """A regression tree. ``totals`` holds each node's count, weight and weighted residual sum."""

    splits: dict[int, _Split] = field(default_factory=dict)
    totals: dict[int, list[float]] = field(default_factory=dict)

    def prediction(self, node: int) -> float:
        _, weight, residual_sum = self.totals[node]
        return residual_sum / weight

    def leaves(self, bins: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf node with a boolean mask of the rows that reach it."""
        stack = [(1, np.ones(bins.shape[1], bool))]
        while stack:
            node, mask = stack.pop()
            if split := self.splits.get(node):
                left_mask = mask & (bins[split.feature] <= split.last_left_bin)
                stack += [(2 * node, left_mask), (2 * node + 1, mask ^ left_mask)]
            else:
                yield node, mask

    def places(self, bins: np.ndarray, leaves: list[int]) -> np.ndarray:
        """Return the 1-based index of each row's leaf in ``leaves``, or 0 if it is not listed."""
        leaf_indices = np.zeros(bins.shape[1], np.min_scalar_type(len(leaves)))
        index_by_leaf = {
            leaf: leaf_indices.dtype.type(i) for i, leaf in enumerate(leaves, 1)
        }
        for leaf, mask in self.leaves(bins):
            if leaf in index_by_leaf:
                leaf_indices += mask.view(np.uint8) * index_by_leaf[leaf]
        return leaf_indices


def fit_packed(
    rows: PackedRows,
    sizes: dict[int, int],
    weights: dict[int, float],
    learner: GBTClassifier,
    lower: list[int],
    upper: list[int],
) -> GBTClassificationModel:
    """Fit a binary model of ``upper`` versus ``lower`` classes with the learner's parameters.

    ``sizes`` and ``weights`` map each class to its row count and per-row weight.
    """
    sides = dict.fromkeys(lower, -1) | dict.fromkeys(upper, 1)
    class_counts = {class_id: sizes[class_id] for class_id in sides}
    edges = rows.bin_edges(
        class_counts, weights, learner.getMaxBins(), learner.getSeed()
    )
    n_bins = max(map(len, edges)) + 1
    n_tasks = _task_count(rows.spark, sum(class_counts.values()), sizes)
    binned = rows.blocks.flatMap(partial(_bin_block, edges, sides, weights)).coalesce(
        n_tasks
    )
    rates = [1.0] + [learner.getStepSize()] * (learner.getMaxIter() - 1)
    tree_limits = learner.getMaxDepth(), learner.getMinInstancesPerNode()

    cached = [binned.persist(_DESERIALIZED_STORAGE_LEVEL)]
    try:
        trees = [_grow(binned, n_bins, *tree_limits)]
        for i in range(1, len(rates)):
            base_rdd, first_tree = (
                (cached[-1], i - 1) if i % _TREES_PER_LINEAGE else (binned, 0)
            )
            updated = base_rdd.map(
                partial(_update_margins, list(zip(trees, rates))[first_tree:])
            )
            cached.append(updated.persist(_DESERIALIZED_STORAGE_LEVEL))
            trees.append(_grow(updated, n_bins, *tree_limits))
            if len(cached) > 2:
                cached.pop(1).unpersist()
    finally:
        for rdd in cached:
            rdd.unpersist()
    return _to_mllib_model(rows.spark, learner, trees, rates, edges)


def _task_count(spark: SparkSession, n_rows: int, sizes: dict[int, int]) -> int:
    """Return the task count for one ensemble. Concurrent ensembles share the cores by row count."""
    total_rows = sum(
        sizes[c]
        for lower, upper in binary_class_splits(sorted(sizes))
        for c in lower + upper
    )
    n_cores = round(spark.sparkContext.defaultParallelism * n_rows / total_rows)
    preferred_tasks = min(n_cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
    return max(preferred_tasks, math.ceil(n_rows / _MAX_ROWS_PER_TASK))


def _bin_block(
    edges: list[np.ndarray],
    sides: dict[int, int],
    weights: dict[int, float],
    block: np.ndarray,
) -> Iterator[_Block]:
    bin_dtype = np.min_scalar_type(max(map(len, edges)))
    for class_id, side in sides.items():
        row_indices = np.flatnonzero(block[-1] == class_id)
        if len(row_indices):
            bins = [
                cuts.searchsorted(values[row_indices])
                for cuts, values in zip(edges, block)
            ]
            yield _Block(side, weights[class_id], np.array(bins, bin_dtype))


def _update_margins(steps: list[tuple[_Tree, float]], block: _Block) -> _Block:
    """Return the block with each tree's predictions, scaled by its rate, added to the margins."""
    margins = 0.0 if block.margins is None else block.margins
    for tree, rate in steps:
        leaves = [node for node in tree.totals if node not in tree.splits]
        deltas = np.array([0.0, *(rate * tree.prediction(leaf) for leaf in leaves)])
        margins = margins + deltas.take(tree.places(block.bins, leaves))
    return block._replace(margins=margins)


def _grow(blocks: RDD, n_bins: int, max_depth: int, min_rows: int) -> _Tree:
    """Grow one regression tree on the residuals of all rows, level by level."""
    tree = _Tree()
    reduce_depth = 1 if blocks.getNumPartitions() <= _MAX_DIRECT_TASKS else 2

    def aggregate_histograms(nodes: list[int]) -> dict[int, np.ndarray]:
        histograms = blocks.map(partial(_build_histograms, tree, nodes, n_bins))
        return dict(zip(nodes, histograms.treeReduce(add, reduce_depth)))

    level_histograms = aggregate_histograms([1])
    tree.totals[1] = level_histograms[1][:, 0].sum(axis=1).tolist()
    for depth in range(1, max_depth + 1):
        smaller_children = []
        for node, histogram in level_histograms.items():
            if best := _find_best_split(histogram, min_rows):
                tree.splits[node], tree.totals[2 * node], tree.totals[2 * node + 1] = (
                    best
                )
                smaller_children.append(
                    min(2 * node, 2 * node + 1, key=tree.totals.get)
                )
        if depth == max_depth or not smaller_children:
            break
        parent_histograms = level_histograms
        level_histograms = aggregate_histograms(smaller_children)
        for node in smaller_children:
            sibling_histogram = parent_histograms[node // 2] - level_histograms[node]
            level_histograms[node ^ 1] = np.where(
                sibling_histogram[0] > 0, sibling_histogram, 0.0
            )
    return tree


def _build_histograms(
    tree: _Tree, nodes: list[int], n_bins: int, block: _Block
) -> np.ndarray:
    """Compute each node's row count, weight and residual sum by feature and bin, in one pass."""
    node_offsets = np.intp(0)
    n_cells = len(nodes) * n_bins
    if tree.splits:
        leaf_indices = tree.places(block.bins, nodes)
        selected = np.flatnonzero(leaf_indices > 0)
        block = block.only(selected)
        node_offsets = (leaf_indices[selected] - np.intp(1)) * n_bins
    weighted_residuals = block.weight * _compute_residuals(block)
    counts, weights, residual_sums = stats = np.empty((3, len(block.bins), n_cells))
    for feature, feature_bins in enumerate(block.bins):
        cell_indices = node_offsets + feature_bins
        counts[feature] = np.bincount(cell_indices, minlength=n_cells)
        residual_sums[feature] = np.bincount(cell_indices, weighted_residuals, n_cells)
    weights[:] = block.weight * counts
    return np.moveaxis(stats.reshape(3, -1, len(nodes), n_bins), 2, 0)


def _compute_residuals(block: _Block) -> np.ndarray:
    """Return the labels for the first tree, and the negative log-loss gradient for later ones."""
    if block.margins is None:
        return np.full(block.bins.shape[1], float(block.side))
    with np.errstate(over="ignore"):
        return 4 * block.side / (1 + np.exp(2 * block.side * block.margins))


def _find_best_split(
    histogram: np.ndarray, min_rows: int
) -> tuple[_Split, list[float], list[float]] | None:
    """Return the split with the largest variance reduction, and its children's totals.

    Ties go to the first candidate. Return None if no valid split reduces the variance.
    """
    left = histogram.cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[1]
            * right[1]
            * ((left[2] / left[1] - right[2] / right[1]) / total[1]) ** 2
        )
    gains[np.minimum(left[0], right[0]) < min_rows] = 0
    if gains.max() < np.finfo(float).eps:
        return None
    feature, split_bin = np.argwhere(gains >= gains.max() * (1 - _TIE_TOLERANCE))[
        0
    ].tolist()
    split = _Split(feature, split_bin, float(gains[feature, split_bin]))
    return (
        split,
        left[:, feature, split_bin].tolist(),
        right[:, feature, split_bin].tolist(),
    )


def _to_mllib_model(
    spark: SparkSession,
    learner: GBTClassifier,
    trees: list[_Tree],
    rates: list[float],
    edges: list[np.ndarray],
) -> GBTClassificationModel:
    """Convert the trees to an MLlib model, which can only be built by loading its saved format."""

    def build_metadata(class_name: str, params: dict[str, object]) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": learner.uid,
            "timestamp": 0,
        }
        model_info = {
            "sparkVersion": spark.version,
            "numFeatures": len(edges),
            "numTrees": len(trees),
        }
        return json.dumps(
            header | model_info | {"paramMap": params, "defaultParamMap": {}}
        )

    params = {param.name: value for param, value in learner.extractParamMap().items()}
    ensemble_metadata = build_metadata("classification.GBTClassificationModel", params)
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [(tree_id, tree_metadata, rate) for tree_id, rate in enumerate(rates)]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(tree, edges)
    ]
    tables = [
        ("metadata", "text", [(ensemble_metadata,)], "value string"),
        (
            "treesMetadata",
            "parquet",
            tree_rows,
            "treeID int, metadata string, weights double",
        ),
        ("data", "parquet", node_rows, _NODE_SCHEMA),
    ]
    with own_scratch(spark):
        model_dir = new_scratch_path(spark, "ensemble")
        for name, file_format, records, schema in tables:
            df = spark.createDataFrame(
                spark.sparkContext.parallelize(records, 1), schema
            )
            df.write.save(f"{model_dir}/{name}", file_format)
        return GBTClassificationModel.load(model_dir)


def _serialize_nodes(
    tree: _Tree, edges: list[np.ndarray], node: int = 1, number: int = 0
) -> list[tuple]:
    """Serialize a subtree's nodes with pre-order IDs. Variances are not tracked, so are NaN."""
    n_rows, weight, residual_sum = tree.totals[node]
    fields = (
        number,
        tree.prediction(node),
        math.nan,
        [weight, residual_sum, math.nan],
        int(n_rows),
    )
    if node not in tree.splits:
        return [(*fields, -1.0, -1, -1, (-1, [], -1))]
    feature, split_bin, gain = tree.splits[node]
    left = _serialize_nodes(tree, edges, 2 * node, number + 1)
    right = _serialize_nodes(tree, edges, 2 * node + 1, number + 1 + len(left))
    split = feature, [float(edges[feature][split_bin])], -1
    return [(*fields, gain, left[0][0], right[0][0], split), *left, *right]
