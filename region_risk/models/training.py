"""Distributed training of MLlib tree ensembles, always with balanced class weights."""

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from region_risk.errors import NotEnoughDataError
from region_risk.functions.severity import LABELS
from region_risk.models.binning import bin_edges, locality_sort_keys, aggregate_by_bins
from region_risk.models.boosting import fit_packed
from region_risk.models.classifier import (
    BOOSTED,
    FOREST,
    Classifier,
    Ensemble,
    feature_vector,
    binary_class_splits,
)
from region_risk.models.packed import packed
from region_risk.operators.features import (
    ALL_FEATURES,
    HISTORY_FEATURES,
    with_numeric_features,
)
from region_risk.operators.splits import (
    balanced_weight,
    count_rows_per_class,
    compute_class_weights,
)
from region_risk.schemas import REGION_WEEK_KEY, TARGET
from region_risk.session import run_concurrently
from region_risk.sources.scratch import (
    checkpointed,
    materialize_with_figures,
    own_scratch,
)

# A fit makes thousands of passes, and in each one every task builds and sends fixed-size
# histograms regardless of its row count. Tasks need enough rows to amortize that overhead.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 1_000_000
_MAX_SMALL_TASKS = 12
# Each concurrent fit caches its own copy of the rows. Anything spilled to disk is reread every pass.
_MAX_ROWS_AT_ONCE = 12_000_000
# Above this many rows, boosting aggregates packed blocks instead of individual rows.
_MAX_UNPACKED_ROWS = 300_000
# Pool size is capped so that trees sample from at least half this many pools, or from single rows.
_FOREST_POOLS = 300_000
# With this many trees per batch, the histograms that a row updates still fit in the CPU cache.
_TREES_PER_BATCH = 30
_MAX_CONCURRENT_BATCHES = 2


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. MLlib limits trees by depth only; 5 allows 32 leaves."""

    iterations: int = 1000
    learning_rate: float = 0.03
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    max_bins: int = 128
    seed: int = 42


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Every tree samples from the full training set.

    MLlib allows a depth of up to 30, but keeps all nodes of all trees in driver memory, and each
    level can double the node count.
    """

    trees: int = 300
    max_depth: int = 10
    max_bins: int = 32
    seed: int = 42


def fit_boosted(
    rows: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
    target: str = TARGET,
    class_names: Sequence[str] = LABELS,
) -> Classifier:
    """Fit boosted trees. MLlib's GBT is binary only, so multiclass uses `binary_class_splits`.

    Large inputs are `packed`, which gives the same trees in a fraction of the time and memory.
    """
    (model,) = fit_boosted_variants(rows, [settings], features, target, class_names)
    return model


def fit_boosted_variants(
    rows: DataFrame,
    variants: Sequence[BoostingSettings],
    features: Sequence[str] = ALL_FEATURES,
    target: str = TARGET,
    class_names: Sequence[str] = LABELS,
) -> list[Classifier]:
    """Fit one model per settings variant, as in `fit_boosted`, preparing the data only once."""
    spark = rows.sparkSession
    class_counts = _class_counts(rows, target, class_names)
    n_rows = sum(class_counts.values())

    def fit_models(
        fit_fn: Callable[..., Ensemble], parallelism: int | None = None
    ) -> list[Classifier]:
        def fit_model(settings: BoostingSettings) -> Classifier:
            fits = (
                partial(fit_fn, _build_gbt_classifier(settings), *split)
                for split in binary_class_splits(sorted(class_counts))
            )
            ensembles = run_concurrently(spark, *fits, at_once=parallelism)
            class_metadata = target, list(class_names), sorted(class_counts)
            return Classifier(
                BOOSTED, list(features), *class_metadata, ensembles, asdict(settings)
            )

        model_fits = (partial(fit_model, settings) for settings in variants)
        return run_concurrently(spark, *model_fits, at_once=max_concurrent_fits(n_rows))

    if n_rows > _MAX_UNPACKED_ROWS:
        sorted_df = with_numeric_features(
            _repartition_deterministically(rows, features, target, class_counts),
            features,
        )
        with packed(sorted_df, features, target) as packed_rows:
            return fit_models(
                partial(
                    fit_packed,
                    packed_rows,
                    class_counts,
                    compute_class_weights(class_counts),
                )
            )
    examples = _build_weighted_examples(rows, features, target, class_counts)
    return fit_models(
        partial(_fit_binary_split, examples), 1 if n_rows > _MAX_ROWS_AT_ONCE else None
    )


def fit_forest(
    rows: DataFrame,
    features: Sequence[str] = HISTORY_FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> Classifier:
    """Fit a random forest that predicts next week's band.

    MLlib stores a count per example and tree, and traverses every tree for each example at each
    level. For large inputs, `aggregate_by_bins` therefore groups rows with the same bins and band
    into pools. Each pool is one example that carries its rows' total weight and is sampled as a
    unit, so the cost is bounded by the bins rather than the row count. The trees are then trained
    in batches, each on all pools.
    """
    class_counts = _class_counts(rows, TARGET, LABELS)
    learner = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
        weightCol="weight",
    )
    forests, edges = [], {}
    if len(class_counts) > 1 and sum(class_counts.values()) > _FOREST_POOLS:
        labelled_df = rows.filter(col(TARGET).isin(list(class_counts)))
        edges = bin_edges(labelled_df, features, settings.max_bins)
        forests = _fit_in_batches(
            learner, _build_pooled_examples(labelled_df, edges, class_counts)
        )
    elif len(class_counts) > 1:
        forests.append(
            learner.fit(_build_weighted_examples(rows, features, TARGET, class_counts))
        )
    class_metadata = TARGET, LABELS, sorted(class_counts)
    return Classifier(
        FOREST,
        list(features),
        *class_metadata,
        forests,
        asdict(settings),
        bin_edges=edges,
    )


def max_concurrent_fits(n_rows: int) -> int:
    """Return how many fits of ``n_rows`` rows can run concurrently. Large fits run sequentially."""
    return max(1, _MAX_ROWS_AT_ONCE // max(1, n_rows))


def _build_gbt_classifier(settings: BoostingSettings) -> GBTClassifier:
    return GBTClassifier(
        maxIter=settings.iterations,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        maxBins=settings.max_bins,
        seed=settings.seed,
        weightCol="weight",
        checkpointInterval=10,
    )


def _fit_binary_split(
    examples: DataFrame, learner: GBTClassifier, lower: list[int], upper: list[int]
) -> Ensemble:
    subset_df = examples.filter(col("label").isin(lower + upper))
    return learner.fit(
        subset_df.withColumn("label", col("label").isin(upper).cast("int"))
    )


def _fit_in_batches(
    learner: RandomForestClassifier, examples: DataFrame
) -> list[Ensemble]:
    """Fit the learner's trees in batches small enough to cache each example's node IDs."""
    n_trees = learner.getNumTrees()
    rng = random.Random(learner.getSeed())
    batch_learners = [
        learner.copy()
        .setNumTrees(min(_TREES_PER_BATCH, n_trees - start))
        .setSeed(rng.getrandbits(31))
        .setCacheNodeIds(True)
        .setCheckpointInterval(-1)
        for start in range(0, n_trees, _TREES_PER_BATCH)
    ]
    fits = (partial(batch_learner.fit, examples) for batch_learner in batch_learners)
    parallelism = min(_MAX_CONCURRENT_BATCHES, max_concurrent_fits(examples.count()))
    return run_concurrently(examples.sparkSession, *fits, at_once=parallelism)


def _class_counts(
    rows: DataFrame, target: str, class_names: Sequence[str]
) -> dict[int, int]:
    class_counts = count_rows_per_class(rows, target, range(len(class_names)))
    if not class_counts:
        raise NotEnoughDataError("there are no labelled rows to learn from")
    return class_counts


def _build_weighted_examples(
    rows: DataFrame, features: Sequence[str], target: str, class_counts: dict[int, int]
) -> DataFrame:
    """Build one class-weighted training example per row with a known class."""
    sorted_df = _repartition_deterministically(rows, features, target, class_counts)
    return _to_mllib_examples(
        sorted_df, features, target, balanced_weight(col(target), class_counts)
    )


def _repartition_deterministically(
    rows: DataFrame, features: Sequence[str], target: str, class_counts: dict[int, int]
) -> DataFrame:
    """Filter to known classes, then repartition and sort so the layout depends only on the data."""
    labelled_df = rows.filter(col(target).isin(list(class_counts)))
    partitioned_df = labelled_df.repartition(
        _task_count(sum(class_counts.values())), *REGION_WEEK_KEY
    )
    return partitioned_df.sortWithinPartitions(*features, target)


def _build_pooled_examples(
    rows: DataFrame, edges: dict[str, list[float]], class_counts: dict[int, int]
) -> DataFrame:
    """Build one training example per pool, weighted by the total weight of its rows."""
    max_pool_size = math.ceil(sum(class_counts.values()) / _FOREST_POOLS)
    bin_cols = list(edges)
    weight = balanced_weight(col(TARGET), class_counts) * col("n_rows")
    with own_scratch(rows.sparkSession):
        pools_df, metrics = materialize_with_figures(
            aggregate_by_bins(rows, edges, TARGET, max_pool_size), n=count("*")
        )
        partitioned_df = pools_df.repartition(
            _task_count(metrics["n"]), *bin_cols, "pool"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            *locality_sort_keys(bin_cols), TARGET, "pool"
        )
        return _to_mllib_examples(sorted_df, bin_cols, TARGET, weight)


def _to_mllib_examples(
    rows: DataFrame, features: Sequence[str], target: str, weight: Column
) -> DataFrame:
    """Convert rows to MLlib's input schema, checkpointed so a lost executor costs only a reread.

    MLlib samples per partition. Partitioning and row order must depend only on the data, so that
    a seed gives the same model on any cluster.
    """
    vector = feature_vector(rows, list(features))
    return checkpointed(
        rows.select(
            vector.alias("features"), col(target).alias("label"), weight.alias("weight")
        )
    )


def _task_count(n_rows: int) -> int:
    """Return the task count. Large fits use a multiple of 12, which many core counts divide evenly."""
    n_dozens = math.ceil(n_rows / (_MAX_SMALL_TASKS * _MAX_ROWS_PER_TASK))
    return max(
        2, min(_MAX_SMALL_TASKS * n_dozens, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
    )
