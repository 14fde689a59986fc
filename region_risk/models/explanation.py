"""Global feature importance and per-forecast Shapley value explanations."""

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    getbit,
    lit,
    percentile_approx,
    row_number,
    sequence,
    when,
)

from region_risk.models.blends import Tree, weighted_coalition_sums
from region_risk.models.classifier import (
    BOOSTED,
    Classifier,
    Ensemble,
    binary_class_splits,
)
from region_risk.operators.columns import explode_records
from region_risk.operators.features import with_numeric_features
from region_risk.operators.forecasts import (
    BAND_COLUMN,
    CONFIDENCE_COLUMN,
    LABEL_COLUMN,
    to_forecast,
)
from region_risk.schemas import REGION_WEEK_KEY
from region_risk.session import get_partition_count

_MAX_COALITIONS = 2**17
_ERROR_PROBABILITY = 0.01
_SEED = 42
_FORECAST_COLUMNS = [*REGION_WEEK_KEY, BAND_COLUMN, LABEL_COLUMN, CONFIDENCE_COLUMN]
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def split_counts(spark: SparkSession, model: Classifier) -> DataFrame:
    """Rank all features by the number of tree nodes that split on them."""
    counts = Counter(
        model.features[int(feature_index)]
        for ensemble in model.ensembles
        for feature_index in re.findall(r"If \(feature (\d+) ", ensemble.toDebugString)
    )
    ranked = enumerate(
        sorted(model.features, key=lambda name: (-counts[name], name)), start=1
    )
    records = (
        {
            "feature": name,
            "importance": lit(counts[name]).cast("bigint"),
            "list_rank": rank,
            "is_top_10": rank <= 10,
        }
        for rank, name in ranked
    )
    return spark.range(1, numPartitions=1).select(explode_records(records))


def compute_baseline_values(rows: DataFrame, features: list[str]) -> dict[str, float]:
    """Return the approximate median of each feature, as a baseline representing a typical week."""
    medians = (percentile_approx(name, 0.5, 1000).alias(name) for name in features)
    return rows.agg(*medians).first().asDict()


def explain(
    model: Classifier,
    rows: DataFrame,
    typical: dict[str, float],
    max_error: float = 0.0,
) -> DataFrame:
    """Compute each feature's Shapley ``contribution`` to each row's forecast confidence.

    ``typical_probability`` is the probability of the forecast band with every feature at its
    baseline value from ``typical``. A feature's Shapley value is the change in that probability
    when its actual value replaces the baseline, averaged over all feature permutations.

    By default every coalition is scored, giving exact values. With many features it is cheaper to
    set ``max_error``, which samples enough permutations for each value to be within that error
    with 99% probability (Strumbelj and Kononenko, 2014). In both cases a row's contributions sum
    to its confidence minus ``typical_probability``. ``list_rank`` is 1 for the feature with the
    largest absolute contribution. Input rows must be unique by province and week.
    """
    spark = rows.sparkSession
    features = model.features
    shares = _coalition_weights(len(features), max_error)
    partitioned_df = with_numeric_features(rows, features).repartition(
        get_partition_count(spark), *REGION_WEEK_KEY
    )
    forecasts = to_forecast(model.score(partitioned_df), *features).withColumn(
        "values", array(*features)
    )
    use_tree_traversal = model.kind == BOOSTED and len(shares) == 2 ** len(features)
    compute_contributions = (
        _effects_from_trees if use_tree_traversal else _contributions_from_scores
    )
    contributions_df = compute_contributions(model, forecasts, typical, shares)
    per_feature = explode_records(
        {
            "feature": name,
            "feature_value": col("values")[i],
            "typical_value": float(typical[name]),
            "contribution": col(name),
        }
        for i, name in enumerate(features)
    )
    magnitude = F.round(F.abs("contribution"), 12)
    rank_window = Window.partitionBy(*REGION_WEEK_KEY).orderBy(
        magnitude.desc(), "feature"
    )
    exploded_df = contributions_df.select(
        *_FORECAST_COLUMNS, "typical_probability", per_feature
    )
    return exploded_df.withColumn("list_rank", row_number().over(rank_window))


def _effects_from_trees(
    model: Classifier, forecasts: DataFrame, typical: dict[str, float], shares: pa.Table
) -> DataFrame:
    """Compute exact contributions for a boosted model with a single traversal of each tree.

    Equivalent to `_contributions_from_scores` over all coalitions.
    """
    features = model.features
    class_splits = binary_class_splits(model.seen_classes)
    binary_models = [
        (_parse_trees(ensemble), *split)
        for ensemble, split in zip(model.ensembles, class_splits)
    ]
    baseline = [float(typical[name]) for name in features]
    weights = np.column_stack(
        [shares["blend"].to_numpy() == 0, shares["shares"].to_pylist()]
    )
    output_cols = ["typical_probability", *features]

    def compute_contributions(values: pa.Array, bands: pa.Array) -> pa.Array:
        feature_matrix = values.flatten().to_numpy().reshape(-1, len(baseline))
        sums = weighted_coalition_sums(
            binary_models, baseline, weights, feature_matrix, bands.to_numpy()
        )
        return pa.array(sums.tolist(), pa.list_(pa.float64()))

    contributions = arrow_udf(compute_contributions, "array<double>")(
        "values", BAND_COLUMN
    )
    return forecasts.withColumn("effects", contributions).select(
        *_FORECAST_COLUMNS,
        "values",
        *(col("effects")[i].alias(name) for i, name in enumerate(output_cols)),
    )


def _parse_trees(ensemble: Ensemble) -> list[Tree]:
    """Parse a boosted ensemble's trees from its debug string, which lists nodes in pre-order."""

    def parse_subtree(nodes: Iterator[re.Match], weight: float) -> Tree:
        feature_index, threshold, leaf_value = next(nodes).groups()
        if leaf_value:
            return weight * float(leaf_value)
        return (
            int(feature_index),
            float(threshold),
            parse_subtree(nodes, weight),
            parse_subtree(nodes, weight),
        )

    node_matches = _NODE_PATTERN.finditer(ensemble.toDebugString)
    return [parse_subtree(node_matches, weight) for weight in ensemble.treeWeights]


def _contributions_from_scores(
    model: Classifier, forecasts: DataFrame, typical: dict[str, float], shares: pa.Table
) -> DataFrame:
    """Score the coalitions to get ``typical_probability`` and a contribution column per feature."""
    coalition_ids = explode(sequence(lit(0), lit(len(shares) - 1)))
    coalitions_df = forecasts.withColumn("number", coalition_ids).join(
        broadcast(forecasts.sparkSession.createDataFrame(shares)), "number"
    )
    masked_features = {
        name: when(getbit("blend", lit(bit)) == 1, col(name)).otherwise(typical[name])
        for bit, name in enumerate(model.features)
    }
    probability = col("probabilities")[col(BAND_COLUMN)]
    indexed_features = enumerate(model.features)
    return (
        model.score(coalitions_df.withColumns(masked_features))
        .groupBy(*_FORECAST_COLUMNS, "values")
        .agg(
            F.max(when(col("blend") == 0, probability)).alias("typical_probability"),
            *(
                F.sum(probability * col("shares")[i]).alias(name)
                for i, name in indexed_features
            ),
        )
    )


def _coalition_weights(n_features: int, max_error: float) -> pa.Table:
    """Return the numbered coalitions to score, with per-feature Shapley weights in ``shares``.

    ``blend`` is the coalition's bitmask: a set bit means the feature keeps the row's actual value.
    """
    # Sample size from Hoeffding's inequality, for marginal contributions bounded by [-1, 1].
    n_permutations = (
        2 * math.log(2 / _ERROR_PROBABILITY) / max_error**2 if max_error else math.inf
    )
    if min(2**n_features, n_permutations * n_features) > _MAX_COALITIONS:
        raise ValueError(f"explaining {n_features} features needs a larger max_error")
    if 2**n_features <= n_permutations * n_features:
        coalitions, weights = _exact_shapley_weights(n_features)
    else:
        coalitions, weights = _sampled_shapley_weights(
            n_features, math.ceil(n_permutations)
        )
    return pa.table(
        {
            "number": range(len(coalitions)),
            "blend": coalitions,
            "shares": weights.tolist(),
        }
    )


def _exact_shapley_weights(n_features: int) -> tuple[np.ndarray, np.ndarray]:
    coalitions = np.arange(2**n_features)
    is_member = coalitions[:, None] >> np.arange(n_features) & 1
    n_others = is_member.sum(axis=1, keepdims=True) - is_member
    weights = np.array(
        [1 / n_features / math.comb(n_features - 1, k) for k in range(n_features)]
    )
    return coalitions, (2 * is_member - 1) * weights[n_others]


def _sampled_shapley_weights(
    n_features: int, n_permutations: int
) -> tuple[np.ndarray, np.ndarray]:
    permutations = (
        np.random.default_rng(_SEED)
        .random((n_permutations, n_features))
        .argsort(axis=1)
    )
    prefix_masks = (1 << permutations).cumsum(axis=1)
    coalitions, (with_feature, without_feature) = np.unique(
        [prefix_masks, prefix_masks - (1 << permutations)], return_inverse=True
    )
    weights = np.zeros((len(coalitions), n_features))
    np.add.at(weights, (with_feature, permutations), 1 / n_permutations)
    np.add.at(weights, (without_feature, permutations), -1 / n_permutations)
    return coalitions, weights
