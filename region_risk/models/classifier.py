"""A trained classifier with the metadata needed to score, save and load it."""

import json
import math
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from region_risk.errors import InvalidModelError
from region_risk.models.binning import locality_sort_keys, add_bin_columns
from region_risk.operators.columns import with_columns_no_pushdown
from region_risk.operators.features import TRAINING_EXPOSURE_OFFSET, feature_value
from region_risk.session import run_concurrently
from region_risk.sources.paths import escape_glob, has_data, replacing

Ensemble = GBTClassificationModel | RandomForestClassificationModel

BOOSTED, FOREST = "boosted", "forest"
_ENSEMBLE_TYPES = {
    BOOSTED: GBTClassificationModel,
    FOREST: RandomForestClassificationModel,
}
_METADATA_FIELDS = ["kind", "features", "target", "class_names", "seen_classes"]
_PROVENANCE_FIELDS = ["settings", "exposure_offset", "bin_edges"]


def feature_vector(df: DataFrame, features: list[str]) -> Column:
    """Assemble the features into an MLlib vector in the given order, with 0 for missing values."""
    return array_to_vector(array(*(feature_value(df, name) for name in features)))


def binary_class_splits(classes: list[int]) -> list[tuple[list[int], list[int]]]:
    """Recursively bisect the ordered classes into (lower, upper) binary classification problems.

    Four bands need three splits: calm vs. violent, 'none' vs. 'low', and 'medium' vs. 'high'.
    """
    if len(classes) < 2:
        return []
    lower = classes[: len(classes) // 2]
    upper = classes[len(classes) // 2 :]
    return [(lower, upper), *binary_class_splits(lower), *binary_class_splits(upper)]


@dataclass(frozen=True)
class Classifier:
    """Tree ensembles with their feature order and classes. Class IDs index into ``class_names``.

    A forest weights all trees equally, even across multiple ensembles. A boosted model uses nested
    dichotomies (Frank and Kramer, 2004): it has one ensemble for each of the `binary_class_splits`
    and multiplies the probabilities along the path to a class. A model trained on a single class
    needs no ensemble.

    ``settings`` holds the training hyperparameters. ``exposure_offset`` records the per-capita
    violence formula used in training: fatalities / (exposed population + offset). A model with
    ``bin_edges`` uses bin indices instead of raw feature values for both training and scoring.
    """

    kind: str
    features: list[str]
    target: str
    class_names: list[str]
    seen_classes: list[int]
    ensembles: list[Ensemble]
    settings: dict[str, float] = field(default_factory=dict)
    exposure_offset: int = TRAINING_EXPOSURE_OFFSET
    bin_edges: dict[str, list[float]] = field(default_factory=dict)

    @property
    def class_ids(self) -> list[int]:
        return list(range(len(self.class_names)))

    def score(self, df: DataFrame, output: str = "probabilities") -> DataFrame:
        """Add an array column of class probabilities that sum to 1. Unseen classes get 0."""
        scored_df = self._with_features(df)
        prob_names = [f"_votes_{i}" for i in range(len(self.ensembles))]
        for ensemble, name in zip(self.ensembles, prob_names):
            ensemble.setFeaturesCol("_features").setProbabilityCol(name)
            scored_df = (
                ensemble.setRawPredictionCol("")
                .setPredictionCol("")
                .transform(scored_df)
            )
        scored_df = scored_df.withColumns(
            {name: vector_to_array(name) for name in prob_names}
        )
        ensemble_probs = [col(name) for name in prob_names]
        probabilities = array(
            *(self._probability(c, ensemble_probs) for c in self.class_ids)
        )
        return with_columns_no_pushdown(scored_df, {output: probabilities}).drop(
            "_features", *prob_names
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, keeping any existing model until the write completes.

        The metadata is written last, so `load` rejects an interrupted first save.
        """
        metadata = {
            name: getattr(self, name) for name in _METADATA_FIELDS + _PROVENANCE_FIELDS
        }
        metadata |= {"class_ids": self.class_ids, "n_ensembles": len(self.ensembles)}
        metadata_df = spark.range(1, numPartitions=1).select(lit(json.dumps(metadata)))
        with replacing(spark, path) as model_dir:
            indexed = enumerate(self.ensembles)
            run_concurrently(
                spark,
                *(partial(e.save, f"{model_dir}/ensemble-{i}") for i, e in indexed),
            )
            metadata_df.write.text(f"{model_dir}/description")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a model from its saved files. Raise `InvalidModelError` if missing or incomplete."""
        if not has_data(spark, f"{path}/description"):
            raise InvalidModelError(f"no model is saved at {path}")
        metadata = json.loads(
            spark.read.text(escape_glob(f"{path}/description")).first().value
        )
        missing = [name for name in _METADATA_FIELDS if not metadata.get(name)]
        ensemble_dirs = [
            f"{path}/ensemble-{i}" for i in range(metadata.get("n_ensembles", 1))
        ]
        missing += [d for d in ensemble_dirs if not has_data(spark, d)]
        if missing:
            raise InvalidModelError(f"the model at {path} lacks: {', '.join(missing)}")
        load_ensemble = _ENSEMBLE_TYPES[metadata["kind"]].load
        ensembles = run_concurrently(
            spark, *(partial(load_ensemble, d) for d in ensemble_dirs)
        )
        provenance = {
            name: metadata[name] for name in _PROVENANCE_FIELDS if name in metadata
        }
        return cls(
            *(metadata[name] for name in _METADATA_FIELDS), ensembles, **provenance
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        """Add the ``_features`` vector column that the ensembles use as input."""
        if not self.bin_edges:
            return df.withColumn("_features", feature_vector(df, self.features))
        bin_cols = [f"_bin_{i}" for i in range(len(self.features))]
        binned_df = add_bin_columns(df, self.bin_edges, bin_cols).sortWithinPartitions(
            *locality_sort_keys(bin_cols)
        )
        return binned_df.withColumn(
            "_features", array_to_vector(array(*bin_cols))
        ).drop(*bin_cols)

    def _probability(self, class_id: int, ensemble_probs: list[Column]) -> Column:
        """Combine the ensembles' probability arrays into the probability of one class."""
        if class_id not in self.seen_classes:
            return lit(0.0)
        if self.kind == FOREST and ensemble_probs:
            tree_counts = [ensemble.getNumTrees for ensemble in self.ensembles]
            return sum(
                probs[class_id] * (n / sum(tree_counts))
                for probs, n in zip(ensemble_probs, tree_counts)
            )
        branch_probs = (
            probs[int(class_id in upper)]
            for probs, (lower, upper) in zip(
                ensemble_probs, binary_class_splits(self.seen_classes)
            )
            if class_id in lower + upper
        )
        return math.prod(branch_probs, start=lit(1.0))
