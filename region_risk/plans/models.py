"""Queries that train models and return their predictions."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, zip_with

from region_risk.functions.severity import LABELS
from region_risk.jobs import modelling as jobs
from region_risk.jobs.workspace import Workspace
from region_risk.models.classifier import Classifier
from region_risk.models.training import BoostingSettings, ForestSettings, fit_boosted
from region_risk.operators.features import BASE_FEATURES, build_training_examples
from region_risk.operators.splits import split_by_week, get_train_split
from region_risk.plans.inputs import Inputs
from region_risk.schemas import REGION_WEEK_KEY, TARGET
from region_risk.sources.scratch import materialize, new_scratch_path

ITERATIONS_ENV_VAR = "REGION_RISK_ITERATIONS"
_RELOAD_TOLERANCE = 1e-9


def resolve_boosting_settings(boosting: BoostingSettings | None) -> BoostingSettings:
    """Return the given settings, or the defaults with iterations from the environment if set."""
    iterations = int(os.environ.get(ITERATIONS_ENV_VAR, BoostingSettings.iterations))
    return boosting or BoostingSettings(iterations)


def train_forest(
    spark: SparkSession, data_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train and save the baseline forest, and return its predictions for the held-out rows."""
    panel_df = Inputs(spark, data_dir).panel()
    return jobs.train_forest(Workspace.temporary(spark), panel_df, forest).rows


def train_boosted(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None
) -> DataFrame:
    """Train and save the boosted severity model, and return its predictions for the test weeks."""
    merged_df = Inputs(spark, data_dir).merged()
    return jobs.train_boosted(
        Workspace.temporary(spark), merged_df, resolve_boosting_settings(boosting)
    ).rows


def train_high_risk_flag(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None
) -> DataFrame:
    """Train and save the binary high-risk classifier, and return its flags for the test weeks."""
    merged_df = Inputs(spark, data_dir).merged()
    return jobs.train_high_risk_classifier(
        Workspace.temporary(spark), merged_df, resolve_boosting_settings(boosting)
    ).rows


def forecast_next_week(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None
) -> DataFrame:
    """Forecast next week's severity per province in the latest merged week, using a saved model."""
    workspace = Inputs(spark, data_dir).merged_workspace()
    return jobs.forecast_next_week(_with_saved_model(workspace, boosting)).rows


def training_scoring_skew(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None
) -> DataFrame:
    """Compare the latest forecasts under the scoring and training per-capita formulas."""
    workspace = Inputs(spark, data_dir).merged_workspace(with_panel=False)
    return jobs.compare_formulas(_with_saved_model(workspace, boosting)).rows


def tune_boosted(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings | None = None,
    param_grid: Sequence[tuple[int, float]] = jobs.PARAM_GRID,
) -> DataFrame:
    """Return validation predictions for each (depth, learning rate) pair, flagging the best."""
    workspace = Workspace.temporary(spark)
    merged_df = Inputs(spark, data_dir).merged()
    return jobs.tune_boosted(
        workspace, merged_df, resolve_boosting_settings(boosting), param_grid
    ).rows


def feature_importance(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None
) -> DataFrame:
    """Rank the eleven features by how often the boosted model splits on them."""
    model = _fit(jobs.split_examples(Inputs(spark, data_dir).merged()), boosting)
    return jobs.rank_features(Workspace.temporary(spark), model)


def model_bundle_reload(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None
) -> DataFrame:
    """Score all labelled rows with a reloaded model and flag whether it matches the original."""
    examples_df = jobs.split_examples(Inputs(spark, data_dir).merged())
    model = _fit(examples_df, boosting)
    path = new_scratch_path(spark, "model")
    model.save(spark, path)
    scored_df = Classifier.load(spark, path).score(
        model.score(examples_df, "saved"), "loaded"
    )
    abs_diffs = zip_with("saved", "loaded", lambda saved, loaded: F.abs(saved - loaded))
    return scored_df.select(
        *REGION_WEEK_KEY,
        "split",
        TARGET,
        *(col("loaded")[band].alias(f"p_{label}") for band, label in enumerate(LABELS)),
        (array_max(abs_diffs) <= _RELOAD_TOLERANCE).alias("same_as_saved"),
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return test predictions from the forest, two boosted models and two naive baselines."""
    return jobs.compare_models(
        Inputs(spark, data_dir).merged(), resolve_boosting_settings(boosting), forest
    ).rows


def walk_forward_validation(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None
) -> DataFrame:
    """Predict each of the four latest labelled weeks with a model trained on earlier weeks."""
    return jobs.walk_forward_validation(
        Inputs(spark, data_dir).merged(), resolve_boosting_settings(boosting)
    ).rows


def explain_forecasts(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None
) -> DataFrame:
    """Return each feature's signed contribution to the confidence of each latest-week forecast."""
    required_columns = [*REGION_WEEK_KEY, *BASE_FEATURES, TARGET]
    merged_df = materialize(Inputs(spark, data_dir).merged().select(required_columns))
    model = _fit_from_stored_table(merged_df, boosting)
    return jobs.explain_forecasts(Workspace.temporary(spark), merged_df, model).rows


def _fit(examples_df: DataFrame, boosting: BoostingSettings | None) -> Classifier:
    return fit_boosted(
        get_train_split(examples_df), settings=resolve_boosting_settings(boosting)
    )


def _fit_from_stored_table(
    merged_df: DataFrame, boosting: BoostingSettings | None
) -> Classifier:
    """Split and fit on an already materialized merged table, avoiding a second copy."""
    return _fit(split_by_week(build_training_examples(merged_df)), boosting)


def _with_saved_model(
    workspace: Workspace, boosting: BoostingSettings | None
) -> Workspace:
    model = _fit_from_stored_table(workspace.merged(), boosting)
    model.save(workspace.spark, workspace.path("boosted_model"))
    return workspace
