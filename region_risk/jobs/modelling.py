"""Jobs that train, evaluate and save models, and generate forecasts from saved models."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count

from region_risk.functions.severity import HIGH, argmax_probability
from region_risk.functions.values import map_lookup
from region_risk.jobs.workspace import (
    Workspace,
    as_records,
    log,
    log_job_result,
    summarize,
)
from region_risk.models import validation
from region_risk.models.classifier import Classifier
from region_risk.models.explanation import (
    explain,
    split_counts,
    compute_baseline_values,
)
from region_risk.models.training import (
    BoostingSettings,
    ForestSettings,
    fit_boosted,
    fit_forest,
)
from region_risk.operators import features, metrics, splits
from region_risk.operators.forecasts import to_forecast
from region_risk.operators.quality import check_freshness
from region_risk.operators.ranking import compute_auc_metrics
from region_risk.operators.weeks import filter_latest_week
from region_risk.schemas import REGION_WEEK_KEY, TARGET
from region_risk.session import run_concurrently, get_partition_count
from region_risk.sources.files import Metrics, WriteResult, write_csv, write_parquet
from region_risk.sources.scratch import materialize, own_scratch, releasing_scratch

FLAG_THRESHOLD = 0.5
# Default (max_depth, learning_rate) candidates for hyperparameter tuning.
PARAM_GRID = ((6, 0.03), (6, 0.1), (3, 0.03), (3, 0.1))


def split_examples(merged: DataFrame) -> DataFrame:
    """Build labelled examples with all features and split them chronologically into train/test."""
    return splits.split_by_week(materialize(features.build_training_examples(merged)))


def train_forest(
    workspace: Workspace,
    panel: DataFrame | None = None,
    settings: ForestSettings = ForestSettings(),
) -> WriteResult:
    """Train the baseline random forest on incident history only; evaluate on held-out regions."""
    panel = workspace.panel() if panel is None else panel
    with own_scratch(workspace.spark) as persist_output:
        # Materialize both: the split scans its input twice, and training and evaluation reuse it.
        labelled = materialize(features.build_history_examples(panel))
        examples = materialize(splits.split_by_position(labelled).drop("row_position"))
        model = fit_forest(splits.get_train_split(examples), settings=settings)
        predictions = persist_output(_predict_holdout(model, examples))
    metric_dfs = _band_metrics(validation.to_metric_inputs(predictions))
    stats = _save_and_summarize(workspace, "forest_model", model, metric_dfs)
    predicted_bands = predictions.select(*REGION_WEEK_KEY, TARGET, "predicted_severity")
    return log_job_result("train-forest", predicted_bands, stats)


def train_boosted(
    workspace: Workspace,
    merged: DataFrame | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> WriteResult:
    """Train the main boosted model on earlier weeks and evaluate it on the latest weeks.

    Saves the model, its test predictions and its feature importances.
    """
    with own_scratch(workspace.spark) as persist_output:
        examples = split_examples(workspace.merged() if merged is None else merged)
        model = fit_boosted(splits.get_train_split(examples), settings=settings)
        predictions = persist_output(_predict_holdout(model, examples))
        write_csv(predictions, workspace.path("test_predictions"))
        metric_inputs = validation.to_metric_inputs(predictions)
        metric_dfs = {
            "test_labels": splits.compute_label_distribution(
                splits.get_test_split(examples)
            ),
            **_band_metrics(metric_inputs),
            "high_risk_thresholds": metrics.sweep_thresholds(metric_inputs),
            "high_risk_ranking": compute_auc_metrics(metric_inputs),
            "top_features": rank_features(workspace, model).filter("is_top_10"),
        }
        stats = _save_and_summarize(workspace, "boosted_model", model, metric_dfs)
    return log_job_result("train", predictions, stats)


def tune_boosted(
    workspace: Workspace,
    merged: DataFrame | None = None,
    settings: BoostingSettings = BoostingSettings(),
    candidates: Sequence[tuple[int, float]] = PARAM_GRID,
) -> WriteResult:
    """Grid-search max depth and learning rate, then refit and save the best model.

    The validation set is the latest 20% of the training weeks. The test set is used only to
    evaluate the selected model. The result contains every candidate's validation predictions.
    """
    configs = [
        replace(settings, max_depth=depth, learning_rate=rate)
        for depth, rate in candidates
    ]
    with own_scratch(workspace.spark) as persist_output:
        examples = split_examples(workspace.merged() if merged is None else merged)
        trials = persist_output(
            validation.evaluate_candidates(splits.get_train_split(examples), configs)
        )
        group_cols = ["candidate", "max_depth", "learning_rate"]
        scores = materialize(
            metrics.compute_summary_metrics(
                validation.to_metric_inputs(trials), group_cols
            )
        )
        write_csv(scores, workspace.path("tuning"))
        score_records = sorted(as_records(scores), key=itemgetter("candidate"))
        best_id = max(score_records, key=itemgetter("mean_f1"))["candidate"]

        model = fit_boosted(
            splits.get_train_split(examples), settings=configs[best_id - 1]
        )
        test_scores = metrics.compute_summary_metrics(
            validation.to_metric_inputs(_predict_holdout(model, examples))
        )
        stats = _save_and_summarize(
            workspace, "boosted_model", model, {"test_scores": test_scores}
        )
    mean_f1 = {record["candidate"]: record["mean_f1"] for record in score_records}
    candidate = col("candidate")
    result_cols = {
        "mean_f1": map_lookup(candidate, mean_f1, 0.0),
        "is_chosen": candidate == best_id,
    }
    stats = {"candidates": score_records, "chosen": best_id} | stats
    return log_job_result("tune", trials.withColumns(result_cols), stats)


def train_high_risk_classifier(
    workspace: Workspace,
    merged: DataFrame | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> WriteResult:
    """Train the binary high-risk classifier, with balanced class weights as positives are rare."""
    with own_scratch(workspace.spark) as persist_output:
        examples = split_examples(workspace.merged() if merged is None else merged)
        examples = examples.withColumn("is_high", (col(TARGET) == HIGH).cast("int"))
        model = fit_boosted(
            splits.get_train_split(examples),
            settings=settings,
            target="is_high",
            class_names=["other", "high"],
        )
        probability = col("probabilities")[1]
        predictions = persist_output(
            model.score(splits.get_test_split(examples)).select(
                *REGION_WEEK_KEY,
                TARGET,
                col("is_high").cast("boolean"),
                probability.alias("high_risk_probability"),
                (probability >= FLAG_THRESHOLD).alias("is_flagged"),
            )
        )
        metric_inputs = validation.to_metric_inputs(predictions)
        metric_dfs = {
            "alerts": metrics.sweep_thresholds(
                metric_inputs, thresholds=[FLAG_THRESHOLD]
            ),
            "high_risk_ranking": compute_auc_metrics(metric_inputs),
        }
        stats = _save_and_summarize(workspace, "flag_model", model, metric_dfs)
    return log_job_result("train-flag", predictions.drop(TARGET), stats)


@releasing_scratch
def store_look_back_features(
    workspace: Workspace, panel: DataFrame, history: DataFrame
) -> WriteResult:
    """Write every panel row with its 7-, 30- and 90-day lookback news features."""
    feature_df = features.look_back_features(panel, history)
    path = workspace.path("look_back_features")
    return log_job_result(
        "features", *write_parquet(feature_df, path, n_rows=count("*"))
    )


def train_lookback_model(
    workspace: Workspace,
    rows: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
) -> WriteResult:
    """Train and save a boosted model on lookback features, evaluating it on the latest weeks."""
    examples = splits.split_by_week(features.labelled(rows))
    model = fit_boosted(
        splits.get_train_split(examples), features.LOOK_BACK_FEATURES, settings
    )
    with own_scratch(workspace.spark) as persist_output:
        predictions = persist_output(_predict_holdout(model, examples))
        metric_inputs = validation.to_metric_inputs(predictions)
        metric_dfs = {
            "test_scores": metrics.compute_summary_metrics(metric_inputs),
            "high_risk_ranking": compute_auc_metrics(metric_inputs),
        }
        stats = _save_and_summarize(workspace, "look_back_model", model, metric_dfs)
    return log_job_result("train", predictions, stats)


def forecast_with_lookback_model(workspace: Workspace, rows: DataFrame) -> WriteResult:
    """Score the latest week of features with the saved lookback model and write the forecast."""
    model = Classifier.load(workspace.spark, workspace.path("look_back_model"))
    scored = materialize(model.score(filter_latest_week(rows)))
    path = workspace.path("look_back_forecast")
    stats = write_csv(
        to_forecast(scored), path, n_rows=count("*"), input_week=F.max("week")
    )
    return log_job_result("forecast", validation.to_predictions(scored), stats)


def rank_features(workspace: Workspace, model: Classifier) -> DataFrame:
    """Write and return the model's feature importances, measured by split count."""
    importance = split_counts(workspace.spark, model)
    write_csv(importance, workspace.path("feature_importance"))
    return importance


def forecast_next_week(workspace: Workspace, as_trained: bool = False) -> WriteResult:
    """Score the latest week of the merged table with the saved model and write the forecast.

    With ``as_trained``, violence per capita uses the exposure offset saved with the model.
    """
    merged = workspace.merged()
    stats = _check_freshness(workspace.panel_if_any(), merged)
    model = Classifier.load(workspace.spark, workspace.path("boosted_model"))
    offset = model.exposure_offset if as_trained else features.SCORING_EXPOSURE_OFFSET
    scoring_df = _repartition_for_scoring(
        features.build_scoring_features(merged, offset)
    )
    forecast = materialize(to_forecast(model.score(scoring_df)))
    return log_job_result(
        "forecast", forecast, stats | _publish_forecast(workspace, forecast)
    )


def compare_formulas(workspace: Workspace) -> WriteResult:
    """Compare forecasts under the training and scoring per-capita formulas; write the former."""
    model = Classifier.load(workspace.spark, workspace.path("boosted_model"))
    rate_col = "violence_per_capita"
    scored = model.score(
        _repartition_for_scoring(features.build_scoring_features(workspace.merged())),
        "scoring",
    )
    rates = {
        "scoring_per_capita": col(rate_col),
        rate_col: features.fatalities_per_capita(model.exposure_offset),
    }
    rescored = materialize(model.score(scored.withColumns(rates), "training"))
    training_forecast = to_forecast(
        rescored.withColumnRenamed("training", "probabilities")
    )

    bands = {
        formula: argmax_probability(col(formula)) for formula in ("scoring", "training")
    }
    comparison = rescored.select(
        *REGION_WEEK_KEY,
        "scoring_per_capita",
        col(rate_col).alias("training_per_capita"),
        bands["scoring"].alias("scoring_band"),
        array_max("scoring").alias("scoring_confidence"),
        bands["training"].alias("training_band"),
        array_max("training").alias("training_confidence"),
        (bands["scoring"] != bands["training"]).alias("band_differs"),
    )
    stats = _publish_forecast(workspace, training_forecast)
    stats["n_changed_bands"] = comparison.filter("band_differs").count()
    return log_job_result("formulas", comparison, stats)


def explain_forecasts(
    workspace: Workspace,
    merged: DataFrame | None = None,
    model: Classifier | None = None,
    max_error: float = 0.0,
) -> WriteResult:
    """Write feature contributions for the latest forecasts, relative to baseline feature values.

    The merged table and the model default to the stored ones. Contributions are exact unless
    ``max_error`` is set to allow sampling.
    """
    merged = workspace.merged() if merged is None else merged
    model = model or Classifier.load(workspace.spark, workspace.path("boosted_model"))
    baseline = compute_baseline_values(
        features.build_training_examples(merged), model.features
    )
    contributions = explain(
        model, features.build_scoring_features(merged), baseline, max_error
    )
    written, stats = write_parquet(
        contributions, workspace.path("explanations"), n_rows=count("*")
    )
    return log_job_result("explain", written, stats | {"max_error": max_error})


def compare_models(
    merged: DataFrame,
    boosting: BoostingSettings = BoostingSettings(),
    forest: ForestSettings = ForestSettings(),
) -> WriteResult:
    """Measure the lift of the models and news features over naive baselines on one test set."""
    with own_scratch(merged.sparkSession) as persist_output:
        predictions = persist_output(
            validation.compare_predictors(split_examples(merged), boosting, forest)
        )
    column_renames = {
        f"{predictor}_band": predictor for predictor in validation.PREDICTORS
    }
    metric_inputs = (
        validation.to_metric_inputs(predictions)
        .withColumnsRenamed(column_renames)
        .unpivot("actual_band", validation.PREDICTORS, "predictor", "predicted_band")
    )
    scores = metrics.compute_summary_metrics(metric_inputs, ["predictor"])
    return log_job_result("compare", predictions, summarize(scores=scores))


def walk_forward_validation(
    merged: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> WriteResult:
    """Backtest weekly retraining over the latest weeks and compute metrics for each fold."""
    with own_scratch(merged.sparkSession) as persist_output:
        examples = materialize(features.build_training_examples(merged))
        predictions = persist_output(validation.walk_forward(examples, settings))
    scores = metrics.compute_summary_metrics(
        validation.to_metric_inputs(predictions), ["fold"]
    )
    return log_job_result("walk-forward", predictions, summarize(scores=scores))


def _predict_holdout(model: Classifier, examples: DataFrame) -> DataFrame:
    return validation.predict_holdout(
        model, _repartition_for_scoring(splits.get_test_split(examples))
    )


def _repartition_for_scoring(rows: DataFrame) -> DataFrame:
    """Repartition to avoid skew: holdout and single-week rows are clustered in few partitions."""
    return rows.repartition(get_partition_count(rows.sparkSession), *REGION_WEEK_KEY)


def _publish_forecast(workspace: Workspace, forecast: DataFrame) -> Metrics:
    path = workspace.path("forecast")
    return write_csv(forecast, path, n_rows=count("*"), input_week=F.max("week"))


def _band_metrics(metric_inputs: DataFrame) -> dict[str, DataFrame]:
    return {
        "classification_report": metrics.classification_report(metric_inputs),
        "confusion_matrix": metrics.confusion_matrix(metric_inputs),
    }


def _save_and_summarize(
    workspace: Workspace, name: str, model: Classifier, metric_dfs: dict[str, DataFrame]
) -> Metrics:
    save_model = partial(model.save, workspace.spark, workspace.path(name))
    stats, _ = run_concurrently(
        workspace.spark, partial(summarize, **metric_dfs), save_model
    )
    return stats


def _check_freshness(panel: DataFrame | None, merged: DataFrame) -> Metrics:
    if panel is None:
        return {}
    freshness = as_records(check_freshness(panel, merged))[0]
    if freshness["is_behind"]:
        log.warning(
            "forecast: incidents reach %(panel_week)s, but signals only %(merged_week)s",
            freshness,
        )
    return freshness
