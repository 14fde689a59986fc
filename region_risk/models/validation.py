"""Model evaluation on held-out data."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from region_risk.errors import NotEnoughDataError
from region_risk.functions.severity import HIGH, band_of, label_of, argmax_probability
from region_risk.functions.values import date_literal
from region_risk.models.classifier import Classifier
from region_risk.models.training import (
    BoostingSettings,
    ForestSettings,
    fit_boosted,
    fit_boosted_variants,
    fit_forest,
    max_concurrent_fits,
)
from region_risk.operators.features import ALL_FEATURES, NEWS_FEATURES
from region_risk.operators.splits import (
    count_rows_per_class,
    get_test_split,
    split_by_week,
    get_train_split,
)
from region_risk.schemas import REGION_WEEK_KEY, TARGET
from region_risk.session import run_concurrently

PREDICTORS = ["majority", "persistence", "forest", "boosted", "boosted_no_news"]


def predict_holdout(model: Classifier, df: DataFrame) -> DataFrame:
    """Return the actual band, predicted band and high-risk probability for each row."""
    return to_predictions(model.score(df))


def to_predictions(scored: DataFrame) -> DataFrame:
    """Convert rows that already have ``probabilities`` to the `predict_holdout` output format."""
    band = argmax_probability(col("probabilities"))
    return scored.select(
        *REGION_WEEK_KEY,
        TARGET,
        band.alias("predicted_severity"),
        label_of(band).alias("predicted_label"),
        col("probabilities")[HIGH].alias("high_risk_probability"),
    )


def to_metric_inputs(predictions: DataFrame) -> DataFrame:
    """Rename holdout prediction columns to the names the metric functions expect."""
    return predictions.withColumnsRenamed(
        {
            TARGET: "actual_band",
            "predicted_severity": "predicted_band",
            "high_risk_probability": "score",
        }
    )


def compare_predictors(
    examples: DataFrame,
    boosting: BoostingSettings = BoostingSettings(),
    forest_settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the test rows with a ``<predictor>_band`` column for three models and two baselines.

    The 'majority' baseline always predicts the most frequent training band, and 'persistence'
    predicts the current week's band.
    """
    train_df = get_train_split(examples)
    non_news_features = [name for name in ALL_FEATURES if name not in NEWS_FEATURES]
    fit_tasks = {
        "forest": partial(fit_forest, train_df, settings=forest_settings),
        "boosted": partial(fit_boosted, train_df, ALL_FEATURES, boosting),
        "boosted_no_news": partial(fit_boosted, train_df, non_news_features, boosting),
    }
    class_counts = count_rows_per_class(train_df)
    parallelism = max_concurrent_fits(sum(class_counts.values()))
    models = run_concurrently(
        train_df.sparkSession, *fit_tasks.values(), at_once=parallelism
    )
    bands: dict[str, Column] = {
        "majority": lit(max(sorted(class_counts), key=class_counts.get)),
        "persistence": band_of(col("total_fatalities")),
    }
    scored = get_test_split(examples)
    for name, model in zip(fit_tasks, models):
        scored = model.score(scored, output=name)
        bands[name] = argmax_probability(col(name))
    return scored.select(
        *REGION_WEEK_KEY,
        TARGET,
        *(bands[name].alias(f"{name}_band") for name in PREDICTORS),
    )


def evaluate_candidates(
    train_df: DataFrame, candidates: Sequence[BoostingSettings]
) -> DataFrame:
    """Fit each candidate on the earlier training weeks and return its predictions for the rest."""
    split_df = split_by_week(train_df, min_weeks=2)
    models = fit_boosted_variants(get_train_split(split_df), candidates)

    def predict_candidate(
        index: int, settings: BoostingSettings, model: Classifier
    ) -> DataFrame:
        return predict_holdout(model, get_test_split(split_df)).select(
            lit(index).alias("candidate"),
            lit(settings.max_depth).alias("max_depth"),
            lit(float(settings.learning_rate)).alias("learning_rate"),
            *REGION_WEEK_KEY,
            TARGET,
            "predicted_severity",
        )

    return reduce(
        DataFrame.unionByName, map(predict_candidate, count(1), candidates, models)
    )


def walk_forward(
    examples: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    n_folds: int = 4,
) -> DataFrame:
    """Predict each of the last ``n_folds`` weeks with a model trained only on earlier weeks."""
    # Safe to collect: there is only one row per calendar week.
    week_counts = dict(examples.groupBy("week").count().collect())
    if len(week_counts) <= n_folds:
        raise NotEnoughDataError(
            f"{n_folds} folds need more than {len(week_counts)} labelled weeks"
        )

    def run_fold(fold: int, test_week: date) -> DataFrame:
        cutoff = date_literal(test_week)
        model = fit_boosted(examples.filter(col("week") < cutoff), settings=settings)
        n_train = sum(
            n_rows for week, n_rows in week_counts.items() if week < test_week
        )
        return predict_holdout(model, examples.filter(col("week") == cutoff)).select(
            lit(fold).alias("fold"),
            *REGION_WEEK_KEY,
            lit(n_train).cast("bigint").alias("n_train"),
            TARGET,
            "predicted_severity",
            "high_risk_probability",
        )

    folds = enumerate(sorted(week_counts)[-n_folds:], start=1)
    fold_tasks = (partial(run_fold, *fold) for fold in folds)
    parallelism = max_concurrent_fits(sum(week_counts.values()))
    fold_predictions = run_concurrently(
        examples.sparkSession, *fold_tasks, at_once=parallelism
    )
    return reduce(DataFrame.unionByName, fold_predictions)
