"""Queries that evaluate previous model runs using their stored holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from region_risk.operators import metrics, ranking
from region_risk.operators.calibration import calibrate_scores
from region_risk.plans.inputs import Inputs

MODEL_RUN_KEY = ["model_run"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual vs. predicted severity bands per model run."""
    return metrics.confusion_matrix(
        _load_evaluation_cases(spark, data_dir), MODEL_RUN_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each band's precision, recall and F1, plus accuracy and averages, per model run."""
    return metrics.classification_report(
        _load_evaluation_cases(spark, data_dir), MODEL_RUN_KEY
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives for high severity at each alert threshold, per model run."""
    return metrics.sweep_thresholds(
        _load_evaluation_cases(spark, data_dir), MODEL_RUN_KEY
    )


def high_risk_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for high-severity weeks per model run."""
    return ranking.compute_auc_metrics(
        _load_evaluation_cases(spark, data_dir), MODEL_RUN_KEY
    ).drop("average_precision")


def high_risk_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision for high-severity weeks per model run."""
    n_cases = (col("n_positive") + col("n_negative")).alias("n_cases")
    auc_df = ranking.compute_auc_metrics(
        _load_evaluation_cases(spark, data_dir), MODEL_RUN_KEY
    )
    return auc_df.select(*MODEL_RUN_KEY, n_cases, "n_positive", "average_precision")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC (±0.005) and average precision (±0.01) per model run in a single pass."""
    return ranking.estimate_auc_metrics(
        _load_evaluation_cases(spark, data_dir), MODEL_RUN_KEY
    ).withColumnsRenamed(
        {"roc_auc": "approx_roc_auc", "average_precision": "approx_average_precision"}
    )


def alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest thresholds with 80, 90 and 95% high-severity recall per model run."""
    return ranking.find_recall_thresholds(
        _load_evaluation_cases(spark, data_dir), MODEL_RUN_KEY
    )


def calibrate_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve mapping each model run's high-risk score to a calibrated probability."""
    return calibrate_scores(_load_evaluation_cases(spark, data_dir), MODEL_RUN_KEY)


def _load_evaluation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.to_evaluation_cases(
        Inputs(spark, data_dir).read("holdout_scores"), by=MODEL_RUN_KEY
    )
