"""Classification metrics for predicted severity bands and alert thresholds.

Every metric takes evaluation *cases*: rows with ``actual_band``, ``predicted_band`` and ``score``,
the predicted probability of a severe week. ``by`` lists the grouping columns, such as a model run.
Each metric is computed in a single fixed-width aggregation.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, struct, when

from region_risk.functions.severity import (
    BANDS,
    HIGH,
    LABELS,
    has_valid_probabilities,
    argmax_probability,
)
from region_risk.functions.values import safe_divide
from region_risk.operators.columns import explode_records

ALERT_THRESHOLDS = (0.3, 0.4, 0.5)
SCORE_COLUMNS = ["precision_score", "recall_score", "f1_score"]


def to_evaluation_cases(
    scored: DataFrame, actual: str = "actual_band", by: Sequence[str] = ()
) -> DataFrame:
    """Convert rows with a known band and a complete ``probabilities`` array to evaluation cases."""
    probabilities = col("probabilities")
    return scored.filter(
        col(actual).isin(BANDS) & has_valid_probabilities(probabilities)
    ).select(
        *by,
        col(actual).alias("actual_band"),
        argmax_probability(probabilities).alias("predicted_band"),
        get(probabilities, HIGH).alias("score"),
    )


def is_severe() -> Column:
    """Return whether a case is in the positive class, meaning its actual band is the highest."""
    return col("actual_band") == HIGH


def confusion_matrix(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the cases for all sixteen pairs of actual and predicted band."""
    pairs = list(product(BANDS, BANDS))
    actual = col("actual_band")
    predicted = col("predicted_band")
    counts = cases.groupBy(*by).agg(
        *(
            count_if((actual == a) & (predicted == p)).alias(f"n_{a}_{p}")
            for a, p in pairs
        )
    )
    cells = (
        {"actual_band": a, "predicted_band": p, "n_cases": col(f"n_{a}_{p}")}
        for a, p in pairs
    )
    return counts.select(*by, explode_records(cells))


def classification_report(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per band, plus 'accuracy' and two averages.

    'macro avg' weights all four bands equally, even absent ones; 'weighted avg' weights by support.
    """
    actual = col("actual_band")
    predicted = col("predicted_band")

    def aggregate_band_metrics(band: int, label: str) -> Column:
        support = count_if(actual == band)
        tp = count_if((actual == band) & (predicted == band))
        metrics = _precision_recall_f1(tp, count_if(predicted == band), support) | {
            "support": support
        }
        return struct(*(value.alias(name) for name, value in metrics.items())).alias(
            label
        )

    totals = cases.groupBy(*by).agg(
        *map(aggregate_band_metrics, BANDS, LABELS),
        count_if(actual == predicted).alias("n_correct"),
        count("*").alias("n_cases"),
    )
    bands = [col(label) for label in LABELS]
    n_cases = col("n_cases")
    summaries = {
        "accuracy": lambda score: safe_divide(col("n_correct"), n_cases),
        "macro avg": lambda score: sum(band[score] for band in bands) / len(bands),
        "weighted avg": lambda score: safe_divide(
            sum(b[score] * b["support"] for b in bands), n_cases
        ),
    }
    records = [
        {"label": label}
        | {name: col(label)[name] for name in [*SCORE_COLUMNS, "support"]}
        for label in LABELS
    ] + [
        {"label": label}
        | {score: summary(score) for score in SCORE_COLUMNS}
        | {"support": n_cases}
        for label, summary in summaries.items()
    ]
    return totals.select(*by, explode_records(records))


def compute_summary_metrics(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``accuracy`` and ``mean_f1``, the macro-averaged F1 over the four bands."""

    def get_score(label: str) -> Column:
        return F.max(when(col("label") == label, col("f1_score")))

    report = classification_report(cases, by).groupBy(*by)
    return report.agg(
        get_score("accuracy").alias("accuracy"), get_score("macro avg").alias("mean_f1")
    )


def sweep_thresholds(
    cases: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = ALERT_THRESHOLDS,
) -> DataFrame:
    """Compute TP, FP, FN, precision, recall and F1, flagging scores at or above each threshold."""

    def aggregate_threshold_metrics(threshold: float) -> dict[str, object]:
        is_flagged = col("score") >= threshold
        n_flagged = count_if(is_flagged)
        n_severe = count_if(is_severe())
        tp = count_if(is_flagged & is_severe())
        counts = {
            "threshold": threshold,
            "tp": tp,
            "fp": n_flagged - tp,
            "fn": n_severe - tp,
        }
        return counts | _precision_recall_f1(tp, n_flagged, n_severe)

    return cases.groupBy(*by).agg(
        explode_records(map(aggregate_threshold_metrics, thresholds))
    )


def _precision_recall_f1(
    tp: Column, n_predicted: Column, n_actual: Column
) -> dict[str, Column]:
    return {
        "precision_score": safe_divide(tp, n_predicted),
        "recall_score": safe_divide(tp, n_actual),
        "f1_score": safe_divide(2 * tp, n_predicted + n_actual),
    }
