"""Ranking metrics for severe-week scores: ROC AUC, average precision and recall thresholds.

These take the evaluation cases from `region_risk.operators.metrics` and build a score *curve*: one
row per threshold in descending order, with the ``positives`` and ``negatives`` at that threshold,
the cumulative ``tp`` and ``fp`` including it, and the group totals ``tp_overall`` and ``fp_overall``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from region_risk.functions.values import safe_divide
from region_risk.operators.metrics import is_severe
from region_risk.operators.ordering import with_running_totals
from region_risk.sources.scratch import materialize_with_figures

RECALL_TARGETS = (80, 90, 95)
AUC_COLUMNS = ["n_positive", "n_negative", "roc_auc", "average_precision"]

# Bins have equal width in log-odds, so they are narrower near 0 and 1, where scores cluster. With
# these limits a group has at most about 10,600 bins.
_BINS_PER_LOG_ODDS = 256
_MIN_BINNED_SCORE = 1e-9


def build_score_curve(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the exact curve, with one row per distinct ``score`` so that ties share a threshold."""
    score_counts = cases.groupBy(*by, "score").agg(*_class_counts())
    amounts = {"tp": col("positives"), "fp": col("negatives")}
    return with_running_totals(score_counts, [desc("score")], amounts, within=by)


def compute_auc_metrics(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC and average precision, without interpolation.

    Both are null if there are no positives. ROC AUC is also null if there are no negatives.
    """
    return build_score_curve(cases, by).groupBy(*by).agg(*_auc_aggregates())


def estimate_auc_metrics(
    cases: DataFrame,
    by: Sequence[str],
    roc_error: float = 0.005,
    precision_error: float = 0.01,
) -> DataFrame:
    """Approximate `compute_auc_metrics` within the given absolute errors, in one pass with no sort.

    Scores are binned, which loses the order within each bin but introduces a bounded error.
    Groups whose error bound exceeds the tolerance fall back to the exact computation.
    """
    score = least(greatest("score", lit(_MIN_BINNED_SCORE)), lit(1 - _MIN_BINNED_SCORE))
    score_bin = floor(_BINS_PER_LOG_ODDS * log(score / (1 - score)))
    bins = cases.groupBy(*by, score_bin.alias("bin")).agg(
        *_class_counts(), (F.min("score") < F.max("score")).alias("is_mixed")
    )
    running_window = Window.partitionBy(*by).orderBy(desc("bin"))
    curve = bins.withColumns(
        {
            "tp": F.sum("positives").over(running_window),
            "fp": F.sum("negatives").over(running_window),
        }
    )
    roc_bound, precision_bound = _binning_error_bounds()
    is_within_tolerance = (roc_bound <= roc_error) & (
        precision_bound <= precision_error
    )
    estimates, stats = materialize_with_figures(
        curve.groupBy(*by).agg(
            *_auc_aggregates(), is_within_tolerance.alias("is_close")
        ),
        n_doubtful=count_if(~col("is_close")),
    )
    accepted_estimates = estimates.filter("is_close").select(*by, *AUC_COLUMNS)
    if not stats["n_doubtful"]:
        return accepted_estimates
    fallback_cases = cases.join(
        estimates.filter(~col("is_close")), list(by), "left_semi"
    )
    return accepted_estimates.unionByName(compute_auc_metrics(fallback_cases, by))


def find_recall_thresholds(
    cases: DataFrame, by: Sequence[str] = (), targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Find the highest threshold that reaches each recall target, given as a percentage."""
    tp = col("tp")
    fp = col("fp")
    n_positive = col("tp_overall")
    # Lowering the threshold only adds cases, so the highest one has the smallest counts.
    return (
        build_score_curve(cases, by)
        .filter(col("positives") > 0)
        .withColumn("target_percent", explode(lit(list(targets))))
        .filter(100 * tp >= col("target_percent") * n_positive)
        .groupBy(*by, "target_percent", n_positive)
        .agg(
            F.max("score").alias("threshold"),
            F.min(tp).alias("tp"),
            F.min(fp).alias("fp"),
        )
        .withColumns(
            {"precision_score": tp / (tp + fp), "recall_score": tp / n_positive}
        )
        .drop("tp_overall")
    )


def _class_counts() -> list[Column]:
    return [
        count_if(is_severe()).alias("positives"),
        count_if(~is_severe()).alias("negatives"),
    ]


def _step() -> list[Column]:
    """Return the curve's counts as doubles, because the product of two can overflow a bigint."""
    return [col(name).cast("double") for name in ("positives", "negatives", "tp", "fp")]


def _auc_aggregates() -> list[Column]:
    positives, negatives, tp, fp = _step()
    # Each negative forms a concordant pair with every higher-scoring positive; ties count as half.
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    precision_sum = F.sum(positives * tp / (tp + fp))
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
        try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
    ]


def _binning_error_bounds() -> tuple[Column, Column]:
    """Return the worst-case ROC AUC and average precision errors over all orderings within bins."""
    positives, negatives, tp, fp = _step()
    best_precision = try_divide(tp, tp + fp - negatives)
    worst_precision = (tp - positives + 1) / (tp - positives + 1 + fp)

    def sum_mixed_bins(amount: Column) -> Column:
        return F.sum(when(col("is_mixed"), amount))

    return (
        safe_divide(
            sum_mixed_bins(positives * negatives / 2),
            F.sum(positives) * F.sum(negatives),
        ),
        safe_divide(
            sum_mixed_bins(positives * (best_precision - worst_precision)),
            F.sum(positives),
        ),
    )
