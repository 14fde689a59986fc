"""DuckDB reference SQL for the evaluation queries."""

from region_risk.plans.values_sql import label, ratio

HAS_ALL_PROBABILITIES = """
len(probabilities) = 4 AND len(list_filter(probabilities, lambda p: isfinite(p))) = 4
"""
MOST_PROBABLE_BAND = "(list_position(probabilities, list_max(probabilities)) - 1)"

CASES_SQL = f"""
SELECT model_run, actual_band, {MOST_PROBABLE_BAND} AS predicted_band,
       probabilities[4] AS score, actual_band = 3 AS is_positive
FROM holdout_scores
WHERE actual_band BETWEEN 0 AND 3 AND {HAS_ALL_PROBABILITIES}
"""

CONFUSION_MATRIX_SQL = f"""
WITH cases AS ({CASES_SQL}),
cells AS (SELECT model_run, unnest(range(16))::INT AS n FROM cases GROUP BY model_run)
SELECT model_run, actual_band, predicted_band, count(score) AS n_cases
FROM (SELECT model_run, n // 4 AS actual_band, n % 4 AS predicted_band FROM cells)
LEFT JOIN cases USING (model_run, actual_band, predicted_band)
GROUP BY ALL
"""

_F1_SQL = ratio("2 * precision_score * recall_score", "precision_score + recall_score")

CLASSIFICATION_REPORT_SQL = f"""
WITH counts AS (
    SELECT model_run, band,
           count(*) FILTER (actual_band = band AND predicted_band = band) AS hits,
           count(*) FILTER (predicted_band = band) AS claimed,
           count(*) FILTER (actual_band = band) AS support
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS band FROM ({CASES_SQL}))
    GROUP BY model_run, band
),
bands AS (
    SELECT *, {ratio("hits", "claimed")} AS precision_score,
           {ratio("hits", "support")} AS recall_score, {_F1_SQL} AS f1_score
    FROM counts
)
SELECT model_run, {label("band")} AS label, precision_score, recall_score, f1_score, support
FROM bands
UNION ALL
SELECT model_run, 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM bands GROUP BY model_run
UNION ALL
SELECT model_run, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
       sum(support)::BIGINT
FROM bands GROUP BY model_run
UNION ALL
SELECT model_run, 'weighted avg', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
       sum(support)::BIGINT
FROM bands GROUP BY model_run
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT model_run, threshold,
       count(*) FILTER (score >= threshold AND is_positive) AS tp,
       count(*) FILTER (score >= threshold AND NOT is_positive) AS fp,
       count(*) FILTER (score < threshold AND is_positive) AS fn,
       {ratio("tp", "tp + fp")} AS precision_score,
       {ratio("tp", "tp + fn")} AS recall_score,
       {_F1_SQL} AS f1_score
FROM (SELECT *, unnest([0.3, 0.4, 0.5])::DOUBLE AS threshold FROM ({CASES_SQL}))
GROUP BY model_run, threshold
"""

HIGH_RISK_ROC_AUC_SQL = f"""
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ({CASES_SQL})
    WINDOW rising AS (PARTITION BY model_run ORDER BY score)
)
SELECT model_run,
       count(*) FILTER (is_positive) AS n_positive,
       count(*) FILTER (NOT is_positive) AS n_negative,
       (sum(mid_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS roc_auc
FROM ranked
GROUP BY model_run
"""

_CUMULATIVE_COUNTS_SQL = f"""
SELECT *, count(*) FILTER (is_positive) OVER falling AS tp,
       count(*) FILTER (NOT is_positive) OVER falling AS fp,
       count(*) FILTER (is_positive) OVER (PARTITION BY model_run) AS positives
FROM ({CASES_SQL})
WINDOW falling AS (PARTITION BY model_run ORDER BY score DESC)
"""

HIGH_RISK_AVERAGE_PRECISION_SQL = f"""
SELECT model_run, count(*) AS n_cases, count(*) FILTER (is_positive) AS n_positive,
       avg(tp / (tp + fp)) FILTER (is_positive) AS average_precision
FROM ({_CUMULATIVE_COUNTS_SQL})
GROUP BY model_run
"""

ALERT_THRESHOLDS_SQL = f"""
SELECT DISTINCT ON (model_run, target_percent)
       model_run, target_percent, score AS threshold, tp, fp,
       tp / (tp + fp) AS precision_score, tp / positives AS recall_score
FROM (SELECT *, unnest([80, 90, 95]) AS target_percent FROM ({_CUMULATIVE_COUNTS_SQL}))
WHERE positives > 0 AND 100 * tp >= target_percent * positives
ORDER BY score DESC
"""
