"""Test ranking metrics, calibration and approximate aggregates against their definitions."""

import math
import random

import numpy as np
import pytest

from region_risk.operators import metrics, ranking
from region_risk.operators.calibration import calibrate_scores
from region_risk.plans import evaluation, quality
from region_risk.plans.evaluation_sql import CASES_SQL
from region_risk.plans.features_sql import TRAINING_FEATURES_SQL
from region_risk.plans.incidents_sql import CLEAN_INCIDENTS_SQL
from tests.comparing import assert_rows_equal, connect_duckdb

FOUR_SAMPLE_RUN = {"run": ([0.35, 0.8], [0.1, 0.4])}


@pytest.fixture
def cases_of(table):
    """Return a factory that builds cases from each run's positive (severe) and negative scores."""

    def make_cases(runs):
        rows = [
            (run, band, score)
            for run, class_scores in runs.items()
            for band, scores in zip((3, 1), class_scores)
            for score in scores
        ]
        return table("run string, actual_band int, score double", rows)

    return make_cases


@pytest.fixture
def stored_runs(odd_tables):
    class_scores_sql = (
        "list(score) FILTER (is_positive), list(score) FILTER (NOT is_positive)"
    )
    connection = connect_duckdb(odd_tables)
    rows = connection.sql(
        f"SELECT model_run, {class_scores_sql} FROM ({CASES_SQL}) GROUP BY 1"
    ).fetchall()
    return {
        run: (positives or [], negatives or []) for run, positives, negatives in rows
    }


def compute_reference_aucs(positives, negatives):
    concordances = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
    scores = positives + negatives
    precisions = [
        sum(s >= p for s in positives) / sum(s >= p for s in scores) for p in positives
    ]
    return tuple(
        float(np.mean(values)) if values else None
        for values in (concordances, precisions)
    )


def make_edge_case_runs():
    rng = random.Random(7)

    def sample_class_scores(score_fn):
        positives = [score_fn(rng.gauss(1, 1)) for _ in range(80)]
        return positives, [score_fn(rng.gauss(0, 1)) for _ in range(300)]

    return {
        "smooth": sample_class_scores(lambda z: 1 / (1 + math.exp(-z))),
        "tied": sample_class_scores(lambda z: int(z * 2) / 10 + 0.5),
        "crowded": sample_class_scores(lambda z: 0.7 + z * 1e-9),
        "out of range": sample_class_scores(lambda z: 50 * z),
        "no positives": ([], [0.1, 0.2]),
        "no negatives": ([0.1, 0.2], []),
        "signed zeros": ([0.0], [-0.0]),
    }


def test_metrics_match_hand_computed_example(cases_of):
    cases_df = cases_of(FOUR_SAMPLE_RUN)
    assert_rows_equal(ranking.compute_auc_metrics(cases_df), [(2, 2, 0.75, 5 / 6)])
    assert_rows_equal(
        metrics.sweep_thresholds(cases_df),
        [
            (0.3, 2, 1, 0, 2 / 3, 1, 0.8),
            (0.4, 1, 1, 1, 0.5, 0.5, 0.5),
            (0.5, 1, 0, 1, 1, 0.5, 2 / 3),
        ],
    )
    assert_rows_equal(
        ranking.find_recall_thresholds(cases_df, targets=[50, 51]),
        [(50, 0.8, 1, 0, 1, 0.5), (51, 0.35, 2, 1, 2 / 3, 1)],
    )


def test_exact_aucs_match_reference_across_partitions(cases_of, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "11")
    runs = make_edge_case_runs()
    expected = [
        (run, *map(len, runs[run]), *compute_reference_aucs(*runs[run])) for run in runs
    ]
    assert_rows_equal(ranking.compute_auc_metrics(cases_of(runs), ["run"]), expected)


def assert_estimates_are_close(estimates_df, runs):
    actual = {run: rest for run, *rest in estimates_df.collect()}
    assert actual.keys() == runs.keys()
    for run, class_scores in runs.items():
        roc_auc, average_precision = compute_reference_aucs(*class_scores)
        expected_aucs = [
            pytest.approx(roc_auc, abs=0.005),
            pytest.approx(average_precision, abs=0.01),
        ]
        assert actual[run] == [*map(len, class_scores), *expected_aucs]


def test_approx_aucs_are_close_even_when_bins_cannot_separate_scores(cases_of):
    runs = make_edge_case_runs()
    assert_estimates_are_close(
        ranking.estimate_auc_metrics(cases_of(runs), ["run"]), runs
    )


def test_approx_aucs_are_close_for_stored_runs(spark, odd_tables, stored_runs):
    assert_estimates_are_close(
        evaluation.approx_ranking_metrics(spark, odd_tables), stored_runs
    )


def assert_likelihood_is_maximal(calibration_df, runs):
    """Assert that the gradient of the log-likelihood is zero, which by concavity is its maximum."""
    actual = {run: rest for run, *rest in calibration_df.collect()}
    assert actual.keys() == runs.keys()
    for run, (positives, negatives) in runs.items():
        n_cases, n_positive, intercept, slope = actual[run]
        assert (n_cases, n_positive) == (len(positives + negatives), len(positives))
        has_both_classes = positives and negatives
        if not (
            has_both_classes
            and max(negatives) > min(positives)
            and max(positives) > min(negatives)
        ):
            assert (intercept, slope) == (None, None)
            continue
        scores = np.array(positives + negatives)
        calibrated = np.exp(-np.logaddexp(0, -intercept - slope * scores))
        residuals = (np.arange(n_cases) < n_positive) - calibrated
        assert residuals.sum() == pytest.approx(0, abs=1e-8)
        assert residuals @ scores == pytest.approx(0, abs=1e-8)


def test_calibration_handles_separation_and_outliers(cases_of):
    high_scores = [0.5 + n / 1000 for n in range(1, 400)]
    runs = {
        run: class_scores
        for run, class_scores in make_edge_case_runs().items()
        if run != "crowded"
    } | {
        "separated": ([0.6, 0.9], [0.1, 0.6]),
        "separated in reverse": ([0.1], [0.5, 0.9]),
        "all but separated": (
            [0.4999, *high_scores],
            [0.5001, *(1 - score for score in high_scores)],
        ),
        "rare": ([0.9, 0.001], [0.0] * 3000 + [0.002]),
        "far outlier": ([0.2, 0.6, 1e4], [0.1, 0.3, 0.5]),
    }
    assert_likelihood_is_maximal(calibrate_scores(cases_of(runs), ["run"]), runs)


def test_calibration_maximizes_likelihood_for_stored_runs(
    spark, odd_tables, stored_runs
):
    assert_likelihood_is_maximal(
        evaluation.calibrate_high_risk(spark, odd_tables), stored_runs
    )


def test_approx_coverage_is_close_to_exact_counts(spark, odd_tables):
    connection = connect_duckdb(odd_tables)
    rows = connection.sql(
        f"SELECT week, country, admin1 FROM ({CLEAN_INCIDENTS_SQL}) WHERE country || admin1 NOTNULL"
    ).fetchall()
    estimates = quality.approx_weekly_coverage(spark, odd_tables).collect()
    assert sorted(row.week for row in estimates) == sorted({row[0] for row in rows})
    for week, n_rows, *approx_counts in estimates:
        regions = [row[1:] for row in rows if row[0] == week]
        cumulative_regions = {row[1:] for row in rows if row[0] <= week}
        exact_counts = [
            len({country for country, _ in regions}),
            len(set(regions)),
            len(cumulative_regions),
        ]
        assert n_rows == len(regions)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, medium_tables
):
    connection = connect_duckdb(medium_tables)
    examples_pdf = connection.sql(TRAINING_FEATURES_SQL).df()
    estimates = quality.approx_feature_quantiles(spark, medium_tables).collect()
    assert len({row[:3] for row in estimates}) == len(estimates) == 2 * 11 * 6
    for split, feature, pct, n_rows, value in estimates:
        values = examples_pdf[examples_pdf.split == split][feature]
        assert n_rows == len(values) and (values == value).any()
        assert 100 * (values <= value).mean() >= pct - 1
        assert 100 * (values < value).mean() <= pct + 1
