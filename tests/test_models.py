"""Tests for features, splits and models: behaviour on small inputs and accuracy on held-out weeks."""

import json
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial
from itertools import permutations, product
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from region_risk.errors import (
    InvalidModelError,
    MissingColumnsError,
    NotEnoughDataError,
)
from region_risk.functions.severity import BANDS, LABELS
from region_risk.jobs import modelling
from region_risk.jobs.workspace import Workspace
from region_risk.models import explanation
from region_risk.models.classifier import Classifier
from region_risk.models.explanation import explain, split_counts
from region_risk.models.training import (
    BoostingSettings,
    ForestSettings,
    fit_boosted,
    fit_forest,
)
from region_risk.models.validation import walk_forward
from region_risk.operators import features, splits
from region_risk.operators.features import ALL_FEATURES
from region_risk.plans import models as plans
from region_risk.plans.articles_sql import BACKFILL_SIGNAL_HISTORY_SQL
from region_risk.plans.features_sql import (
    SCORING_FEATURES_SQL,
    SPLIT_BY_POSITION_SQL,
    TRAINING_FEATURES_SQL,
)
from region_risk.plans.incidents_sql import BUILD_PANEL_SQL
from region_risk.plans.values_sql import normalize_whitespace
from region_risk.plans.weekly import articles_to_forecast
from region_risk.schemas import MERGED_SCHEMA, REGION_WEEK_KEY, TARGET
from region_risk.sources.files import read_csv, write_csv, write_parquet
from tests.building import make_incident, make_table, saturday, signal
from tests.comparing import assert_rows_equal, connect_duckdb

TINY_SETTINGS = BoostingSettings(iterations=2, max_depth=2, min_rows_per_leaf=1)
SHORT_RUN_SETTINGS = BoostingSettings(iterations=10)
FATALITIES_BY_BAND = {0: 0.0, 1: 3.0, 2: 10.0, 3: 50.0}


def make_merged_rows(bands, n_weeks=5):
    """Build merged rows in which ``total_fatalities`` is the only feature that predicts the band."""
    return [
        {"country": "Norland", "admin1": f"P{n}", "week": saturday(week), TARGET: band}
        | {
            "total_fatalities": FATALITIES_BY_BAND[band],
            "total_events": -1.0,
            "events_4w_sum": n % 5,
        }
        for week in range(n_weeks)
        for n, band in enumerate(bands * 5)
    ]


@pytest.fixture(scope="module")
def examples(spark):
    return features.build_training_examples(
        make_table(spark, MERGED_SCHEMA, make_merged_rows([0, 0, 1, 3]))
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_boosted(examples, settings=TINY_SETTINGS)


def test_training_and_scoring_features_differ_only_in_per_capita_divisor(table):
    counts = {"total_events": 3, "total_fatalities": 8, "gdelt_violence_count_30d": 10}
    merged_df = table(MERGED_SCHEMA, [make_merged_rows([0])[0] | counts])
    derived_cols = ALL_FEATURES[-3:]
    assert_rows_equal(
        features.build_training_examples(merged_df).select(derived_cols), [(2, 0, 30)]
    )
    assert_rows_equal(
        features.build_scoring_features(merged_df).select(derived_cols), [(2, 8, 30)]
    )
    assert_rows_equal(
        features.build_scoring_features(merged_df, exposure_offset=0).select(
            derived_cols
        ),
        [(2, 0, 30)],
    )

    incomplete_df = merged_df.drop("gdelt_violence_count_30d").withColumn(
        "fatalities_per_event", lit("7")
    )
    assert_rows_equal(
        features.build_scoring_features(incomplete_df).select(derived_cols), [(7, 8, 0)]
    )
    with pytest.raises(MissingColumnsError, match="gdelt_violence_count_30d"):
        features.build_training_examples(incomplete_df)


@pytest.mark.parametrize("n_weeks, n_training", [(5, 4), (7, 5), (8, 6), (35, 28)])
def test_train_split_contains_first_80_percent_of_weeks(table, n_weeks, n_training):
    split_df = splits.split_by_week(
        table("week date", [(saturday(n),) for n in range(n_weeks)])
    )
    assert_rows_equal(
        splits.get_train_split(split_df),
        [(saturday(n), "train") for n in range(n_training)],
    )


def test_split_raises_with_only_four_weeks(table):
    with pytest.raises(NotEnoughDataError):
        modelling.split_examples(table(MERGED_SCHEMA, make_merged_rows([0], n_weeks=4)))


def test_unseen_band_has_zero_probability(examples, model):
    forest = fit_forest(examples, settings=ForestSettings(trees=5))
    for classifier in (model, forest):
        for band, probabilities in (
            classifier.score(examples).select(TARGET, "probabilities").collect()
        ):
            assert sum(probabilities) == pytest.approx(1) and probabilities[2] == 0
            assert np.argmax(probabilities) == band


@pytest.mark.parametrize("bands", [[2], [1, 2]])
def test_training_supports_one_or_two_bands(table, bands):
    df = features.build_training_examples(table(MERGED_SCHEMA, make_merged_rows(bands)))
    for classifier in (
        fit_boosted(df, settings=TINY_SETTINGS),
        fit_forest(df, settings=ForestSettings(5)),
    ):
        for band, probabilities in (
            classifier.score(df).select(TARGET, "probabilities").collect()
        ):
            assert np.argmax(probabilities) == band
            assert sum(
                probabilities[seen_band] for seen_band in bands
            ) == pytest.approx(1)


def test_default_hyperparameters_and_overrides(monkeypatch):
    monkeypatch.delenv(plans.ITERATIONS_ENV_VAR, raising=False)
    boosting = plans.resolve_boosting_settings(None)
    forest = ForestSettings()
    assert (boosting.iterations, boosting.learning_rate, boosting.seed) == (
        1000,
        0.03,
        42,
    )
    assert boosting == BoostingSettings() and (forest.trees, forest.seed) == (300, 42)
    monkeypatch.setenv(plans.ITERATIONS_ENV_VAR, "7")
    assert (
        plans.resolve_boosting_settings(None) == BoostingSettings(7)
        and plans.resolve_boosting_settings(TINY_SETTINGS) == TINY_SETTINGS
    )


def test_forest_is_single_ensemble_independent_of_parallelism(
    spark, table, monkeypatch
):
    df = features.build_training_examples(
        table(MERGED_SCHEMA, make_merged_rows([0, 1, 3] * 700))
    )
    tree_dumps = []
    for cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        (forest,) = fit_forest(
            df.repartition(cores % 5), settings=ForestSettings(7)
        ).ensembles
        assert forest.getNumTrees == 7
        tree_dumps.append(forest.toDebugString.partition("\n")[2])
    assert tree_dumps[0] == tree_dumps[1]


def test_reloaded_model_resolves_features_by_name(spark, examples, model, tmp_path):
    for _ in range(2):
        model.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert replace(loaded, ensembles=[]) == replace(model, ensembles=[])
    reordered_df = examples.select(examples.columns[::-1]).drop("population_exposure")
    output_cols = [*REGION_WEEK_KEY, "probabilities"]
    assert_rows_equal(
        loaded.score(reordered_df).select(output_cols),
        model.score(examples).select(output_cols),
    )


@pytest.mark.parametrize(
    "lacking, changes", [("features", {"features": []}), ("ensemble-0", {})]
)
def test_load_rejects_incomplete_model(spark, tmp_path, lacking, changes):
    with pytest.raises(InvalidModelError, match="no model"):
        Classifier.load(spark, str(tmp_path))
    metadata = {
        "kind": "boosted",
        "features": ["a"],
        "target": TARGET,
        "n_ensembles": 1,
    }
    metadata |= {"class_names": LABELS, "seen_classes": [0, 3]}
    (tmp_path / "description").write_text(json.dumps(metadata | changes))
    with pytest.raises(InvalidModelError, match=lacking):
        Classifier.load(spark, str(tmp_path))


def test_feature_importance_counts_every_internal_node(spark, model):
    ranked = split_counts(spark, model).collect()
    n_internal_nodes = sum(
        (ensemble.totalNumNodes - ensemble.getNumTrees) // 2
        for ensemble in model.ensembles
    )
    assert ranked[0][:2] == ("total_fatalities", n_internal_nodes)
    assert [row.feature for row in ranked[1:]] == sorted(
        set(ALL_FEATURES) - {"total_fatalities"}
    )


def test_explanation_attributes_prediction_to_only_informative_feature(examples, model):
    high_risk_df = examples.where(col(TARGET) == 3).limit(1)
    attributions = (
        explain(model, high_risk_df, dict.fromkeys(ALL_FEATURES, 0.0))
        .orderBy("list_rank")
        .collect()
    )
    top = attributions[0]
    assert (top.feature, top.feature_value) == ("total_fatalities", 50)
    gain = top.predicted_confidence - top.typical_probability
    assert gain > 0.5 and top.contribution == pytest.approx(gain)
    assert [row.contribution for row in attributions[1:]] == pytest.approx([0] * 10)


def test_contributions_of_interacting_features_match_exact_shapley_values(table):
    feature_cols = ALL_FEATURES[:4]
    rng = random.Random(5)
    rows = [
        row | {name: rng.random() for name in feature_cols}
        for row in make_merged_rows([0] * 20)
    ]
    for row in rows:
        a, b, c, d = (row[name] > 0.5 for name in feature_cols)
        row[TARGET] = 3 if a and (b or c and d) else 0
    settings = BoostingSettings(iterations=2, max_depth=4, min_rows_per_leaf=1)
    model = fit_boosted(table(MERGED_SCHEMA, rows), feature_cols, settings)

    coalitions_df = table(
        MERGED_SCHEMA,
        [dict(zip(feature_cols, mask)) for mask in product([0, 1], repeat=4)],
    )
    p_high = {
        frozenset(name for name in feature_cols if row[name]): row.probabilities[3]
        for row in model.score(coalitions_df).collect()
    }
    expected = Counter()
    for order in permutations(feature_cols):
        for n, name in enumerate(order):
            expected[name] += (
                p_high[frozenset(order[: n + 1])] - p_high[frozenset(order[:n])]
            ) / 24
    assert min(expected.values()) > 0.01
    high_risk_df = table(MERGED_SCHEMA, [rows[0] | dict.fromkeys(feature_cols, 1)])
    attributions_df = explain(model, high_risk_df, dict.fromkeys(feature_cols, 0.0))
    assert_rows_equal(
        attributions_df.select("feature", "contribution"), expected.items()
    )


def test_tree_traversal_explanation_matches_coalition_scoring(
    table, monkeypatch, capsys
):
    feature_cols = ALL_FEATURES[:6]
    rng = random.Random(7)
    noisy_rows = [
        row
        | {
            name: rng.gauss(row[TARGET], 1) / 10**n
            for n, name in enumerate(feature_cols)
        }
        for row in make_merged_rows([0, 1, 2, 3] * 3)
    ]
    df = table(MERGED_SCHEMA, noisy_rows)
    baseline = {name: noisy_rows[1][name] for name in feature_cols}
    model = fit_boosted(
        df, feature_cols, replace(TINY_SETTINGS, iterations=3, max_depth=4)
    )
    traversal_df = explain(model, df, baseline).drop("list_rank")
    traversal_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert {row[3] for row in traversal_df.collect()} == set(BANDS)
    monkeypatch.setattr(
        explanation, "_effects_from_trees", explanation._contributions_from_scores
    )
    assert_rows_equal(traversal_df, explain(model, df, baseline).drop("list_rank"))


def test_sampled_contributions_are_within_max_error():
    sampled = explanation._coalition_weights(n_features=20, max_error=0.05).to_pydict()
    # Only the interaction of the first three features has an effect, so each contributes one third.
    has_all_three = np.array(sampled["blend"]) & 0b111 == 0b111
    contributions = has_all_three @ np.array(sampled["shares"])
    assert contributions == pytest.approx([1 / 3] * 3 + [0] * 17, abs=0.05)
    with pytest.raises(ValueError, match="larger max_error"):
        explanation._coalition_weights(n_features=20, max_error=0)


def test_tuning_excludes_test_weeks_and_saves_best_model(spark, workspace, table):
    # A decision stump cannot separate the middle fatality count from the other two,
    # so it could only be selected if tuning were evaluated on the test week.
    rows = [
        row | {TARGET: 3 * (row[TARGET] == 1)}
        for row in make_merged_rows([0, 1, 2], n_weeks=4)
    ]
    rows += [
        row | {"week": saturday(4), TARGET: 2}
        for row in make_merged_rows([0, 1, 2], n_weeks=1)
    ]
    merged_df = table(MERGED_SCHEMA, rows)
    candidates = [(1, 0.1), (2, 0.1), (2, 0.2)]
    trials_df, metrics = modelling.tune_boosted(
        workspace, merged_df, TINY_SETTINGS, candidates
    )
    assert {row.week for row in trials_df.collect()} == {saturday(3)}
    assert metrics["chosen"] == 2 and metrics["test_scores"][0]["mean_f1"] == 0
    assert read_csv(spark, workspace.path("tuning")).count() == 3
    saved_model = Classifier.load(spark, workspace.path("boosted_model"))
    assert BoostingSettings(**saved_model.settings) == replace(
        TINY_SETTINGS, learning_rate=0.1
    )
    assert saved_model.seen_classes == [0, 3]


def test_forecast_can_use_training_per_capita_formula(spark, workspace, table):
    # One fatality with a population exposure of 1 gives a rate of 1 in training but 0.5 in scoring.
    rows = [
        row | {"total_fatalities": 1, "population_exposure": 1 if row[TARGET] else 2}
        for row in make_merged_rows([0, 3])
    ]
    merged_df = workspace.store_merged(table(MERGED_SCHEMA, rows)).rows
    model = fit_boosted(
        features.build_training_examples(merged_df),
        ["violence_per_capita"],
        TINY_SETTINGS,
    )
    model.save(spark, workspace.path("boosted_model"))
    for use_training_formula, expected_labels in (False, {"none"}), (
        True,
        {"none", "high"},
    ):
        forecast_df = modelling.forecast_next_week(workspace, use_training_formula).rows
        assert {row[4] for row in forecast_df.collect()} == expected_labels
    assert modelling.compare_formulas(workspace).figures["n_changed_bands"] == 5
    assert_rows_equal(
        read_csv(spark, workspace.path("forecast"), forecast_df.schema.toDDL()),
        forecast_df,
    )


def test_walk_forward_does_not_leak_held_out_labels(table):
    rows, rng = make_merged_rows([0, 0, 1, 3]), random.Random(2)
    rows = [
        row | {"fatalities_4w_sum": rng.random(), TARGET: rng.choice([0, 3])}
        for row in rows
    ]
    relabelled_rows = [
        row | {TARGET: 2} if row["week"] == saturday(4) else row for row in rows
    ]
    original_df, relabelled_df = (
        walk_forward(
            features.build_training_examples(table(MERGED_SCHEMA, input_rows)),
            TINY_SETTINGS,
            n_folds=1,
        )
        for input_rows in (rows, relabelled_rows[::-1])
    )
    assert_rows_equal(original_df.drop(TARGET), relabelled_df.drop(TARGET))


def test_training_writes_outputs_and_forecast_warns_on_stale_signals(
    spark, workspace, table, caplog
):
    write_csv(
        table(MERGED_SCHEMA, make_merged_rows([0, 3])), workspace.path("merged_csv")
    )
    write_parquet(
        table(MERGED_SCHEMA, make_merged_rows([0], n_weeks=6)), workspace.path("panel")
    )
    predictions_df, metrics = modelling.train_boosted(workspace, settings=TINY_SETTINGS)
    assert metrics["high_risk_ranking"][0]["roc_auc"] == 1
    assert [
        len(metrics[name]) for name in ("classification_report", "confusion_matrix")
    ] == [7, 16]
    saved_df = read_csv(
        spark, workspace.path("test_predictions"), predictions_df.schema.toDDL()
    )
    assert_rows_equal(saved_df, predictions_df)
    assert (
        read_csv(spark, workspace.path("feature_importance"), "importance int").count()
        == 11
    )

    forecast_df, metrics = modelling.forecast_next_week(workspace)
    assert Counter(row[4] for row in forecast_df.collect()) == {"none": 5, "high": 5}
    assert metrics["is_behind"] and "signals only 2025-11-29" in caplog.text


@pytest.mark.parametrize(
    "query", [plans.forecast_next_week, plans.training_scoring_skew]
)
def test_training_does_not_rematerialize_stored_merged_table(
    answer, monkeypatch, query
):
    materialize_spy = Mock(wraps=modelling.materialize)
    monkeypatch.setattr(modelling, "materialize", materialize_spy)
    forecast_df = answer(
        partial(query, boosting=TINY_SETTINGS),
        incidents=[
            make_incident(saturday(n), fatalities=50 * (n % 2)) for n in range(7)
        ],
        signals=[signal(n, saturday(n)) for n in range(7)],
    )
    assert [row.week for row in forecast_df.collect()] == [saturday(6)]
    assert not any(
        TARGET in call.args[0].columns for call in materialize_spy.call_args_list
    )


@pytest.mark.parametrize(
    "query, reads_panel",
    [(plans.forecast_next_week, True), (plans.training_scoring_skew, False)],
)
def test_forecast_writes_only_required_data_and_scores_at_default_parallelism(
    spark, answer, workspace, monkeypatch, caplog, query, reads_panel
):
    original_score = Classifier.score
    partition_counts = set()

    def score_spy(model, df, *args):
        partition_counts.add(df.rdd.getNumPartitions())
        return original_score(model, df, *args)

    monkeypatch.setattr(Classifier, "score", score_spy)
    monkeypatch.setattr(Workspace, "temporary", lambda _: workspace)
    forecast_df = answer(
        partial(query, boosting=TINY_SETTINGS),
        incidents=[
            make_incident(saturday(n), fatalities=50 * (n % 2)) for n in range(8)
        ],
        signals=[signal(n, saturday(n)) for n in range(7)],
    )
    merged_df = workspace.merged()
    assert (forecast_df.count(), merged_df.count()) == (1, 7)
    assert set(merged_df.columns) == {*REGION_WEEK_KEY, *features.BASE_FEATURES, TARGET}
    assert (
        (workspace.panel_if_any() is not None)
        == ("signals only" in caplog.text)
        == reads_panel
    )
    assert partition_counts == {spark.sparkContext.defaultParallelism}


def mean_f1(actual, predicted):
    def f1(band):
        return (
            2
            * ((actual == band) & (predicted == band)).sum()
            / ((actual == band).sum() + (predicted == band).sum())
        )

    return np.mean([f1(band) for band in BANDS])


def compute_roc_auc(is_high, score):
    return (score.rank()[is_high].mean() - (is_high.sum() + 1) / 2) / (~is_high).sum()


def short(query):
    return partial(query, boosting=SHORT_RUN_SETTINGS)


@pytest.fixture
def run(spark, medium_tables):
    """Return a function that runs a query and joins its output one-to-one with the reference SQL result."""

    def run_and_join(
        query, expected_sql=f"FROM ({TRAINING_FEATURES_SQL}) WHERE split = 'test'"
    ):
        actual_pdf = query(spark, medium_tables).toPandas()
        connection = connect_duckdb(medium_tables)
        expected_pdf = connection.sql(expected_sql).df(date_as_object=True)
        joined_pdf = actual_pdf.merge(expected_pdf, validate="1:1")
        assert len(joined_pdf) == len(actual_pdf) == len(
            expected_pdf
        ) and not actual_pdf.isna().any(axis=None)
        return joined_pdf

    return run_and_join


def test_forest_meets_f1_threshold_on_held_out_regions(run):
    pdf = run(
        plans.train_forest, f"FROM ({SPLIT_BY_POSITION_SQL}) WHERE split = 'test'"
    )
    assert mean_f1(pdf[TARGET], pdf.predicted_severity) >= 0.45


def test_boosted_model_meets_f1_and_auc_thresholds_on_held_out_weeks(run):
    pdf = run(short(plans.train_boosted))
    assert mean_f1(pdf[TARGET], pdf.predicted_severity) >= 0.45
    assert compute_roc_auc(pdf[TARGET] == 3, pdf.high_risk_probability) >= 0.8
    assert list(pdf.predicted_label) == [
        LABELS[band] for band in pdf.predicted_severity
    ]


def test_high_risk_classifier_flags_most_high_severity_weeks(run):
    pdf = run(short(plans.train_high_risk_flag))
    assert (pdf.is_high == (pdf[TARGET] == 3)).all()
    assert (pdf.is_flagged == (pdf.high_risk_probability >= 0.5)).all()
    assert compute_roc_auc(pdf.is_high, pdf.high_risk_probability) >= 0.8
    assert pdf.is_flagged[pdf.is_high].mean() >= 0.6
    assert pdf.is_flagged[~pdf.is_high].mean() <= 0.35


def test_forecast_severity_increases_with_recent_fatalities(run):
    pdf = run(short(plans.forecast_next_week), SCORING_FEATURES_SQL)
    band = pdf.predicted_severity_band_next_week
    assert (
        band[pdf.fatalities_4w_sum > 40].mean()
        >= band[pdf.fatalities_4w_sum == 0].mean() + 1
    )
    assert pdf.predicted_confidence.between(0.25, 1).all()


def test_reloaded_model_reproduces_historical_scores(run):
    pdf = run(short(plans.model_bundle_reload), TRAINING_FEATURES_SQL)
    assert pdf.same_as_saved.all()
    assert np.allclose(pdf.p_none + pdf.p_low + pdf.p_medium + pdf.p_high, 1)
    test_pdf = pdf[pdf.split == "test"]
    assert compute_roc_auc(test_pdf[TARGET] == 3, test_pdf.p_high) >= 0.8


def test_all_models_outperform_majority_class_baseline(run):
    pdf = run(short(plans.compare_models))
    assert pdf.majority_band.nunique() == 1
    assert ((pdf.persistence_band == 0) == (pdf.total_fatalities == 0)).all()
    for prediction_col in ("forest_band", "boosted_band", "boosted_no_news_band"):
        assert mean_f1(pdf[TARGET], pdf[prediction_col]) >= 0.45
    assert mean_f1(pdf[TARGET], pdf.majority_band) < 0.45


def test_walk_forward_validation_meets_f1_threshold(run):
    folds_sql = f"""
        SELECT *, 5 - dense_rank() OVER (ORDER BY week DESC) AS fold,
               rank() OVER (ORDER BY week) - 1 AS n_train
        FROM ({TRAINING_FEATURES_SQL}) QUALIFY fold >= 1
    """
    pdf = run(short(plans.walk_forward_validation), folds_sql)
    assert mean_f1(pdf[TARGET], pdf.predicted_severity) >= 0.42


def test_tuning_selects_candidate_with_best_validation_f1(spark, medium_tables):
    pdf = plans.tune_boosted(
        spark, medium_tables, BoostingSettings(iterations=3)
    ).toPandas()
    validation_sql = f"""
        SELECT country, admin1, week, {TARGET} FROM ({TRAINING_FEATURES_SQL}) WHERE split = 'train'
        QUALIFY dense_rank() OVER (ORDER BY week) > 4 * count(DISTINCT week) OVER () // 5
    """
    connection = connect_duckdb(medium_tables)
    validation_pdf = connection.sql(validation_sql).df(date_as_object=True)
    scores = {}
    for candidate, trial_pdf in pdf.groupby("candidate"):
        assert (
            len(trial_pdf.merge(validation_pdf, validate="1:1"))
            == len(trial_pdf)
            == len(validation_pdf)
        )
        scores[candidate] = mean_f1(trial_pdf[TARGET], trial_pdf.predicted_severity)
        assert trial_pdf.mean_f1.unique() == pytest.approx([scores[candidate]])
    assert set(pdf.candidate[pdf.is_chosen]) == {max(scores, key=scores.get)}
    assert len(scores) == 4 and max(scores.values()) >= 0.45


def test_training_and_scoring_forecasts_match_when_per_capita_rates_match(run):
    pdf = run(
        partial(plans.training_scoring_skew, boosting=TINY_SETTINGS),
        SCORING_FEATURES_SQL,
    )
    exposed_pdf = pdf[pdf.population_exposure != 0]
    assert np.allclose(pdf.scoring_per_capita, pdf.violence_per_capita, atol=0)
    training_rate = exposed_pdf.total_fatalities / exposed_pdf.population_exposure
    assert (exposed_pdf.training_per_capita == training_rate).all()
    same_rate_pdf = pdf[pdf.scoring_per_capita == pdf.training_per_capita]
    assert (
        len(same_rate_pdf)
        and (
            same_rate_pdf.scoring_confidence == same_rate_pdf.training_confidence
        ).all()
    )
    assert (pdf.band_differs == (pdf.scoring_band != pdf.training_band)).all()


def test_articles_to_forecast_predicts_held_out_and_latest_weeks(spark, medium_tables):
    df = articles_to_forecast(spark, medium_tables, SHORT_RUN_SETTINGS)
    count_exprs = ", ".join(
        f"max(violence_count) FILTER (window_days = {n})" for n in (7, 30, 90)
    )
    connection = connect_duckdb(medium_tables)
    expected = connection.sql(f"""
        WITH panel AS ({BUILD_PANEL_SQL}),
        shown AS (
            SELECT *, 'test' AS split FROM panel WHERE {TARGET} IS NOT NULL
            QUALIFY dense_rank() OVER (ORDER BY week) > 4 * count(DISTINCT week) OVER () // 5
            UNION ALL SELECT *, 'forecast' FROM panel QUALIFY week = max(week) OVER ()
        )
        SELECT s.country, admin1, s.week, split, {count_exprs}, {TARGET}
        FROM shown s JOIN ({BACKFILL_SIGNAL_HISTORY_SQL}) h
          ON h.country = {normalize_whitespace("s.country")} AND h.week = s.week
        GROUP BY ALL
    """)
    assert_rows_equal(df.select(df.columns[:-2]), expected.fetchall())
    test_pdf = df.where("split = 'test'").toPandas()
    assert mean_f1(test_pdf[TARGET], test_pdf.predicted_severity) >= 0.45
    assert compute_roc_auc(test_pdf[TARGET] == 3, test_pdf.high_risk_probability) >= 0.8


def test_feature_importance_ranks_all_features(spark, odd_tables):
    ranked = (
        plans.feature_importance(spark, odd_tables, TINY_SETTINGS)
        .orderBy("list_rank")
        .collect()
    )
    assert sorted(row.feature for row in ranked) == sorted(ALL_FEATURES)
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    assert [row.is_top_10 for row in ranked] == [True] * 10 + [False]


def test_baseline_plus_contributions_equals_predicted_confidence(spark, odd_tables):
    attributions_by_key = defaultdict(list)
    for row in plans.explain_forecasts(spark, odd_tables, TINY_SETTINGS).collect():
        attributions_by_key[row[:3]].append(row)
    connection = connect_duckdb(odd_tables)
    scoring_rows = connection.sql(SCORING_FEATURES_SQL).fetchall()
    assert attributions_by_key.keys() == {row[:3] for row in scoring_rows}
    for first, *others in attributions_by_key.values():
        total_contribution = first.contribution + sum(
            row.contribution for row in others
        )
        assert len(others) == 10
        assert first.typical_probability + total_contribution == pytest.approx(
            first.predicted_confidence
        )
