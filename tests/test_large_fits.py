"""Test partitioning and concurrency when fitting models on large training sets."""

from dataclasses import replace
from functools import partial
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from region_risk.models import binning, boosting, training, validation
from region_risk.models.classifier import Classifier
from region_risk.models.explanation import split_counts
from region_risk.models.training import BoostingSettings, ForestSettings
from region_risk.operators.features import (
    ALL_FEATURES,
    HISTORY_FEATURES,
    with_numeric_features,
)
from region_risk.operators.splits import count_rows_per_class, split_by_week
from region_risk.plans.models import training_scoring_skew
from region_risk.schemas import TARGET
from tests.building import make_incident, saturday, signal
from tests.comparing import assert_rows_equal

TINY_SETTINGS = BoostingSettings(iterations=2, max_depth=2, min_rows_per_leaf=1)


@pytest.fixture
def examples(spark):
    """Return a factory for ten weeks of synthetic rows whose band rises with ``total_fatalities``."""

    def make_examples(n_rows):
        fatalities = pmod(xxhash64("id"), lit(100))
        df = spark.range(n_rows).select(
            lit("Norland").alias("country"),
            floor(col("id") / 10).cast("string").alias("admin1"),
            date_add(lit(saturday(0)), (col("id") % 10 * 7).cast("int")).alias("week"),
            fatalities.cast("double").alias("total_fatalities"),
            (col("id") % 3).cast("double").alias("total_events"),
            when(fatalities < 50, 0)
            .when(fatalities < 75, 1)
            .otherwise(3)
            .alias(TARGET),
        )
        return with_numeric_features(df, ALL_FEATURES)

    return make_examples


@pytest.fixture
def overlaps(monkeypatch):
    """Record the number of concurrent fits as each ensemble fit starts, including that fit."""
    original_fit = Estimator.fit
    active_uids = set()
    concurrency_counts = []

    def fit_and_record_concurrency(estimator, df):
        active_uids.add(estimator.uid)
        concurrency_counts.append(len(active_uids))
        model = original_fit(estimator, df)
        active_uids.remove(estimator.uid)
        return model

    monkeypatch.setattr(Estimator, "fit", fit_and_record_concurrency)
    return concurrency_counts


def test_fit_keeps_all_rows_in_few_partitions_of_bounded_size(examples):
    df = examples(400_000)
    weighted_df = training._build_weighted_examples(
        df, HISTORY_FEATURES, TARGET, count_rows_per_class(df)
    )
    assert (weighted_df.rdd.getNumPartitions(), weighted_df.count()) == (12, 400_000)
    assert [training._task_count(10**n) for n in (1, 5, 7, 8)] == [2, 4, 12, 108]


def test_large_folds_fit_sequentially_with_same_predictions(
    examples, overlaps, monkeypatch
):
    concurrent_df = validation.walk_forward(examples(300), TINY_SETTINGS, n_folds=2)
    overlaps.clear()
    monkeypatch.setattr(training, "_MAX_ROWS_AT_ONCE", 100)
    assert_rows_equal(
        validation.walk_forward(examples(300), TINY_SETTINGS, n_folds=2), concurrent_df
    )
    assert overlaps == [1] * 4


def test_bins_are_equal_frequency_and_separate_low_cardinality_values(spark):
    df = spark.range(1000).withColumns(
        {"few": col("id") % 3 - 1, "many": col("id") - 500}
    )
    edges = binning.bin_edges(df, ["few", "many", "absent"], max_bins=4)
    assert edges == {
        "few": [-0.5, 0.5],
        "many": pytest.approx([-250, 0, 250], abs=1),
        "absent": [],
    }


def test_pooling_preserves_total_weight_and_bounds_row_count(examples, monkeypatch):
    monkeypatch.setattr(training, "_FOREST_POOLS", 200)
    for n_rows in (3_000, 30_000):
        df = examples(n_rows)
        edges = binning.bin_edges(df, HISTORY_FEATURES, max_bins=8)
        pooled_df = training._build_pooled_examples(df, edges, count_rows_per_class(df))
        assert 200 <= pooled_df.count() <= 200 + 8 * 3 * 3
        weights = dict(pooled_df.groupBy("label").sum("weight").collect())
        assert weights == pytest.approx(dict.fromkeys([0, 1, 3], n_rows / 3))


def test_pooled_forest_scores_raw_rows_after_reload(
    spark, examples, monkeypatch, tmp_path
):
    monkeypatch.setattr(training, "_FOREST_POOLS", 500)
    monkeypatch.setattr(training, "_TREES_PER_BATCH", 4)
    df = examples(3000)
    feature_names = HISTORY_FEATURES[:2]
    settings = ForestSettings(trees=9)
    model = training.fit_forest(df, feature_names, settings)
    training.fit_forest(df.repartition(7), feature_names, settings).save(
        spark, str(tmp_path)
    )
    loaded_model = Classifier.load(spark, str(tmp_path))
    assert len(loaded_model.bin_edges["total_fatalities"]) == settings.max_bins - 1
    assert [len(batch.trees) for batch in loaded_model.ensembles] == [4, 4, 1]
    assert len({batch.getSeed() for batch in model.ensembles}) == 3
    for (class_probs,) in loaded_model.score(df).select("probabilities").collect():
        assert sum(class_probs) == pytest.approx(1) and class_probs[2] == 0
    predictions_df = validation.predict_holdout(loaded_model, df)
    assert_rows_equal(predictions_df, validation.predict_holdout(model, df))
    assert (
        predictions_df.filter(col("predicted_severity") == col(TARGET)).count()
        >= 0.97 * 3000
    )


def test_large_model_comparison_fits_sequentially(examples, overlaps, monkeypatch):
    monkeypatch.setattr(training, "_MAX_ROWS_AT_ONCE", 100)
    monkeypatch.setattr(training, "_FOREST_POOLS", 100)
    predictions_df = validation.compare_predictors(
        split_by_week(examples(300)), TINY_SETTINGS, ForestSettings(3)
    )
    assert overlaps == [1] * 5 and predictions_df.dropna().count() == 60


def test_large_candidates_share_one_checkpoint_and_fit_sequentially(
    examples, overlaps, monkeypatch
):
    checkpoint_spy = Mock(wraps=training.checkpointed)
    monkeypatch.setattr(training, "checkpointed", checkpoint_spy)
    monkeypatch.setattr(training, "_MAX_ROWS_AT_ONCE", 100)
    trials_df = validation.evaluate_candidates(
        examples(300), [TINY_SETTINGS, replace(TINY_SETTINGS, max_depth=1)]
    )
    assert_rows_equal(
        trials_df.groupBy("candidate", "max_depth").count(), [(1, 2, 60), (2, 1, 60)]
    )
    assert checkpoint_spy.call_count == 1 and overlaps == [1] * 4


def make_noisy_rows(spark, n_rows):
    """Build synthetic rows whose four severity bands are a noisy function of three features."""

    def random_int(salt, upper_bound):
        return pmod(xxhash64("id", lit(salt)), lit(upper_bound))

    fatalities = random_int(1, 900) / 7 - 20
    events = random_int(2, 6)
    exposure = greatest(random_int(3, 900), lit(500))
    risk = fatalities + 9 * events + exposure / 8 + random_int(4, 120)
    df = spark.range(n_rows).select(
        lit("Norland").alias("country"),
        col("id").cast("string").alias("admin1"),
        lit(saturday(0)).alias("week"),
        when(random_int(5, 50) > 0, fatalities).alias("total_fatalities"),
        events.alias("total_events"),
        (exposure - 500).alias("population_exposure"),
        sum((risk > threshold).cast("int") for threshold in (190, 240, 270)).alias(
            TARGET
        ),
    )
    return with_numeric_features(df, HISTORY_FEATURES[3:])


def probabilities(model, df):
    return np.array(model.score(df).orderBy("admin1").select("probabilities").collect())


@pytest.mark.parametrize(
    "n_rows, settings",
    [
        (60_000, BoostingSettings(iterations=5, learning_rate=0.3, max_depth=4)),
        (
            900,
            BoostingSettings(
                iterations=2, max_depth=3, min_rows_per_leaf=40, max_bins=400
            ),
        ),
        (25_000, BoostingSettings(iterations=1, max_depth=2, max_bins=8, seed=7)),
    ],
)
def test_packed_fit_matches_mllib_trees(
    spark, overlaps, monkeypatch, tmp_path, n_rows, settings
):
    df = make_noisy_rows(spark, n_rows)
    mllib_model = training.fit_boosted(df, HISTORY_FEATURES, settings)
    overlaps.clear()
    monkeypatch.setattr(training, "_MAX_UNPACKED_ROWS", 100)
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 3)
    training.fit_boosted(df.repartition(7), HISTORY_FEATURES, settings).save(
        spark, str(tmp_path)
    )
    loaded_model = Classifier.load(spark, str(tmp_path))
    assert not overlaps
    assert (
        np.abs(probabilities(loaded_model, df) - probabilities(mllib_model, df)).max()
        < 1e-9
    )
    assert_rows_equal(
        split_counts(spark, loaded_model), split_counts(spark, mllib_model)
    )


def test_large_fit_packs_all_rows_and_unpersists_rdds(spark, examples, overlaps):
    df = examples(310_000)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    class_counts = count_rows_per_class(df)
    model = training.fit_boosted(df, HISTORY_FEATURES, TINY_SETTINGS)
    assert not overlaps and set(get_cached_rdds()) <= cached_before
    for ensemble, n_rows in zip(
        model.ensembles, [310_000, class_counts[1] + class_counts[3]], strict=True
    ):
        roots = [tree._java_obj.rootNode() for tree in ensemble.trees]
        assert [root.impurityStats().rawCount() for root in roots] == [
            n_rows
        ] * TINY_SETTINGS.iterations
        assert [tree.numNodes for tree in ensemble.trees] == [
            3
        ] * TINY_SETTINGS.iterations
    predictions_df = validation.predict_holdout(model, df)
    assert (
        predictions_df.filter(col("predicted_severity") == col(TARGET)).count()
        == 310_000
    )


def test_packed_fit_matches_mllib_on_training_scoring_skew(
    answer, overlaps, monkeypatch
):
    randrange = Random(1).randrange
    tables = {
        "incidents": [
            make_incident(
                saturday(week), randrange(1, 90), randrange(1 + n // 4), admin1=f"P{n}"
            )
            | {"population_exposure": str(randrange(50))}
            for n in range(300)
            for week in range(7)
        ],
        "signals": [signal(week, saturday(week)) for week in range(7)],
    }
    query = partial(
        training_scoring_skew, boosting=BoostingSettings(iterations=2, max_depth=1)
    )
    expected = answer(query, **tables).collect()
    overlaps.clear()
    monkeypatch.setattr(training, "_MAX_UNPACKED_ROWS", 100)
    assert_rows_equal(answer(query, **tables), expected)
    assert len(expected) == 300 and not overlaps


def test_packed_fit_divides_cores_among_ensembles(spark, monkeypatch):
    grow_spy = Mock(wraps=boosting._grow)
    monkeypatch.setattr(boosting, "_grow", grow_spy)
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(training, "_MAX_UNPACKED_ROWS", 100)
    df = make_noisy_rows(spark, 400).withColumn(TARGET, col("admin1").cast("int") % 4)
    training.fit_boosted(
        df, HISTORY_FEATURES, BoostingSettings(iterations=1, max_depth=1)
    )
    assert sorted(
        call.args[0].getNumPartitions() for call in grow_spy.call_args_list
    ) == [1, 1, 2]


def test_histograms_and_margin_updates_handle_more_than_256_leaves():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 4, (9, 5000), np.uint8)
    margins = rng.normal(size=5000)
    block = boosting._Block(1, 0.5, bins, margins)
    leaves = list(range(1023, 700, -1))
    tree = boosting._Tree(
        {
            node: boosting._Split(node.bit_length() - 1, 1, 1.0)
            for node in range(1, 512)
        },
        {node: [1, 1.0, node] for node in range(1, 1024)},
    )
    leaf_ids = 512 + 2 ** np.arange(8, -1, -1) @ (bins > 1)
    assert np.array_equal(
        boosting._update_margins([(tree, 0.25)], block).margins, margins + leaf_ids / 4
    )
    row_stats = np.stack(
        [np.ones(5000), np.full(5000, 0.5), 2 / (1 + np.exp(2 * margins))]
    )
    bin_mask = bins.T[:, :, None] == np.arange(4)
    expected = [
        np.tensordot(row_stats[:, leaf_ids == n], bin_mask[leaf_ids == n], 1)
        for n in leaves
    ]
    np.testing.assert_allclose(
        boosting._build_histograms(tree, leaves, 4, block), expected, rtol=1e-12
    )
