"""Tests for embedding nearest-neighbour search and deduplication, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from region_risk.llm.arrays import matrix_to_list_array
from region_risk.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    find_near_duplicate_embeddings,
)
from region_risk.llm.kmeans_tree import KMeansTree
from region_risk.llm.neighbours import SearchConfig, nearest_neighbours
from region_risk.llm.quantisation import Quantiser, learn_rotation
from region_risk.llm.queries import embedding_neighbours
from region_risk.llm.vectors import l2_normalize
from tests.comparing import assert_rows_equal
from tests.llm.made_up import components

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, 0.0, 0.0],
]


def make_clustered_vectors(n_rows, n_centres, spread, seed, dimension=64):
    rng = np.random.default_rng(seed)
    centres = l2_normalize(rng.normal(size=(n_centres, dimension)))
    noise = l2_normalize(rng.normal(size=(n_rows, dimension)))
    return l2_normalize(rng.choice(centres, n_rows) + spread * noise)


def recall(neighbours, vectors, query_ids):
    """Return recall@5 against exact search, after validating the scores and rank order."""
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    n_hits = 0
    np.fill_diagonal(cosines, -2)
    assert {row.query_id for row in neighbours} == set(query_ids)
    for query_id in query_ids:
        rows = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert all(
            abs(row.score - cosines[query_id, row.vec_id]) < 1e-12 for row in rows
        )
        exact_ids = np.argsort(-cosines[query_id].round(12), kind="stable")[:5]
        n_hits += len({row.vec_id for row in rows} & set(exact_ids))
    return n_hits / (5 * len(query_ids))


def test_neighbour_recall_on_sample_embeddings(spark, medium_tables):
    embeddings = pq.read_table(f"{medium_tables}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    neighbours = embedding_neighbours(spark, medium_tables).collect()
    assert recall(neighbours, vectors, range(0, len(vectors), 50)) >= 0.9


def test_neighbour_recall_with_sampled_fit_and_skewed_leaf(table):
    vectors = make_clustered_vectors(3000, 40, 1.2, seed=1)
    vectors[::3] = vectors[0]
    embeddings = table(
        VECTORS_SCHEMA, [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    )
    config = SearchConfig(
        leaf_rows=20, fit_rows=1000, calibration_queries=100, block_rows=150
    )
    neighbours = nearest_neighbours(
        embeddings.filter("vec_id % 5 = 0"), embeddings, config
    ).collect()
    skewed_rows = [row for row in neighbours if row.query_id % 3 == 0]
    assert recall(skewed_rows, vectors, range(0, 3000, 15)) == 1
    other_rows = [row for row in neighbours if row.query_id % 3]
    assert recall(other_rows, vectors, [n for n in range(0, 3000, 5) if n % 3]) >= 0.9


def test_best_bin_first_starts_at_assigned_leaf_and_visits_each_leaf_once():
    vectors = make_clustered_vectors(2000, 30, 0.5, seed=2)
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=30, seed=1)
    leaves = tree.leaf_of(vectors)
    assert any(tree.children[child] for child in tree.children[0])
    for vector, leaf in zip(vectors[:50], leaves):
        order = list(tree.best_bins_first(vector))
        assert order[0] == leaf
        assert sorted(order) == [
            node for node, children in enumerate(tree.children) if not children
        ]


def test_nearest_neighbours_handles_small_input_and_edge_cases(table):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, 1e-200]),
        *[(4, [3e200, 4e200])] * 2,
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, start=10)]
    embeddings = table(
        f"{VECTORS_SCHEMA}, score int, leaf int", [(*row, None, 0, 0) for row in rows]
    )
    actual = nearest_neighbours(
        embeddings.filter("vec_id = 1 OR vec_id >= 10"), embeddings
    )
    assert_rows_equal(actual, [(1, 1, 4, 0.6), (1, 2, 2, 0.0), (1, 3, 3, 0.0)])
    single_row_df = embeddings.filter("vec_id = 1")
    assert nearest_neighbours(single_row_df, single_row_df).count() == 0


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(3)
    points = make_clustered_vectors(2000, 12, 0.3, seed=3, dimension=16) * 4
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    learned_rotation = learn_rotation(points, rng)

    def quantisation_error(rotation):
        return ((np.sign(points @ rotation) - points @ rotation) ** 2).mean()

    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(16))
    assert quantisation_error(learned_rotation) < 0.7 * quantisation_error(
        random_rotation
    )


def test_code_bits_are_balanced_for_uncentred_vectors():
    vectors = make_clustered_vectors(4000, 1, 2.0, seed=4)
    quantiser = Quantiser.fit(vectors, cosine=0.93, recall=0.999, key_bits=10, seed=1)
    bits = quantiser.codes(vectors)[:, :, None] >> np.arange(10) & 1
    assert quantiser.key_bits == 10 and np.abs(bits.mean(axis=0) - 0.5).max() < 0.05


def test_edges_and_components_match_brute_force_in_skewed_buckets(table):
    dense_cluster = make_clustered_vectors(500, 1, 0.2, seed=5)
    small_clusters = make_clustered_vectors(900, 400, 0.27, seed=6)
    vectors = np.concatenate(
        [
            dense_cluster,
            small_clusters,
            dense_cluster[:40],
            2 * dense_cluster[:5],
            [small_clusters[0]] * 100,
        ]
    )
    labels = np.arange(len(vectors)) % 7 // 5
    rows = [(n, vector.tolist(), int(labels[n])) for n, vector in enumerate(vectors)]
    actual = find_near_duplicate_embeddings(
        table(VECTORS_SCHEMA, rows), EmbeddingDedupConfig(block_rows=60)
    )
    actual = sorted(actual.collect())

    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    adjacency = (
        (cosines >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    assert (adjacency & (cosines < 0.94)).sum() > 200
    component_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    missed_edges = adjacency.sum(axis=1) - [row.n_links for row in actual]
    assert missed_edges.min() == 0 and missed_edges.sum() <= 0.001 * adjacency.sum()
    assert sum(row.component_id != component_ids[row.vec_id] for row in actual) <= 2
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(spark):
    vectors = np.concatenate(
        [
            make_clustered_vectors(30_000, 1, 0.1, seed=7),
            make_clustered_vectors(300, 300, 9, seed=8),
        ]
    )
    columns = {
        "vec_id": range(len(vectors)),
        "embedding": matrix_to_list_array(vectors),
    }
    embeddings = spark.createDataFrame(pa.table(columns)).withColumn(
        "label", lit("any")
    )
    group_counts = (
        find_near_duplicate_embeddings(embeddings)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert_rows_equal(
        group_counts, [(29_999, 0, 30_000), *((0, n, 1) for n in range(30_000, 30_300))]
    )


def test_embedding_dedup_handles_small_input_and_edge_cases(table):
    def unit_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    cases = [
        ((1, unit_vector(0), 1), (1, 1, True)),
        ((2, unit_vector(21), 1), (3, 1, False)),
        ((3, unit_vector(42), 1), (2, 1, False)),
        ((3, unit_vector(42), 1), (2, 1, False)),
        ((4, unit_vector(42), 1), (2, 1, False)),
        ((5, unit_vector(64), 1), (0, 5, True)),
        ((6, unit_vector(0), 2), (0, 6, True)),
        ((7, unit_vector(0), None), (0, 7, True)),
        ((8, unit_vector(0), None), (0, 8, True)),
        ((None, unit_vector(0), 1), (0, None, True)),
        *(
            ((n, vector, 1), (0, n, True))
            for n, vector in enumerate(INVALID_VECTORS * 2, start=10)
        ),
    ]
    embeddings = table(
        f"{VECTORS_SCHEMA}, kept int, code int", [(*row, 0, 0) for row, _ in cases]
    )
    expected = [(row[0], *result) for row, result in cases]
    assert_rows_equal(find_near_duplicate_embeddings(embeddings), expected)
