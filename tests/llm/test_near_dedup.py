"""Tests for min-max hashing, connected components and near-duplicate document detection."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from region_risk.llm import sieve
from region_risk.llm.components import EDGE_SCHEMA, connected_components
from region_risk.llm.minmax_hash import Banding, SimilarityConfig, compute_signatures
from region_risk.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from region_risk.llm.queries import document_duplicates
from region_risk.llm.words import Words
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    DOCS_SCHEMA,
    components,
    replace_words,
    split_words,
    make_text,
    shingle_set,
    find_similarity_components,
    words,
)


def brute_force_dedup(texts):
    component_ids = find_similarity_components(texts)
    return [
        (n, len(shingle_set(texts[n])), component_ids[n], component_ids[n] == n)
        for n in texts
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("aAbé \t\n\x0b\x00\xa0", max_size=60), max_size=6))
def test_word_and_shingle_hashes_are_consistent_and_collision_free(texts):
    array = pa.array(texts, pa.string())
    expected = [word for text in texts for word in split_words(text)]
    hashes = Words.of(array).hashes.tolist()
    assert len(hashes) == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
    _, offsets = SimilarityConfig().shingle_sets(array)
    assert np.diff(offsets).tolist() == [len(shingle_set(text)) for text in texts]


def test_minmax_hash_estimates_jaccard_without_bias_or_extra_variance():
    n_pairs, n_permutations = 4000, 32
    universe = np.random.default_rng(1).integers(0, 2**64, (n_pairs, 8), np.uint64)
    offsets = 6 * np.arange(n_pairs + 1)
    sides = universe[:, :6], universe[:, 2:]
    left, right = (
        compute_signatures(side.ravel(), offsets, n_permutations) for side in sides
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.5 * 0.5 / (2 * n_permutations)


def test_tuning_selects_strictest_banding_that_meets_target_recall():
    assert Banding.tuned(0.75, 1e-6, 256) == Banding(bands=51, rows=5)
    assert Banding.tuned(1.0, 1e-6, 16) == Banding(bands=1, rows=16)
    with pytest.raises(ValueError):
        Banding.tuned(0.1, 1e-9, 8)


def test_connected_components_merges_across_small_blocks(table):
    rng = random.Random(3)
    chain = rng.sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (7, 7),
        (-2, 1),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    rng.shuffle(edges)
    actual = connected_components(
        table(EDGE_SCHEMA, edges * 2).repartition(8), links_per_block=90
    )
    assert_rows_equal(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.mark.parametrize("bitmap_words, most_likely", [(2**20, 1001), (1, 3000)])
def test_bitmap_prefilter_has_no_false_negatives_even_when_saturated(
    spark, table, monkeypatch, bitmap_words, most_likely
):
    monkeypatch.setattr(sieve, "_BITMAP_WORDS", bitmap_words)
    df = table("id int", [(None,), *((n,) for n in range(3000))])
    splits = sieve.bitmap_prefilter(df, spark.range(0, 3000, 3), "id")
    candidate_ids, unmatched_ids = (
        {row.id for row in split.collect()} for split in splits
    )
    assert candidate_ids >= set(range(0, 3000, 3)) and len(candidate_ids) <= most_likely
    assert (
        candidate_ids.isdisjoint(unmatched_ids)
        and len(candidate_ids | unmatched_ids) == 3001
        and None in unmatched_ids
    )


def test_near_dedup_matches_brute_force_on_sample_documents(spark, small_tables):
    docs = pq.read_table(f"{small_tables}/documents.parquet").to_pydict()
    expected = brute_force_dedup(dict(zip(docs["doc_id"], docs["text"])))
    assert not all(kept for *_, kept in expected)
    assert_rows_equal(document_duplicates(spark, small_tables), expected)


def test_splitting_skewed_buckets_into_blocks_preserves_components(table):
    base = make_text(120, "base")
    shared_prefix = make_text(80, "common")
    edit_chain = [make_text(150, "drift")]
    for step in range(25):
        edit_chain.append(replace_words(edit_chain[-1], 3, step))
    outliers = [replace_words(base, 7, f"stray {n}") for n in range(20)]
    texts = [
        *[base] * 30,
        *(replace_words(base, 1 + n % 8, n) for n in range(90)),
        *outliers,
        *(replace_words(outlier, 1, outlier) for outlier in outliers),
        *(f"{shared_prefix} {make_text(5 + n, n)}" for n in range(50)),
        *edit_chain,
    ]
    random.Random(5).shuffle(texts)
    texts = dict(enumerate(texts))
    actual = find_near_duplicates(
        table(DOCS_SCHEMA, texts.items()), block_shingles=4000
    )
    assert_rows_equal(actual, brute_force_dedup(texts))


def test_near_dedup_handles_edge_cases_and_threshold_boundary(table):
    long_text = make_text(60_000, "long")
    line_words = words(12, "line")
    rows = [
        (1, None),
        (2, None),
        (3, " \n\t"),
        (4, "Two  Words"),
        (5, "two\nwords"),
        (6, "É"),
        (7, "é"),
        (8, " ".join(line_words)),
        (9, " ".join(line_words[:10])),
        (10, " ".join(line_words[3:])),
        (11, long_text),
        (12, f"{long_text} end"),
        (13, f"{long_text[:200_000]} {make_text(30_000, 'tail')}"),
        (14, "said twice"),
        (14, "said twice"),
        (None, "two words"),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, kept string, item int", [(*row, "other", 0) for row in rows]
    )
    actual = find_near_duplicates(docs)
    duplicate_of = {5: 4, 9: 8, 12: 11}
    expected = [
        (n, len(shingle_set(text)), duplicate_of.get(n, n), n not in duplicate_of)
        for n, text in rows
    ]
    assert_rows_equal(actual, expected)
    deduplicated_rows = [
        (*row, "other", 0) for row in set(rows) if row[0] not in duplicate_of
    ]
    assert_rows_equal(drop_near_duplicates(docs), deduplicated_rows)
