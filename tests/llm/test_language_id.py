"""Tests for language identification using rank-order n-gram profiles."""

import zlib

import pytest

from region_risk.llm.language_id import identify_languages, fit_language_profiles
from region_risk.llm.queries import document_languages
from tests.comparing import assert_rows_equal
from tests.llm.made_up import DOCS_SCHEMA, make_text

LABELLED_SCHEMA = "lang string, text string"


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    rows = document_languages(spark, medium_tables).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, table, tmp_path):
    labels = ["hidden" if zlib.crc32(b"%d" % n) % 5 == 0 else "seen" for n in range(30)]
    rows = [(n, make_text(20, n, label), label) for n, label in enumerate(labels)]
    table(f"{DOCS_SCHEMA}, lang string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"seen"}


def test_score_is_one_minus_normalized_out_of_place_distance(table):
    # N-grams by rank: [a, " a", b] for the language, [b, a] for doc 1 and [b, " b"] for doc 2.
    profiles = fit_language_profiles(
        table(LABELLED_SCHEMA, [("x", "a ab ab ab b aca")]), length=3
    )
    docs = table(DOCS_SCHEMA, [(1, "bbbaa"), (2, "B, bab")])
    scores = identify_languages(docs, profiles, document_length=2).select(
        "doc_id", "score"
    )
    assert_rows_equal(scores, [(1, 1 - (2 + 1) / (2 * 3)), (2, 1 - (2 + 3) / (2 * 3))])


def test_language_id_handles_edge_cases(table):
    first_text = make_text(300, 1, "abcde")
    second_text = make_text(300, 2, "vwxyz")
    training_rows = [
        ("b", first_text),
        ("a", first_text),
        ("c", second_text),
        (None, second_text),
        ("d", None),
        ("e", "1"),
    ]
    profiles = fit_language_profiles(table(LABELLED_SCHEMA, training_rows))
    assert profiles.languages == ["a", "b", "c"]
    cases = [
        (1, None, "und", True),
        (2, "", "und", True),
        (3, "12 + 3 !", "und", True),
        (4, make_text(30, 3, "ABCDE"), "a", False),
        (4, make_text(30, 3, "ABCDE"), "a", False),
        (None, make_text(30, 4, "αβγδ"), "a", True),
        (
            5,
            f"{make_text(20_000, 5, 'abcde')} {make_text(200_000, 6, 'vwxyz')}",
            "c",
            False,
        ),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, lang_pred int, score string",
        [(*row[:2], 0, "x") for row in cases],
    )
    predictions = identify_languages(docs, profiles)
    assert_rows_equal(
        predictions.select("doc_id", "text", "lang_pred", "rejected"), cases
    )
    assert {row.score for row in predictions.filter("lang_pred = 'und'").collect()} == {
        0.0
    }


def test_text_with_letters_is_not_rejected_without_training_labels(table):
    profiles = fit_language_profiles(table(LABELLED_SCHEMA, []))
    predictions = identify_languages(table(DOCS_SCHEMA, [(1, "word")]), profiles)
    assert_rows_equal(predictions, [(1, "word", "und", 0.0, False)])


def test_raises_when_labels_exceed_max_languages(table):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            table(LABELLED_SCHEMA, [(label, "word") for label in "abc"]),
            max_languages=2,
        )
