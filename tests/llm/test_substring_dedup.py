"""Tests for removing duplicate paragraphs and passages across documents."""

import pyarrow.parquet as pq
import pytest

from region_risk.llm.queries import documents_without_repeats
from region_risk.llm.substring_dedup import remove_duplicate_spans
from tests.building import make_table
from tests.llm.made_up import (
    DOCS_SCHEMA,
    replace_words,
    split_words,
    make_text,
    find_similarity_components,
)

PARAGRAPH = make_text(120, "paragraph")
PASSAGE = make_text(50, "passage")
SHORT = make_text(49, "short")
SHORT_LINES = "\n".join(make_text(10, f"verse {n}") for n in range(6))
UNIQUE_TEXTS = [make_text(60, f"own {n}") for n in range(8)]
LONG_TEXT = make_text(50_000, "long")

# Case name -> (doc_id, input text, expected text after deduplication).
CASES = {
    "the first holder keeps all": (
        1,
        *[f"{PARAGRAPH}\n{UNIQUE_TEXTS[0]} {PASSAGE}\n{SHORT}\n{SHORT_LINES}"] * 2,
    ),
    "a copied paragraph": (2, f"Before.\n{PARAGRAPH}\nAfter.", "Before.\nAfter."),
    "an edited paragraph": (3, f"{replace_words(PARAGRAPH, 3, 1)}\nÉté.", "Été."),
    "a passage inside a paragraph": (
        4,
        f"é {UNIQUE_TEXTS[1]} {PASSAGE.upper()} {UNIQUE_TEXTS[2]}",
        f"é {UNIQUE_TEXTS[1]} {UNIQUE_TEXTS[2]}",
    ),
    "a passage that ends a line": (
        5,
        f"{UNIQUE_TEXTS[3]} {PASSAGE}\n\nNext",
        f"{UNIQUE_TEXTS[3]}\n\nNext",
    ),
    "a passage of short lines": (6, f"Poem:\n{SHORT_LINES}", "Poem:"),
    "one word too few": (7, *[f"{UNIQUE_TEXTS[4]}  {SHORT}\tx "] * 2),
    "nothing but a repeat": (8, PARAGRAPH, ""),
    "a text that repeats itself": (9, *[f"{UNIQUE_TEXTS[5]}\n{UNIQUE_TEXTS[5]}"] * 2),
    "a null text": (10, None, None),
    "an empty text": (11, "", ""),
    "a row without an id": (None, PARAGRAPH, PARAGRAPH),
    "a repeated row": (12, UNIQUE_TEXTS[6], UNIQUE_TEXTS[6]),
    "its twin": (12, UNIQUE_TEXTS[6], UNIQUE_TEXTS[6]),
    "another text under that id": (
        12,
        f"{UNIQUE_TEXTS[7]}\n{PARAGRAPH}",
        UNIQUE_TEXTS[7],
    ),
    "the end of a long text": (13, f"{LONG_TEXT} {PASSAGE} end", f"{LONG_TEXT} end"),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [
        (doc_id, text, name, "other", "other")
        for name, (doc_id, text, _) in CASES.items()
    ]
    docs = make_table(
        spark, f"{DOCS_SCHEMA}, cuts string, version string, removed_spans string", rows
    )
    return {row.cuts: row for row in remove_duplicate_spans(docs).collect()}


@pytest.mark.parametrize("name", CASES)
def test_removes_duplicate_spans(cleaned, name):
    _, text, expected = CASES[name]
    assert (cleaned[name].text, cleaned[name].version) == (expected, "other")
    assert cleaned[name].n_removed_words == len(split_words(text)) - len(
        split_words(expected)
    )


def test_removed_spans_are_code_point_offsets_into_original_text(cleaned):
    name = "a passage inside a paragraph"
    ((start, stop),) = cleaned[name].removed_spans
    assert CASES[name][1][start:stop] == PASSAGE.upper()


def test_substring_dedup_matches_brute_force_on_sample_documents(spark, small_tables):
    docs = (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    texts = dict(zip(docs["doc_id"], docs["text"]))
    lines = {
        (n, line_no): line
        for n in texts
        for line_no, line in enumerate(texts[n].split("\n"))
    }
    canonical_lines = find_similarity_components(
        {k: line for k, line in lines.items() if len(line.split()) >= 50}
    )

    expected, first_doc_by_window = {}, {}
    for doc_id, text in texts.items():
        all_words, in_duplicate_line = split_words(text), []
        for line_no, line in enumerate(text.split("\n")):
            in_duplicate_line += [
                canonical_lines.get((doc_id, line_no), (doc_id,))[0] < doc_id
            ] * len(split_words(line))
        is_removed = in_duplicate_line.copy()
        for window in (
            slice(start, start + 50) for start in range(len(all_words) - 49)
        ):
            if not all(in_duplicate_line[window]):
                if (
                    first_doc_by_window.setdefault(tuple(all_words[window]), doc_id)
                    < doc_id
                ):
                    is_removed[window] = [True] * 50
        expected[doc_id] = [
            word for word, removed in zip(all_words, is_removed) if not removed
        ]

    actual = documents_without_repeats(spark, small_tables).collect()
    assert {row.doc_id: split_words(row.text) for row in actual} == expected
    assert any(row.n_removed_words for row in actual)
    assert all(
        row.text == texts[row.doc_id] for row in actual if not row.n_removed_words
    )
