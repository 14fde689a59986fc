"""Tests for the corpus pipeline stages, and for queries on empty or malformed input."""

import os

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from region_risk.llm import queries
from region_risk.sources.scratch import materialize
from tests.llm.made_up import replace_words, make_text

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "score string, rejected string, others string, pii_kinds string, `a.b` string"
)
SINGLE_TABLE_QUERIES = [
    queries.document_languages,
    queries.archived_pages,
    queries.page_articles,
    queries.tokenized_documents,
    queries.embedding_neighbours,
    queries.embedding_duplicates,
    corpus_pipeline.run,
]


def test_each_stage_processes_output_of_previous_stage(spark, table):
    original = make_text(200, 1)
    passage = make_text(60, 2)
    unique_text = make_text(300, 3)
    # The card number is synthetic test data.
    texts = {
        1: f"{original}\n{passage}",
        2: replace_words(f"{original}\n{passage}", 2, 4),
        3: f"{unique_text} {passage}",
        4: passage,
        5: f"{make_text(80, 5)} 4111111111111111",
        6: "12345 !!!",
        7: make_text(80, 7, "αβγδεζ"),
        8: None,
        9: "",
        10: make_text(30_000, 10),
        None: make_text(80, 11),
    }
    rows = [
        (n, text, None if n == 7 else "xx", None, len(text or ""), *"abcde")
        for n, text in texts.items()
    ]
    docs = table(SCHEMA, [*rows, rows[4]])
    schema, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == schema
        ids_by_stage[name] = sorted(row.doc_id or 0 for row in docs.collect())
    assert ids_by_stage == {
        "language_id": [0, 1, 2, 3, 4, 5, 5, 10],
        "near_dedup": [0, 1, 3, 4, 5, 10],
        "substring_dedup": [0, 1, 3, 5, 10],
        "pii": [0, 1, 3, 5, 10],
    }

    final_docs = {row.doc_id: row for row in docs.collect()}
    assert [tuple(final_docs[n]) for n in (1, 10, None)] == [rows[0], rows[9], rows[10]]
    assert (final_docs[3].text, final_docs[3].n_chars) == (
        unique_text,
        len(unique_text),
    )
    assert final_docs[5].text[:-15] == texts[5][:-15] and final_docs[5].text != texts[5]
    chunks = corpus_pipeline.pack_sequences(spark, docs, "unused").collect()
    assert {chunk.doc_id for chunk in chunks} == set(final_docs)


@pytest.mark.parametrize("query", SINGLE_TABLE_QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, small_tables, tmp_path, query):
    for name in ("documents.parquet", "pages.parquet", "embeddings.parquet"):
        empty_table = pq.read_schema(os.path.join(small_tables, name)).empty_table()
        pq.write_table(empty_table, tmp_path / name)
    assert query(spark, str(tmp_path)).collect() == []


def test_queries_tolerate_invalid_utf8(spark, table, tmp_path):
    # The bytes are deliberately invalid UTF-8.
    raw_df = table(
        "doc_id bigint, raw binary", [(n, b"caf\xe9 au lait") for n in (1, 2, 3)]
    )
    text_df = raw_df.selectExpr(
        "*", "doc_id AS page_id", "'xx' AS lang", "string(raw) AS text"
    )
    for name in ("documents.parquet", "pages.parquet"):
        text_df.selectExpr("*", "text AS html", "'' AS url").write.parquet(
            str(tmp_path / name)
        )
    assert queries.document_languages(spark, str(tmp_path)).first().lang_pred == "xx"
    assert (
        queries.page_articles(spark, str(tmp_path)).first().text == "caf\ufffd au lait"
    )
    assert queries.archived_pages(spark, str(tmp_path)).first().payload_bytes == 12
    assert queries.tokenized_documents(spark, str(tmp_path)).first().n_tokens > 0
