"""Tests for BPE encoding, decoding and sequence packing."""

import hashlib
import json
import random
import struct
import zlib
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from region_risk.llm import bpe
from region_risk.llm.packing import (
    PackingConfig,
    DocumentChunk,
    assemble_sequences,
    pack_documents,
)
from region_risk.llm.queries import packed_documents, tokenized_documents
from region_risk.llm.tables import tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.made_up import DOCS_SCHEMA, make_text

FRAGMENTS = [*" \n\t\r\xa0 　\x85\x1c\x00'sdA1.é漢🙂́", "'ll", "<|endoftext|>", "<|"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  <|endoftext|>b",
    "it's  \n\n 42€",
    "z" * 30_000,
    make_text(9000, 1),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(tokenizer_path())


@pytest.fixture(scope="module")
def documents(small_tables, tmp_path_factory):
    """Write the sample and edge-case documents, and return their directory and texts by ID."""
    texts = (
        pq.read_table(f"{small_tables}/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )
    data_dir = tmp_path_factory.mktemp("documents")
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "token_ids": texts,
        "start": texts,
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    return str(data_dir), dict(enumerate(texts))


def encode_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=8)
)
def test_encode_matches_reference_tokenizer(library, vocabulary, texts):
    encoded = bpe.Encoder(vocabulary).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        pack_ids(encode_reference(library, text)) for text in texts
    ]


def test_tokenized_documents_match_reference_and_round_trip(spark, library, documents):
    data_dir, texts = documents

    def get_token_count_and_digests(text):
        ids = encode_reference(library, text)
        contents = pack_ids(ids), (text or "").encode()
        return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)

    expected = [
        (doc_id, *get_token_count_and_digests(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(tokenized_documents(spark, data_dir), expected)


def test_decode_matches_reference_tokenizer(table, library, vocabulary):
    rng = random.Random(2)
    id_lists = [[*rng.choices(range(400), k=30), 50_256, 70_000] for _ in range(50)]
    df = table("ids binary", [(None,), *((pack_ids(ids),) for ids in id_lists)])
    expected = [
        ("",),
        *((library.decode(ids, skip_special_tokens=False),) for ids in id_lists),
    ]
    assert_rows_equal(df.select(bpe.decode(col("ids"), vocabulary)), expected)


def test_rejects_unsupported_tokenizer(library, tmp_path):
    path = tmp_path / "lowering.json"
    path.write_text(
        json.dumps(json.loads(library.to_str()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="not a plain"):
        bpe.Vocabulary.load(str(path))


def test_assigns_document_to_lowest_cost_sequence_with_capacity():
    # After packing [6] and [4, 3], the second sequence has more tokens but costs less (32 vs 42).
    sequences = PackingConfig(capacity=10, attention_weight=1).assign([3, 6, 2, 4])
    assert sequences == [
        [DocumentChunk(1, 0, 6)],
        [DocumentChunk(3, 0, 4), DocumentChunk(0, 0, 3), DocumentChunk(2, 0, 2)],
    ]


def test_splits_document_only_when_no_sequence_has_capacity():
    sequences = PackingConfig(capacity=10).assign([7, 7, 6])
    assert sequences == [
        [DocumentChunk(0, 0, 7), DocumentChunk(2, 0, 3)],
        [DocumentChunk(1, 0, 7), DocumentChunk(2, 3, 3)],
    ]


def test_packs_every_token_exactly_once_without_gaps(spark, library, documents):
    data_dir, texts = documents
    chunks = packed_documents(spark, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == set(texts)
    for doc_id, doc_chunks in groupby(sorted(chunks), lambda chunk: chunk.doc_id):
        ids = [*encode_reference(library, texts[doc_id]), 1]
        position = 0
        for chunk in doc_chunks:
            checksum = zlib.crc32(pack_ids(ids[position : position + chunk.length]))
            assert (chunk.start, chunk.ids_crc32, chunk.doc_tokens) == (
                position,
                checksum,
                len(ids),
            )
            position += chunk.length
        assert position == len(ids)

    sequence_lengths = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.length > 0 and chunk.offset == sequence_lengths.get(
            chunk.sequence_id, 0
        )
        sequence_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert max(sequence_lengths.values()) == 2048
    assert 2048 * len(sequence_lengths) - sum(sequence_lengths.values()) < 2048


def test_sequence_ids_are_unique_across_partitions_and_windows(table, library):
    rows = [(None, "a b c"), (1, None), *[(2, make_text(9, 2))] * 40]
    config = PackingConfig(capacity=16, window_tokens=100)
    chunks = pack_documents(
        table(DOCS_SCHEMA, rows).repartition(3), tokenizer_path(), config
    )
    sequences = assemble_sequences(chunks, config).collect()
    assert all(
        len(row.token_ids) == 4 * 16 >= 4 * sum(row.piece_lengths) for row in sequences
    )
    unpadded_ids = [
        struct.unpack("<16I", row.token_ids)[: sum(row.piece_lengths)]
        for row in sequences
    ]
    expected = [
        token for _, text in rows for token in [*encode_reference(library, text), 1]
    ]
    assert sorted(token for ids in unpadded_ids for token in ids) == sorted(expected)
