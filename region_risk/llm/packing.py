"""Pack documents into full training sequences with balanced compute cost.

Attention is masked at document boundaries, so a sequence with one long document costs more than one
with many short documents, and a training step waits for its most expensive sequence. Documents are
therefore processed longest first, and each is assigned to the lowest-cost sequence it fits in.
"""

import math
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
)
from tokenizers.models import BPE

from region_risk.llm.arrays import Batches, releasing_memory, split_batches
from region_risk.llm.bpe import CHAR_TO_BYTE, ID_BYTES, Encoder, read_tokenizer_file

# Low bits of a sequence id that hold its index in the partition; the high bits are the partition id.
_SEQUENCE_BITS = 33
_PIECES_PER_BATCH = 256
_BYTE_TO_CHAR = "".join(sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get))
_NUMERIC_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_PIECE_SCHEMA = ", ".join(
    [*(f"`{name}` bigint" for name in _NUMERIC_COLUMNS), "token_ids binary"]
)


class DocumentChunk(NamedTuple):
    """A contiguous span of tokens from one of the documents being packed."""

    document: int
    start: int
    length: int


@dataclass(frozen=True)
class PackingConfig:
    """Parameters for sequence packing.

    ``attention_weight`` is the cost of a token pair relative to a single token, about 1 / 12d for a
    causal transformer of width d. A task packs ``window_tokens`` tokens at a time, which bounds its
    memory use. Each window produces less than one sequence's worth of padding.
    """

    capacity: int = 2048
    end_id: int = 1
    attention_weight: float = 1 / (12 * 1024)
    window_tokens: int = 2**22

    def cost(self, length: int) -> float:
        """Estimate a chunk's training cost: linear in length plus a quadratic attention term."""
        return length + self.attention_weight * length * length

    def assign(self, lengths: Sequence[int]) -> list[list[DocumentChunk]]:
        """Pack documents of the given lengths into the fewest sequences, as lists of chunks.

        A document that fits in no sequence is split: it fills the sequence with the most free
        space, and the remainder is requeued.
        """
        sequences = [[] for _ in range(math.ceil(sum(lengths) / self.capacity))]
        pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
        heapify(pending)
        # Lengths never increase, so sequences move from ``space_heap`` to ``cost_heap`` once the
        # current document fits in them.
        cost_heap = []
        space_heap = [
            (-self.capacity, 0.0, seq_idx) for seq_idx in range(len(sequences))
        ]
        while pending:
            neg_size, doc_idx, start = heappop(pending)
            length = -neg_size
            while space_heap and (-space_heap[0][0] >= length or not cost_heap):
                neg_size, cost, seq_idx = heappop(space_heap)
                heappush(cost_heap, (cost, seq_idx, -neg_size))
            cost, seq_idx, free_space = heappop(cost_heap)
            chunk_length = min(length, free_space)
            sequences[seq_idx].append(DocumentChunk(doc_idx, start, chunk_length))
            if chunk_length < length:
                heappush(
                    pending, (chunk_length - length, doc_idx, start + chunk_length)
                )
            if chunk_length < free_space:
                heappush(
                    space_heap,
                    (
                        chunk_length - free_space,
                        cost + self.cost(chunk_length),
                        seq_idx,
                    ),
                )
        return sequences


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the tokens into sequences.

    Returns one row per chunk: its ``doc_id``, its ``start`` within the document's ``doc_tokens``
    tokens, its ``length`` and binary ``token_ids``, and its ``offset`` in sequence ``sequence_id``.
    Every token belongs to exactly one chunk, and a sequence's chunks are contiguous from offset 0.
    Sequence ids are unique but not consecutive. There is no shuffle: each partition packs its own
    documents, so a retried task recomputes only whole sequences.

    A null or empty text yields only the end token, and a long text spans as many sequences as
    needed. Documents of equal length keep their input order. Every row is packed, even if its id is
    null or duplicated. Other columns are not read.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        spark_partition_id().alias("partition"),
    )
    vocab, merges, special_ids = read_tokenizer_file(tokenizer_path)
    merger = _CompiledMerger(BPE(vocab, merges, cache_capacity=0), special_ids)
    return texts.mapInArrow(partial(_pack_partition, merger, packing), _PIECE_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return each sequence's ``token_ids`` (padded with ``end_id``), ``piece_lengths`` and ``cost``."""
    sorted_chunks = sort_array(collect_list(F.struct("offset", "length", "token_ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum(packing.cost(col("length"))).alias("cost")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        token_ids, ID_BYTES * packing.capacity, lit(struct.pack("<I", packing.end_id))
    )
    lengths = col("pieces.length").alias("piece_lengths")
    return sequences.select("sequence_id", padded.alias("token_ids"), lengths, "cost")


class _CompiledMerger(NamedTuple):
    """Applies BPE merges to words using the ``tokenizers`` library."""

    model: BPE
    special_ids: dict[bytes, int]

    def merged(self, word: bytes) -> list[int]:
        characters = word.decode("latin-1").translate(_BYTE_TO_CHAR)
        return [token.id for token in self.model.tokenize(characters)]


@releasing_memory
def _pack_partition(
    merger: _CompiledMerger, packing: PackingConfig, batches: Batches
) -> Batches:
    row_type = pa.struct(
        {name: pa.int64() for name in _NUMERIC_COLUMNS} | {"token_ids": pa.binary()}
    )
    for rows in batched(
        _iter_piece_rows(Encoder(merger), packing, batches), _PIECES_PER_BATCH
    ):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _iter_piece_rows(
    encoder: Encoder, packing: PackingConfig, batches: Batches
) -> Iterator[tuple]:
    n_sequences = 0
    for partition_id, doc_ids, tokens in _iter_tokenized_windows(
        encoder, packing, batches
    ):
        lengths = [len(ids) // ID_BYTES for ids in tokens]
        for chunks in packing.assign(lengths):
            sequence_id = partition_id << _SEQUENCE_BITS | n_sequences
            offset = 0
            for doc_idx, start, length in chunks:
                ids = tokens[doc_idx][ID_BYTES * start : ID_BYTES * (start + length)]
                yield doc_ids[doc_idx], start, length, lengths[
                    doc_idx
                ], sequence_id, offset, ids
                offset += length
            n_sequences += 1
        tokens.clear()


def _iter_tokenized_windows(
    encoder: Encoder, packing: PackingConfig, batches: Batches
) -> Iterator[tuple]:
    """Yield the partition id, document ids and ``end_id``-terminated tokens for each window."""
    end_token = struct.pack("<I", packing.end_id)
    partition_id = 0
    doc_ids = []
    tokens = []
    n_tokens = 0
    for batch in split_batches(batches, "text"):
        partition_id = batch["partition"][0].as_py()
        encoded = encoder.encode(batch["text"]).to_pylist()
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            doc_ids.append(doc_id)
            tokens.append(ids + end_token)
            n_tokens += len(ids) // ID_BYTES + 1
            if n_tokens >= packing.window_tokens:
                yield partition_id, doc_ids, tokens
                doc_ids, tokens, n_tokens = [], [], 0
    if tokens:
        yield partition_id, doc_ids, tokens
