"""Byte-level BPE: encoding by a priority queue of merges, and decoding by concatenation.

Token ids travel as binary values of little-endian unsigned 32-bit integers, the form in which
training loaders map them into memory.
"""

import json
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from region_risk.llm.arrays import to_binary_array, slice_by_bytes, flatten_binary
from region_risk.llm.slot_cache import SlotCache

ID_BYTES = 4

# A merge is one number, its rank above the id that it makes, so that merges compare by rank.
_ID_BITS = 32
_MAX_CACHED_CHUNKS = 500_000

# The bytes that a vocabulary file writes as the Latin-1 character of the same number. The others
# are written as the characters from U+0100 on, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}))
}


class WordMerger(Protocol):
    """What an `Encoder` needs of a tokenizer."""

    special_ids: dict[bytes, int]

    def merged(self, word: bytes) -> list[int]:
        """The token ids of one word."""


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    strings: list[bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], int]
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """The vocabulary in a tokenizer file."""
        ids, pairs, special_ids = read_tokenizer_file(path)
        special = {token_id: string for string, token_id in special_ids.items()}
        strings = special | {
            token_id: bytes(map(CHAR_TO_BYTE.__getitem__, token))
            for token, token_id in ids.items()
            if token_id not in special
        }
        merges = {
            (ids[left], ids[right]): rank << _ID_BITS | ids[left + right]
            for rank, (left, right) in enumerate(pairs, start=1)
        }
        return cls(
            strings=[
                strings.get(token_id, b"") for token_id in range(max(strings) + 1)
            ],
            byte_ids=[
                ids[character]
                for character in sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
            ],
            merges=merges,
            special_ids=special_ids,
        )

    def merged(self, word: bytes) -> list[int]:
        """The ids of one word: its bytes, merged by lowest rank first and then from the left.

        The symbols form a doubly linked list, and possible merges wait in a priority queue. An
        entry whose symbols have changed since is skipped, so a word of n bytes costs n log n.
        """
        merge_of = self.merges.get
        id_mask = (1 << _ID_BITS) - 1
        # The final None stands both after the last symbol and, as position -1, before the first.
        symbols = [*map(self.byte_ids.__getitem__, word), None]
        before = [*range(-1, len(word))]
        after = [*range(1, len(word) + 1)]
        queue = [
            (merge, at)
            for at, merge in enumerate(map(merge_of, pairwise(symbols)))
            if merge
        ]
        heapify(queue)
        while queue:
            merge, left = heappop(queue)
            right = after[left]
            if merge_of((symbols[left], symbols[right])) != merge:
                continue
            made = symbols[left] = merge & id_mask
            symbols[right] = None
            previous, following = before[left], after[right]
            after[left], before[following] = following, left
            if merge := merge_of((symbols[previous], made)):
                heappush(queue, (merge, previous))
            if merge := merge_of((made, symbols[following])):
                heappush(queue, (merge, left))
        return [symbol for symbol in symbols if symbol is not None]


class Encoder:
    """Encodes the texts of one task, merging each distinct word once while it stays in a cache."""

    def __init__(self, vocabulary: WordMerger):
        self._vocabulary = vocabulary
        self._cache = SlotCache(_MAX_CACHED_CHUNKS)
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        # What is a letter or a digit depends on the Unicode version, so the library's own applies.
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def encode(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each text. Null counts as empty."""
        data, text_bounds = flatten_binary(texts)
        cuts = self._chunk_bounds(data, text_bounds)
        chunks = to_binary_array(data, cuts).dictionary_encode()
        encoded = self._cache.values_of(chunks.dictionary, self._encode_chunk)
        ids, chunk_bounds = flatten_binary(
            encoded.cast(pa.large_binary()).take(chunks.indices)
        )
        return to_binary_array(ids, chunk_bounds[np.searchsorted(cuts, text_bounds)])

    def _chunk_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Places where the bytes alone prove that a word ends, and no special token is divided."""
        is_space = (data == 0x20) | (data == 0x0A)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        # Beyond ASCII, white space begins only with the bytes C2 and E1 to E3.
        begins_visible = is_visible | ((data > 0xC2) & (data < 0xE1)) | (data > 0xE3)

        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = is_visible[:-1] & is_space[1:]
        is_cut[1:-1] |= is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
        is_cut[:-2] |= (data[:-1] == 0x20) & begins_visible[1:]
        for special in self._special.finditer(data):
            is_cut[max(special.start() - 1, 0) : special.end()] = False
        is_cut[text_bounds] = True
        return np.flatnonzero(is_cut)

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if chunk.decode(errors="replace").removeprefix(" ").isalpha():
            ids = self._vocabulary.merged(chunk)
        else:
            ids = [*self._mixed_ids(chunk)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _mixed_ids(self, chunk: bytes) -> Iterator[int]:
        for part in self._special.split(chunk):
            if part in self._vocabulary.special_ids:
                yield self._vocabulary.special_ids[part]
                continue
            for word, _ in self._split_words(part.decode(errors="replace")):
                yield from self._vocabulary.merged(
                    bytes(map(CHAR_TO_BYTE.__getitem__, word))
                )


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The packed token ids of a whole text of any length; none for a null or empty one.

    No token is added, and the string of a special token in the text becomes that token.
    """

    def encode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            for run in slice_by_bytes(texts):
                yield encoder.encode(texts[run])

    # Marked non-deterministic, or each use of the ids could have the text encoded again.
    return arrow_udf(encode_all, "binary").asNondeterministic()(text.cast("string"))


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of packed token ids, special tokens included; empty for null.

    Unknown ids stand for nothing, and bytes that are no valid UTF-8 become U+FFFD.
    """
    strings = pa.array([*vocabulary.strings, b""], pa.large_binary())

    def decode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            for run in slice_by_bytes(packed):
                ids, bounds = flatten_binary(packed[run])
                known_ids = np.minimum(ids.view("<u4"), len(strings) - 1)
                data, token_bounds = flatten_binary(strings.take(known_ids))
                texts = to_binary_array(
                    data, token_bounds[bounds // ID_BYTES]
                ).to_pylist()
                yield pa.array(
                    [text.decode(errors="replace") for text in texts], pa.string()
                )

    return arrow_udf(decode_all, "string")(token_ids)


def token_count(token_ids: Column) -> Column:
    """The number of packed token ids."""
    return (octet_length(token_ids) / ID_BYTES).cast("bigint")


def read_tokenizer_file(
    path: str,
) -> tuple[dict[str, int], list[tuple], dict[bytes, int]]:
    """The token ids, ranked merges and special tokens in a local ``tokenizers`` file.

    Any tokenizer but plain byte-level BPE is refused.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
    merges = tokenizer["model"]["merges"]
    pairs = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge) for merge in merges
    ]
    special_ids = {
        each["content"].encode(): each["id"] for each in tokenizer["added_tokens"]
    }
    return tokenizer["model"]["vocab"], pairs, special_ids


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    splitter = tokenizer["pre_tokenizer"] or {}
    model_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    token_options = ["single_word", "lstrip", "rstrip"]
    return (
        (model["type"], splitter.get("type")) == ("BPE", "ByteLevel")
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not tokenizer["normalizer"]
        and not any(map(model.get, model_options))
        and not any(
            each[option]
            for each in tokenizer["added_tokens"]
            for option in token_options
        )
    )
