"""Vectorized hashing of words and word n-grams for batches of texts."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from region_risk.llm.arrays import (
    lengths_to_offsets,
    flatten_binary,
    concat_ranges,
    mix64,
)

# The 64-bit golden ratio constant. It is odd, and therefore invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    Words are split on ASCII whitespace and hashed ignoring ASCII case.
    ``starts`` and ``stops`` are byte offsets relative to the word's text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts and hash each word. Null texts are treated as empty."""
        lowercased = pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))
        data, text_offsets = flatten_binary(
            pc.binary_join_element_wise(lowercased, " " * 8, "")
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, stops = boundaries[0::2], boundaries[1::2]
        bounds = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(bounds))
        hashes = _hash_byte_ranges(data, starts, stops - starts)
        return cls(hashes, starts - text_starts, stops - text_starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def run_hashes(self, start_idx: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``length`` words at each start index, in O(1) each."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_idx + length] - prefix_sums[start_idx])
            * inverse_powers[start_idx]
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of ``size`` words, and each text's offsets into them.

        A shorter text yields one shingle of all its words, and a text without words yields none.
        """
        lengths = np.minimum(self.counts, size)
        n_shingles = np.where(lengths > 0, self.counts - lengths + 1, 0)
        start_idx = concat_ranges(self.bounds[:-1], n_shingles)
        return self.run_hashes(
            start_idx, np.repeat(lengths, n_shingles)
        ), lengths_to_offsets(n_shingles)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.full(len(self.hashes), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        return np.insert((self.hashes * powers).cumsum(), 0, 0), inverse_powers


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's values, and return them with their new offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    distinct_idx = np.flatnonzero(is_new)
    return values[distinct_idx[:-1]], np.searchsorted(distinct_idx, offsets)


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty byte ranges in 8-byte blocks. Requires 7 padding bytes after the last range."""
    if not len(starts):
        return np.empty(0, np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    n_blocks = (lengths + 7) >> 3
    block_offsets = concat_ranges(0, n_blocks) << 3
    remaining_bytes = np.repeat(lengths, n_blocks) - block_offsets
    blocks = uint64_view[np.repeat(starts, n_blocks) + block_offsets]
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    block_hashes = mix64(blocks + remaining_bytes.astype(np.uint64) * _HASH_BASE)
    return mix64(np.add.reduceat(block_hashes, lengths_to_offsets(n_blocks)[:-1]))
