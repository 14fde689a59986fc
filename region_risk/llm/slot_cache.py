"""A fixed-size cache for memoizing a function whose inputs and outputs are short byte strings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from region_risk.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary,
    mix64,
)

# Width in bytes of a slot's key and value, each including a one-byte length prefix.
_KEY_WIDTH, _VALUE_WIDTH = 24, 33
# Sentinel length that no padded key can have, so lookups never match an empty slot.
_EMPTY_SLOT = _KEY_WIDTH + 1


class SlotCache:
    """A hash table with two candidate slots per key. If both are occupied, the first is evicted.

    It uses less than half the memory of a dict and never needs clearing. Keys are compared in full,
    so a hash collision can cause a cache miss but never a wrong value.
    """

    def __init__(self, n_slots: int):
        self._keys = np.full((n_slots, _KEY_WIDTH), _EMPTY_SLOT, np.uint8).view(
            np.uint64
        )
        self._values = np.zeros((n_slots, _VALUE_WIDTH), np.uint8)

    def values_of(self, keys: pa.Array, compute: Callable[[bytes], bytes]) -> pa.Array:
        """Look up each key, calling ``compute`` on a miss. Oversized entries are never cached."""
        padded_keys = _pad_strings(keys, _KEY_WIDTH).view(np.uint64)
        slots, is_hit = self._find(padded_keys)
        cached = _unpad_strings(self._values.take(slots[is_hit], axis=0))
        missing_keys = keys.filter(~is_hit).to_numpy(zero_copy_only=False)
        computed = pa.array([*map(compute, missing_keys)], pa.binary())
        self._store(
            slots[~is_hit], padded_keys[~is_hit], _pad_strings(computed, _VALUE_WIDTH)
        )
        indices = (
            np.where(is_hit, is_hit.cumsum(), len(cached) + (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays([cached, computed]).take(indices)

    def _find(self, padded_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's existing or insertion slot, and whether the key is already cached."""
        hashes = np.zeros(len(padded_keys), np.uint64)
        for column in padded_keys.T:
            hashes = mix64(hashes ^ column)
        first, second = (np.stack([hashes, hashes >> 32]) % len(self._keys)).astype(
            np.intp
        )
        stored_keys = self._keys.take([first, second], axis=0)
        in_first, in_second = (stored_keys == padded_keys).all(axis=2)
        is_second_empty = stored_keys[1].view(np.uint8)[:, 0] == _EMPTY_SLOT
        use_second = ~in_first & (in_second | is_second_empty)
        return np.where(use_second, second, first), in_first | in_second

    def _store(
        self, slots: np.ndarray, padded_keys: np.ndarray, values: np.ndarray
    ) -> None:
        fits = (padded_keys.view(np.uint8)[:, 0] < _KEY_WIDTH) & (
            values[:, 0] < _VALUE_WIDTH
        )
        unique_slots, first_idx = np.unique(slots[fits], return_index=True)
        self._keys[unique_slots], self._values[unique_slots] = (
            padded_keys[fits][first_idx],
            values[fits][first_idx],
        )


def _pad_strings(strings: pa.Array, width: int) -> np.ndarray:
    """Encode strings as length-prefixed, zero-padded rows; oversized ones get length ``width``."""
    data, offsets = flatten_binary(strings)
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    rows = sliding_window_view(np.pad(data, (1, width)), width)[offsets[:-1]]
    rows *= np.arange(width, dtype=np.uint8) <= lengths[:, None]
    rows[:, 0] = lengths
    return rows


def _unpad_strings(rows: np.ndarray) -> pa.Array:
    lengths, contents = rows[:, 0], rows[:, 1:]
    is_content = np.arange(contents.shape[1], dtype=np.uint8) < lengths[:, None]
    return to_binary_array(contents[is_content], lengths_to_offsets(lengths))
