"""Tests for the fixed-size cache used by the token encoder."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from region_risk.llm.slot_cache import SlotCache

# Keys that differ only in trailing null bytes, or only in bytes beyond the slot width.
SIMILAR_KEYS = [
    b"x" * n + suffix for n in (0, 1, 22, 23, 24) for suffix in (b"", b"\0", b"y")
]


def stretched(key):
    return key[::-1] * (len(key) % 3)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.sampled_from([1, 3, 1024]),
    st.lists(st.lists(st.sampled_from(SIMILAR_KEYS) | st.binary(max_size=40))),
)
def test_returns_correct_values_despite_slot_collisions(n_slots, batches):
    cache = SlotCache(n_slots)
    for keys in batches * 2:
        values = cache.values_of(pa.array(keys, pa.binary()), stretched)
        assert values.to_pylist() == [stretched(key) for key in keys]


def test_recomputes_only_oversized_entries():
    values = {b"short": b"1234", b"k" * 24: b"1234", b"long value": b"v" * 33}
    cache, cache_misses = SlotCache(1024), []

    def compute(key):
        cache_misses.append(key)
        return values[key]

    for _ in range(2):
        cache.values_of(pa.array(list(values), pa.binary()), compute)
    assert cache_misses == [*values, b"k" * 24, b"long value"]
