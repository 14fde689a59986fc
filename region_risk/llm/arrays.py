"""NumPy helpers for Spark tasks that process Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Text is processed in slices of about this size to bound a task's temporary arrays.
SLICE_BYTES = 2**20


def releasing_memory(task: Callable[..., Batches]) -> Callable[..., Batches]:
    """Decorate a task to release freed memory to the operating system when it finishes.

    Spark reuses Python workers, whose allocators would otherwise retain the peak memory of their
    largest task throughout all later stages.
    """

    @wraps(task)
    def wrapper(*args) -> Batches:
        yield from task(*args)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)

    return wrapper


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 hash in which each output bit depends on every input bit."""
    # The multipliers and shifts come from the SplitMix64 generator.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def slice_by_bytes(values: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``n_bytes`` over a string or binary array, keeping values whole."""
    sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // n_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def split_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split batches so that each holds about `SLICE_BYTES` of ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column]):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input that is sorted by non-null keys so that no group spans two batches.

    Yields each batch with the row slices of its groups. Unlike ``applyInArrow``, this lets a task
    preprocess thousands of small groups at once.
    """
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        starts = [0, *(np.flatnonzero(np.any(changes, axis=0)) + 1).tolist()]
        pending = [batch[starts[-1] :]]
        if len(starts) > 1:
            yield batch[: starts[-1]], [slice(*bounds) for bounds in pairwise(starts)]
    for batch in pending:
        yield batch, [slice(0, len(batch))]
