"""NumPy and Arrow helpers for processing data within a single Spark task.

A ragged array is a flat array of values plus the ``offsets`` at which its rows start, ending with the total length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process about this much text at a time, regardless of Spark's batch size.
CHUNK_BYTES = 4 * 2**20

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 finalizer constants."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def random_uint64(seed: int, *shape: int) -> np.ndarray:
    """Generate random 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix64(
        np.arange(np.prod(shape), dtype=np.uint64) + mix64(np.array([seed + 1]))
    ).reshape(shape)


def random_uniform(seed: int, *shape: int) -> np.ndarray:
    """Like ``random_uint64``, but return floats in the open interval (0, 1)."""
    return ((random_uint64(seed, *shape) >> 12) + 0.5) / 2**52


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each row's consecutive LSH bands of ``width`` values. Equal values give equal keys only in the same band."""
    num_bands = signatures.shape[1] // width
    salted = mix64(
        signatures[:, : num_bands * width] + random_uint64(0, num_bands * width)
    )
    return salted.reshape(len(signatures), num_bands, width).sum(axis=2).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges ``start, start + step, ...`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to a ragged array. Null lists become empty rows."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        row_sizes(lists)
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert each row of a ragged array to an Arrow binary value, without copying the data."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings or binary values to a ragged array of bytes. Nulls become empty rows."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_sizes(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def chunk_slices(column: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column into slices of whole rows, each exceeding ``chunk_size`` by at most one row."""
    chunk_ids = lengths_to_offsets(row_sizes(column))[:-1] // chunk_size
    return (
        slice(start, stop) for start, stop in pairwise(run_offsets(chunk_ids).tolist())
    )


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses its workers, so they would otherwise hold it during later jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(transform: BatchTransform) -> BatchTransform:
    """Wrap a batch transform to call ``release_memory`` after its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_memory()

    return wrapper


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same ``key``. Each group must fit in memory."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise(run_offsets(keys).tolist()):
                yield keys[start], batch.slice(start, stop - start)

    for _, group in groupby(iter_runs(), itemgetter(0)):
        chunks = [chunk for _, chunk in group]
        yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
