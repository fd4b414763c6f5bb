"""Arrow and NumPy helpers for batch processing inside Spark tasks.

A *ragged* array is stored as flat ``values`` plus ``offsets``, where row i is
``values[offsets[i]:offsets[i + 1]]``.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits task memory usage, since intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each under ``target_size`` excluding its last row."""
    offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` of string data.

    Freed memory is released to the OS before the first chunk and after the last.
    """
    release_memory()
    for batch in batches:
        sizes = sum(
            byte_lengths(column)
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        )
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, target_bytes)
        )
    release_memory()


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy back to the OS.

    Both allocators retain freed memory and Spark reuses Python workers, so a worker would otherwise
    keep the peak memory footprint of earlier jobs.
    """
    pa.default_memory_pool().release_unused()
    # NumPy allocates from the C heap, which glibc only shrinks from the top without malloc_trim.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def rebatch_texts(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split with ``split_text_batches``, then merge chunks until they reach ``target_bytes``."""
    buffer = []
    for chunk in split_text_batches(batches, min(target_bytes, SLICE_BYTES)):
        buffer.append(chunk)
        if sum(batch.nbytes for batch in buffer) >= target_bytes:
            merged, buffer = pa.concat_batches(buffer), []
            yield merged
    if buffer:
        yield pa.concat_batches(buffer)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each string, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a ragged array of UTF-8 bytes, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array without copying the values."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather rows into a new ragged array. Duplicate indices are allowed."""
    starts = offsets[row_indices]
    lengths = offsets[1:][row_indices] - starts
    new_offsets = lengths_to_offsets(lengths)
    value_indices = np.repeat(starts - new_offsets[:-1], lengths)
    value_indices += np.arange(new_offsets[-1])
    return values[value_indices], new_offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
