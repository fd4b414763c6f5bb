"""Vectorized bit packing and unpacking, most significant bit first."""

import numpy as np

from footfall.llm.batches import run_offsets

# A field must fit in one 8-byte read, starting at any bit offset within the first byte.
MAX_FIELD_BITS = 57


def write_fields(
    values: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack positive-width fields contiguously and return the bytes and each field's bit offset."""
    values = values.astype(np.uint64)
    widths = widths.astype(np.uint64)
    bit_offsets = np.cumsum(widths) - widths
    words = np.zeros(int(widths.sum()) // 64 + 2, np.uint64)
    shifts = bit_offsets & 63
    left_aligned = values << (64 - widths)
    # At least one field starts in each word, and only the last can overflow into the next word.
    group_offsets = run_offsets(bit_offsets >> 6)
    last_fields = group_offsets[1:] - 1
    words[: len(last_fields)] = np.bitwise_or.reduceat(
        left_aligned >> shifts, group_offsets[:-1]
    )
    words[1 : len(last_fields) + 1] |= (
        left_aligned[last_fields] << (63 - shifts[last_fields]) << 1
    )
    return words.astype(">u8").view(np.uint8), bit_offsets.view(np.int64)


def read_fields(data: np.ndarray, bit_offsets: np.ndarray, width: int) -> np.ndarray:
    """Read a ``width``-bit integer at each bit offset."""
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=1)
    left_aligned = windows[bit_offsets >> 3] << (bit_offsets & 7).view(np.uint64)
    return (left_aligned >> (64 - width)).view(np.int64)
