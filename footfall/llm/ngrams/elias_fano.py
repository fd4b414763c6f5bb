"""Elias-Fano encoding of a non-decreasing sequence, with vectorized lookups.

Each value's low bits are stored verbatim. Its high bits are stored in unary: value i sets bit
``high + i``, so the zeros separate the *buckets* of values with equal high bits. This takes about
``2 + log2(average gap)`` bits per value.
"""

from functools import cached_property

import numpy as np

from footfall.llm.batches import lengths_to_offsets
from footfall.llm.bits import MAX_FIELD_BITS, read_fields, write_fields

# Lookup table of the set-bit positions of every byte value, in ascending order.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BITS = np.argsort(1 - _BITS, axis=1, kind="stable").ravel()
_EACH_BYTE = np.uint64(0x0101010101010101)


class EliasFano:
    """A view over the three arrays returned by ``encode``, which may be memory-mapped."""

    def __init__(
        self, header: np.ndarray, low_bits: np.ndarray, high_bits: np.ndarray
    ) -> None:
        self.size, self._width, self._last = header.tolist()
        self._lows, self._highs = low_bits, high_bits

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode one or more non-negative, sorted values as (header, low bits, high bits)."""
        size, max_value = len(values), int(values[-1])
        width = min(max(1, (max_value // size).bit_length() - 1), MAX_FIELD_BITS)
        low_bits, _ = write_fields(
            values & (1 << width) - 1, np.full(size, width, np.uint8)
        )
        unary = np.zeros(((max_value >> width) + size) // 64 * 64 + 128, bool)
        unary[(values >> width) + np.arange(size)] = True
        high_bits = np.packbits(unary, bitorder="little").view("<u8")
        return np.array([size, width, max_value]), low_bits, high_bits

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.select(indices) - indices) << self._width | self._low(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and a mask of exact matches."""
        exceeds_max = targets > self._last
        buckets, target_lows = np.divmod(
            np.minimum(targets, self._last), 1 << self._width
        )
        end = self._zeros.select(buckets) - buckets
        low = np.where(
            buckets > 0, self._zeros.select(np.maximum(buckets - 1, 0)) - buckets + 1, 0
        )

        high = end.copy()
        active = np.flatnonzero(low < end)
        while len(active):
            left, right = low[active], high[active]
            mid = (left + right) >> 1
            below_target = self._low(mid) < target_lows[active]
            low[active] = left = np.where(below_target, mid + 1, left)
            high[active] = right = np.where(below_target, right, mid)
            active = active[left < right]
        return (
            np.where(exceeds_max, self.size, low),
            (low < end) & (self._low(low) == target_lows) & ~exceeds_max,
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        return read_fields(self._lows, indices * self._width, self._width)

    @cached_property
    def _ones(self) -> "_Selector":
        return _Selector(self._highs)

    @cached_property
    def _zeros(self) -> "_Selector":
        return _Selector(~self._highs)


class _Selector:
    """Select index over a bit vector, which finds the position of the n-th set bit.

    Locates the word by cumulative popcount, the byte by broadword arithmetic, and the bit by table
    lookup.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        self._before = lengths_to_offsets(np.bitwise_count(words).astype(np.int64))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_indices = np.searchsorted(self._before, ranks, "right") - 1
        words = self._words[word_indices]
        local_ranks = (ranks - self._before[word_indices]).view(np.uint64)
        byte_prefix_sums = (
            np.bitwise_count(words.view(np.uint8)).view("<u8") * _EACH_BYTE
        )
        skip_mask = (
            (local_ranks | 0x80) * _EACH_BYTE - byte_prefix_sums
        ) & 0x80 * _EACH_BYTE
        shift = np.bitwise_count(skip_mask).astype(np.uint64) << 3
        local_ranks -= byte_prefix_sums << 8 >> shift & 0xFF
        bit_offsets = _SET_BITS[
            ((words >> shift & 0xFF) << 3 | local_ranks).view(np.int64)
        ]
        return (word_indices << 6) + shift.view(np.int64) + bit_offsets
