"""Canonical, length-limited Huffman coding of token ids in independently decodable blocks."""

import numpy as np

from footfall.llm.bits import read_fields, write_fields

# Encoding uses small batches to fit in the CPU cache; decoding is vectorized over larger batches.
_ENCODE_BATCH_BLOCKS = 64
_DECODE_BATCH_BLOCKS = 4096


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits, with 0 for unused ids.

    Uses package-merge (Larmore and Hirschberg, "A fast algorithm for optimal length-limited
    Huffman codes", 1990). When counts are tied, the smaller id never gets the shorter code.
    """
    symbols = np.flatnonzero(counts)
    if len(symbols) > 1 << max_length:
        raise ValueError(f"{len(symbols)} ids do not fit codes of {max_length} bits")
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    packages, levels = counts[:0], []
    for _ in range(max_length):
        merged = np.concatenate([counts[symbols], packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(symbols))
        packages = merged[order][: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(1, 2 * len(symbols) - 2)
    for is_symbol in reversed(levels):
        num_leaves = np.count_nonzero(is_symbol[:num_selected])
        lengths[symbols[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths, with codes ordered by length, then by id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        symbols = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        unused_bits = self._longest - lengths[symbols].astype(np.int64)
        spans = 1 << unused_bits
        self._codes = np.zeros(len(lengths), np.uint32)
        self._codes[symbols] = (np.cumsum(spans) - spans) >> unused_bits
        # Lookup table from the next input bits to the decoded id and its code length.
        self._table = np.repeat(
            (symbols << 5 | lengths[symbols]).astype(np.uint32), spans
        )

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded bytes and the checkpoints: the starting bit offset of each block."""
        chunks = [np.empty(0, np.uint8)]
        checkpoints = [np.empty(0, np.int64)]
        num_bytes = 0
        batch_size = block_size * _ENCODE_BATCH_BLOCKS
        for start in range(0, len(ids), batch_size):
            batch_ids = ids[start : start + batch_size].astype(np.intp)
            widths = self.lengths[batch_ids]
            if not widths.all():
                raise ValueError("An id has no code")
            chunk, bit_offsets = write_fields(self._codes[batch_ids], widths)
            chunks.append(chunk)
            checkpoints.append(bit_offsets[::block_size] + 8 * num_bytes)
            num_bytes += len(chunk)
        return np.concatenate(chunks), np.concatenate(checkpoints)

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` ids per checkpoint. Values past the last encoded id are undefined."""
        ids = np.empty((len(checkpoints), block_size), "<u4")
        last_bit = 8 * len(data) - 57
        for start in range(0, len(checkpoints), _DECODE_BATCH_BLOCKS):
            positions = checkpoints[start : start + _DECODE_BATCH_BLOCKS].copy()
            entries = np.empty((block_size, len(positions)), np.uint32)
            for row in entries:
                row[:] = self._table[read_fields(data, positions, self._longest)]
                np.minimum(positions + (row & 31), last_bit, out=positions)
            np.right_shift(entries.T, 5, out=ids[start : start + len(positions)])
        return ids.ravel()
