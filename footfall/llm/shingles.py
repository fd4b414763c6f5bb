"""Exact word shingle sets and MinHash signatures for a batch of documents.

A document's shingles are its distinct n-grams of ``width`` words. A shorter document has a single
shingle containing all its words, and a document with no words has no shingles.
"""

import numpy as np
import pyarrow.compute as pc

from footfall.llm.batches import (
    offsets_to_row_indices,
    run_offsets,
    mix64,
    slice_by_size,
)
from footfall.llm.words import HASH_BASE, Words

# Sized so that a batch of hashes stays in the CPU cache while every permutation is applied.
_HASH_BATCH_SIZE = 1 << 15


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's shingle set as ragged (ids, offsets). Ids are local to the batch."""
    codes = words.codes.astype(np.int64)
    remaining = words.remaining()
    shingle_ids = codes
    for shift in range(1, width):
        ngram_keys = shingle_ids << 32
        ngram_keys[:-shift] |= (codes[shift:] + 1) * (remaining[:-shift] > shift)
        shingle_ids = (
            pc.dictionary_encode(ngram_keys).indices.to_numpy().astype(np.int64)
        )
    keys = np.sort(
        (offsets_to_row_indices(words.bounds) << 32 | shingle_ids)[
            _shingle_starts(words, remaining, width)
        ]
    )
    keys = keys[run_offsets(keys)[:-1]]
    return keys.astype(np.int32), np.searchsorted(
        keys, np.arange(len(words.bounds)) << 32
    )


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's shingle set as ragged (hashes, offsets).

    The 64-bit hashes are sorted within each document and are stable across batches.
    """
    word_hashes = words.hashes()
    remaining = words.remaining()
    hashes = word_hashes.copy()
    for shift in range(1, width):
        hashes *= HASH_BASE
        hashes[:-shift] += word_hashes[shift:] * (remaining[:-shift] > shift)
    starts = _shingle_starts(words, remaining, width)
    hashes = mix64(hashes[starts])
    offsets = np.searchsorted(starts, words.bounds)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_run_start = np.zeros(len(hashes) + 1, bool)
    is_run_start[run_offsets(hashes)] = is_run_start[offsets] = True
    unique_indices = np.flatnonzero(is_run_start[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return one MinHash signature of ``num_perm`` values per document; zeros for an empty set.

    The low bits of each value hold its permutation index, so one integer encodes both the index
    and the hash.
    """
    perm_indices = np.arange(num_perm, dtype=np.uint64)
    multipliers = mix64(perm_indices + 1) | 1
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    min_hashes = np.empty((num_perm, len(nonempty_rows)), np.uint64)
    for row_slice in slice_by_size(np.diff(offsets)[nonempty_rows], _HASH_BATCH_SIZE):
        starts = offsets[nonempty_rows[row_slice]]
        chunk = hashes[starts[0] : offsets[nonempty_rows[row_slice][-1] + 1]]
        starts = starts - starts[0]
        permuted = np.empty_like(chunk)
        for multiplier, result in zip(
            multipliers, min_hashes[:, row_slice], strict=True
        ):
            np.minimum.reduceat(
                np.multiply(chunk, multiplier, out=permuted), starts, out=result
            )
    signatures = np.zeros((len(offsets) - 1, num_perm), np.uint64)
    signatures[nonempty_rows] = (
        min_hashes.T << (num_perm - 1).bit_length() | perm_indices
    )
    return signatures.view(np.int64)


def _shingle_starts(words: Words, remaining: np.ndarray, width: int) -> np.ndarray:
    is_start = remaining >= width
    is_start[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    return np.flatnonzero(is_start)
