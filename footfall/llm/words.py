"""Split batches of texts into words and hash word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from footfall.llm.batches import lengths_to_offsets

# Base for polynomial hashing modulo 2**64: the golden ratio as an odd 64-bit fraction.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: a ragged array of ``codes`` indexing ``vocabulary``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )


def split_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = pc.dictionary_encode(word_lists.flatten())
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_code = pc.index(encoded.dictionary, "").as_py()
    if empty_code < 0:
        return Words(codes, offsets, encoded.dictionary)
    offsets -= np.searchsorted(np.flatnonzero(codes == empty_code), offsets)
    codes = codes[codes != empty_code]
    vocabulary = pa.concat_arrays(
        [encoded.dictionary[:empty_code], encoded.dictionary[empty_code + 1 :]]
    )
    return Words(codes - (codes > empty_code), offsets, vocabulary)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase terms made of Unicode letters, marks and digits."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of the window starting at each position, even if incomplete."""
    window_hashes = hashes.copy()
    for offset in range(1, window_size):
        window_hashes *= HASH_BASE
        window_hashes[:-offset] += hashes[offset:]
    return window_hashes
