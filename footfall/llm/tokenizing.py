"""Batch tokenization with a ``tokenizers`` file, several times faster than per-text encoding.

BPE never merges across word boundaries, and words repeat throughout a corpus. Texts are therefore
split into fragments at word boundaries, and only fragments missing from a per-process cache are
tokenized. Plain words need no pre-tokenization and are passed directly to the BPE model.
"""

import os
import re
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.batches import (
    binary_array,
    lengths_to_offsets,
    byte_lengths,
    take_rows,
    text_bytes,
)

_REMEMBERED_FRAGMENTS = 300_000
_MAX_CACHED_LENGTH = 64
_FRAGMENTS_PER_CALL = 4096
# Cache fragments in Arrow arrays, since Python objects would use several times the memory.
_ENCODED_SCHEMA = pa.schema({"fragment": pa.binary(), "ids": pa.binary()})

# A space followed by Latin-1 letters, which tokenizers normalize per character and never split.
_PLAIN_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")
_PLAIN_LETTERS = "".join(
    c for c in map(chr, range(256)) if _PLAIN_WORD.fullmatch(f" {c}")
)

# Fall back to whole-text encoding if splitting this text into fragments changes its token ids.
_PROBE_TEXT = "It's 12,345.6 (or so)!\n\n  Déjà vu,\tSTRASSE...ok?\r\nthe end-to-end test of the.end "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a file path in ``folder`` (default ``$TOKENIZER_DIR``), required on every executor."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Caching batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str) -> None:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._known = pa.record_batch([[], []], _ENCODED_SCHEMA)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts = _word_boundary_table(unbroken="".join(added_tokens))
        self._spelling = self._learn_spelling()
        probe = " ".join(
            [_PROBE_TEXT, *added_tokens, _PLAIN_LETTERS, "camelCase", _PROBE_TEXT]
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe]))[0].tolist() != expected_ids:
            self._cuts[:], self._spelling = False, None

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending ``end_id`` to each text. Nulls count as empty."""
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        if self._cuts.any():
            # Also split at a space after U+00C0 to U+07FF, a range that contains no whitespace.
            is_boundary[2:-1] |= (
                (data[2:] == ord(" ")) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
            )
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)

        fragments = pc.dictionary_encode(binary_array(data, fragment_offsets))
        encoded = self._encode_distinct(fragments.dictionary)
        ids, offsets = take_rows(*encoded, fragments.indices.to_numpy())
        offsets = offsets[np.searchsorted(fragment_offsets, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_distinct(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cache_hits = self._known.filter(pc.is_in(self._known["fragment"], fragments))
        cache_misses = fragments.filter(
            pc.invert(pc.is_in(fragments, cache_hits["fragment"]))
        )
        new_batches = [
            self._ask_tokenizer(cache_misses[start : start + _FRAGMENTS_PER_CALL])
            for start in range(0, len(cache_misses), _FRAGMENTS_PER_CALL)
        ]
        encoded = pa.concat_batches([cache_hits, *new_batches])
        if new_batches:
            self._remember(encoded[len(cache_hits) :])
        data, byte_offsets = text_bytes(
            encoded["ids"].take(pc.index_in(fragments, encoded["fragment"]))
        )
        return data.view("<u4"), byte_offsets // 4

    def _remember(self, new: pa.RecordBatch) -> None:
        if len(self._known) > _REMEMBERED_FRAGMENTS:
            # Frequent fragments are cached early, so keep the older half and evict the rest.
            self._known = self._known[: _REMEMBERED_FRAGMENTS // 2]
        cacheable = new.filter(byte_lengths(new["fragment"]) <= _MAX_CACHED_LENGTH)
        self._known = pa.concat_batches([self._known, cacheable])

    def _ask_tokenizer(self, fragments: pa.Array) -> pa.RecordBatch:
        bpe_tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        ids = [
            (
                [token.id for token in bpe_tokenize(text.translate(translation_table))]
                if translation_table and _PLAIN_WORD.fullmatch(text)
                else self._tokenizer.encode(text, add_special_tokens=False).ids
            )
            for text in map(bytes.decode, fragments.to_numpy(zero_copy_only=False))
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), "<u4")
        offsets = lengths_to_offsets(list(map(len, ids)))
        return pa.record_batch(
            [fragments, binary_array(flat_ids, offsets)], _ENCODED_SCHEMA
        )

    def _learn_spelling(self) -> dict[int, str]:
        """Map each plain-word character to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer is not None else text
            return (
                text
                if pre_tokenizer is None
                else pre_tokenizer.pre_tokenize_str(text)[0][0]
            )

        space_prefix = preprocess(" a")[:-1]
        letter_map = {
            letter: preprocess(f" {letter}")[len(space_prefix) :]
            for letter in _PLAIN_LETTERS
        }
        return str.maketrans({" ": space_prefix, **letter_map})


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Return the per-process encoder, so that its fragment cache is reused across tasks."""
    return Encoder(path)


def _word_boundary_table(unbroken: str) -> np.ndarray:
    """Build a lookup table marking the ASCII byte pairs that span a word boundary."""

    def pair_indices(before: str, after: str) -> tuple[np.ndarray, ...]:
        return np.ix_(
            list(before.encode()), list(set(after.encode()) - set(unbroken.encode()))
        )

    is_boundary = np.zeros((256, 256), bool)
    is_boundary[
        pair_indices(
            string.ascii_letters + string.digits + string.punctuation, " \t\r\n"
        )
    ] = True
    is_boundary[pair_indices(string.ascii_letters, string.punctuation)] = True
    return is_boundary.ravel()
