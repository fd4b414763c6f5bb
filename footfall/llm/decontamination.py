"""Detect benchmark contamination in documents using greedy string tiling.

Documents are joined to benchmark items on *seeds* (short word n-grams). Candidate pairs whose seeds
could cover enough of the item are then tiled by repeatedly marking the longest common unmarked span
in both texts (Wise, "String similarity via greedy string tiling and running Karp-Rabin matching",
1993). Tiles can occur in any order, so an item still matches if its sentences are reordered.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.batches import (
    offsets_to_row_indices,
    run_offsets,
    take_rows,
    split_text_batches,
)
from footfall.llm.frames import (
    anti_join_with_prefilter,
    running_totals,
    prepare_text_input,
    union_all,
)
from footfall.llm.words import HASH_BASE, rolling_hashes, split_terms
from footfall.sources.scratch import materialize

_FILTER_BITS = 22
_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
_TILE_TYPE = pa.struct(
    {"doc_word": pa.int64(), "item_word": pa.int64(), "words": pa.int64()}
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for matching a benchmark item.

    Tiles of at least ``min_match`` words must cover a ``coverage`` fraction of the item. They must
    also cover ``min_words`` words (or the entire item if shorter), since a common phrase can make
    up half of a short item. Items with fewer than ``min_match`` words never match.
    """

    min_match: int = 4
    coverage: float = 0.5
    min_words: int = 8

    def words_needed(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of covered words required for each item length."""
        return np.maximum(lengths * self.coverage, np.minimum(lengths, self.min_words))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each document-item match.

    Matching ignores case and punctuation. Each tile records its starting word index in both texts.
    The benchmark is broadcast in blocks of ``block_bytes``, and the documents are scanned once per
    block without a shuffle. Null and empty texts never match, null IDs are preserved, and duplicate
    rows produce duplicate matches. The result is empty if either input is empty.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna(
        subset="text"
    )
    items = running_totals(
        items, ["item_id", "text"], offset=F.octet_length("text") + 8
    )
    items = materialize(
        items.withColumn("block", F.floor(F.col("offset") / block_bytes))
    )

    schema = from_arrow_schema(_MATCH_SCHEMA)
    match_dfs = [spark.createDataFrame(_MATCH_SCHEMA.empty_table(), schema)]
    for (block,) in items.select("block").distinct().collect():
        block_items = (
            items.where(F.col("block") == block).select("item_id", "text").toArrow()
        )
        index = spark.sparkContext.broadcast(SeedIndex(block_items, config))
        match_dfs.append(
            materialize(
                prepare_text_input(docs).mapInArrow(
                    partial(_search_partition, index), schema
                )
            )
        )
        index.destroy()
    return union_all(match_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the best ``coverage`` and ``item_id`` for each row.

    Coverage ties are broken by the lowest item ID. Clean documents have coverage 0 and a null item
    ID. Rows with the same ``doc_id``, including null, count as one document and share a result.
    """
    best_matches = (
        find_overlaps(docs, benchmark, config)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.max("coverage").alias("coverage"),
            F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias(
                "item_id"
            ),
        )
    )
    joined = docs.select("doc_id").join(
        best_matches, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    )
    return joined.select(
        "doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    return anti_join_with_prefilter(docs, find_overlaps(docs, benchmark, config))


class SeedIndex:
    """Inverted index from seed hashes to their start positions in a block of benchmark items."""

    def __init__(self, items: pa.Table, config: TilingConfig) -> None:
        words = split_terms(items["text"].combine_chunks())
        self.width = config.min_match
        self.item_ids = items["item_id"].to_pylist()
        self.hashes = words.hashes()
        self.bounds = words.bounds
        self.item_at = offsets_to_row_indices(words.bounds).astype(np.int32)
        self.needed = config.words_needed(np.diff(words.bounds))

        seeds = rolling_hashes(self.hashes, self.width)
        positions = np.flatnonzero(words.remaining() >= self.width)
        self.places = positions[np.argsort(seeds[positions])].astype(np.int32)
        self.seed_bounds = run_offsets(seeds[self.places])
        self.seeds = seeds[self.places[self.seed_bounds[:-1]]]
        self.may_have = np.zeros(1 << _FILTER_BITS, bool)
        self.may_have[self.seeds >> (64 - _FILTER_BITS)] = True

    def search(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int, float, list[tuple[int, ...]]]]:
        """Yield (row index, item ID, coverage, tiles) for each item matched in ``texts``."""
        words = split_terms(texts)
        hashes = words.hashes()
        seeds = rolling_hashes(hashes, self.width)
        passes_prefilter = self.may_have[(seeds >> (64 - _FILTER_BITS)).view(np.int64)]
        starts = np.flatnonzero(passes_prefilter & (words.remaining() >= self.width))
        seed_ids = np.searchsorted(self.seeds, seeds[starts], "right") - 1
        hit = self.seeds[seed_ids] == seeds[starts]
        rows = np.searchsorted(words.bounds, starts[hit], "right") - 1
        seed_ids = seed_ids[hit]

        for start, end in pairwise(run_offsets(rows)):
            row = rows[start]
            text = hashes[words.bounds[row] : words.bounds[row + 1]]
            for item in self._promising(np.unique(seed_ids[start:end])):
                pattern = self.hashes[self.bounds[item] : self.bounds[item + 1]]
                tiles = greedy_tiles(text, pattern, self.width)
                covered_words = sum(length for _, _, length in tiles)
                if covered_words >= self.needed[item]:
                    yield row, self.item_ids[item], covered_words / len(pattern), tiles

    def _promising(self, seed_ids: np.ndarray) -> np.ndarray:
        """Return candidate items with enough seed coverage, an upper bound on tile coverage."""
        positions = np.sort(take_rows(self.places, self.seed_bounds, seed_ids)[0])
        covered_words = np.minimum(
            np.diff(positions, append=len(self.hashes)), self.width
        )
        group_starts = run_offsets(self.item_at[positions])[:-1]
        items = self.item_at[positions[group_starts]]
        return items[np.add.reduceat(covered_words, group_starts) >= self.needed[items]]


def greedy_tiles(
    text: np.ndarray, pattern: np.ndarray, min_match: int
) -> list[tuple[int, ...]]:
    """Tile two word hash arrays and return (text start, pattern start, length), longest first.

    Ties are broken by the earliest position in the text, then the earliest in the pattern.
    """
    text_hash = _RollingHash(text)
    pattern_hash = _RollingHash(pattern)
    tiles = []
    max_length = min(len(text), len(pattern))
    while length := _longest_match(text_hash, pattern_hash, min_match, max_length):
        pattern_starts = defaultdict(list)
        for start, span_hash in zip(
            *(array.tolist() for array in pattern_hash.unmarked(length)), strict=True
        ):
            pattern_starts[span_hash].append(start)
        starts, hashes = text_hash.unmarked(length)
        is_match = np.isin(hashes, np.array(list(pattern_starts), np.uint64))
        for start, span_hash in zip(
            starts[is_match].tolist(), hashes[is_match].tolist(), strict=True
        ):
            text_span = slice(start, start + length)
            while pattern_starts[span_hash] and not text_hash.marked[text_span].any():
                pattern_start = pattern_starts[span_hash].pop(0)
                pattern_span = slice(pattern_start, pattern_start + length)
                if not pattern_hash.marked[pattern_span].any() and np.array_equal(
                    text[text_span], pattern[pattern_span]
                ):
                    text_hash.marked[text_span] = pattern_hash.marked[pattern_span] = (
                        True
                    )
                    tiles.append((start, pattern_start, length))
        max_length = length - 1
    return tiles


class _RollingHash:
    """Karp-Rabin prefix sums for hashing any span of a text in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.marked = np.zeros(len(hashes), bool)
        self._unshift = np.cumprod(np.full(len(hashes), _INVERSE_BASE))
        terms = hashes * np.cumprod(np.full(len(hashes), HASH_BASE))
        self._sums = np.cumulative_sum(terms, include_initial=True)

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of ``length``-word spans that overlap no tile."""
        marked_counts = np.cumulative_sum(self.marked, include_initial=True)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )


def _longest_match(
    text_hash: _RollingHash, pattern_hash: _RollingHash, low: int, high: int
) -> int:
    """Binary search ``[low, high]`` for the longest common unmarked span's length; 0 if none."""
    longest, length = 0, low
    while low <= high:
        if np.isin(
            text_hash.unmarked(length)[1], pattern_hash.unmarked(length)[1]
        ).any():
            longest, low = length, length + 1
        else:
            high = length - 1
        length = (low + high + 1) // 2
    return longest


def _search_partition(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        doc_ids = batch["doc_id"].to_pylist()
        matches = [
            (doc_ids[row], *rest) for row, *rest in index.value.search(batch["text"])
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(matches, pa.struct(_MATCH_SCHEMA))
        )
