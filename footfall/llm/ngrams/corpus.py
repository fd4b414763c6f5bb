"""Encode texts as word ids, assigned in descending order of frequency.

Texts are batched into blocks, each with a small local vocabulary. Only these vocabularies are
aggregated and joined, so even the most frequent word has just one row per block, and no task
processes the full vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import list_array, slice_by_size, rebatch_texts
from footfall.llm.frames import running_totals, prepare_text_input
from footfall.llm.packets import ENTRIES_PER_CHUNK, pack_columns, unpack_columns
from footfall.llm.words import split_words
from footfall.sources.scratch import materialize, materialized

# Reserved ids: end of text (also used as start padding) and out-of-vocabulary words.
END, UNKNOWN = 0, 1
_FIRST_WORD_ID = 2

_BLOCK_SCHEMA = (
    "first_row long, doc_ids array<long>, trains array<boolean>, tokens binary"
)
_TABULATED_IDS = 1 << 18


@dataclass(frozen=True)
class Corpus:
    """Materialized ``blocks`` of texts and their ``vocabulary`` of ``word``, ``count`` and ``id``.

    Each block holds its ``doc_ids``, a ``trains`` flag marking the training texts, and ``tokens``,
    the packed word ids with ``END`` after each text. Its row numbers start at ``first_row``.
    """

    blocks: DataFrame
    vocabulary: DataFrame


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded training counts: ids in the run at ``first_ids[i]`` have ``counts[i]``.

    Ids are sorted by descending count, and N tokens have at most sqrt(2N) distinct counts, so the
    table is small enough to send to every task. ``total`` and ``distinct`` count training tokens.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "Unigrams":
        """Build unigram counts from a vocabulary."""
        runs = vocabulary.groupBy(F.col("id") == END, "count").agg(
            F.min("id"), F.count("*")
        )
        rows = [
            (first_id, count, run_length)
            for _, count, first_id, run_length in runs.collect()
        ]
        first_ids, counts, run_lengths = np.array(sorted([*rows, (UNKNOWN, 0, 0)])).T
        return cls(
            first_ids,
            counts,
            int(counts @ run_lengths),
            int(run_lengths[counts > 0].sum()),
        )

    def step(self, ids: np.ndarray) -> np.ndarray:
        """Return the index into ``counts`` for each id."""
        run_indices = self._common_steps.take(ids, mode="clip")
        rare_positions = np.flatnonzero(ids >= _TABULATED_IDS)
        run_indices[rare_positions] = (
            np.searchsorted(self.first_ids, ids[rare_positions], "right") - 1
        )
        return run_indices

    @cached_property
    def _common_steps(self) -> np.ndarray:
        return np.searchsorted(self.first_ids, np.arange(_TABULATED_IDS), "right") - 1


def encode(
    docs: DataFrame,
    trains: Column | bool = True,
    vocabulary: DataFrame | None = None,
    block_bytes: int = 16 << 20,
) -> Corpus:
    """Encode full texts as word ids, using ``vocabulary`` or building one from the training rows.

    Text is split on ASCII whitespace, with A-Z lowercased. Null text is treated as empty, and a
    null ``trains`` as false. Every row is encoded, even if its ``doc_id`` is null or duplicated.
    """
    texts = prepare_text_input(
        docs,
        F.lit(trains).eqNullSafe(True).alias("trains"),
        F.monotonically_increasing_id().alias("row"),
    )
    schema = f"{_BLOCK_SCHEMA}, words array<string>, counts array<int>"
    with materialized(
        texts.mapInArrow(partial(_tokenize_blocks, block_bytes), schema)
    ) as local_blocks:
        entries = local_blocks.select(
            "first_row", F.posexplode(F.arrays_zip("words", "counts"))
        )
        entries = entries.select("first_row", "pos", "col.*").toDF(
            "first_row", "code", "word", "n"
        )
        if vocabulary is None:
            vocabulary = materialize(_build_vocabulary(entries, local_blocks))
        id_mapping = entries.join(vocabulary.hint("shuffle_hash"), "word")
        id_mapping = id_mapping.select(
            F.col("first_row").alias("block"), "code", "id"
        ).groupBy("block")
        cogrouped = (
            local_blocks.drop("words", "counts")
            .groupBy("first_row")
            .cogroup(id_mapping)
        )
        return Corpus(
            materialize(cogrouped.applyInArrow(_remap_to_global_ids, _BLOCK_SCHEMA)),
            vocabulary,
        )


def _tokenize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def as_list(values: pa.Array | np.ndarray) -> pa.Array:
        return list_array(values, [0, len(values)])

    for batch in rebatch_texts(batches, block_bytes):
        words = split_words(batch["text"])
        train_mask = np.repeat(
            batch["trains"].to_numpy(zero_copy_only=False), np.diff(words.bounds)
        )
        counts = np.bincount(words.codes[train_mask], minlength=len(words.vocabulary))
        yield pa.record_batch(
            {
                "first_row": batch["row"][:1],
                "doc_ids": as_list(batch["doc_id"]),
                "trains": as_list(batch["trains"]),
                "tokens": [
                    pack_columns(
                        [np.insert(words.codes + _FIRST_WORD_ID, words.bounds[1:], END)]
                    )
                ],
                "words": as_list(words.vocabulary),
                "counts": as_list(counts.astype(np.int32)),
            }
        )


def _build_vocabulary(entries: DataFrame, local: DataFrame) -> DataFrame:
    """Return the count and id of each training word, plus a row with a null word for ``END``."""
    counts = materialize(
        entries.filter("n > 0").groupBy("word").agg(F.sum("n").alias("count"))
    )
    ranked_df = running_totals(counts, [F.desc("count"), "word"], rank=F.lit(1))
    num_training_texts = F.coalesce(
        F.sum(F.size(F.array_remove("trains", False))), F.lit(0)
    )
    words = ranked_df.select(
        "word", "count", (F.col("rank") + _FIRST_WORD_ID).alias("id")
    )
    return words.union(local.select(F.lit(None), num_training_texts, F.lit(END)))


def _remap_to_global_ids(local: pa.Table, known: pa.Table) -> pa.Table:
    """Remap a block to global vocabulary ids and split it into chunks that are cheap to process."""
    block = local.to_struct_array()[0]
    (local_ids,) = unpack_columns(block["tokens"].as_buffer(), "<i4")
    local_to_global = np.full(local_ids.max() + 1, UNKNOWN)
    local_to_global[END] = END
    local_to_global[known["code"].to_numpy() + _FIRST_WORD_ID] = known["id"].to_numpy()

    text_offsets = np.append(0, np.flatnonzero(local_ids == END) + 1)
    chunk_slices = list(slice_by_size(np.diff(text_offsets), ENTRIES_PER_CHUNK))
    chunk_offsets = np.array([0, *(chunk_slice.stop for chunk_slice in chunk_slices)])
    return pa.table(
        {
            "first_row": block["first_row"].as_py() + chunk_offsets[:-1],
            "doc_ids": list_array(block["doc_ids"].values, chunk_offsets),
            "trains": list_array(block["trains"].values, chunk_offsets),
            "tokens": [
                pack_columns([local_to_global[chunk]])
                for chunk in np.split(local_ids, text_offsets[chunk_offsets[1:-1]])
            ],
        }
    )
