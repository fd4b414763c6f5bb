"""Pack examples into training sequences using vector bin packing.

A sequence has capacity in three dimensions: tokens, segments, and tokens included in the loss. It
is filled with the dot-product heuristic, which greedily adds the piece whose demand vector best
aligns with the remaining capacity (Panigrahy et al., "Heuristics for vector bin packing", 2011).
Each task packs its own partition from a bounded candidate pool, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.batches import split_text_batches
from footfall.llm.frames import prepare_text_input
from footfall.llm.tokenizing import load_encoder

# The longest pieces are emitted first and share a batch; at 4096 tokens each, a batch is 2 MB.
_PIECES_PER_BATCH = 128
_INT_COLUMNS = (
    "sequence_id",
    "offset",
    "doc_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
)
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(_INT_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be positive")


class Piece(NamedTuple):
    """All or part of an example that fits one sequence. Loss covers its last ``loss_tokens``."""

    partition: int
    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    pool_size: int = 4096,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    An example is the tokens of the ``prompt`` column (excluded from the loss), followed by those
    of ``text`` and then ``end_id``. It is split only if it exceeds a limit on its own. A piece
    holds ``length`` of its example's ``doc_tokens`` tokens, beginning at ``start`` and stored in
    ``ids`` as little-endian 32-bit integers. The last ``loss_tokens`` are included in the loss.

    Each piece is located at ``offset`` in sequence ``sequence_id``. Sequence ids are unique but not
    consecutive and depend on the partitioning, so materialize the result before reusing it.

    Null text is treated as empty and yields only the end token. Every row is an example, even if
    its ``doc_id`` is null or duplicated, and empty input gives empty output. Ties between pieces
    are broken by position in the pool.
    """
    input_df = prepare_text_input(
        docs,
        (F.lit(None) if prompt is None else F.col(prompt))
        .cast("string")
        .alias("prompt"),
        F.spark_partition_id().alias("partition"),
    )
    pack_fn = partial(_pack_partition, tokenizer, end_id, limits, pool_size)
    return input_df.mapInArrow(pack_fn, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and ordered ``segments``."""
    piece_struct = F.struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece_struct)).alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(ids, 4 * limits.tokens, F.lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


def fill_sequences(
    pieces: Iterable[Piece], limits: SequenceLimits, pool_size: int
) -> Iterator[list[Piece]]:
    """Greedily fill one sequence at a time from a pool that is refilled as pieces are consumed."""
    pending = iter(pieces)
    pool = list(islice(pending, pool_size))
    capacity = np.array(astuple(limits), float)
    sentinel_demand = capacity + 1

    def get_demand(piece: Piece | None) -> Iterable[float]:
        return (
            sentinel_demand if piece is None else (piece.length, 1, piece.loss_tokens)
        )

    demands = (
        np.array([get_demand(piece) for piece in pool], float).reshape(-1, 3).T.copy()
    )
    sequence, remaining_capacity = [], capacity.copy()
    while True:
        fits = (demands <= remaining_capacity[:, None]).all(axis=0)
        if fits.any():
            best_index = np.argmax(remaining_capacity / capacity**2 @ demands * fits)
            sequence.append(pool[best_index])
            remaining_capacity -= demands[:, best_index]
            pool[best_index] = next(pending, None)
            demands[:, best_index] = get_demand(pool[best_index])
        elif sequence:
            yield sequence
            sequence, remaining_capacity = [], capacity.copy()
        else:
            return


def _pack_partition(
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits,
    pool_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequences = fill_sequences(
        _split_into_pieces(tokenizer, end_id, limits, batches), limits, pool_size
    )

    def generate_rows() -> Iterator[tuple]:
        for sequence_index, sequence in enumerate(sequences):
            offset = 0
            for piece in sequence:
                yield piece.partition << 32 | sequence_index, offset, *piece[1:]
                offset += piece.length

    rows = generate_rows()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(batch, pa.struct(_PIECE_SCHEMA))
        )


def _split_into_pieces(
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Piece]:
    for batch in split_text_batches(batches):
        encoder = load_encoder(tokenizer)
        partition_id = batch["partition"][0].as_py()
        prompts, prompt_offsets = encoder.encode(batch["prompt"])
        targets, target_offsets = encoder.encode(batch["text"], end_id)
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            prompt_ids = prompts[prompt_offsets[row] : prompt_offsets[row + 1]]
            ids = np.concatenate(
                [prompt_ids, targets[target_offsets[row] : target_offsets[row + 1]]]
            )
            start = 0
            while start < len(ids):
                target_start = max(start, len(prompt_ids))
                end = min(
                    len(ids), start + limits.tokens, target_start + limits.loss_tokens
                )
                loss_tokens = max(0, end - target_start)
                id_bytes = ids[start:end].tobytes()
                yield Piece(
                    partition_id,
                    doc_id,
                    start,
                    end - start,
                    loss_tokens,
                    len(ids),
                    id_bytes,
                )
                start = end
