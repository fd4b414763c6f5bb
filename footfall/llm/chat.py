"""Format conversations as training windows that fit a token budget.

A window is a contiguous range of complete turns, found by binary search over cumulative token
counts. It starts with the conversation's system turn and a short history, both repeated only as
context: each assistant message is included in the loss mask of exactly one window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.functions.relational import join_null_safe
from footfall.llm.batches import lengths_to_offsets, split_text_batches
from footfall.llm.chat_template import ASSISTANT, SYSTEM, render
from footfall.llm.frames import running_totals, limit_arrow_batch_size
from footfall.llm.tokenizing import load_encoder
from footfall.sources.scratch import materialize

_WINDOWS_PER_BATCH = 512
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total ``tokens`` and on the turns and tokens repeated as history.

    A window's new turns never cross a multiple of ``section_turns``, so the sections of a very long
    conversation can be formatted in parallel.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256

    def __post_init__(self) -> None:
        if self.tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "Need a positive budget, and less history than a section has turns"
            )


class _Turn(NamedTuple):
    role: str
    rendered: str
    text_span: tuple[int, int]
    tokens: int
    borrowed: bool


def format_conversations(
    turns: DataFrame, tokenizer: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has its ``text``, token count ``n_tokens`` and ``loss_spans`` as code point offsets.
    The first ``repeated_turns`` turns are context; ``first_turn`` is the zero-based index of the
    first new turn in the conversation. Only a conversation's first turn can be its system turn.
    Text is never truncated: an oversized turn gets its own window, which exceeds the budget.

    Null roles and texts become empty strings, and rows with a null ``conv_id`` form one
    conversation. Turns are ordered by ``turn`` (nulls last), role and text. Duplicate rows are kept
    as separate turns. Empty input produces no windows.
    """
    limit_arrow_batch_size(turns.sparkSession)
    message_cols = [F.col(name).cast("string") for name in ("role", "text")]
    turns = turns.select(F.col("conv_id").cast("long"), "turn", *message_cols)
    turns = turns.fillna("", ["role", "text"])
    return (
        _split_into_sections(turns, budget)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", F.desc("borrowed"), *_turn_order())
        .drop("turn")
        .mapInArrow(
            partial(_format_partition, tokenizer, budget),
            from_arrow_schema(_WINDOW_SCHEMA),
        )
    )


def choose_windows(
    token_counts: list[int], first_new: int, reserved_tokens: int, budget: WindowBudget
) -> Iterator[tuple[int, int, int]]:
    """Yield (history start, first new turn, end) for windows covering turns from ``first_new`` on.

    ``reserved_tokens`` is deducted from each window's budget. History is trimmed as needed to fit
    the first new turn.
    """
    offsets = lengths_to_offsets(token_counts)
    capacity = budget.tokens - reserved_tokens
    while first_new < len(token_counts):
        history_budget = min(budget.history_tokens, capacity - token_counts[first_new])
        start = int(np.searchsorted(offsets, offsets[first_new] - history_budget))
        start = min(first_new, max(start, first_new - budget.history_turns))
        end = max(
            first_new + 1,
            int(np.searchsorted(offsets, offsets[start] + capacity, "right")) - 1,
        )
        yield start, first_new, end
        first_new = end


def _turn_order() -> list:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _split_into_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``section`` and copy context turns to later sections as ``borrowed``.

    Only conversations that span multiple sections need their turns ranked.
    """
    size, keys = budget.section_turns, ["conv_id"]
    long_convs = materialize(turns.groupBy(keys).count().where(F.col("count") > size))
    unsplit = join_null_safe(turns, long_convs, keys, "left_anti")
    unsplit = unsplit.withColumns(
        {"section": F.lit(0).cast("long"), "borrowed": F.lit(False)}
    )

    ranked = join_null_safe(turns, long_convs, keys)
    ranked = materialize(running_totals(ranked, [*keys, *_turn_order()], rank=F.lit(1)))
    first_ranks = materialize(
        ranked.groupBy(keys).agg(F.min("rank").alias("first_rank"))
    )
    index = F.col("rank") - F.col("first_rank")
    max_section = F.floor((F.col("count") - 1) / size)
    start_section = F.floor(index / size)
    end_section = F.floor((index + budget.history_turns) / size)
    end_section = F.when(
        (index == 0) & (F.col("role") == SYSTEM), max_section
    ).otherwise(F.least(end_section, max_section))
    split = (
        join_null_safe(ranked, first_ranks, keys)
        .withColumn("section", F.explode(F.sequence(start_section, end_section)))
        .withColumn("borrowed", F.col("section") > start_section)
    )
    return unsplit.unionByName(split.select(*unsplit.columns))


def _format_partition(
    tokenizer: str, budget: WindowBudget, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    windows = (
        (conv_id, *window)
        for (conv_id, section), rows in groupby(
            _render_turns(tokenizer, batches), itemgetter(0)
        )
        for window in _build_windows(
            [turn for _, turn in rows], section * budget.section_turns, budget
        )
    )
    while batch := list(islice(windows, _WINDOWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(batch, pa.struct(_WINDOW_SCHEMA))
        )


def _render_turns(
    tokenizer: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[tuple, _Turn]]:
    for batch in split_text_batches(batches):
        rows = batch.to_pylist()
        parts = [render(row["role"], row["text"]) for row in rows]
        rendered = list(map("".join, parts))
        token_counts = np.diff(
            load_encoder(tokenizer).encode(pa.array(rendered))[1]
        ).tolist()
        for row, (prefix, text, _), full_text, n_tokens in zip(
            rows, parts, rendered, token_counts
        ):
            span = len(prefix), len(prefix) + len(text)
            turn = _Turn(row["role"], full_text, span, n_tokens, row["borrowed"])
            yield (row["conv_id"], row["section"]), turn


def _build_windows(
    turns: list[_Turn], section_start: int, budget: WindowBudget
) -> Iterator[tuple]:
    """Yield the windows of a section whose first non-context turn has index ``section_start``."""
    n_context = sum(turn.borrowed for turn in turns)
    has_system = turns[0].role == SYSTEM and (
        section_start == 0 or n_context > budget.history_turns
    )
    system = turns[:has_system]
    dialogue = turns[has_system:]
    n_history = max(0, n_context - has_system)
    reserved_tokens = sum(turn.tokens for turn in system)
    spans = list(
        choose_windows(
            [turn.tokens for turn in dialogue], n_history, reserved_tokens, budget
        )
    )

    turn_index = section_start
    for start, first_new, end in spans or [(0, 0, 0)]:
        window_turns = system + dialogue[start:end]
        n_repeated = has_system + first_new - start if turn_index else 0
        offsets = lengths_to_offsets(
            [len(turn.rendered) for turn in window_turns]
        ).tolist()
        loss_spans = [
            (offset + turn.text_span[0], offset + turn.text_span[1])
            for offset, turn in zip(offsets[n_repeated:], window_turns[n_repeated:])
            if turn.role == ASSISTANT
        ]
        text = "".join(turn.rendered for turn in window_turns)
        yield turn_index, n_repeated, sum(
            turn.tokens for turn in window_turns
        ), text, loss_spans
        turn_index += len(window_turns) - n_repeated
