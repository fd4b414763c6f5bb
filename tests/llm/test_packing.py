"""Tests for sequence packing: lossless round trips, sequence limits and padding overhead."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from footfall.llm import packing, queries
from footfall.llm.packing import SequenceLimits, Piece
from tests.llm.samples import EDGE_CASE_IDS, EDGE_CASE_ROWS, generate_text


def assert_within_limits(pieces: list, limits: SequenceLimits) -> None:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert len(sequence) <= limits.segments
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens


def test_edge_case_rows_have_each_token_in_exactly_one_piece(
    documents, word_tokenizer, plain_ids
):
    pieces = packing.pack_documents(
        documents(EDGE_CASE_ROWS, EDGE_CASE_IDS), word_tokenizer, 2
    ).collect()
    assert_within_limits(pieces, SequenceLimits())
    expected = [
        (doc_id, start, len(ids), ids[start : start + 4096])
        for doc_id, ids in zip(
            EDGE_CASE_IDS, ([*plain_ids(word_tokenizer, t), 2] for t in EDGE_CASE_ROWS)
        )
        for start in range(0, len(ids), 4096)
    ]
    actual = [
        (p.doc_id, p.start, p.doc_tokens, np.frombuffer(p.ids, "<u4").tolist())
        for p in pieces
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_instruction_data_respects_token_segment_and_loss_limits(
    documents, word_tokenizer, plain_ids
):
    # Synthetic questions and answers with widely varying lengths.
    questions = [generate_text(n, n * 7 % 90) or None for n in range(150)]
    answers = [generate_text(-n, n * 11 % 50 if n % 3 else 1) for n in range(150)]
    limits = SequenceLimits(tokens=256, segments=3, loss_tokens=96)
    docs_df = documents(answers, ask=questions)
    pieces = packing.pack_documents(
        docs_df, word_tokenizer, 2, limits, prompt="ask", pool_size=16
    ).collect()
    assert_within_limits(pieces, limits)

    prompt_ids = defaultdict(list)
    loss_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        prompt_length = piece.length - piece.loss_tokens
        prompt_ids[piece.doc_id] += ids[:prompt_length]
        loss_ids[piece.doc_id] += ids[prompt_length:]
    assert prompt_ids == {
        n: plain_ids(word_tokenizer, text) for n, text in enumerate(questions)
    }
    assert loss_ids == {
        n: [*plain_ids(word_tokenizer, text), 2] for n, text in enumerate(answers)
    }


def test_sequence_concatenates_pieces_and_appends_padding(
    documents, word_tokenizer, plain_ids
):
    limits = SequenceLimits(tokens=8)
    long_text = "one two three"
    short_text = "four"
    pieces_df = packing.pack_documents(
        documents([short_text, long_text]).coalesce(1), word_tokenizer, 2, limits
    )
    [sequence] = packing.assemble_sequences(pieces_df, 300, limits).collect()
    expected = [
        *plain_ids(word_tokenizer, long_text),
        2,
        *plain_ids(word_tokenizer, short_text),
        2,
        300,
        300,
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert sequence.segments == [(0, 4, 4, 1, 0), (4, 2, 2, 0, 0)]


def test_dot_product_heuristic_pairs_complementary_pieces():
    long_prompt = Piece(0, 1, 0, 60, 5, 60, b"")
    long_answer = Piece(0, 2, 0, 40, 35, 40, b"")
    pieces = [long_prompt] * 10 + [long_answer] * 10
    sequences = packing.fill_sequences(pieces, SequenceLimits(100, 8, 40), pool_size=20)
    assert [sorted(sequence) for sequence in sequences] == [
        [long_prompt, long_answer]
    ] * 10


def test_corpus_padding_is_below_one_percent(spark, shop_dir):
    pieces_df = queries.packed_pieces(spark, shop_dir("sf0.01"))
    n_tokens, n_sequences = pieces_df.select(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert 0.99 < n_tokens / (4096 * n_sequences) <= 1


def test_empty_table(documents, word_tokenizer):
    assert packing.pack_documents(documents([]), word_tokenizer, 2).isEmpty()
