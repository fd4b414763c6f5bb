"""Tests for shared operator helpers against simple reference implementations."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from footfall.llm import frames, packets
from footfall.llm.files import load_arrays, save_arrays
from footfall.llm.tokenizing import Encoder
from footfall.llm.words import split_words
from tests.llm.samples import EDGE_CASE_TEXTS, words_of

TRICKY_TEXTS = st.lists(st.text("aZsté ßÿµİſ日'.,<|>-19\n\t\r  ̸́×", max_size=30))
deterministic = settings(deadline=None, derandomize=True, database=None)


def split_rows(values: np.ndarray, offsets: np.ndarray) -> list[list]:
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@deterministic
@given(TRICKY_TEXTS)
def test_split_words_splits_on_ascii_whitespace(texts):
    texts = [*texts, *EDGE_CASE_TEXTS[:8]]
    words = split_words(pa.array(texts, pa.string()))
    vocabulary = np.array(words.vocabulary.to_pylist(), object)
    assert split_rows(vocabulary[words.codes], words.bounds) == list(
        map(words_of, texts)
    )


@pytest.mark.parametrize("tokenizer", ["byte_tokenizer", "word_tokenizer"])
def test_fragment_encoding_matches_whole_text_encoding(request, plain_ids, tokenizer):
    path = request.getfixturevalue(tokenizer)
    encoder = Encoder(path)

    def assert_matches_reference(texts):
        ids = encoder.encode(pa.array(["cut off", *texts], pa.string())[1:], end_id=2)
        assert split_rows(*ids) == [[*plain_ids(path, text), 2] for text in texts]

    assert_matches_reference(EDGE_CASE_TEXTS)
    deterministic(given(TRICKY_TEXTS)(assert_matches_reference))()


def test_encoder_falls_back_to_whole_text_encoding(tmp_path, byte_tokenizer, plain_ids):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    path = str(tmp_path / "prefixed.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    text = "Well, it's\nfine."
    assert Encoder(path).encode(pa.array([text]))[0].tolist() == plain_ids(path, text)


@deterministic
@given(
    st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2, st.just(7)), min_size=1)
)
def test_packet_round_trip(rows):
    columns = np.array(rows).T.copy()
    assert np.array_equal(
        packets.unpack_columns(packets.pack_columns(columns)), columns
    )


def test_multi_stage_shuffle_sends_every_entry_to_its_partition(spark):
    partitioner = packets.HashPartitioner(
        places=11, key=lambda columns: columns[0], fan_out=3
    )
    shuffled = partitioner.send(
        spark.range(0, 500, 1, 2),
        lambda batches: ([b["id"].to_numpy()] for b in batches),
    )
    assignments = [
        (n, row.place)
        for row in shuffled.collect()
        for n in packets.unpack_columns(row.packet)[0]
    ]
    assert sorted(assignments) == [(n, n % 11) for n in range(500)]


def test_array_file_can_be_rewritten_and_is_memory_mapped(tmp_path):
    arrays = [
        np.arange(5),
        np.empty(0, np.uint8),
        np.array([True, False]),
        np.arange(99, dtype="u1"),
    ]
    for _ in range(2):
        save_arrays(tmp_path.as_uri(), "file", arrays)
    loaded = load_arrays(str(tmp_path), "file")
    assert [file.name for file in tmp_path.iterdir()] == ["file"]
    assert [array.tolist() for array in loaded] == [array.tolist() for array in arrays]
    assert not loaded[0].flags.owndata


def test_running_totals_continue_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = frames.running_totals(
            spark.range(200), [F.desc("id")], before=F.col("id")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    descending = range(199, -1, -1)
    assert dict(totals.collect()) == dict(
        zip(descending, accumulate(descending, initial=0))
    )


def test_anti_join_is_exact_when_prefilter_is_saturated(spark, documents, monkeypatch):
    monkeypatch.setattr(frames, "_SIEVE_BITS", 128)
    docs = documents(["text"] * 300)
    result = frames.anti_join_with_prefilter(
        docs, spark.range(0, 300, 3).toDF("doc_id")
    )
    assert sorted(result.collect()) == [row for row in docs.collect() if row.doc_id % 3]
