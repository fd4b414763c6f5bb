"""Tests for Huffman codes against exhaustive search and for lossless token file round trips."""

from itertools import product

import numpy as np
import pytest

from footfall.llm import token_files
from footfall.llm.huffman import HuffmanCode, code_lengths
from tests.llm.samples import EDGE_CASE_IDS, EDGE_CASE_ROWS, generate_text


@pytest.mark.parametrize("limit", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 4, 8, 16], [5, 5, 5, 5, 5], [1, 900, 2, 3, 50, 50]]
)
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    candidates = product(range(1, limit + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, code) for code in candidates if sum(2.0**-n for n in code) <= 1
    )
    unused_symbol_length, *lengths = code_lengths(
        np.array([0, *counts]), limit
    ).tolist()
    assert (
        unused_symbol_length == 0
        and max(lengths) <= limit
        and sum(2.0**-n for n in lengths) == 1
    )
    assert np.dot(counts, lengths) == min_cost


def test_codes_are_canonical():
    data, _ = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), 4
    )
    assert "".join(map(str, np.unpackbits(data)[:9])) == "".join(
        ["0", "10", "110", "111"]
    )


@pytest.mark.parametrize("vocabulary", [1, 2, 3000])
def test_blocks_decode_independently_from_checkpoints(vocabulary):
    ids = np.random.default_rng(0).zipf(1.3, 20_001) % vocabulary
    code = HuffmanCode(code_lengths(np.bincount(ids), 12))
    data, checkpoints = code.encode(ids, 100)
    assert np.array_equal(code.decode(data, checkpoints, 100)[: len(ids)], ids)
    assert np.array_equal(
        code.decode(data, checkpoints[[130]], 100), ids[13_000:13_100]
    )


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, documents, byte_tokenizer, plain_ids
):
    rows = [
        *zip(EDGE_CASE_IDS, EDGE_CASE_ROWS),
        *((n * 37 % 100 - 200, generate_text(n, 300)) for n in range(100)),
    ]
    docs_df = documents([text for _, text in rows], [n for n, _ in rows])
    output_dir = str(tmp_path / "100% of ids")
    token_files.write_token_files(
        docs_df, output_dir, byte_tokenizer, 2, block_size=64, ids_per_file=9000
    )

    expected, all_ids = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = [*plain_ids(byte_tokenizer, text), 2]
        expected.append(
            (doc_id, len(all_ids), len(ids), np.array(ids, "<u4").tobytes())
        )
        all_ids += ids
    actual = token_files.read_token_files(spark, output_dir).collect()
    assert sorted(actual, key=lambda row: row.start) == expected

    manifest = sorted(spark.read.parquet(f"{output_dir}/manifest").collect())
    last_file = token_files.TokenFile.open(output_dir, manifest[-1].file)
    assert len(manifest) > 5 and len(last_file.data) < manifest[-1].n_ids * 2
    assert (
        last_file.ids(1000, 1077).tolist() == all_ids[manifest[-1].start :][1000:1077]
    )


def test_empty_table(spark, tmp_path, documents, byte_tokenizer):
    token_files.write_token_files(documents([]), str(tmp_path), byte_tokenizer, 2)
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(["new"]), str(tmp_path), byte_tokenizer, 2
        )
