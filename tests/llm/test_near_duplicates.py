"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from importlib.resources import files
from itertools import combinations

import duckdb
import pytest

from footfall.llm import near_duplicates, queries
from footfall.llm.near_duplicates import SimilarityConfig
from footfall.sources.dataset import table_path
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.samples import EDGE_CASE_TEXTS, replace_words, generate_text, words_of


def group_by_brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets, labels = [build_shingles(words_of(text)) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def test_matches_brute_force_on_chains_borderline_groups_and_boilerplate(documents):
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 80)
    chain = [generate_text(3, 120)]
    while len(chain) < 40:
        chain.append(replace_words(chain[-1], len(chain), 2))
    unique_words = [f"w{n}" for n in range(103)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        replace_words(EDGE_CASE_TEXTS[-1], 0, 300),
        *chain[::2],
        *chain[1::2],
        # The base text is omitted, so some variant pairs match and the rest fall just below the threshold.
        *(replace_words(base, seed, 2 + seed % 4) for seed in range(150)),
        *(
            f"{boilerplate} {generate_text(seed, 5 + seed % 30)}"
            for seed in range(100, 160)
        ),
        *[generate_text(4, 50)] * 120,
        # A Jaccard similarity of 80/100 exactly meets the threshold; 63/80 does not.
        *(" ".join(unique_words[:length]) for length in (103, 83, 66)),
    ]
    groups_df = near_duplicates.group_near_duplicates(
        documents(texts), SimilarityConfig(4), 40_000
    )
    assert_same_rows(groups_df.drop("n_rows"), group_by_brute_force(texts, 4))


def test_query_matches_reference_sql(spark, shop_dir):
    data_dir = shop_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        statement = (
            files("footfall.llm").joinpath("near_duplicate_groups.sql").read_text()
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(queries.near_duplicate_groups(spark, data_dir), expected)


def test_keeps_one_full_row_per_group_with_duplicate_rows_and_null_ids(documents):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (2, replace_words(text, 0, 2)),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
    ]
    rows += [(None, text), (None, text)]
    docs_df = documents([text for _, text in rows], [doc_id for doc_id, _ in rows])
    expected = [tuple(docs_df.collect()[n]) for n in (1, 2, 4, 5, 6)]
    assert_same_rows(near_duplicates.drop_near_duplicates(docs_df), expected)


def test_empty_table(documents):
    assert near_duplicates.drop_near_duplicates(documents([])).isEmpty()


def test_rejects_too_few_coordinates_for_false_negative_rate():
    assert SimilarityConfig().min_collisions == 79
    with pytest.raises(ValueError, match="enough coordinates"):
        SimilarityConfig(coordinates=4)
