"""Tests for the trigram model and its data structures against naive reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.ngrams.corpus import encode
from footfall.llm.ngrams.elias_fano import EliasFano
from footfall.llm.ngrams.model import NgramModel, Smoothing
from footfall.llm.ngrams.trie import MISSING, Trie, path_order
from tests.llm.samples import EDGE_CASE_IDS, EDGE_CASE_ROWS, generate_text, words_of


def score_by_brute_force(
    train_texts: list, texts: list, smoothing: Smoothing
) -> list[tuple]:
    def extract_trigrams(text: str | None) -> list[tuple]:
        tokens = [None, None, *words_of(text), None]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    train_trigrams = [gram for text in train_texts for gram in extract_trigrams(text)]
    ngram_counts = Counter(
        gram[start:] for gram in train_trigrams for start in range(3)
    )
    context_counts = Counter(
        gram[start:2] for gram in train_trigrams for start in range(2)
    )
    normalizer = len(train_trigrams) + 0.1 * (
        len({w for _, _, w in train_trigrams}) + 1
    )

    def score_trigram(u, v, w) -> tuple:
        prior = smoothing.bigram * (context_counts[v,] + 1) ** smoothing.growth
        unigram_prob = (ngram_counts[w,] + 0.1) / normalizer
        bigram_prob = (ngram_counts[v, w] + prior * unigram_prob) / (
            context_counts[v,] + prior
        )
        prior = smoothing.trigram
        trigram_prob = (ngram_counts[u, v, w] + prior * bigram_prob) / (
            context_counts[u, v] + prior
        )
        return (
            1,
            ngram_counts[w,] > 0,
            math.log10(unigram_prob),
            math.log10(trigram_prob),
        )

    return [
        (
            len(train_trigrams),
            *np.sum([score_trigram(*gram) for gram in extract_trigrams(t)], axis=0),
        )
        for t in texts
    ]


def assert_scores(scores_df, ids: list, expected: list[tuple]) -> None:
    rows = sorted(scores_df.collect(), key=lambda row: str(row.doc_id))
    for row, (doc_id, metrics) in zip(
        rows, sorted(zip(map(str, ids), expected)), strict=True
    ):
        assert str(row.doc_id) == doc_id
        assert (row.train_tokens, row.n_tokens, row.n_known) == metrics[:3]
        assert row.base_score == pytest.approx(metrics[3])
        # Each token's score uses two or three stored log values, each quantized to one byte.
        assert row.score == pytest.approx(metrics[4], abs=0.05 + 0.015 * row.n_tokens)


@pytest.mark.parametrize(
    ("size", "largest"), [(1, 0), (700, 50), (700, 10**6), (64, 2**62)]
)
def test_elias_fano_access_and_successor(size, largest):
    rng = np.random.default_rng(size)
    values = np.sort((rng.random(size) ** 6 * largest).astype(np.int64))
    sequence = EliasFano(*EliasFano.encode(values))
    assert np.array_equal(sequence[np.arange(size)], values)
    targets = np.concatenate([values, values + 1, rng.integers(0, largest + 9, 500)])
    indexes, found = sequence.successor(targets)
    assert np.array_equal(indexes, np.searchsorted(values, targets))
    assert np.array_equal(found, np.isin(targets, values))


def test_trie_finds_only_stored_paths_and_prefixes():
    rng = np.random.default_rng(0)
    ids = np.array([0, 1, 2, 3, 5, 8, 900, 2**33, 2**34])
    stored_paths = np.unique(rng.choice(ids[:-1], (3, 90)), axis=1)
    query_paths = rng.choice(ids, (3, 2000))
    assert np.array_equal(
        query_paths[:, path_order(query_paths)],
        query_paths[:, np.lexsort(query_paths[::-1])],
    )
    for depth, nodes in enumerate(
        Trie(Trie.encode(stored_paths)).walk(query_paths), start=1
    ):
        node_ids = {
            prefix: n
            for n, prefix in enumerate(sorted(set(zip(*stored_paths[:depth]))))
        }
        assert nodes.tolist() == [
            node_ids.get(prefix, MISSING) for prefix in zip(*query_paths[:depth])
        ]


def test_sharded_model_matches_brute_force_on_seen_and_unseen_texts(
    spark, tmp_path, documents
):
    texts = [*EDGE_CASE_ROWS, *(generate_text(seed % 45, 200) for seed in range(60))]
    ids = [*EDGE_CASE_IDS, *range(100, 160)]
    smoothing = Smoothing(bigram=2, trigram=5)
    train_texts = [text for n, text in zip(ids, texts) if n is not None and n % 7 != 6]
    corpus = encode(documents(texts, ids), F.col("doc_id") % 7 != 6, block_bytes=20_000)
    model = NgramModel.fit(corpus, str(tmp_path), smoothing, tokens_per_shard=6000)
    assert len(list(tmp_path.glob("tries/*/*"))) == 7
    assert_scores(
        model.score(corpus), ids, score_by_brute_force(train_texts, texts, smoothing)
    )

    reloaded_model = NgramModel(spark, str(tmp_path))
    new_texts = ["never seen", generate_text(3, 50), generate_text(77, 50), None]
    scores_df = reloaded_model.score(
        encode(documents(new_texts), vocabulary=reloaded_model.vocabulary)
    )
    assert_scores(
        scores_df, range(4), score_by_brute_force(train_texts, new_texts, smoothing)
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, shop_dir):
    held_out = (
        queries.language_model_scores(spark, shop_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert sum(row.base_score < row.score < 0 for row in held_out) > 0.9 * len(held_out)


@pytest.mark.parametrize("texts", [[], ["nothing was learned"]])
def test_empty_training_set(tmp_path, documents, texts):
    corpus = encode(documents(texts), trains=False)
    scores_df = NgramModel.fit(corpus, str(tmp_path)).score(corpus)
    assert scores_df.collect() == [(0, 4, 0, 0, 0.0, 0.0)] * len(texts)
    with pytest.raises(FileExistsError):
        NgramModel.fit(corpus, str(tmp_path))
