"""A trigram language model stored as sharded tries, with distributed training and scoring.

Smoothing uses hierarchical Dirichlet priors (MacKay and Peto, "A hierarchical Dirichlet language
model", 1995). For a word w following the words u and v, where c is the training count:

    P(w)     = (c(w) + 0.1) / (N + 0.1 (V + 1))
    P(w|v)   = (c(vw) + a(v) P(w)) / (c(v) + a(v))
    P(w|u,v) = (c(uvw) + b P(w|v)) / (c(uv) + b)

The log probability decomposes into terms that need only unigram counts, which every task has, and
terms keyed by bigram: the gains from observing vw and uvw, and the backoff penalty of vw as the
next word's context. The model is therefore sharded by bigram, so each token is looked up in one
shard and no part of the model is broadcast. Nothing is pruned, so the number of shards grows with
the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import lengths_to_offsets, run_offsets, mix64
from footfall.llm.files import load_arrays, save_arrays, resolve_executor_uri
from footfall.llm.ngrams.corpus import END, Corpus, Unigrams
from footfall.llm.ngrams.trie import MISSING, Trie, path_nodes, path_order
from footfall.llm.packets import (
    Columns,
    HashPartitioner,
    repartition_packets,
    read_packets,
    rebalance_packets,
    unpack_columns,
)
from footfall.llm.words import HASH_BASE
from footfall.sources.filesystem import exists
from footfall.sources.scratch import materialize

# Log values are quantized to a byte q representing q**2 units, which gives the best precision for
# the small values most n-grams have. Integer units keep sums independent of aggregation order.
_QUANTIZATION_UNIT = 2.0**-12
_UNIGRAM_PRIOR = 0.1
_LOOKUP_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet prior strengths: ``a(v) = bigram * (c(v) + 1) ** growth`` and ``b = trigram``.

    By Heaps' law, frequent words have more distinct successors, so the prior must grow with c(v).
    """

    bigram: float = 20.0
    growth: float = 2 / 3
    trigram: float = 1000.0


@dataclass(frozen=True)
class _Estimator:
    """Unigram statistics and smoothing parameters available to every task."""

    unigrams: Unigrams
    smoothing: Smoothing

    def probabilities(self) -> np.ndarray:
        """Return P(w) for each unigram count."""
        normalizer = self.unigrams.total + _UNIGRAM_PRIOR * (self.unigrams.distinct + 1)
        return (self.unigrams.counts + _UNIGRAM_PRIOR) / normalizer

    def priors(self) -> np.ndarray:
        """Return a(v) for each unigram count."""
        return (
            self.smoothing.bigram
            * (self.unigrams.counts + 1.0) ** self.smoothing.growth
        )


@dataclass(frozen=True)
class NgramModel:
    """A model stored in ``folder`` as ``vocabulary``, ``tries`` and ``settings`` (written last)."""

    spark: SparkSession
    folder: str

    @classmethod
    def fit(
        cls,
        corpus: Corpus,
        folder: str,
        smoothing: Smoothing = Smoothing(),
        tokens_per_shard: int = 1 << 20,
    ) -> "NgramModel":
        """Fit on the training documents and write to ``folder``, which must not contain a model.

        Documents are not deduplicated. With an empty training set, every token has probability 1,
        because the unknown word is the only word in the vocabulary.
        """
        spark = corpus.blocks.sparkSession
        if exists(spark, f"{folder}/vocabulary"):
            raise FileExistsError(f"{folder} already holds a model")
        corpus.vocabulary.write.parquet(f"{folder}/vocabulary")
        estimator = _Estimator(Unigrams.of(corpus.vocabulary), smoothing)
        num_shards = max(1, math.ceil(estimator.unigrams.total / tokens_per_shard))
        counts = repartition_packets(
            HashPartitioner(num_shards, _pair_hash).send(corpus.blocks, _count_trigrams)
        )
        build_fn = partial(_build_tries, estimator, resolve_executor_uri(spark, folder))
        built_shards = materialize(counts.mapInArrow(build_fn, "id long"))

        empty_shards = spark.range(num_shards).join(built_shards, "id", "left_anti")
        settings = {"shards": num_shards, **asdict(smoothing)}
        columns = (F.lit(value).alias(name) for name, value in settings.items())
        settings_df = empty_shards.select(F.collect_list("id").alias("empty"), *columns)
        settings_df.write.json(f"{folder}/settings")
        return cls(spark, folder)

    @property
    def vocabulary(self) -> DataFrame:
        """The vocabulary that documents must be encoded with before scoring."""
        return self.spark.read.parquet(f"{self.folder}/vocabulary")

    def score(self, corpus: Corpus) -> DataFrame:
        """Return each document's ``score``, the log10 probability of its words and end token.

        The other columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens`` (training set size) and ``base_score`` (unigram-only log10 probability).
        """
        settings = self.spark.read.json(f"{self.folder}/settings").first().asDict()
        num_shards = settings.pop("shards")
        empty_shards = frozenset(settings.pop("empty"))
        estimator = _Estimator(Unigrams.of(self.vocabulary), Smoothing(**settings))

        trigrams = rebalance_packets(
            HashPartitioner(num_shards, _pair_hash).send(corpus.blocks, _list_trigrams)
        )
        lookup_fn = partial(
            _look_up_trigrams,
            resolve_executor_uri(self.spark, self.folder),
            empty_shards,
        )
        partial_scores = HashPartitioner(num_shards, _row_hash).send(
            trigrams, lookup_fn
        )
        trie_scores = materialize(
            rebalance_packets(partial_scores).mapInArrow(
                _sum_partial_scores, "row long, units long"
            )
        )
        trie_scores = trie_scores.groupBy("row").agg(F.sum("units").alias("units"))
        unigram_scores = corpus.blocks.mapInArrow(
            partial(_score_unigrams, estimator),
            "row long, doc_id long, n_tokens long, n_known long, base_score double, backoff double",
        )
        return unigram_scores.join(trie_scores, "row").select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(estimator.unigrams.total).cast("long").alias("train_tokens"),
            "base_score",
            (
                F.col("base_score")
                + F.col("backoff")
                + F.col("units") * _QUANTIZATION_UNIT
            ).alias("score"),
        )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, np.ndarray]]:
    for batch in batches:
        for block in batch.to_struct_array():
            yield block, unpack_columns(block["tokens"].as_buffer())[0]


def _extract_trigrams(tokens: np.ndarray) -> Columns:
    """Return columns of each token w, its context v and u, and its document index in the block."""
    lag1 = np.roll(tokens, 1)
    lag2 = np.roll(tokens, 2) * (lag1 != END)
    return tokens, lag1, lag2, lengths_to_offsets(tokens == END)[:-1]


def _pair_hash(columns: Columns) -> np.ndarray:
    return mix64(columns[0].view(np.uint64) * HASH_BASE + columns[1].view(np.uint64))


def _row_hash(columns: Columns) -> np.ndarray:
    # Send adjacent documents to the same partition so their row ids compress well.
    return mix64(columns[0] >> 8)


def _merge_counts(*columns: np.ndarray) -> Columns:
    """Sort the paths and sum the counts of duplicates. The last column holds the counts."""
    order = path_order(columns[:-1])
    *paths, counts = (column[order] for column in columns)
    offsets = path_nodes(paths)[-1]
    return *(ids[offsets[:-1]] for ids in paths), np.diff(
        lengths_to_offsets(counts)[offsets]
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block, tokens in _unpack_blocks(batches):
        *paths, doc_indices = _extract_trigrams(tokens)
        train_mask = block["trains"].values.to_numpy(zero_copy_only=False)[doc_indices]
        if train_mask.any():
            yield _merge_counts(
                *(column[train_mask] for column in (*paths, train_mask))
            )


def _list_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block, tokens in _unpack_blocks(batches):
        *paths, doc_indices = _extract_trigrams(tokens)
        yield *paths, doc_indices + block["first_row"].as_py()


def _build_tries(
    estimator: _Estimator, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, chunks in read_packets(batches):
        merged = np.empty((4, 0), np.int64)
        for chunk in chunks:
            merged = _merge_counts(*np.concatenate([merged, chunk], axis=1))
        arrays = [
            *map(_quantise, _compute_odds(estimator, *merged)),
            *Trie.encode(merged[:-1]),
        ]
        save_arrays(*_trie_file(folder, shard), arrays)
        yield pa.record_batch({"id": [shard]})


def _trie_file(folder: str, shard: int) -> tuple[str, str]:
    return f"{folder}/tries/{shard // 1000:06d}", f"{shard:09d}.bin"


def _compute_odds(
    estimator: _Estimator,
    w: np.ndarray,
    v: np.ndarray,
    u: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return count-to-prior ratios for bigrams, bigrams as contexts, and trigrams."""
    offsets = path_nodes([w, v])[-1]
    w = w[offsets[:-1]]
    v = v[offsets[:-1]]
    bigram_counts = np.diff(lengths_to_offsets(counts)[offsets])
    unigrams = estimator.unigrams
    trigram_prior = estimator.smoothing.trigram
    v_count_indices = unigrams.step(v)
    bigram_prior = estimator.priors()[v_count_indices]
    pseudocounts = bigram_prior * estimator.probabilities()[unigrams.step(w)]
    bigram_probs = (bigram_counts + pseudocounts) / (
        unigrams.counts[v_count_indices] + bigram_prior
    )
    return (
        bigram_counts / pseudocounts,
        bigram_counts / trigram_prior * (w != END),
        counts / (trigram_prior * np.repeat(bigram_probs, np.diff(offsets))),
    )


def _quantise(odds: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.sqrt(np.log10(1 + odds) / _QUANTIZATION_UNIT))
        .clip(max=255)
        .astype(np.uint8)
    )


def _dequantise(codes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return codes[nodes].astype(np.int64) ** 2 * (nodes != MISSING)


def _look_up_trigrams(
    folder: str, empty: frozenset[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard, chunks in read_packets(batches, _LOOKUP_BATCH_SIZE):
        if shard in empty:
            yield from (
                _sum_by_row(row_ids, np.zeros_like(row_ids)) for *_, row_ids in chunks
            )
            continue
        bigram_gains, backoff_penalties, trigram_gains, *trie_arrays = load_arrays(
            *_trie_file(folder, shard)
        )
        trie = Trie(trie_arrays)
        for *paths, row_ids in chunks:
            order = path_order(paths)
            _, bigrams, trigrams = trie.walk([ids[order] for ids in paths])
            units = np.empty_like(row_ids)
            units[order] = (
                _dequantise(bigram_gains, bigrams)
                - _dequantise(backoff_penalties, bigrams)
                + _dequantise(trigram_gains, trigrams)
            )
            yield _sum_by_row(row_ids, units)


def _sum_by_row(row_ids: np.ndarray, units: np.ndarray) -> Columns:
    order = np.argsort(row_ids, kind="stable")
    offsets = run_offsets(row_ids[order])
    return row_ids[order[offsets[:-1]]], np.diff(
        lengths_to_offsets(units[order])[offsets]
    )


def _sum_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, chunks in read_packets(batches):
        for chunk in chunks:
            yield pa.record_batch(list(_sum_by_row(*chunk)), ["row", "units"])


def _score_unigrams(
    estimator: _Estimator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the per-document score terms that need no trie lookup.

    Each token also serves once as a context, with the end token acting as the start token.
    """
    counts = estimator.unigrams.counts
    priors = estimator.priors()
    terms = {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10(estimator.probabilities()),
        "backoff": np.log10(priors / (counts + priors)),
    }
    # The first token's context is not a stored bigram, so apply its backoff once per document.
    terms["backoff"][END] -= np.log10(1 + counts[END] / estimator.smoothing.trigram)
    for block, tokens in _unpack_blocks(batches):
        offsets = np.append(0, np.flatnonzero(tokens == END) + 1)
        count_indices = estimator.unigrams.step(tokens)
        yield pa.record_batch(
            {
                "row": block["first_row"].as_py() + np.arange(len(offsets) - 1),
                "doc_id": block["doc_ids"].values,
                "n_tokens": np.diff(offsets),
            }
            | {
                name: np.add.reduceat(term[count_indices], offsets[:-1])
                for name, term in terms.items()
            }
        )
