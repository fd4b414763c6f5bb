"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches",
KDD 2013). Per-coordinate learning rates let the model learn rare words quickly, and L1
regularization keeps nearly all weights at exactly zero, so the model sent to tasks is small.

Each feature's value is its log-count ratio between toxic and clean texts (Wang and Manning,
"Baselines and bigrams", ACL 2012). When labels are scarce, this concentrates the weight on
offensive terms rather than on the neutral words that co-occur with them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import (
    SLICE_BYTES,
    list_array,
    offsets_to_row_indices,
    run_offsets,
    split_text_batches,
)
from footfall.llm.frames import prepare_text_input, union_all, limit_arrow_batch_size
from footfall.llm.words import HASH_BASE, hash_strings, split_terms
from footfall.sources.scratch import materialized

THRESHOLD = 0.7

# Feature index layout: unigrams in the lower half, word pairs in the upper half, then the bias.
_HALF_BITS = 21
_PAIR_FEATURE_OFFSET = 1 << _HALF_BITS
_BIAS_INDEX = 2 * _PAIR_FEATURE_OFFSET

# Distances between paired words: 1 produces bigrams, and larger values produce skip-grams.
_PAIR_DISTANCES = (1, 2)
# Most pairs occur only once, so downweight them relative to unigrams to avoid overfitting.
_PAIR_VALUE = 0.25
# Word prefixes of these lengths are also features, so that inflected forms share weights.
_STEM_LENGTHS = range(3, 8)
# Neutral pseudocount for additive smoothing, which limits the influence of rare features.
_PRIOR_COUNT = 10
# Skip examples with a prediction error below this, since the update would be negligible.
_TOLERANCE = 1e-3
# Each word produces up to eight features, so use smaller batches than other operators do.
_HASH_BATCH_BYTES = SLICE_BYTES // 4


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL learning rate, ``alpha / (beta + sqrt(summed squared gradients))``, and penalties."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01

    def learn(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray, int]], num_features: int
    ) -> np.ndarray:
        """Fit weights in one pass over examples of (distinct indices, values, 0/1 label)."""
        weights, z, squared_grad_sums = np.zeros((3, num_features), np.float32)
        for indices, values, label in examples:
            active_weights = weights[indices]
            error = _sigmoid(active_weights @ values) - label
            if abs(error) < _TOLERANCE:
                continue
            gradient = error * values
            n_old = squared_grad_sums[indices]
            squared_grad_sums[indices] = n_new = n_old + gradient**2
            sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha
            z[indices] = z_new = z[indices] + gradient - sigma * active_weights
            denominator = (self.beta + np.sqrt(n_new)) / self.alpha + self.l2
            weights[indices] = (z_new.clip(-self.l1, self.l1) - z_new) / denominator
        return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse log-odds weights by feature index: typically hundreds, and at most 2**22 + 1."""

    weights: dict[int, float]

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of each text. Null and empty texts use only the bias."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coefficients = _to_dense_vector(
                list(self.weights), list(self.weights.values())
            )
            record_batches = (pa.record_batch({"text": texts}) for texts in batches)
            for chunk in split_text_batches(record_batches, _HASH_BATCH_BYTES):
                features, offsets = hash_features(chunk["text"])
                logits = np.add.reduceat(
                    coefficients[features], offsets[:-1], dtype=np.float64
                )
                yield pa.array(_sigmoid(logits))

        limit_arrow_batch_size(SparkSession.active())
        return toxicity(text.cast("string"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    epochs: int = 8,
    learner: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on the full text of up to ``max_examples`` labelled docs.

    Examples are sampled and ordered by a hash of ``doc_id``, so the model is independent of
    partitioning. Features are hashed in parallel, then streamed through a single task: once to
    compute feature counts, and ``epochs`` times for training.

    Null ids and null labels are ignored, null text is treated as empty, and rows are deduplicated.
    A document with conflicting labels is treated as toxic. With no examples, the model has no
    weights and all scores are 0.5; with only one class, every text gets the same score.
    """
    sampled_labels = (
        labels.dropna(subset="toxic")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        prepare_text_input(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(_hash_examples, "doc_id long, toxic boolean, features array<int>")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "features")
    )
    with materialized(examples) as training_set:
        feature_values = training_set.coalesce(1).mapInArrow(
            _compute_feature_values, "feature long, value float"
        )
        broadcast_values = docs.sparkSession.sparkContext.broadcast(
            _to_dense_vector(*feature_values.toArrow().columns)
        )
        all_epochs = union_all([training_set] * epochs).coalesce(1)
        weights = all_epochs.mapInArrow(
            partial(_train_ftrl, learner, broadcast_values),
            "feature long, weight double",
        )
        model = ToxicityModel(dict(weights.collect()))
    broadcast_values.destroy()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if toxic) per row, keeping duplicates."""
    scores = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score(F.col("text")) < threshold)


def hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices as a ragged array, with the bias last."""
    words = split_terms(texts)
    hashes = words.hashes()
    remaining = words.remaining()
    row_keys = np.arange(len(texts) + 1, dtype=np.uint64) << 32
    word_row_keys = row_keys[offsets_to_row_indices(words.bounds)]
    shift = 64 - _HALF_BITS

    keys = [row_keys[:-1] | _BIAS_INDEX, word_row_keys | hashes >> shift]
    for length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        )
        stem_hashes = hash_strings(stems.dictionary)[stems.indices.to_numpy()][
            words.codes
        ]
        keys.append((word_row_keys | stem_hashes >> shift)[stem_hashes != hashes])
    for distance in _PAIR_DISTANCES:
        pair_hashes = (
            (hashes[:-distance] + distance) * HASH_BASE + hashes[distance:]
        ) * HASH_BASE
        keys.append(
            (word_row_keys[:-distance] | _PAIR_FEATURE_OFFSET | pair_hashes >> shift)[
                remaining[:-distance] > distance
            ]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_offsets(keys)[:-1]]
    return keys.astype(np.int32), np.searchsorted(keys, row_keys)


def _hash_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches, _HASH_BATCH_BYTES):
        features = list_array(*hash_features(chunk["text"]))
        yield chunk.select(["doc_id", "toxic"]).append_column("features", features)


def _iter_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each document's features and label, skipping consecutive duplicates of ``doc_id``."""
    previous_doc_id = None
    for batch in batches:
        features = batch["features"]
        flat_features = features.values.to_numpy()
        offsets = features.offsets.to_pylist()
        rows = zip(batch["doc_id"].to_pylist(), batch["toxic"].to_pylist(), strict=True)
        for (doc_id, label), (start, end) in zip(rows, pairwise(offsets), strict=True):
            if doc_id != previous_doc_id:
                yield flat_features[start:end].astype(np.intp), int(label)
            previous_doc_id = doc_id


def _compute_feature_values(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield smoothed log-count ratios of features overrepresented in toxic texts, plus the bias."""
    clean_counts, toxic_counts = counts = np.zeros((2, _BIAS_INDEX), np.int32)
    for features, label in _iter_examples(batches):
        counts[label, features[:-1]] += 1
    features = np.flatnonzero(toxic_counts * clean_counts.any())
    toxic_fraction = toxic_counts.sum() / max(1, counts.sum())
    values = np.log(toxic_counts[features] / toxic_fraction + _PRIOR_COUNT)
    values -= np.log(clean_counts[features] / (1 - toxic_fraction) + _PRIOR_COUNT)
    values[features >= _PAIR_FEATURE_OFFSET] *= _PAIR_VALUE
    yield pa.record_batch(
        {
            "feature": np.append(features[values > 0], _BIAS_INDEX),
            "value": np.append(values[values > 0], 1).astype(np.float32),
        }
    )


def _train_ftrl(
    learner: FtrlConfig, shared_values: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    feature_values = shared_values.value

    def iter_scaled_examples() -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        for features, label in _iter_examples(batches):
            selected_features = features[feature_values[features] > 0]
            yield selected_features, feature_values[selected_features], label

    coefficients = (
        learner.learn(iter_scaled_examples(), _BIAS_INDEX + 1) * feature_values
    )
    features = np.flatnonzero(coefficients)
    yield pa.record_batch(
        {"feature": features, "weight": coefficients[features].astype(float)}
    )


def _to_dense_vector(indices: ArrayLike, values: ArrayLike) -> np.ndarray:
    """Build a dense 16 MB vector with ``values`` at ``indices`` and zeros elsewhere."""
    vector = np.zeros(_BIAS_INDEX + 1, np.float32)
    vector[np.asarray(indices, np.intp)] = values
    return vector


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
