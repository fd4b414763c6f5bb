"""Near-duplicate detection using an inverted index join on MinHash signatures.

Documents are indexed by each coordinate-value pair, or *token*, of their signature. Similar
documents collide on many tokens, so with tokens sorted by ascending frequency they must share one
in a short *prefix*. Only the prefix posting lists are merged. Long lists, which come from
boilerplate, are skipped, and a candidate's collisions in them are looked up directly (Li, Lu and
Lu, "Efficient merging and filtering algorithms for approximate string searches", ICDE 2008). Pairs
with enough collisions are verified against their full shingle sets.

A duplicate cluster may cover a third of the corpus, so its pairs are never enumerated:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each remaining document is compared with one *hub*, the document that most often has the highest
   ``typicality`` in its posting lists. This resolves most clusters with one comparison per member.
3. The remaining candidates are partitioned into *blocks* of bounded size, and two blocks are
   compared in a task if they share a prefix token. Each task emits only a spanning forest.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from footfall.llm.batches import list_array, take_rows, split_text_batches
from footfall.llm.frames import (
    join_with_prefilter,
    split_candidates,
    unique_column_name,
    prepare_text_input,
)
from footfall.llm.shingles import shingle_hashes, shingle_sets, minhash_signatures
from footfall.llm.words import split_words
from footfall.operators.identity import connected_components
from footfall.sources.scratch import materialize, materialized


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. Signatures have ``coordinates`` entries, and miss a pair at the threshold
    with probability at most ``miss_rate``. There are no false positives.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100 or self.min_collisions < 1:
            raise ValueError(
                "Need a positive width, a percentage, and enough coordinates for it"
            )

    @property
    def min_collisions(self) -> int:
        """The collision threshold for a candidate pair: the binomial quantile at the miss rate."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def links(
        self, intersection_sizes: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of shingle sets meets the Jaccard similarity threshold."""
        return 100 * intersection_sizes >= self.percent * (
            summed_sizes - intersection_sizes
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and
    ``n_rows``. The smallest id in a component is the component id, and that document is kept.

    Text is split on ASCII whitespace, with A-Z lowercased. Null or blank text never matches. The
    ``n_rows`` rows that share an id count as one document, using the text with the highest hash.
    The document with a null id never matches. Empty input produces empty output.
    """
    docs = prepare_text_input(docs).withColumn("version", F.xxhash64("text"))
    schema = (
        "doc_id long, version long, n_shingles long, digest binary, tokens array<long>"
    )
    with materialized(
        docs.mapInArrow(partial(_compute_signatures, similarity), schema)
    ) as signatures:
        documents = materialize(_with_representatives(signatures))
        prefixes = materialize(_build_prefixes(signatures, documents, similarity))

    texts = join_with_prefilter(docs, _with_hubs(prefixes, similarity)).filter(
        "version = own_version"
    )
    candidates = materialize(
        texts.dropDuplicates(["doc_id"]).drop("version", "own_version")
    )
    hub_results = materialize(_compare_with_hubs(candidates, similarity))
    edges = hub_results.filter("near_hub").select("doc_id", "hub")
    edges = edges.union(
        _compare_blocks(candidates, hub_results, similarity, block_bytes)
    )

    labels = materialize(connected_components(edges))
    min_ids = materialize(labels.groupBy("label").agg(F.min("node").alias("least")))
    components = labels.join(min_ids, "label").withColumnRenamed(
        "node", "representative"
    )
    component_id = F.coalesce("least", "representative")
    return documents.join(components, "representative", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document kept by ``group_near_duplicates``, preserving all columns."""
    groups = group_near_duplicates(docs, similarity)
    affected_df = materialize(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    candidates, unaffected_df = split_candidates(docs, affected_df)
    join_key = unique_column_name(docs, "copy_id")
    duplicate_ids = affected_df.filter("NOT kept").select(
        F.col("doc_id").alias(join_key)
    )
    deduplicated_df = (
        candidates.join(duplicate_ids, F.equal_null("doc_id", join_key), "left_anti")
        .groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), F.xxhash64("text")).alias("row"))
    )
    return unaffected_df.union(deduplicated_df.select("row.*"))


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        hashes, offsets = shingle_hashes(split_words(batch["text"]), similarity.words)
        tokens = minhash_signatures(hashes, offsets, similarity.coordinates)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "n_shingles": np.diff(offsets),
                "digest": list(map(xxh3_128_digest, np.split(hashes, offsets[1:-1]))),
                "tokens": list_array(
                    tokens.ravel(), np.arange(len(offsets)) * tokens.shape[1]
                ),
            }
        )


def _with_representatives(signatures: DataFrame) -> DataFrame:
    """Map each document to the smallest id with the same non-empty shingle set, or to itself."""
    documents = (
        signatures.groupBy("doc_id")
        .agg(
            F.max(F.struct("version", "n_shingles", "digest")).alias("text"),
            F.count("*"),
        )
        .toDF("doc_id", "text", "n_rows")
        .select("doc_id", "text.*", "n_rows")
    )
    duplicate_digests = materialize(
        documents.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
    )
    representative = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    return documents.join(duplicate_digests, "digest", "left").select(
        "doc_id",
        "version",
        "n_shingles",
        "n_rows",
        representative.alias("representative"),
    )


def _build_prefixes(
    signatures: DataFrame, documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return representatives with enough shared ``tokens`` to match, and the rarest as ``prefix``.

    Tokens unique to one document would sort first and never collide, so they are dropped and the
    prefix is shortened by the same number.
    """
    representatives = documents.filter("doc_id = representative AND n_shingles > 0")
    representative_signatures = signatures.join(
        representatives, ["doc_id", "version"], "left_semi"
    )
    postings = representative_signatures.select(
        "doc_id", F.explode("tokens").alias("token")
    )
    token_counts = materialize(postings.groupBy("token").count().filter("count > 1"))
    max_mismatches = F.size("tokens") - similarity.min_collisions
    return (
        postings.join(token_counts.hint("shuffle_hash"), "token")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("count", "token")))["token"].alias(
                "tokens"
            ),
            F.sum(F.round(1000 * F.log("count")).cast("long")).alias("typicality"),
        )
        .filter(max_mismatches >= 0)
        .withColumn("prefix", F.slice("tokens", 1, max_mismatches + 1))
        .join(
            representatives.select("doc_id", F.col("version").alias("own_version")),
            "doc_id",
        )
    )


def _with_hubs(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``hub``: the id that most often has the top ``typicality`` in a document's posting lists.

    The vote covers twice the prefix length. This is long enough to get past random edits that would
    fragment a duplicate cluster, and short enough to exclude most boilerplate.
    """
    num_votes = (
        F.size("prefix") + similarity.coordinates - similarity.min_collisions + 1
    )
    rank = F.struct("typicality", "doc_id").alias("rank")
    postings = prefixes.select(
        "doc_id", rank, F.explode(F.slice("tokens", 1, num_votes)).alias("token")
    )
    top_docs = materialize(
        postings.groupBy("token").agg(F.max("rank")["doc_id"].alias("leader"))
    )
    hubs = (
        postings.join(top_docs, "token")
        .groupBy("doc_id")
        .agg(F.mode("leader", True).alias("hub"))
    )
    return materialize(prefixes.drop("typicality").join(hubs, "doc_id"))


def _compare_with_hubs(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return whether each candidate is ``near_hub``, and the ``bytes`` it adds to a block."""
    hubs = candidates.select("doc_id", "text", "tokens").toDF(
        "hub", "hub_text", "hub_tokens"
    )
    has_enough_collisions = (
        F.size(F.array_intersect("tokens", "hub_tokens")) >= similarity.min_collisions
    )
    pairs = candidates.join(hubs, "hub").select(
        "doc_id",
        "hub",
        "prefix",
        (F.octet_length("text") + 8 * F.size("tokens")).alias("bytes"),
        *(
            F.when(has_enough_collisions, F.col(name)).alias(name)
            for name in ("text", "hub_text")
        ),
    )
    schema = "doc_id long, hub long, prefix array<long>, bytes int, near_hub boolean"
    return pairs.mapInArrow(partial(_verify_pairs, similarity), schema)


def _verify_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = split_words(pa.concat_arrays([batch["text"], batch["hub_text"]]))
        shingle_ids, offsets = shingle_sets(words, similarity.words)
        sets = np.split(shingle_ids, offsets[1:-1])
        intersection_sizes = [
            len(np.intersect1d(a, b, True)) for a, b in zip(sets, sets[len(batch) :])
        ]
        summed_sizes = np.diff(offsets).reshape(2, -1).sum(axis=0)
        is_match = pa.array(
            similarity.links(np.array(intersection_sizes), summed_sizes)
            & (summed_sizes > 0)
        )
        yield batch.drop_columns(["text", "hub_text"]).append_column(
            "near_hub", is_match
        )


def _compare_blocks(
    candidates: DataFrame,
    hub_results: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return enough edges to connect the matches that the hub comparison left unconnected."""
    group_keys = ["hub", "near_hub"]
    block_counts = hub_results.groupBy(group_keys).agg(
        F.ceil(F.sum("bytes") / block_bytes).alias("blocks")
    )
    block = F.struct(
        *group_keys, F.pmod(F.xxhash64("doc_id"), "blocks").alias("number")
    )
    members = hub_results.join(materialize(block_counts), group_keys)
    members = materialize(
        members.select("doc_id", "prefix", "blocks", block.alias("block"))
    )

    block_pairs = materialize(_candidate_block_pairs(members))
    pair_members = block_pairs.select("pair", F.explode("pair").alias("block")).join(
        members, "block"
    )
    return (
        pair_members.select(
            "pair", "doc_id", (F.col("block") == F.col("pair")[0]).alias("first")
        )
        .join(candidates.drop("hub"), "doc_id")
        .groupBy("pair")
        .applyInArrow(
            lambda table: _link_blocks(similarity, table), "doc_id long, partner long"
        )
    )


def _candidate_block_pairs(members: DataFrame) -> DataFrame:
    """Return block pairs, including self-pairs, that share a token and are not linked by a hub."""
    postings = members.select(
        F.explode("prefix").alias("token"), "block", "blocks"
    ).distinct()
    matched_hub = F.when(F.col("block.near_hub"), F.col("block.hub"))
    postings = materialize(postings.withColumn("settled", matched_hub))
    # Drop each token's largest hub cluster from the probe side; other blocks still join to it.
    largest_clusters = postings.dropna(subset="settled").groupBy("token")
    largest_clusters = largest_clusters.agg(
        F.max(F.struct("blocks", "settled"))["settled"].alias("settled")
    )
    probe_df = postings.join(largest_clusters, ["token", "settled"], "left_anti")
    return (
        probe_df.alias("a")
        .join(postings.alias("b"), "token")
        .filter("(a.settled = b.settled) IS NOT TRUE")
        .select(
            F.array_distinct(F.sort_array(F.array("a.block", "b.block"))).alias("pair")
        )
        .distinct()
    )


def _link_blocks(similarity: SimilarityConfig, table: pa.Table) -> pa.Table:
    """Return a spanning forest of the matches between two blocks, or within a single block."""
    shingle_ids, offsets = shingle_sets(
        split_words(table["text"].combine_chunks()), similarity.words
    )
    token_lists = table["tokens"].combine_chunks()
    token_ids = np.unique(token_lists.values.to_numpy(), return_inverse=True)[1]
    token_overlap = _OverlapCounter(token_ids, token_lists.offsets.to_numpy())
    shingle_overlap = _OverlapCounter(shingle_ids, offsets)
    sizes = np.diff(offsets)

    in_first_block = table["first"].to_numpy()
    prefixes = table["prefix"].to_pylist()
    postings = defaultdict(list)
    for row in np.flatnonzero(
        in_first_block if in_first_block.all() else ~in_first_block
    ):
        for token in prefixes[row]:
            postings[token].append(row)
    postings = {token: np.array(members) for token, members in postings.items()}

    components = np.arange(len(table))
    edges = []
    min_collisions = similarity.min_collisions
    for row in np.flatnonzero(in_first_block):
        merged = np.concatenate(
            [[row], *(postings[t] for t in prefixes[row] if t in postings)]
        )
        candidates = np.flatnonzero(np.bincount(merged))
        candidates = candidates[components[candidates] != components[row]]
        candidates = candidates[
            token_overlap.between(row, candidates) >= min_collisions
        ]
        is_match = similarity.links(
            shingle_overlap.between(row, candidates), sizes[row] + sizes[candidates]
        )
        matched_components, first_indices = np.unique(
            components[candidates[is_match]], return_index=True
        )
        components[np.isin(components, matched_components)] = components[row]
        edges += [(row, other) for other in candidates[is_match][first_indices]]
    src_ids, dst_ids = table["doc_id"].to_numpy()[np.array(edges, int).reshape(-1, 2).T]
    return pa.table({"doc_id": src_ids, "partner": dst_ids})


class _OverlapCounter:
    """Computes intersection sizes between rows of a ragged array, each a set of small integers."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._flat, self._bounds = values, offsets
        self._present = np.zeros(values.max() + 1, bool)

    def between(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        row_values = self._flat[self._bounds[row] : self._bounds[row + 1]]
        other_values, offsets = take_rows(self._flat, self._bounds, other_rows)
        self._present[row_values] = True
        counts = np.add.reduceat(
            self._present[other_values], offsets[:-1], dtype=np.int64
        )
        self._present[row_values] = False
        return counts
