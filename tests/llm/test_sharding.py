"""Tests for sharding: parity with sequential assignment, load balance and limited data movement."""

from bisect import bisect_right
from collections import Counter
from itertools import count

from pyspark.sql import functions as F

from footfall.llm import queries, sharding
from tests.llm.samples import EDGE_CASE_IDS, EDGE_CASE_ROWS


def assert_contiguous(rows: list) -> Counter:
    sizes = Counter(row.shard for row in rows)
    slots = [(shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])]
    assert sorted((row.shard, row.slot) for row in rows) == slots
    return sizes


def test_matches_sequential_hash_ring_assignment_with_skewed_key(spark):
    docs_df = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.greatest("id", F.lit(335))
    )
    docs_df = docs_df.toDF("doc_id", "key").withColumn("hash", F.xxhash64("key"))
    rows = sharding.assign_shards(docs_df, 7, key="key", virtual_nodes=5).collect()
    assert sorted(assert_contiguous(rows).values()) == [143] * 5 + [144] * 2

    node_hashes, node_shards = sharding.ring_nodes(spark, 7, 5)
    capacity, expected = [144] * 2 + [143] * 5, {}
    for probe_offsets in (lambda: [0], count):
        for row in sorted(rows, key=lambda row: (row.hash, row.doc_id)):
            candidates = (
                node_shards[(bisect_right(node_hashes, row.hash) + offset) % 35]
                for offset in probe_offsets()
            )
            if row.doc_id not in expected and (
                available := next(([s] for s in candidates if capacity[s]), [])
            ):
                [expected[row.doc_id]] = available
                capacity[available[0]] -= 1
    assert {row.doc_id: row.shard for row in rows} == expected


def test_adding_a_shard_or_rows_reassigns_few_rows(spark):
    def get_assignments(n_rows: int, n_shards: int) -> dict[int, int]:
        docs_df = spark.range(n_rows).toDF("doc_id")
        return dict(sharding.assign_shards(docs_df, n_shards).drop("slot").collect())

    before = get_assignments(20_000, 24)
    for after, max_moved_fraction in (
        (get_assignments(20_000, 25), 0.1),
        (get_assignments(20_200, 24), 0.04),
    ):
        assert sum(
            after[doc_id] != shard for doc_id, shard in before.items()
        ) < max_moved_fraction * len(before)


def test_weighted_load_exceeds_capacity_by_less_than_one_row(spark):
    docs_df = spark.range(2000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 90 + 1).alias("size")
    )
    rows = sharding.assign_shards(
        docs_df, 6, weight=F.col("size"), slack=0.02, virtual_nodes=3
    ).collect()
    assert_contiguous(rows)
    loads = [sum(row.size for row in rows if row.shard == shard) for shard in range(6)]
    assert max(loads) < 1.02 * sum(loads) / 6 + 91


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(documents):
    docs_df = documents(
        EDGE_CASE_ROWS, EDGE_CASE_IDS, shard=["stale"] * len(EDGE_CASE_ROWS)
    )
    sharded_df = sharding.assign_shards(docs_df, 4, key="text")
    assert sorted(assert_contiguous(sharded_df.collect()).values()) == [3, 3, 4, 4]
    assert Counter(sharded_df.drop("shard", "slot").collect()) == Counter(
        docs_df.drop("shard").collect()
    )
    assert sharding.assign_shards(documents([]), 4).isEmpty()


def test_corpus_shard_sizes_differ_by_at_most_one_row(spark, shop_dir):
    sizes = assert_contiguous(
        queries.document_shards(spark, shop_dir("sf0.001")).collect()
    )
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
