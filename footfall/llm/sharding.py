"""Sharding by consistent hashing with bounded loads.

Every shard has many virtual nodes on a 64-bit hash ring. A key maps to the next node clockwise. If
that node's shard is full, it overflows to the next node with spare capacity (Mirrokni, Thorup and
Zadimoghaddam, "Consistent hashing with bounded loads", SODA 2018). No shard exceeds its capacity,
and few keys are reassigned when the shards or rows change.

All keys on the arc between two nodes share a probe sequence, so assignment is planned from per-arc
loads. The rows themselves are only hashed, range-sorted and looked up in that plan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.frames import long_array, search_sorted, running_totals
from footfall.sources.scratch import materialized


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | str = "doc_id",
    weight: Column | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot`` (zero-based index in the shard) to ``docs``.

    A shard's capacity is an equal share of the total ``weight`` times ``1 + slack``, which it may
    exceed by less than one row. With the default weight of 1 and no slack, row counts differ by at
    most one; more slack reduces reassignment. Rows with equal keys are adjacent, ordered by
    ``doc_id``, and are split across shards only when a shard reaches capacity.

    A null key is hashed like any other, and a weight that is null or below 1 is treated as 1.
    Duplicate rows each get a slot, and empty input gives empty output. Existing ``shard`` or
    ``slot`` columns are overwritten. All other columns pass through two shuffles, so drop unneeded
    ones first.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    node_positions, node_shards = ring_nodes(
        docs.sparkSession, num_shards, virtual_nodes
    )
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(key).alias("position"),
        F.greatest(F.lit(1 if weight is None else weight).cast("long"), F.lit(1)).alias(
            "weight"
        ),
    )
    with materialized(hashed_df) as df:
        arc_loads = df.groupBy(
            search_sorted(F.col("position"), node_positions).alias("arc")
        ).sum("weight")
        range_starts, range_shards = _plan_shard_ranges(
            dict(arc_loads.collect()), node_shards, num_shards, slack
        )
        sort_columns = ["position", "row.doc_id", "weight"]
        ring_df = running_totals(df, sort_columns, load=F.col("weight"), rank=F.lit(1))

    ring_df = ring_df.withColumn(
        "stretch", search_sorted(F.col("load"), range_starts) - 1
    )
    shard_sizes = [0] * num_shards
    slot_offsets = [0] * len(range_starts)
    range_stats = ring_df.groupBy("stretch").agg(F.min("rank"), F.count("*"))
    for range_index, min_rank, row_count in sorted(range_stats.collect()):
        slot_offsets[range_index] = shard_sizes[range_shards[range_index]] - min_rank
        shard_sizes[range_shards[range_index]] += row_count
    assigned_row = (
        F.col("row")
        .withField("shard", F.get(long_array(range_shards), "stretch").cast("int"))
        .withField("slot", F.col("rank") + F.get(long_array(slot_offsets), "stretch"))
    )
    return ring_df.select(assigned_row.alias("row")).select("row.*")


def ring_nodes(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return sorted node positions and their shards. Positions do not depend on the shard count."""
    shard = F.floor(F.col("id") / virtual_nodes)
    node = F.col("id") % virtual_nodes
    nodes = spark.range(num_shards * virtual_nodes, numPartitions=1)
    sorted_nodes = sorted(nodes.select(F.xxhash64(shard, node), shard).collect())
    return [position for position, _ in sorted_nodes], [
        shard_id for _, shard_id in sorted_nodes
    ]


def _plan_shard_ranges(
    arc_loads: dict[int, int], node_shards: Sequence[int], num_shards: int, slack: float
) -> tuple[list[int], list[int]]:
    """Split the ring's cumulative load into ranges and return their start offsets and shards.

    ``arc_loads`` maps each node to the weight of the arc before it. Shards are assigned their own
    arcs first, so a key is never displaced by another shard's overflow.
    """
    total_load = sum(arc_loads.values())
    base_capacity, remainder = divmod(
        total_load + math.ceil(total_load * slack), num_shards
    )
    remaining_capacity = [
        base_capacity + (shard < remainder) for shard in range(num_shards)
    ]
    shard_by_start = {}

    def assign_range(node: int, start: int, end: int) -> int:
        shard = node_shards[node % len(node_shards)]
        assigned_load = min(end - start, remaining_capacity[shard])
        if assigned_load:
            shard_by_start[start] = shard
            remaining_capacity[shard] -= assigned_load
        return start + assigned_load

    overflow_ranges, end = [], 0
    for node in sorted(arc_loads):
        start, end = end, end + arc_loads[node]
        overflow_ranges.append((node, assign_range(node, start, end), end))
    for node, start, end in overflow_ranges:
        while start < end:
            node += 1
            start = assign_range(node, start, end)
    return sorted(shard_by_start), [
        shard_by_start[start] for start in sorted(shard_by_start)
    ]
