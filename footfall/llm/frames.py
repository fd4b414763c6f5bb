"""DataFrame utilities shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.batches import SLICE_BYTES
from footfall.sources.scratch import materialize

_SIEVE_BITS = 1 << 26
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default allows batches of up to 64 MB, and each task holds several copies off-heap.
    The setting is read at query execution time, so it must remain set.
    """
    spark.conf.set(
        _BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, str(SLICE_BYTES))
    )


def prepare_text_input(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Cast ``doc_id`` and ``text`` to the types Python UDFs expect and cap the Arrow batch size."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), parts)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal from one string, because ``lit`` makes a JVM call per element."""
    text = ",".join(map(str, values))
    return (F.split(F.lit(text), ",") if text else F.array()).cast("array<long>")


def search_sorted(value: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search."""
    bounds_array = long_array(bounds)

    def advance(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, rank + step - 1) <= value, rank + step
        ).otherwise(rank)

    steps = long_array(1 << bit for bit in reversed(range(len(bounds).bit_length())))
    return F.aggregate(steps.cast("array<int>"), F.lit(0), advance)


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a column per keyword with the exclusive prefix sum of its integers, in ``order_by`` order.

    Range partitions are summed in parallel, and only the per-partition totals are collected.
    ``df`` is evaluated twice, so it should be materialized or cheap to recompute.
    """
    partition_col = unique_column_name(df, "part")
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    sums = (
        partitioned_df.groupBy(partition_col)
        .agg(*map(F.sum, amounts.values()))
        .collect()
    )
    partition_ids = range(max((row[partition_col] for row in sums), default=0))
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    totals = {}
    for index, (name, amount) in enumerate(amounts.items(), start=1):
        sum_by_partition = {row[partition_col]: row[index] for row in sums}
        offsets = long_array(
            accumulate(
                (sum_by_partition.get(pid) or 0 for pid in partition_ids), initial=0
            )
        )
        totals[name] = F.get(offsets, partition_col) + F.coalesce(
            F.sum(amount).over(window), F.lit(0)
        )
    return partitioned_df.withColumns(totals).drop(partition_col)


def split_candidates(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``ids`` and definite non-matches.

    Only the candidates then need to be shuffled for an exact join. The prefilter is a fixed-size
    broadcast bitmap of at most a million rows; its false positive rate grows with the id count.
    """
    bit_index = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(_SIEVE_BITS))
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bitmap = ids.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )

    joined_df = docs.join(F.broadcast(bitmap), word_index == F.col(word_col), "left")
    is_candidate = F.getbit(bits_col, bit_offset).eqNullSafe(1)
    return tuple(
        joined_df.filter(condition).drop(word_col, bits_col)
        for condition in (is_candidate, ~is_candidate)
    )


def join_with_prefilter(docs: DataFrame, subset_df: DataFrame) -> DataFrame:
    """Inner join on ``doc_id`` with a materialized table that covers a small subset of ``docs``."""
    return split_candidates(docs, subset_df)[0].join(subset_df, "doc_id")


def anti_join_with_prefilter(docs: DataFrame, subset_df: DataFrame) -> DataFrame:
    """Remove a small, materialized subset from ``docs`` by a null-safe anti join on ``doc_id``."""
    candidates, unmatched_df = split_candidates(docs, subset_df)
    join_key = unique_column_name(docs, "dropped_id")
    excluded_ids = subset_df.select(F.col("doc_id").alias(join_key))
    return unmatched_df.union(
        candidates.join(excluded_ids, F.equal_null("doc_id", join_key), "left_anti")
    )
