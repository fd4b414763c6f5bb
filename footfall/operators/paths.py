"""Path analysis: step transitions, full session paths and frequent sequences.

A session here is all hits with the same session id, regardless of week.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import saturating_subtract_ms
from footfall.functions.relational import BUSY_ROWS
from footfall.operators.events import HIT_ORDER, step_hits
from footfall.operators.journeys import build_journeys, find_long_histories
from footfall.operators.timeline import (
    collect_in_order,
    collapse_duplicates,
    build_transitions,
    with_next_row,
)
from footfall.schema import SESSION, TIME
from footfall.sources.scratch import materialize


def count_step_transitions(events: DataFrame) -> DataFrame:
    """Count transitions as ``moves``, with ``from_step``, ``to_step``, ``from_ms`` and ``gap_ms``.

    A null ``from_step`` marks a session's entry and a null ``to_step`` marks its exit.
    """
    origin, target = F.col("origin"), F.col("target")
    return build_transitions(
        collapse_duplicates(step_hits(events)), SESSION, HIT_ORDER
    ).select(
        origin["step"].alias("from_step"),
        target["step"].alias("to_step"),
        origin[TIME].alias("from_ms"),
        saturating_subtract_ms(target[TIME], origin[TIME]).alias("gap_ms"),
        "moves",
    )


def summarize_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and exact median duration of transitions for each pair of steps."""
    keys = ["from_step", "to_step"]
    gaps = materialize(
        count_step_transitions(events)
        .groupBy(*keys, "gap_ms")
        .agg(F.sum("moves").alias("moves"))
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_step"))
    return (
        gaps.groupBy(*keys)
        .agg(F.sum("moves").alias("moves"))
        .withColumn("move_share", F.col("moves") / outgoing_total)
        .join(_median_gap(gaps.filter(F.isnotnull("gap_ms")), keys), keys, "left")
    )


def _median_gap(gaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact median gap per group from a histogram.

    Unlike ``median``, this does not hold all of a group's values in one task. Bucket counts locate
    the one or two buckets containing the median, and only those are sorted. Bucketing by square
    root keeps both the number of buckets and their width small.
    """
    gaps = gaps.withColumn("range", F.floor(F.sqrt("gap_ms")))
    cumulative = F.col("through")
    total = F.col("total")
    contains_median = (2 * cumulative >= total) & (
        2 * (cumulative - F.col("moves")) <= total
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        gaps.groupBy(*keys, "range")
        .agg(F.sum("moves").alias("moves"))
        .withColumn("through", F.sum("moves").over(group_window.orderBy("range")))
        .withColumn("total", F.sum("moves").over(group_window))
        .filter(contains_median)
        .select(*keys, "range", "total", (cumulative - F.col("moves")).alias("below"))
    )
    bucket_window = Window.partitionBy(*keys, "range").orderBy("gap_ms")
    return (
        gaps.join(median_buckets, [*keys, "range"])
        .withColumn("through", F.col("below") + F.sum("moves").over(bucket_window))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg("gap_ms").alias("median_gap_ms"))
    )


def top_routes(events: DataFrame, top_n: int = 50, short: int = BUSY_ROWS) -> DataFrame:
    """Return the most common session paths, with consecutive repeats of a step collapsed.

    Ties go to the shorter path, then to the one that sorts first. Paths longer than ``short`` are
    only built if enough sessions have a path of that length for one to rank in the ``top_n``.
    """
    runs = materialize(
        with_next_row(step_hits(events).distinct(), SESSION, HIT_ORDER)
        .filter(~F.col("next.step").eqNullSafe(F.col("step")))
        .select(SESSION, *HIT_ORDER)
    )
    long_sessions = find_long_histories(runs, SESSION, short)
    rank_order = [F.desc("sessions"), F.size("steps"), F.col("steps")]

    def count_sessions(paths: DataFrame) -> DataFrame:
        return paths.groupBy("steps").agg(F.count("*").alias("sessions"))

    steps = F.sort_array(F.collect_list(F.struct(*HIT_ORDER)))["step"].alias("steps")
    short_paths = materialize(
        count_sessions(
            runs.join(long_sessions, SESSION, "left_anti").groupBy(SESSION).agg(steps)
        )
    )
    threshold = (
        short_paths.orderBy(F.desc("sessions"))
        .limit(top_n)
        .agg(F.when(F.count("*") == top_n, F.min("sessions")).otherwise(0))
    )
    lengths = (
        long_sessions.groupBy("length")
        .count()
        .filter(F.col("count") > threshold.scalar())
    )
    candidates = runs.join(
        long_sessions.join(lengths, "length", "left_semi"), SESSION, "left_semi"
    )
    long_paths = count_sessions(
        collect_in_order(candidates, [SESSION], HIT_ORDER, {"steps": F.lit(True)})
    )

    total_sessions = (
        short_paths.select("sessions")
        .union(long_sessions.select(F.lit(1)))
        .agg(F.sum("sessions"))
    )
    top_paths = short_paths.unionByName(long_paths).orderBy(*rank_order).limit(top_n)
    return top_paths.select(
        F.row_number().over(Window.orderBy(*rank_order)).alias("path_rank"),
        "steps",
        "sessions",
        (F.col("sessions") / total_sessions.scalar()).alias("session_share"),
    )


def frequent_sequences(
    events: DataFrame,
    min_share: float = 0.01,
    min_sessions: int = 2,
    max_length: int = 5,
) -> DataFrame:
    """Mine frequent sequences of two to ``max_length`` steps, allowing gaps between steps.

    Prefixes grow one step at a time, and only frequent ones are extended (Pei et al., "PrefixSpan",
    ICDE 2001). Sessions with identical steps are processed once, weighted by their count.
    """
    if max_length < 2:
        raise ValueError("A sequence has at least two steps")
    hits = materialize(step_hits(events))
    step_support = materialize(
        hits.rollup("step").agg(F.count_distinct(SESSION).alias("sessions"))
    )
    share = F.col("sessions") / (step_support.agg(F.max("sessions")).first()[0] or 1)
    is_frequent = (share >= min_share) & (F.col("sessions") >= min_sessions)

    frequent_hits = hits.join(step_support.filter(is_frequent), "step", "left_semi")
    # Each row holds a matched prefix (``steps``) and the remaining suffix of a path (``rest``).
    matches = materialize(
        build_journeys(frequent_hits, SESSION, max_length)
        .groupBy(F.col("hits.step").alias("rest"))
        .agg(F.count("*").alias("sessions"))
    ).withColumn("steps", F.array().cast("array<string>"))

    frequent_by_length = []
    for _ in range(max_length):
        suffix_start = F.array_position("rest", F.col("step")) + 1
        matches = matches.withColumn(
            "step", F.explode(F.array_distinct("rest"))
        ).select(
            F.array_append("steps", F.col("step")).alias("steps"),
            F.slice("rest", suffix_start, F.size("rest")).alias("rest"),
            "sessions",
        )
        support = matches.groupBy("steps").agg(F.sum("sessions").alias("sessions"))
        frequent_by_length.append(materialize(support.filter(is_frequent)))
        matches = matches.join(frequent_by_length[-1], "steps", "left_semi")
    return reduce(DataFrame.union, frequent_by_length[1:]).withColumn(
        "session_share", share
    )
