"""Approximate metrics from fixed-size, mergeable sketches, for data too large to count exactly.

Sketches are built map-side and only the sketches are shuffled, whereas an exact result would
shuffle every distinct value.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import month_start, utc_date, week_start
from footfall.operators.events import step_hits, string_value_for_key, unnest_params
from footfall.operators.paths import count_step_transitions
from footfall.schema import DEVICE
from footfall.sources.scratch import materialize

# Distinct-count sketches have 2**14 slots, for a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

# Number of intervals in the quantile grid. Each grid point is accurate to half an interval, so the
# total rank error of a lookup is at most 0.2%.
_GRID = 500

# Every scan task produces a large sketch for a common key. Sketches are first merged into this many
# buckets so that no single task has to merge the output of a million scan tasks.
_NUM_BUCKETS = 1024

# Side length of the grid that distributes the step self-join, with one join key per cell.
_GRID_SIDE = 8


def weekly_step_users(events: DataFrame) -> DataFrame:
    """Return exact hit counts and approximate distinct device counts per week and step."""
    return (
        step_hits(events, DEVICE)
        .groupBy(week_start().alias("week_start"), "step")
        .agg(
            F.count("*").alias("hits"),
            F.hll_sketch_estimate(_device_sketch()).alias("users"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of devices per day and step."""
    return (
        step_hits(events, DEVICE)
        .groupBy(utc_date().alias("event_date"), "step")
        .agg(_device_sketch().alias("sketch"))
    )


def roll_up_user_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly, monthly and all-time distinct device estimates per step."""
    period_starts = {
        "week": F.trunc("event_date", "week"),
        "month": F.trunc("event_date", "month"),
        "all": F.lit(None).cast("date"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(["step", "sketch"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start", "step")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
        )
    )


def step_overlap(events: DataFrame) -> DataFrame:
    """Estimate the device counts of the union and intersection of each pair of steps.

    Each step is reduced to one Theta sketch, so the self-join is on sketches rather than devices.
    """
    sketches = materialize(
        unnest_params(events.filter(F.isnotnull(DEVICE)))
        .filter(string_value_for_key("step").isNotNull())
        .withColumn("lane", F.spark_partition_id() % _NUM_BUCKETS)
        .groupBy(F.col("string_value").alias("step"), "lane")
        .agg(F.theta_sketch_agg(F.xxhash64(DEVICE), _HLL_LG_CONFIG_K).alias("sketch"))
        .groupBy("step")
        .agg(F.theta_union_agg("sketch", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    bucket = F.pmod(F.hash("step"), F.lit(_GRID_SIDE))
    all_buckets = F.explode(F.lit([*range(_GRID_SIDE)]))
    left = sketches.select("step", "sketch", bucket, all_buckets).toDF(
        "step_a", "a", "row", "column"
    )
    right = sketches.select("step", "sketch", all_buckets, bucket).toDF(
        "step_b", "b", "row", "column"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _HLL_LG_CONFIG_K))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        left.repartition(_GRID_SIDE**2, "row", "column")
        .join(right.hint("merge"), ["row", "column"])
        .filter(F.col("step_a") < F.col("step_b"))
        .select(
            "step_a",
            "step_b",
            union_size.alias("either_users"),
            intersection_size.alias("both_users"),
        )
        .withColumn("both_users", F.least("both_users", "either_users"))
    )


def dwell_quantiles(
    events: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of dwell time (time to the session's next hit) per month and step.

    Zero dwell times come from duplicate rows and are pre-aggregated with a count. They are counted
    separately and only positive values are sketched. A rank that falls among the zeros returns 0;
    any other is looked up in the sketch.
    """
    positive_gap = F.when(F.col("gap_ms") > 0, F.col("gap_ms"))
    quantile_grid = F.expr(f"array{tuple(rank / _GRID for rank in range(_GRID + 1))}")
    summaries = (
        count_step_transitions(events)
        .filter(F.isnotnull("gap_ms"))
        .groupBy(
            month_start("from_ms").alias("month_start"),
            F.col("from_step").alias("step"),
        )
        .agg(
            F.sum("moves").alias("dwell_count"),
            F.count(positive_gap).alias("sketched"),
            F.percentile_approx(positive_gap, quantile_grid, 2 * _GRID).alias("grid"),
        )
    )

    def estimate_percentile(percent: int) -> Column:
        zero_count = F.col("dwell_count") - F.col("sketched")
        rank = F.ceil(F.col("dwell_count") * percent / 100) - zero_count
        grid_index = F.round((rank - 0.5) / F.col("sketched") * _GRID).cast("int")
        return (
            F.when(rank > 0, F.get("grid", grid_index))
            .otherwise(0)
            .alias(f"p{percent}_ms")
        )

    return summaries.select(
        "month_start", "step", "dwell_count", *map(estimate_percentile, percents)
    )


def frequent_values(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the string values that account for at least ``min_share`` of a key's values.

    Values below half that share are never returned. The frequent-items sketch is accurate to a
    quarter of ``min_share``, so the threshold is set midway between the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(15 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("string_value"), F.lit(max_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    return (
        unnest_params(events)
        .filter(F.isnotnull("key") & F.isnotnull("string_value"))
        .withColumn("lane", F.spark_partition_id() % _NUM_BUCKETS)
        .groupBy("key", "lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("key_total"))
        .groupBy("key")
        .agg(merged.alias("sketch"), F.sum("key_total").alias("key_total"))
        .withColumn(
            "top",
            F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k)),
        )
        .select(
            "key", F.inline("top").alias("string_value", "occurrences"), "key_total"
        )
        .filter(F.col("occurrences") >= 0.75 * min_share * F.col("key_total"))
    )


def _device_sketch() -> Column:
    # Hash the id first because sketches ignore the empty string, which is a valid device id.
    return F.hll_sketch_agg(F.xxhash64(DEVICE), _HLL_LG_CONFIG_K)
