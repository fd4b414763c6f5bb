"""Incrementally maintained streaming reports: conversion, revenue and step traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import HOUR_MS, saturating_subtract_ms, utc_date
from footfall.functions.measures import conversion_rate
from footfall.functions.relational import first_per_group, join_null_safe
from footfall.operators import conversion, revenue
from footfall.operators.events import (
    filter_with_time_and_ids,
    string_value_for_key,
    unnest_params,
)
from footfall.operators.outcomes import slice_outcomes
from footfall.schema import SESSION, TIME
from footfall.sources.commits import KeyedTable, key_partition, collect_partitions
from footfall.sources.warehouse import Warehouse
from footfall.streaming.runner import cached, maintain_aggregate, run


def funnel_conversion(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Maintain the conversion rate per step and week number.

    Spark's state holds one outcome per session and week, and a table records which outcome is
    counted for each session. When a session changes, its previous outcome is retracted from the
    report and the new one is added.
    """
    slices = slice_outcomes(events).select(
        SESSION, "first_ms", "week", "reached", "last_step"
    )
    outcomes_table = KeyedTable(
        warehouse, "counted_outcomes", slices.schema, [SESSION], key_partition(SESSION)
    )
    schema = conversion.week_number_conversion(outcomes_table.read(before=0)).schema
    report_table = KeyedTable(warehouse, "live_conversion", schema, ["step", "week"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates:
            candidates = outcomes_table.read(
                batch_id, collect_partitions(updates, key_partition(SESSION))
            )
            with cached(
                join_null_safe(candidates, updates, [SESSION], "left_semi")
            ) as old_outcomes:
                update_counts(old_outcomes, updates, batch_id)

    def update_counts(
        old_outcomes: DataFrame, updates: DataFrame, batch_id: int
    ) -> None:
        # An unchanged slice cannot sort ahead of the counted one. A tie means both rows are
        # versions of the same slice, so the updated version takes precedence.
        current = updates.withColumn("stale", F.lit(False))
        versions = old_outcomes.withColumn("stale", F.lit(True)).unionByName(current)
        new_outcomes = first_per_group(
            versions, [SESSION], F.asc_nulls_last("first_ms"), "stale"
        )
        outcomes_table.merge(batch_id, new_outcomes)
        report_updates = (
            conversion.compute_count_updates(
                report_table.read(before=batch_id), old_outcomes, new_outcomes, ["week"]
            )
            .withColumnsRenamed({"new_total": "total", "new_dropped": "dropped"})
            .select("*", conversion_rate())
        )
        report_table.merge(batch_id, report_updates, delete_where=F.col("total") == 0)

    writer = slices.writeStream.outputMode("update").foreachBatch(process_batch)
    run(writer, warehouse, "live_conversion", interval)
    return report_table.read()


def daily_revenue(
    events: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> DataFrame:
    """Maintain purchase line counts and revenue per day, product category and currency."""
    keys = ["event_date", "category", "currency"]
    totals = (
        revenue.with_category(
            revenue.purchase_lines(filter_with_time_and_ids(events)), catalog
        )
        .withColumn("event_date", utc_date())
        .groupBy(*keys)
        .agg(F.count("*").alias("line_count"), F.sum("amount").alias("revenue"))
    )
    return maintain_aggregate(totals, warehouse, "daily_revenue", keys, interval)


def step_traffic(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    slide_ms: int = 6 * HOUR_MS,
    slides_per_window: int = 4,
) -> DataFrame:
    """Maintain hit counts per step in sliding windows (default: one day, sliding by six hours)."""
    keys = ["window_start_ms", "step"]
    # Use integer arithmetic, as a bad clock value could overflow a timestamp and fail the stream.
    offset_ms = F.pmod(TIME, F.lit(slide_ms))
    window_starts = [
        saturating_subtract_ms(F.col(TIME), offset_ms + i * slide_ms)
        for i in range(slides_per_window)
    ]
    windows = (
        unnest_params(filter_with_time_and_ids(events))
        .withColumn("step", string_value_for_key("step"))
        .filter(F.isnotnull("step"))
        .withColumn("window_start_ms", F.explode(F.array(*window_starts)))
        .groupBy(*keys)
        .agg(F.count("*").alias("hits"), F.max(TIME).alias("last_ms"))
    )
    return maintain_aggregate(windows, warehouse, "step_traffic", keys, interval)
