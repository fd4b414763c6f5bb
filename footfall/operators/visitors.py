"""Device-level reports across sessions: visits, retention, activity, first purchase and bots.

All reports use only events with a non-null timestamp and device id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import (
    DAY_MS,
    MINUTE_MS,
    saturating_subtract_ms,
    time_bucket,
    utc_date,
    week_start,
)
from footfall.functions.measures import sum_or_zero
from footfall.functions.params import event_amount, has_step
from footfall.operators.events import filter_with_time_and_ids
from footfall.operators.timeline import (
    collapse_duplicates,
    sum_before,
    with_running_aggregates,
)
from footfall.schema import DEVICE, SESSION, TIME
from footfall.sources.scratch import materialize

VISIT_GAP_MS = 30 * MINUTE_MS


def build_activity_spans(events: DataFrame, gap_ms: int) -> DataFrame:
    """Aggregate events per device and ``period``.

    Each period is ``gap_ms`` long, so its events always belong to the same visit.
    """
    return (
        filter_with_time_and_ids(events, DEVICE)
        .groupBy(DEVICE, time_bucket(gap_ms).alias("period"))
        .agg(
            F.min(TIME).alias("start_ms"),
            F.max(TIME).alias("end_ms"),
            F.count("*").alias("event_count"),
        )
    )


def assign_visit_numbers(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Assign a one-based ``visit_no`` to each activity span (device, ``start_ms``, ``end_ms``).

    A span starts a new visit if it begins more than ``gap_ms`` after all earlier ones have ended.
    """
    device_window = Window.partitionBy(DEVICE).orderBy("start_ms", "end_ms")
    previous_end = F.max("end_ms").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap",
            saturating_subtract_ms(F.col("start_ms"), previous_end) > gap_ms,
        )
        .withColumn("visit_no", 1 + F.count_if("after_gap").over(device_window))
        .drop("after_gap")
    )


def visits(events: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Sessionize each device's events into visits, split by inactivity longer than ``gap_ms``.

    Only activity spans are sorted, not individual events.
    """
    period_keys = [DEVICE, "period"]
    session_spans = materialize(
        filter_with_time_and_ids(events, DEVICE)
        .groupBy(DEVICE, time_bucket(gap_ms).alias("period"), SESSION)
        .agg(
            F.min(TIME).alias("start_ms"),
            F.max(TIME).alias("end_ms"),
            F.count("*").alias("event_count"),
            F.bool_or(has_step("purchase")).alias("purchased"),
        )
    )
    time_bounds = F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    numbered = assign_visit_numbers(
        session_spans.groupBy(period_keys).agg(*time_bounds), gap_ms
    )
    return (
        session_spans.join(numbered.select(*period_keys, "visit_no"), period_keys)
        .groupBy(DEVICE, "visit_no")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("event_count").alias("event_count"),
            F.count_distinct(SESSION).alias("session_ids"),
            F.bool_or("purchased").alias("purchased"),
        )
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per device for weekly cohorts of new devices."""
    device_weeks = (
        filter_with_time_and_ids(events, DEVICE)
        .select(DEVICE, week_start().alias("week"), event_amount().alias("amount"))
        .groupBy(DEVICE, "week")
        .agg(sum_or_zero("amount").alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(DEVICE)))
    )
    week_offset = (
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_offset")
    cohort_size = F.first("active_devices").over(cohort_window)
    return (
        device_weeks.groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_devices"), F.sum("revenue").alias("revenue"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_devices",
            (F.col("active_devices") / cohort_size).alias("retention"),
            "revenue",
            (F.sum("revenue").over(cohort_window) / cohort_size).alias(
                "value_per_device"
            ),
        )
    )


def active_devices(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new devices and exact distinct devices over trailing windows for each day with events.

    On any date, a device is counted only through its most recent active day. This turns distinct
    counts into sums, so days can be aggregated before they are exploded across the windows.
    """
    max_days = F.lit(max(window_days))
    device_window = Window.partitionBy(DEVICE).orderBy("day")
    intervals = (
        filter_with_time_and_ids(events, DEVICE)
        .select(DEVICE, utc_date().alias("day"))
        .distinct()
        .select(
            "day",
            F.least(
                F.date_diff(F.lead("day").over(device_window), "day"), max_days
            ).alias("latest_for"),
            (F.row_number().over(device_window) == 1).alias("is_new"),
        )
        .groupBy("day", "latest_for")
        .agg(F.count("*").alias("devices"), F.count_if("is_new").alias("new"))
    )
    age = F.col("age")
    return (
        intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1))
        )
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            *(
                F.sum(F.when(age < n, F.col("devices"))).alias(f"active_{n}d")
                for n in window_days
            ),
            F.sum(F.when(age == 0, F.col("new"))).alias("new_devices"),
        )
        .dropna(subset=["event_date", "new_devices"])
    )


def first_purchase_curve(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for days from first event to first purchase.

    Devices with no purchase before ``cutoff_ms`` are right-censored at the cutoff.
    """
    devices = (
        filter_with_time_and_ids(events, DEVICE)
        .filter(F.col(TIME) < cutoff_ms)
        .groupBy(DEVICE)
        .agg(
            F.min(TIME).alias("first_ms"),
            F.min(F.when(has_step("purchase"), F.col(TIME))).alias("purchase_ms"),
        )
        .withColumn("end_ms", F.coalesce("purchase_ms", F.lit(cutoff_ms)))
        .withColumn(
            "waited_ms", saturating_subtract_ms(F.col("end_ms"), F.col("first_ms"))
        )
    )
    daily_counts = devices.groupBy(
        time_bucket(DAY_MS, "waited_ms").alias("day_no")
    ).agg(
        F.count("purchase_ms").alias("purchased"),
        F.count_if(F.isnull("purchase_ms")).alias("censored"),
    )
    # The curve has one row per day of history, so a single-partition window is safe.
    at_risk = F.sum(F.col("purchased") + F.col("censored")).over(
        Window.orderBy(F.desc("day_no"))
    )
    survival = F.product(1 - F.col("purchased") / F.col("at_risk")).over(
        Window.orderBy("day_no")
    )
    return daily_counts.select(
        "day_no", at_risk.alias("at_risk"), "purchased", "censored"
    ).withColumn("still_waiting", survival)


def detect_bursts(
    events: DataFrame, threshold: int = 30, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Find the days on which a device sent at least ``threshold`` events within ``window_ms``.

    Burst size is the event count in the sliding window ending at each event (start exclusive).
    """
    bucketed = filter_with_time_and_ids(events, DEVICE).select(
        DEVICE, TIME, time_bucket(window_ms).alias("period")
    )
    # A window spans at most two periods, so one of them holds at least half of its events.
    # This pre-filter removes most traffic.
    candidate_periods = materialize(
        bucketed.groupBy(DEVICE, "period")
        .count()
        .filter(2 * F.col("count") >= threshold)
        .withColumn(
            "period", F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1))
        )
    )
    timestamp_counts = collapse_duplicates(
        bucketed.join(candidate_periods, [DEVICE, "period"], "left_semi")
    )

    # Add events as they enter the window and subtract them on exit, so burst size is a running sum.
    entry_delta = F.struct(F.col(TIME).alias("at_ms"), F.col("copies").alias("change"))
    exit_delta = F.struct(
        saturating_subtract_ms(F.col(TIME), -window_ms).alias("at_ms"),
        (-F.col("copies")).alias("change"),
    )
    deltas = timestamp_counts.select(DEVICE, F.inline(F.array(entry_delta, exit_delta)))
    peaks = (
        with_running_aggregates(
            deltas, DEVICE, ["at_ms", "change"], {"inside": sum_before("change")}
        )
        .filter(F.col("change") > 0)
        .groupBy(DEVICE, utc_date("at_ms").alias("event_date"))
        .agg(F.max(F.col("inside") + F.col("change")).alias("peak_burst"))
        .filter(F.col("peak_burst") >= threshold)
    )
    daily_counts = (
        filter_with_time_and_ids(events, DEVICE)
        .groupBy(DEVICE, utc_date().alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(SESSION).alias("session_ids"),
        )
    )
    return peaks.join(daily_counts, [DEVICE, "event_date"])
