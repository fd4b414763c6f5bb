"""Ordered funnels, segmented funnels and abandoned checkouts.

A funnel is defined by its ``funnel_steps`` rows in ``step_no`` order. A step is reached when all
steps up to it occur in that order, each on a separate hit. Other hits may occur in between.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import DAY_MS, saturating_subtract_ms, week_start
from footfall.operators.events import (
    filter_with_time_and_ids,
    step_hits,
    string_value_for_key,
    unnest_params,
)
from footfall.operators.journeys import build_journeys
from footfall.operators.sessions import first_string_value, aggregate_whole_sessions
from footfall.operators.timeline import min_after, with_running_aggregates
from footfall.schema import DEVICE, SESSION, TIME
from footfall.sources.scratch import materialize


def weekly_progress(events: DataFrame, funnel_steps: DataFrame) -> DataFrame:
    """Count sessions reaching each funnel step by the week of their first hit, including zeros."""
    reached = materialize(
        _match_funnel_steps(events, funnel_steps, SESSION)
        .groupBy(week_start("first_ms").alias("week_start"), "funnel", "position")
        .agg(F.count("*").alias("sessions"))
    )
    weeks = reached.agg(F.collect_set("week_start")).scalar()
    previous = F.lag("sessions").over(
        Window.partitionBy("week_start", "funnel").orderBy("step_no")
    )
    return (
        _with_position(funnel_steps)
        .withColumn("week_start", F.explode(weeks))
        .join(reached, ["week_start", "funnel", "position"], "left")
        .select("week_start", "funnel", "step_no", "step", "sessions")
        .fillna(0, "sessions")
        .withColumn("share_of_previous", F.try_divide("sessions", previous))
    )


def device_progress(
    events: DataFrame, funnel_steps: DataFrame, days: int = 7
) -> DataFrame:
    """Count devices reaching each step within ``days`` of first entry, with mean elapsed time."""
    reached = (
        _match_funnel_steps(events, funnel_steps, DEVICE)
        .filter(F.col("elapsed_ms") <= days * DAY_MS)
        .groupBy("funnel", "position")
        .agg(F.count("*").alias("devices"), F.avg("elapsed_ms").alias("mean_ms"))
    )
    return (
        _with_position(funnel_steps)
        .join(reached, ["funnel", "position"], "left")
        .select("funnel", "step_no", "step", "devices", "mean_ms")
        .fillna(0, "devices")
    )


def _with_position(funnel_steps: DataFrame) -> DataFrame:
    funnel_window = Window.partitionBy("funnel").orderBy("step_no")
    return funnel_steps.withColumn("position", F.row_number().over(funnel_window) - 1)


def _match_funnel_steps(
    events: DataFrame, funnel_steps: DataFrame, entity_col: str
) -> DataFrame:
    """Return a row per entity, ``funnel`` and ``position`` reached, with ``elapsed_ms`` from entry.

    ``first_ms`` is the time of the entity's first hit of any kind. Entities that enter no funnel
    are retained as rows with a null funnel.
    """
    funnels = funnel_steps.groupBy("funnel").agg(
        F.sort_array(F.collect_list(F.struct("step_no", "step")))["step"].alias(
            "wanted"
        )
    )
    depth = funnels.agg(F.max(F.size("wanted"))).first()[0] or 1

    # Steps outside the funnels are interchangeable, so map them all to null.
    known_steps = funnel_steps.select("step", F.col("step").alias("known")).distinct()
    hits = step_hits(events, entity_col).join(known_steps, "step", "left")
    hits = materialize(hits.drop("step").withColumnRenamed("known", "step"))

    def match_next_step(times: Column, hit: Column) -> Column:
        is_next = hit["step"] == F.get("wanted", F.size(times))
        return F.when(is_next, F.array_append(times, hit[TIME])).otherwise(times)

    return (
        build_journeys(hits, entity_col, depth)
        .withColumn("entry", F.explode(F.array_distinct("hits.step")))
        .join(funnels.withColumn("entry", F.get("wanted", 0)), "entry", "left")
        .select(
            "funnel",
            F.get("hits", 0)[TIME].alias("first_ms"),
            F.aggregate("hits", F.array().cast("array<bigint>"), match_next_step).alias(
                "times"
            ),
        )
        .select("*", F.posexplode_outer("times").alias("position", "reached_ms"))
        .withColumn(
            "elapsed_ms", saturating_subtract_ms(F.col("reached_ms"), F.get("times", 0))
        )
    )


def by_segment(events: DataFrame) -> DataFrame:
    """Segment the funnel by each session's first traffic source and device type, with subtotals."""
    segments = ("source", "device_type")
    steps = ("landing", "checkout", "purchase")
    sessions = aggregate_whole_sessions(
        events,
        [*segments, "step"],
        *(
            first_string_value(string_value_for_key(key).isNotNull()).alias(key)
            for key in segments
        ),
        *(
            (F.count_if(string_value_for_key("step") == step) > 0).alias(step)
            for step in steps
        ),
    )
    level = F.get(
        F.lit(["both", "source", "device_type", "all"]), F.grouping_id().cast("int")
    )
    return (
        sessions.cube(*segments)
        .agg(
            level.alias("rollup_level"),
            F.count("*").alias("sessions"),
            *(F.count_if(step).alias(step) for step in steps),
        )
        .select("rollup_level", *segments, "sessions", *steps)
        .withColumn("purchase_share", F.col("purchase") / F.col("sessions"))
    )


def abandoned_checkouts(events: DataFrame, recovery_days: int = 7) -> DataFrame:
    """Find checkouts with no later purchase in the session, and any recovery on the same device."""
    hits = materialize(
        unnest_params(filter_with_time_and_ids(events, SESSION, DEVICE))
        .filter(string_value_for_key("step").isin("checkout", "purchase"))
        .select(
            SESSION,
            DEVICE,
            TIME,
            (F.col("string_value") == "checkout").alias("is_checkout"),
        )
        .distinct()
    )
    is_checkout = F.col("is_checkout")
    # Purchases sort before checkouts with the same timestamp, so "after" means strictly later.
    running_aggs = {
        "next_purchase": min_after(F.when(~is_checkout, F.struct(TIME, SESSION)))
    }
    last_hits = (
        with_running_aggregates(hits, DEVICE, [TIME, "is_checkout"], running_aggs)
        .groupBy(SESSION, DEVICE)
        .agg(
            F.max(
                F.struct(TIME, (~is_checkout).alias("bought"), "next_purchase")
            ).alias("last")
        )
    )
    checkout_ms = F.col("last")[TIME]
    purchase = F.col("last.next_purchase")
    recovery = F.when(
        saturating_subtract_ms(purchase[TIME], checkout_ms) <= recovery_days * DAY_MS,
        purchase,
    )
    return last_hits.filter(~F.col("last.bought")).select(
        SESSION,
        DEVICE,
        checkout_ms.alias("checkout_ms"),
        recovery[TIME].alias("recovered_ms"),
        recovery[SESSION].alias("recovered_session_id"),
    )
