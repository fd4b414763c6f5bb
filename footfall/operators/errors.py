"""Measure the impact of script errors on conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import sum_or_zero
from footfall.functions.params import PARAM_KEYS, STRING_VALUES, has_key
from footfall.operators.events import filter_with_time_and_ids
from footfall.operators.timeline import max_before, min_after, with_running_aggregates
from footfall.schema import SESSION, TIME


def error_impact(events: DataFrame, error_event: str = "script_error") -> DataFrame:
    """Compare each step's continuation rate between visits with and without errors.

    A step visit (a "stay" in column names) runs from a hit to the session's next hit. An error is
    attributed only to the visit in which it occurs. Visits with more activity see more errors,
    harmful or not, so each visit with an error is matched to the error-free visits that have the
    same step and the same number of non-error events.

    ``matched_stays`` counts the ``error_stays`` that have such a match. ``error_rate`` is the
    percentage of them that continued, ``expected_rate`` is the percentage for their matches, and
    ``lost_stays`` is the difference as a number of visits. Both rates are null if nothing matches.
    """
    has_error = F.col("errors") > 0
    continued = F.col("went_on").cast("int")
    strata = (
        _build_step_visits(events, error_event)
        .groupBy("step", "others")
        .agg(
            F.count_if(has_error).alias("stays"),
            F.sum(F.when(has_error, continued)).alias("observed"),
            F.avg(F.when(~has_error, continued)).alias("clean_share"),
        )
    )
    is_matched = F.isnotnull("clean_share")
    matched = sum_or_zero(F.when(is_matched, F.col("stays")))
    observed = sum_or_zero(F.when(is_matched, F.col("observed")))
    expected = sum_or_zero(F.col("stays") * F.col("clean_share"))
    return strata.groupBy("step").agg(
        F.sum("stays").alias("error_stays"),
        matched.alias("matched_stays"),
        (F.try_divide(observed, matched) * 100).alias("error_rate"),
        (F.try_divide(expected, matched) * 100).alias("expected_rate"),
        F.round(expected - observed, 6).alias("lost_stays"),
    )


def _build_step_visits(events: DataFrame, error_event: str) -> DataFrame:
    """Return one row per step visit with its event counts and whether the session continued.

    If several hits share a millisecond, only the last one starts a visit.
    """
    hits = F.transform(
        STRING_VALUES,
        lambda value, pos: F.when(
            (F.get(PARAM_KEYS, pos) == "step") & value.isNotNull(),
            F.struct(TIME, pos.alias("param_pos"), value.alias("step")),
        ),
    )
    is_error = F.col("event_name").eqNullSafe(error_event)
    per_timestamp = (
        filter_with_time_and_ids(events, SESSION)
        .withColumn("hit", F.when(has_key("step"), F.array_max(hits)))
        .groupBy(SESSION, TIME)
        .agg(
            F.max("hit").alias("hit"),
            F.count_if(is_error).alias("errors"),
            F.count("*").alias("n"),
        )
    )
    running_aggs = {
        "previous": max_before("hit"),
        "next_ms": min_after(F.col("hit")[TIME]),
    }
    return (
        with_running_aggregates(per_timestamp, SESSION, [TIME], running_aggs)
        .groupBy(SESSION, F.coalesce("hit", "previous").alias("start"))
        .agg(
            F.sum("errors").alias("errors"),
            F.sum(F.col("n") - F.col("errors")).alias("others"),
            F.bool_or(F.isnotnull("next_ms")).alias("went_on"),
        )
        .filter(F.isnotnull("start"))
        .withColumn("step", F.col("start.step"))
    )
