"""Weekly traffic and conversion per funnel step.

All functions share one definition of conversion. ``total`` counts the sessions that reached a step,
in any order, and ``dropped`` counts those that ended at it. The rate is the percentage that did not
end there, so ending at ``purchase`` also counts as a drop-off.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import iso_week, iso_year, week_start
from footfall.functions.measures import conversion_rate
from footfall.functions.relational import first_per_group, join_null_safe
from footfall.operators.events import key_is, step_hits, unnest_params
from footfall.operators.outcomes import hit_outcomes
from footfall.schema import DEVICE, NAMED_STEPS, SESSION, TIME


def count_steps(
    outcomes: DataFrame, by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``total`` and ``dropped`` for every step in each group, in a single pass."""
    return (
        outcomes.withColumn("step", F.explode("reached"))
        .groupBy(*by, "step")
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col("step") == F.col("last_step")).alias("dropped"),
            *extra_aggs,
        )
    )


def compute_count_updates(
    counts: DataFrame, retracted: DataFrame, added: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the ``count_steps`` rows that change when ``added`` outcomes replace ``retracted``.

    Outputs ``old_total``, ``old_dropped``, ``new_total`` and ``new_dropped``; missing counts are 0.
    """
    keys = [*by, "step"]

    def apply_weights(df: DataFrame, old_weight: int, new_weight: int) -> DataFrame:
        return df.select(
            *keys,
            (old_weight * F.col("total")).alias("old_total"),
            (old_weight * F.col("dropped")).alias("old_dropped"),
            (new_weight * F.col("total")).alias("new_total"),
            (new_weight * F.col("dropped")).alias("new_dropped"),
        )

    weighted_counts = (
        apply_weights(counts, old_weight=1, new_weight=1)
        .union(apply_weights(count_steps(retracted, by), old_weight=0, new_weight=-1))
        .union(apply_weights(count_steps(added, by), old_weight=0, new_weight=1))
    )
    return (
        weighted_counts.groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in weighted_counts.columns
                if name not in keys
            )
        )
        .filter("old_total != new_total OR old_dropped != new_dropped")
    )


def funnel_conversion(outcomes: DataFrame) -> DataFrame:
    """Compute conversion per step and week number, merging years under the earliest one."""
    counts = count_steps(outcomes, ["week"], F.min("year").alias("year"))
    return counts.select("total", "dropped", conversion_rate(), "step", "week", "year")


def week_number_conversion(outcomes: DataFrame) -> DataFrame:
    """Compute conversion per step and week number for outcomes that have no year."""
    counts = count_steps(outcomes, ["week"])
    return counts.select("total", "dropped", conversion_rate(), "step", "week")


def step_conversion(
    outcomes: DataFrame, steps: Sequence[str], decimals: int | None = 2
) -> DataFrame:
    """Compute conversion for ``steps``, keeping the earliest year per step and week number."""
    counts = count_steps(outcomes, ["year", "week"]).filter(F.col("step").isin(*steps))
    return first_per_group(counts, ["step", "week"], "year").select(
        "total", "dropped", conversion_rate(decimals), "step", "week", "year"
    )


def step_conversion_every_week(outcomes: DataFrame, step: str) -> DataFrame:
    """Compute one step's conversion per week number, with a null rate if no session reached it."""
    counts = _count_flags(_with_flags(outcomes, step), ["week"])
    return counts.select("*", conversion_rate(None), F.lit(step).alias("step"))


def sessions_with_weekly_totals(outcomes: DataFrame, step: str) -> DataFrame:
    """Join each session's step flags to the weekly totals, for weeks where the step was reached."""
    week_keys = ["year", "week"]
    flags = _with_flags(outcomes, step).select(
        SESSION, *week_keys, "reached", "ended_there"
    )
    totals = _count_flags(flags, week_keys).filter(F.col("total") > 0)
    # The totals have one row per calendar week, so they are small enough to broadcast.
    return join_null_safe(flags, F.broadcast(totals), week_keys)


def _with_flags(outcomes: DataFrame, step: str) -> DataFrame:
    return outcomes.withColumns(
        {
            "reached": F.coalesce(F.array_contains("reached", step), F.lit(False)),
            "ended_there": F.col("last_step").eqNullSafe(step),
        }
    )


def _count_flags(flags: DataFrame, by: Sequence[str]) -> DataFrame:
    return flags.groupBy(*by).agg(
        F.count_if("reached").alias("total"), F.count_if("ended_there").alias("dropped")
    )


def step_traffic(outcomes: DataFrame, steps: Sequence[str] = NAMED_STEPS) -> DataFrame:
    """Count sessions with one column per step, keeping the earliest year per week number."""
    filters = {
        step.replace("-", "_"): F.array_contains("reached", step) for step in steps
    }
    weekly_counts = outcomes.groupBy("year", "week").agg(
        F.struct(
            *(F.count_if(cond).alias(name) for name, cond in filters.items())
        ).alias("at")
    )
    return first_per_group(weekly_counts, ["week"], "year").select(
        "at.*", "year", "week"
    )


def step_users(events: DataFrame) -> DataFrame:
    """Return the exact distinct device count per step value and week number, ignoring sessions."""
    return (
        unnest_params(events)
        .filter(key_is("step"))
        .groupBy("string_value", iso_week().alias("week"))
        .agg(F.count_distinct(DEVICE).alias("users"))
        .select("string_value", "users", "week")
    )


def whole_session_conversion(events: DataFrame) -> DataFrame:
    """Compute conversion over whole sessions, by the ISO year and week of their first hit."""
    week_keys = [
        iso_year("first_ms").alias("iso_year"),
        iso_week("first_ms").alias("iso_week"),
    ]
    counts = count_steps(hit_outcomes(step_hits(events), [SESSION]), week_keys)
    return counts.select("*", conversion_rate())


def user_conversion(events: DataFrame) -> DataFrame:
    """Compute device-level conversion. A device drops off at the last step it hits in the week."""
    hits = step_hits(events, DEVICE).withColumn("week_start", week_start())
    counts = count_steps(hit_outcomes(hits, [DEVICE, "week_start"]), ["week_start"])
    return counts.select("*", conversion_rate())


def person_conversion(events: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Compute ``user_conversion`` at the person level, given each device's ``person_id``.

    Abandoning on one device and purchasing on another that week does not count as abandonment.
    """
    hits = step_hits(events, DEVICE).withColumn("week_start", week_start())
    # Only the last hit of each step matters, so pre-aggregate to limit join skew from busy devices.
    latest = hits.groupBy(DEVICE, "week_start", "step", "param_pos").agg(
        F.max(TIME).alias(TIME)
    )
    outcomes = hit_outcomes(
        latest.join(identity_map, DEVICE), ["person_id", "week_start"]
    )
    return count_steps(outcomes, ["week_start"]).select("*", conversion_rate())


def sampled_conversion(
    events: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Compute conversion per step over a sample of whole sessions.

    Sampling hashes the seed and the session id, so it is deterministic and applied during the scan.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), SESSION), 11) / 2**53
    outcomes = hit_outcomes(
        step_hits(events.filter(uniform_hash < fraction)), [SESSION]
    )
    return count_steps(outcomes, []).select("*", conversion_rate(None))


def conversion_alerts(
    events: DataFrame, baseline_weeks: int = 8, threshold: float = 3.09
) -> DataFrame:
    """Compare each step's weekly drop-off rate with its pooled rate over the preceding weeks.

    ``alert`` is a one-sided z-test for a proportion. At the default threshold, the false positive
    rate is about one in a thousand.
    """
    outcomes = hit_outcomes(step_hits(events), [SESSION])
    counts = count_steps(outcomes, [week_start("first_ms").alias("week_start")])
    lookback = (
        Window.partitionBy("step")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline = F.col("baseline")
    total = F.col("total")
    standard_error = F.sqrt(baseline * (1 - baseline) / total)
    return (
        counts.withColumn(
            "baseline", F.sum("dropped").over(lookback) / F.sum(total).over(lookback)
        )
        .withColumn(
            "z_score", F.try_divide(F.col("dropped") / total - baseline, standard_error)
        )
        .withColumn("alert", F.coalesce(F.col("z_score") > threshold, F.lit(False)))
    )
