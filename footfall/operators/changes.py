"""Mix and rate decomposition of week-over-week conversion changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import week_start
from footfall.functions.measures import sum_or_zero
from footfall.operators.conversion import count_steps
from footfall.operators.events import (
    filter_with_time_and_ids,
    key_is,
    string_value_for_key,
    unnest_params,
)
from footfall.operators.sessions import first_string_value, last_string_value
from footfall.schema import SESSION, TIME
from footfall.sources.scratch import materialize

SEGMENT_COLUMNS = ("source", "device_type")


def conversion_effects(events: DataFrame) -> DataFrame:
    """Decompose each step's weekly conversion change by traffic segment, in percentage points.

    ``mix_effect`` comes from the change in a segment's traffic share, and ``rate_effect`` from the
    change in its conversion rate. Each change is weighted by the other factor's two-week mean
    (Kitagawa, "Components of a difference between two rates", 1955), so the effects sum to the
    total change. A segment that is absent in one week uses the other week's rate, so it has only a
    mix effect. A step is reported only if it occurred in both the current and the previous week.
    """
    join_keys = ["week_start", "step"]
    counts = materialize(_counts_with_previous_week(events))
    totals = counts.groupBy(join_keys).agg(
        F.sum("total").alias("everyone"),
        F.sum("previous_total").alias("previous_everyone"),
    )

    def rate(prefix: str) -> Column:
        total = F.col(f"{prefix}total")
        return F.try_divide(total - F.col(f"{prefix}dropped"), total) * 100

    new_rate = F.nvl(rate(""), rate("previous_"))
    old_rate = F.nvl(rate("previous_"), rate(""))
    new_share, old_share = (
        F.col(f"{p}total") / F.col(f"{p}everyone") for p in ("", "previous_")
    )
    return counts.join(
        totals.filter("everyone > 0 AND previous_everyone > 0"), join_keys
    ).select(
        *counts.columns,
        ((new_share - old_share) * (new_rate + old_rate) / 2).alias("mix_effect"),
        ((new_rate - old_rate) * (new_share + old_share) / 2).alias("rate_effect"),
    )


def _counts_with_previous_week(events: DataFrame) -> DataFrame:
    """Return current and previous week step counts, dating whole sessions by their first step."""
    params = unnest_params(filter_with_time_and_ids(events, SESSION)).dropna(
        subset="string_value"
    )
    outcomes = (
        params.filter(F.col("key").isin("step", *SEGMENT_COLUMNS))
        .groupBy(SESSION)
        .agg(
            F.min(F.when(key_is("step"), F.col(TIME))).alias("first_ms"),
            F.collect_set(string_value_for_key("step")).alias("reached"),
            last_string_value(key_is("step")).alias("last_step"),
            *(first_string_value(key_is(key)).alias(key) for key in SEGMENT_COLUMNS),
        )
    )
    counts = count_steps(
        outcomes, [week_start("first_ms").alias("week"), *SEGMENT_COLUMNS]
    )
    agg_exprs = (
        sum_or_zero(F.when(F.col("days_on") == offset_days, F.col(name))).alias(
            prefix + name
        )
        for prefix, offset_days in (("", 0), ("previous_", 7))
        for name in ("total", "dropped")
    )
    return (
        counts.withColumn("days_on", F.explode(F.lit([0, 7])))
        .groupBy(
            F.date_add("week", "days_on").alias("week_start"), "step", *SEGMENT_COLUMNS
        )
        .agg(*agg_exprs)
    )
