"""Session summaries for conversion reports: the steps reached and the last step.

An *outcome* is a row with ``reached``, the distinct non-null steps, and ``last_step``. Neither
needs the ordered list of steps. Both are partially aggregated before the shuffle, so a session's
state grows with its number of distinct steps rather than its number of events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import report_week
from footfall.operators import sessions
from footfall.operators.events import (
    HIT_ORDER,
    PARAM_ORDER,
    key_is,
    string_value_for_key,
    unnest_params,
)
from footfall.schema import SESSION, TIME


def slice_outcomes(events: DataFrame) -> DataFrame:
    """Return one outcome per session, year and week, with its ``first_ms``. Supports streaming."""
    return _summarize_outcomes(sessions.session_params(events, ["step"]), report_week)


def merge_slice_outcomes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of slice outcomes into the outcomes of their combined events."""
    return (
        left.unionByName(right)
        .groupBy(SESSION, "year", "week")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.array_distinct(F.flatten(F.collect_list("reached"))).alias("reached"),
            F.max("last_param").alias("last_param"),
        )
        .withColumn("last_step", F.col("last_param.string_value"))
    )


def session_outcomes(events: DataFrame) -> DataFrame:
    """Return one outcome per row of the session table, without building that table."""
    return sessions.select_first_slices(slice_outcomes(events))


def stored_outcomes(session_table: DataFrame) -> DataFrame:
    """Return one outcome per row of an existing session table."""
    return session_table.select(
        SESSION,
        "year",
        "week",
        F.array_except("steps", F.array(F.lit(None))).alias("reached"),
        F.try_element_at("steps", F.lit(-1)).alias("last_step"),
    )


def path_outcomes(events: DataFrame) -> DataFrame:
    """Return one outcome per row of ``sessions.step_paths``, without building the paths."""
    steps = unnest_params(events).filter(key_is("step"))
    return sessions.select_first_slices(
        _summarize_outcomes(steps, sessions.week_number)
    )


def hit_outcomes(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one outcome per group of hits, with its ``first_ms``."""
    return hits.groupBy(*keys).agg(
        F.min(TIME).alias("first_ms"),
        F.collect_set("step").alias("reached"),
        F.max(F.struct(*HIT_ORDER))["step"].alias("last_step"),
    )


def _summarize_outcomes(params: DataFrame, slicing: sessions.SliceSpec) -> DataFrame:
    return sessions.aggregate_slices(
        params,
        F.collect_set(string_value_for_key("step")).alias("reached"),
        F.max(F.when(key_is("step"), F.struct(*PARAM_ORDER))).alias("last_param"),
        slicing=slicing,
    ).withColumn("last_step", F.col("last_param.string_value"))
