"""Markov chain models of visitor paths ending in a purchase or an exit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.chains import solve_absorbing_chain
from footfall.operators.events import (
    HIT_ORDER,
    filter_with_time_and_ids,
    step_hits,
    string_value_for_key,
    unnest_params,
)
from footfall.operators.timeline import (
    collapse_duplicates,
    build_transitions,
    sum_before,
    with_running_aggregates,
)
from footfall.schema import DEVICE, SESSION, TIME
from footfall.sources.scratch import materialize


def purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute each step's purchase probability and expected transitions until purchase or exit.

    The chain is fitted to each session's hits up to its first purchase.
    """
    hits = step_hits(events).withColumn("buys", F.col("step") == "purchase")
    chain = _fit_chain(hits, SESSION, [*HIT_ORDER, "buys"], "step")
    return (
        chain.groupBy("state")
        .agg(F.sum("moves").alias("moves"))
        .join(solve_absorbing_chain(chain).drop("reach"), "state")
        .withColumnsRenamed({"state": "step", "chance": "purchase_probability"})
    )


def removal_effects(events: DataFrame) -> DataFrame:
    """Compute, per traffic source, the share of conversions lost if everyone reaching it exited.

    The chain is fitted to each device's sources up to its first purchase. The lost conversions are
    those that pass through the source: the probability of ever reaching it times the probability
    of purchasing from there. The chain therefore only needs to be solved once for all sources.
    """
    is_purchase = string_value_for_key("step").eqNullSafe("purchase")
    touchpoints = (
        unnest_params(filter_with_time_and_ids(events, DEVICE))
        .select(
            DEVICE,
            TIME,
            is_purchase.alias("buys"),
            "param_pos",
            string_value_for_key("source").alias("source"),
        )
        .filter(F.col("buys") | F.isnotnull("source"))
    )
    chain = _fit_chain(
        touchpoints, DEVICE, [TIME, "buys", "param_pos", "source"], "source"
    )
    solution = solve_absorbing_chain(chain)
    initial_states = chain.filter(F.isnull("state")).select(
        F.col("next_state").alias("state"), "share"
    )
    overall_rate = initial_states.join(solution, "state").agg(
        F.sum(F.col("share") * F.col("chance"))
    )
    lost_rate = F.least(F.col("reach") * F.col("chance"), "overall")
    return (
        chain.groupBy("state")
        .agg(F.sum("moves").alias("touches"))
        .join(solution, "state")
        .withColumn("overall", overall_rate.scalar())
        .withColumn("removal_effect", F.try_divide(lost_rate, "overall"))
        .select(F.col("state").alias("source"), "touches", "removal_effect")
    )


def _fit_chain(
    df: DataFrame, entity_col: str, order_cols: Sequence[str], state_col: str
) -> DataFrame:
    """Count state transitions up to each entity's first purchase (flagged by ``buys``).

    Returns ``state`` (null at the start), ``next_state`` (null at the end), the purchase flag
    ``buys``, the transition count ``moves`` and the transition probability ``share``.
    """
    running_aggs = {
        "purchases": sum_before(F.col("buys").cast("long") * F.col("copies"))
    }
    paths = with_running_aggregates(
        collapse_duplicates(df), entity_col, order_cols, running_aggs
    )
    transitions = build_transitions(
        paths.filter(F.col("purchases") == 0), entity_col, order_cols
    )
    # A purchase is an absorbing state, and paths that start with one are excluded.
    counts = (
        transitions.filter(~F.coalesce("origin.buys", "target.buys"))
        .groupBy(
            F.col("origin")[state_col].alias("state"),
            F.when(~F.col("target.buys"), F.col("target")[state_col]).alias(
                "next_state"
            ),
            F.col("target.buys").eqNullSafe(True).alias("buys"),
        )
        .agg(F.sum("moves").alias("moves"))
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("state"))
    return materialize(counts.withColumn("share", F.col("moves") / outgoing_total))
