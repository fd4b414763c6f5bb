"""Predict a session's next step with a second-order Markov model built from transition counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import sum_or_zero
from footfall.functions.relational import first_per_group, join_null_safe
from footfall.operators.events import HIT_ORDER, step_hits
from footfall.operators.timeline import (
    collapse_duplicates,
    max_before,
    min_after,
    sum_before,
    expand_duplicates,
    with_running_aggregates,
)
from footfall.schema import SESSION, TIME
from footfall.sources.scratch import materialize
from footfall.sources.warehouse import Warehouse

# Number of observations at which a two-step context and its one-step prior have equal weight.
_SMOOTHING_HITS = 20


def predict_next_steps(
    events: DataFrame, cutoff_ms: int, warehouse: Warehouse
) -> DataFrame:
    """Train on hits before the cutoff, save the model, and score hits at or after the cutoff."""
    hits = materialize(build_hit_contexts(events))
    # Mask next steps that occur at or after the cutoff to prevent label leakage.
    masked_next = F.when(F.col("next_ms") < cutoff_ms, F.col("actual_next"))
    training_hits = hits.filter(F.col(TIME) < cutoff_ms).withColumn(
        "actual_next", masked_next
    )
    model = warehouse.replace("next_step_model", train(training_hits))
    return score(model, hits.filter(F.col(TIME) >= cutoff_ms))


def build_hit_contexts(events: DataFrame) -> DataFrame:
    """Return each hit with ``hit_no``, its ``previous`` step, ``actual_next`` and ``next_ms``."""
    current_hit = F.struct(*HIT_ORDER)
    aggregates = {
        "earlier": sum_before("copies"),
        "behind": max_before(current_hit),
        "ahead": min_after(current_hit),
    }
    hits_with_context = with_running_aggregates(
        collapse_duplicates(step_hits(events)), SESSION, HIT_ORDER, aggregates
    )
    duplicate_index = F.col("copy")
    previous_hit = F.when(duplicate_index == 0, F.col("behind")).otherwise(current_hit)
    next_hit = F.when(duplicate_index == F.col("copies") - 1, F.col("ahead")).otherwise(
        current_hit
    )
    return expand_duplicates(hits_with_context).select(
        SESSION,
        TIME,
        (F.col("earlier") + duplicate_index + 1).alias("hit_no"),
        previous_hit["step"].alias("previous"),
        "step",
        next_hit["step"].alias("actual_next"),
        next_hit[TIME].alias("next_ms"),
    )


def train(hits: DataFrame) -> DataFrame:
    """Find the most likely next step (null for exit) for contexts of ``known_steps`` 2, 1 and 0.

    The empty context is the fallback for unseen steps and always predicts an exit.
    """
    transitions = materialize(
        hits.groupBy(
            "previous", "step", F.col("actual_next").alias("predicted_next")
        ).count()
    )
    count = F.col("count")
    pair_cols = ["previous", "step"]
    first_order_probs = (
        transitions.groupBy("step", "predicted_next")
        .agg(F.sum(count).alias("count"))
        .withColumn(
            "probability", count / F.sum(count).over(Window.partitionBy("step"))
        )
        .drop("count")
    )
    candidates = (
        transitions.groupBy(*pair_cols)
        .agg(F.sum(count).alias("seen"))
        .join(first_order_probs, "step")
    )
    smoothed_count = F.zeroifnull(count) + _SMOOTHING_HITS * F.col("probability")
    second_order_probs = join_null_safe(
        candidates, transitions, [*pair_cols, "predicted_next"], "left"
    ).select(
        *pair_cols,
        "predicted_next",
        (smoothed_count / (F.col("seen") + _SMOOTHING_HITS)).alias("probability")
    )
    exit_count = sum_or_zero(F.when(F.isnull("predicted_next"), count))
    fallback = transitions.agg(
        ((exit_count + 1) / (sum_or_zero(count) + 2)).alias("probability")
    )

    model = fallback.withColumn("known_steps", F.lit(0))
    for context_cols, probs in (
        (["step"], first_order_probs),
        (pair_cols, second_order_probs),
    ):
        top_predictions = first_per_group(
            probs, context_cols, F.desc("probability"), "predicted_next"
        )
        top_predictions = top_predictions.withColumn(
            "known_steps", F.lit(len(context_cols))
        )
        model = model.unionByName(top_predictions, allowMissingColumns=True)
    return model


def score(model: DataFrame, hits: DataFrame) -> DataFrame:
    """Predict each hit's next step from the longest matching context in the model."""

    def get_predictions(alias: str, *context_cols: str) -> DataFrame:
        prediction = F.struct("predicted_next", "probability").alias(alias)
        return model.filter(F.col("known_steps") == len(context_cols)).select(
            *context_cols, prediction
        )

    return (
        join_null_safe(
            hits,
            get_predictions("by_pair", "previous", "step"),
            ["previous", "step"],
            "left",
        )
        .join(get_predictions("by_step", "step"), "step", "left")
        .withColumn(
            "guess",
            F.coalesce("by_pair", "by_step", get_predictions("by_default").scalar()),
        )
        .select(SESSION, "hit_no", "step", "actual_next", "guess.*")
    )
