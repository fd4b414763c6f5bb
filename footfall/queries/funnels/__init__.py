"""Funnel and path reports that depend on step order."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import funnels, markov, paths
from footfall.sources.dataset import read_events, read_table


def ordered_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that followed each defined funnel's steps in order, by week."""
    funnel_steps = read_table(spark, data_dir, "funnel_steps")
    return funnels.weekly_progress(read_events(spark, data_dir), funnel_steps)


def cross_session_funnels(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Report users' cross-session funnel completion within ``days`` days, and time to convert."""
    funnel_steps = read_table(spark, data_dir, "funnel_steps")
    return funnels.device_progress(read_events(spark, data_dir), funnel_steps, days)


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the funnel by traffic source and device type, with subtotals."""
    return funnels.by_segment(read_events(spark, data_dir))


def abandoned_checkouts(
    spark: SparkSession, data_dir: str, recovery_days: int = 7
) -> DataFrame:
    """List abandoned checkouts and whether the user purchased within ``recovery_days``."""
    return funnels.abandoned_checkouts(read_events(spark, data_dir), recovery_days)


def step_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session entries, step transitions and exits, with exact median transition times."""
    return paths.summarize_transitions(read_events(spark, data_dir))


def top_step_paths(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the most common complete paths through the site."""
    return paths.top_routes(read_events(spark, data_dir), count)


def frequent_step_sequences(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find frequent step sequences across sessions, as candidates for new funnels."""
    return paths.frequent_sequences(read_events(spark, data_dir), min_share)


def step_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase probability from each step, allowing for loops and backward transitions."""
    return markov.purchase_probabilities(read_events(spark, data_dir))
