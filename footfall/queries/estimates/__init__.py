"""Approximate reports that trade a small, bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import conversion, sketches
from footfall.sources.dataset import read_events
from footfall.sources.warehouse import Warehouse


def approx_step_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users per step and week."""
    return sketches.weekly_step_users(read_events(spark, data_dir))


def user_summary_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily user sketches per step, and roll up to weekly, monthly and all-time counts."""
    daily_sketches = sketches.daily_user_sketches(read_events(spark, data_dir))
    stored_sketches = Warehouse.at(spark, output_dir).replace(
        "daily_user_sketches", daily_sketches
    )
    return sketches.roll_up_user_sketches(stored_sketches)


def approx_step_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of steps."""
    return sketches.step_overlap(read_events(spark, data_dir))


def approx_step_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell time quantiles per step and month."""
    return sketches.dwell_quantiles(read_events(spark, data_dir))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent values of each parameter key, regardless of its cardinality."""
    return sketches.frequent_values(read_events(spark, data_dir), min_share)


def sampled_conversion(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each step's conversion from a deterministic sample of whole sessions."""
    return conversion.sampled_conversion(read_events(spark, data_dir), fraction, seed)
