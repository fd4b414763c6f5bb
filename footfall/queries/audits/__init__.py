"""Data quality checks for events."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audits, visitors
from footfall.sources.dataset import read_events, read_table
from footfall.sources.scratch import materialize
from footfall.sources.tasks import small_tasks


def audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each event column for null and empty values, by week."""
    return audits.completeness(read_events(spark, data_dir))


def audit_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that steps, products, amounts and currencies use the value field for their type."""
    return audits.value_types(read_events(spark, data_dir))


def audit_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-range times, negative amounts, invalid currencies, unknown steps and products."""
    return audits.value_ranges(
        read_events(spark, data_dir),
        read_table(spark, data_dir, "funnel_steps"),
        read_table(spark, data_dir, "product_catalog"),
    )


def audit_session_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session ids that have duplicate rows or span multiple users or weeks."""
    events = read_events(spark, data_dir)
    with small_tasks(events):
        return materialize(audits.session_uniqueness(events))


def audit_purchase_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with inconsistent purchase data, such as a purchase without a product."""
    return audits.purchase_consistency(read_events(spark, data_dir))


def audit_step_order(
    spark: SparkSession, data_dir: str, funnel: str = "main"
) -> DataFrame:
    """Find backward transitions in a funnel, such as from checkout to landing."""
    funnel_steps = read_table(spark, data_dir, "funnel_steps")
    return audits.find_backward_transitions(
        read_events(spark, data_dir), funnel_steps, funnel
    )


def audit_dominant_ids(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find hot keys: stuck or shared ids with a disproportionate share of all events."""
    return audits.find_dominant_ids(read_events(spark, data_dir), min_share)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event arrival delay in days, to show when a weekly report becomes reliable."""
    deliveries = read_table(spark, data_dir, "event_deliveries")
    return audits.delivery_delays(deliveries, read_events(spark, data_dir))


def param_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event type's parameter keys, their values and when they were first seen."""
    return audits.profile_param_keys(read_events(spark, data_dir))


def automated_traffic(
    spark: SparkSession, data_dir: str, per_minute: int = 30
) -> DataFrame:
    """Flag devices whose event rate indicates bot traffic, by day."""
    return visitors.detect_bursts(read_events(spark, data_dir), per_minute)
