"""User-level reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import MINUTE_MS, epoch_ms
from footfall.operators import identity, visitors
from footfall.sources.dataset import read_events
from footfall.sources.warehouse import Warehouse


def gap_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize events on inactivity gaps when session IDs are missing, stuck or reused."""
    return visitors.visits(read_events(spark, data_dir), gap_minutes * MINUTE_MS)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend over time for weekly cohorts of new users."""
    return visitors.retention(read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts, plus new users per day."""
    return visitors.active_devices(read_events(spark, data_dir))


def time_to_first_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 16)
) -> DataFrame:
    """Estimate days to first purchase, right-censoring users with no purchase by the cutoff."""
    return visitors.first_purchase_curve(read_events(spark, data_dir), epoch_ms(cutoff))


def identity_stitching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a device-to-person mapping, linking devices through shared accounts."""
    identities_df = identity.stitch_identities(read_events(spark, data_dir))
    return Warehouse.at(spark, output_dir).replace("people", identities_df)
