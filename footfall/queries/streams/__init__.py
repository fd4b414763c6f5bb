"""Streaming jobs that use an input table as a file source.

Each job processes the available files and returns its output table. Rerunning with the same
``output_dir`` resumes from the checkpoint. With a trigger ``interval`` such as "5 minutes", the job
runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.params import param_count
from footfall.sources.dataset import read_table, stream_table
from footfall.sources.warehouse import Warehouse
from footfall.streaming import ingest, reports, sessions


def stream_ingest_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming events to date partitions exactly once and return counts per date."""
    events_df = stream_table(spark, data_dir, "web_events")
    stored_df = ingest.append_events(
        events_df, Warehouse.at(spark, output_dir), interval
    )
    return stored_df.groupBy("event_date").agg(
        F.count("*").alias("event_count"), F.sum(param_count()).alias("param_count")
    )


def stream_dedupe_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate redelivered events so that each event is emitted once."""
    deliveries_df = stream_table(spark, data_dir, "event_deliveries")
    return ingest.append_distinct(
        deliveries_df, Warehouse.at(spark, output_dir), interval
    )


def stream_late_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route on-time events to the live table and late events to a correction queue."""
    # Process any backlog in a single micro-batch because its files may not be in delivery order.
    deliveries_df = stream_table(
        spark, data_dir, "event_deliveries", max_batch_bytes=None
    )
    return ingest.route_by_lateness(
        deliveries_df, Warehouse.at(spark, output_dir), interval
    )


def stream_session_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table with the current state of every session."""
    events_df = stream_table(spark, data_dir, "web_events")
    return sessions.live_sessions(events_df, Warehouse.at(spark, output_dir), interval)


def stream_gap_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize events on 30-minute inactivity gaps, merging visits that a late event connects."""
    events_df = stream_table(spark, data_dir, "web_events")
    return sessions.live_visits(events_df, Warehouse.at(spark, output_dir), interval)


def stream_checkout_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match checkouts to purchases in the next 30 minutes and report checkouts that time out."""
    events_df = stream_table(spark, data_dir, "web_events")
    return sessions.checkout_outcomes(
        events_df, Warehouse.at(spark, output_dir), interval
    )


def stream_funnel_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the main conversion report, retracting a drop-off when its session continues."""
    events_df = stream_table(spark, data_dir, "web_events")
    return reports.funnel_conversion(
        events_df, Warehouse.at(spark, output_dir), interval
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily revenue per product category and currency."""
    events_df = stream_table(spark, data_dir, "web_events")
    catalog_df = read_table(spark, data_dir, "product_catalog")
    return reports.daily_revenue(
        events_df, catalog_df, Warehouse.at(spark, output_dir), interval
    )


def stream_step_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain traffic per step in 24-hour windows that slide every six hours."""
    events_df = stream_table(spark, data_dir, "web_events")
    return reports.step_traffic(events_df, Warehouse.at(spark, output_dir), interval)
