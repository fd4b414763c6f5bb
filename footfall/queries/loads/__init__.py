"""Jobs that load events and keep the stored tables and reports up to date.

A job with an ``export`` argument reads that file, directory or glob instead of ``web_events``.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import backfill, catalog, deliveries, refresh, star
from footfall.sources.dataset import read_table, table_path
from footfall.sources.exports import load_export
from footfall.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export: str | None = None,
    table: str = "events",
    view: str = refresh.PARAM_VIEW,
) -> DataFrame:
    """Reload the events, rebuild sessions and weekly reports, and write conversion as JSON."""
    warehouse = Warehouse.at(spark, output_dir)
    return refresh.refresh(
        _read_export(spark, data_dir, export), warehouse, table, view
    )


def validated_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Refresh from the events that pass the quality checks, and summarize what was quarantined."""
    warehouse = Warehouse.at(spark, output_dir)
    return refresh.validated_refresh(_read_export(spark, data_dir, export), warehouse)


def repair_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Repair misspelled values, string-typed amounts and timestamps in seconds, then refresh."""
    lookups = (
        read_table(spark, data_dir, name)
        for name in ("funnel_steps", "product_catalog")
    )
    warehouse = Warehouse.at(spark, output_dir)
    return refresh.refresh_with_repairs(
        _read_export(spark, data_dir, export), *lookups, warehouse
    )


def ingest_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export: str | None = None,
    table: str = "events",
) -> DataFrame:
    """Replace the stored events table with the export, failing on any schema mismatch."""
    return Warehouse.at(spark, output_dir).replace(
        table, _read_export(spark, data_dir, export)
    )


def atomic_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports: Sequence[str] = ("web_events", "raw_events", "event_deliveries"),
    table: str = "reloaded_events",
    view: str = "reloaded_params",
) -> DataFrame:
    """Load exports in order into a catalog table and view, keeping the last good one on failure."""
    locations = {name: table_path(data_dir, name) for name in exports}
    return catalog.reload_sequentially(
        locations, table, view, Warehouse.at(spark, output_dir)
    )


def ingest_raw_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the loosely typed export to the event schema, quarantining nonconforming rows."""
    export = spark.read.parquet(table_path(data_dir, "raw_events"))
    return refresh.ingest_loosely_typed_export(export, Warehouse.at(spark, output_dir))


def merge_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge later deliveries into the stored events, deduplicating redelivered events."""
    warehouse = Warehouse.at(spark, output_dir)
    return deliveries.merge_events(
        *_read_export_and_deliveries(spark, data_dir), warehouse
    )


def upsert_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each delivery into the stored session table, rebuilding only affected sessions."""
    warehouse = Warehouse.at(spark, output_dir)
    return deliveries.upsert_sessions(
        *_read_export_and_deliveries(spark, data_dir), warehouse
    )


def star_schema_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load events and deliveries into a star schema with stable ids, and return lookup members."""
    return star.load_star_schema(
        *_read_export_and_deliveries(spark, data_dir), Warehouse.at(spark, output_dir)
    )


def restate_weekly_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the published conversion counts for late-arriving data, and return the changes."""
    warehouse = Warehouse.at(spark, output_dir)
    return deliveries.restate_conversion(
        *_read_export_and_deliveries(spark, data_dir), warehouse
    )


def resumable_weekly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: Collection[backfill.Week] = (),
) -> DataFrame:
    """Backfill the session table by year and week, skipping completed weeks not in ``rebuild``."""
    warehouse = Warehouse.at(spark, output_dir)
    return backfill.backfill_sessions(_read_export(spark, data_dir), warehouse, rebuild)


def sql_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "footfall",
) -> DataFrame:
    """Publish events, flattened parameters and sessions for SQL, and report their sizes."""
    return catalog.publish(
        _read_export(spark, data_dir), Warehouse.at(spark, output_dir), database
    )


def _read_export(
    spark: SparkSession, data_dir: str, export: str | None = None
) -> DataFrame:
    return load_export(spark, export or table_path(data_dir, "web_events"))


def _read_export_and_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_export(spark, data_dir), read_table(
        spark, data_dir, "event_deliveries"
    )
