"""Readers for a site's input tables: ``<name>.parquet`` files or folders in one directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall import schema

TABLE_SCHEMAS = {
    "web_events": schema.EVENT_SCHEMA,
    "event_deliveries": schema.DELIVERY_SCHEMA,
    "funnel_steps": schema.FUNNEL_STEP_SCHEMA,
    "product_catalog": schema.CATALOG_SCHEMA,
    "currency_rates": schema.RATE_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table. ``data_dir`` may be any URI that Spark can read."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event export."""
    return read_table(spark, data_dir, "web_events")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_batch_bytes: int | None = 64 * 2**30,
) -> DataFrame:
    """Read a table's files as a stream, oldest first.

    A backlog is processed in micro-batches of about ``max_batch_bytes``, each with at least one
    file. If the limit is None, each micro-batch includes all available files.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # Use a glob so single-file tables work too; a plain path would have to be a folder.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))
