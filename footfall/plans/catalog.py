"""Publish events, parameters and sessions to the Spark catalog for analysts to query with SQL."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.events import int_value_for_key
from footfall.operators.sessions import build_sessions
from footfall.sources.exports import InvalidExportError, load_export
from footfall.sources.filesystem import qualify_path
from footfall.sources.warehouse import Warehouse

RELATIONS = ("events", "events_unnested", "sessions")

# A catalog view outlives the Spark session, so it must be defined in SQL, not as a DataFrame.
_CREATE_PARAM_VIEW_SQL = """
    CREATE OR REPLACE VIEW {view} AS
    SELECT event_timestamp, event_name, param.key, param.value.int_value, param.value.string_value,
           user_id, user_pseudo_id, session_id, param_pos
    FROM {table}
    LATERAL VIEW posexplode(event_params) AS param_pos, param
"""

_RELATION_STATS_SQL = """
    SELECT '{relation}' AS relation_name,
           count(*) AS row_count,
           count(DISTINCT session_id) AS session_ids,
           count_if(session_id IS NULL) AS null_session_rows
    FROM {database}.{relation}
"""

_LOAD_REPORT_SCHEMA = """
    load_no int, export_name string, export_rows long, unfit_rows long, outcome string,
    table_rows long, view_rows long, amount long
"""


def publish(
    events: DataFrame, warehouse: Warehouse, database: str = "footfall"
) -> DataFrame:
    """Create or replace the two tables and the view in ``database``, and return their counts."""
    spark = warehouse.spark
    table, view, sessions = (
        _quote_identifier(f"{database}.{name}") for name in RELATIONS
    )
    db_path = warehouse.path(f"{database}.db")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
        {"folder": db_path},
    )
    _replace_table(
        sessions, build_sessions(_replace_table(table, events, warehouse)), warehouse
    )
    spark.sql(_CREATE_PARAM_VIEW_SQL.format(table=table, view=view))
    queries = (
        _RELATION_STATS_SQL.format(database=database, relation=name)
        for name in RELATIONS
    )
    return spark.sql("UNION ALL".join(queries))


def reload_events(location: str, table: str, view: str, warehouse: Warehouse) -> None:
    """Atomically replace a catalog table with an export, and create its parameter view.

    Raises ``InvalidExportError`` if the export cannot be loaded without data loss.
    """
    table = _quote_identifier(table)
    view = _quote_identifier(view)
    _replace_table(table, load_export(warehouse.spark, location), warehouse)
    warehouse.spark.sql(_CREATE_PARAM_VIEW_SQL.format(table=table, view=view))


def reload_sequentially(
    exports: Mapping[str, str], table: str, view: str, warehouse: Warehouse
) -> DataFrame:
    """Try to load each export in order, and report table and view statistics after each attempt.

    The statistics are null until the first successful load.
    """
    spark, report = warehouse.spark, []
    for load_no, (name, location) in enumerate(exports.items(), start=1):
        try:
            reload_events(location, table, view, warehouse)
            outcome = spark.table(table).count(), 0, "replaced"
        except InvalidExportError as error:
            outcome = error.rows, error.unfit_rows, "failed"
        stats = None, None, None
        if spark.catalog.tableExists(view):
            view_stats = spark.table(view).agg(
                F.count("*"), F.sum(int_value_for_key("amount"))
            )
            stats = spark.table(table).count(), *view_stats.first()
        report.append((load_no, name, *outcome, *stats))
    return spark.createDataFrame(report, _LOAD_REPORT_SCHEMA).coalesce(1)


def _replace_table(table: str, df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write a new version of the data, then atomically point the catalog table to it."""
    spark = warehouse.spark
    location = warehouse.new_version(table.replace("`", ""))
    df.write.parquet(location)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, location, "parquet")
    elif spark.table(table).schema.simpleString() == df.schema.simpleString():
        spark.sql(
            f"ALTER TABLE {table} SET LOCATION :location",
            {"location": qualify_path(spark, location)},
        )
    else:
        raise ValueError(f"{table} is a table with other columns")
    return spark.table(table)


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
        raise ValueError(f"Not a name for a table or view: {name!r}")
    return ".".join(f"`{part}`" for part in name.split("."))
