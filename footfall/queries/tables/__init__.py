"""Tables and views derived from events at parameter, event and session grain."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import events, sessions
from footfall.plans.refresh import PARAM_VIEW, create_param_view
from footfall.sources.dataset import read_events
from footfall.sources.tasks import small_tasks
from footfall.sources.warehouse import Warehouse


def preview_events(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return a few arbitrary events to verify a load without a full scan."""
    return read_events(spark, data_dir).limit(rows)


def unnest_params(
    spark: SparkSession, data_dir: str, view: str = PARAM_VIEW
) -> DataFrame:
    """Explode events into one row per parameter and register the result as a SQL view."""
    return create_param_view(read_events(spark, data_dir), view)


def distinct_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct step values, including misspellings and null."""
    return events.distinct_steps(read_events(spark, data_dir))


def dedupe_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate events and write each one with its occurrence count."""
    events_df = read_events(spark, data_dir)
    with small_tasks(events_df):
        deduplicated_df = events.deduplicate_events(events_df)
        return Warehouse.at(spark, output_dir).replace(
            "deduplicated_events", deduplicated_df
        )


def events_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write events with their known parameters pivoted into typed columns."""
    wide_df = events.pivot_params(read_events(spark, data_dir))
    return Warehouse.at(spark, output_dir).replace("events_wide", wide_df)


def session_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per session with the steps and purchases from its first week."""
    sessions_df = sessions.build_sessions(read_events(spark, data_dir))
    return Warehouse.at(spark, output_dir).replace("sessions", sessions_df)


def whole_session_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per session across all weeks, with its products listed separately."""
    sessions_df = sessions.build_whole_sessions(read_events(spark, data_dir))
    return Warehouse.at(spark, output_dir).replace("whole_sessions", sessions_df)


def session_step_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered steps of each session, using only its step parameters."""
    return sessions.step_paths(read_events(spark, data_dir))


def window_session_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its session's step count, last step and purchases for that week."""
    return sessions.annotate_events(read_events(spark, data_dir))
