"""Full loads: from an export to the stored events, sessions and weekly reports."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import week_start
from footfall.functions.params import event_amount
from footfall.operators import conversion, repairs, revenue
from footfall.operators.audits import event_rejection_reason
from footfall.operators.events import deduplicate_events, unnest_params
from footfall.operators.outcomes import stored_outcomes
from footfall.operators.sessions import build_sessions
from footfall.operators.timeline import expand_duplicates
from footfall.schema import EVENT_COLUMNS
from footfall.sources.exports import (
    REJECT_REASON,
    cast_to_event_schema,
    first_invalid_field,
)
from footfall.sources.scratch import materialize, materialized
from footfall.sources.tasks import small_tasks, concurrent_partition_writes
from footfall.sources.warehouse import Warehouse

PARAM_VIEW = "events_unnested"


def create_param_view(events: DataFrame, name: str = PARAM_VIEW) -> DataFrame:
    """Register the flattened parameters as a temporary view, and return it."""
    unnest_params(events).createOrReplaceTempView(name)
    return events.sparkSession.table(name)


def refresh(
    events: DataFrame,
    warehouse: Warehouse,
    table: str = "events",
    view: str = PARAM_VIEW,
) -> DataFrame:
    """Replace the events, the sessions and the three weekly reports; return the conversion report.

    Each stage reads the previous stage's stored output, so sessions are built only once.
    """
    events = warehouse.replace(table, events)
    create_param_view(events, view)
    sessions = warehouse.replace("sessions", build_sessions(events))
    outcomes = stored_outcomes(sessions)
    reports = {
        "revenue_by_product_week": revenue.session_revenue(sessions),
        "funnel_step_counts": conversion.step_traffic(outcomes),
        "funnel_conversion": conversion.funnel_conversion(outcomes),
    }
    # Write the reports concurrently, as their final stages are too small to saturate a cluster.
    with ThreadPoolExecutor() as pool:
        *_, conversion_report = pool.map(warehouse.replace, reports, reports.values())
    warehouse.replace_json("funnel_conversion_json", conversion_report)
    return conversion_report


def validated_refresh(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Refresh from valid, deduplicated events, and quarantine the rest with their ``outcome``.

    Among identical valid events, one is labeled ``clean`` and the rest ``repeat``. Returns the
    stored summary of event counts and amounts per week and outcome.
    """
    derived_columns = {"fault": event_rejection_reason(), "amount": event_amount()}
    validated = deduplicate_events(events).withColumns(derived_columns)
    validated = validated.withColumn(
        "flagged", F.isnotnull("fault") | (F.col("copies") > 1)
    )
    with small_tasks(events):
        # Partition by the flag so the quarantine step only has to scan flagged events.
        with concurrent_partition_writes(warehouse.spark, folders=2):
            validated = materialize(validated, partition_by="flagged")
        return _publish_validated(validated, warehouse)


def _publish_validated(validated: DataFrame, warehouse: Warehouse) -> DataFrame:
    is_valid = F.isnull("fault")
    clean = F.lit("clean"), is_valid.cast("long")
    rejected = F.coalesce("fault", F.lit("repeat")), F.col("copies") - is_valid.cast(
        "long"
    )
    outcomes = F.stack(F.lit(2), *clean, *rejected).alias("outcome", "copies")
    classified = validated.select(*EVENT_COLUMNS, "amount", "flagged", outcomes).filter(
        "copies > 0"
    )
    quarantined = classified.filter("flagged AND outcome != 'clean'").drop(
        "amount", "flagged"
    )

    warehouse.replace(
        "quarantine", expand_duplicates(quarantined).select(*EVENT_COLUMNS, "outcome")
    )
    refresh(validated.filter(is_valid).select(*EVENT_COLUMNS), warehouse)
    summary = classified.groupBy(week_start().alias("week_start"), "outcome").agg(
        F.sum("copies").alias("event_count"),
        F.sum(F.col("amount") * F.col("copies")).alias("amount"),
    )
    return warehouse.replace("validation_summary", summary)


def refresh_with_repairs(
    events: DataFrame, funnel_steps: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Refresh from repaired events, log each repair, and return them with a ``repairs`` count."""
    with_changes = repairs.repair_events(events, funnel_steps, catalog)
    with_changes = with_changes.withColumn("changed", F.size("changes") > 0)
    # Partition by the flag so the repair log only has to scan changed events.
    with (
        concurrent_partition_writes(warehouse.spark, folders=2),
        materialized(with_changes, partition_by="changed") as repaired,
    ):
        warehouse.replace("repair_log", repairs.repair_log(repaired.filter("changed")))
        with_repair_counts = repaired.select(
            *EVENT_COLUMNS, F.size("changes").alias("repairs")
        )
        refresh(with_repair_counts, warehouse, "repaired_events")
    return warehouse.read("repaired_events", with_repair_counts.schema)


def ingest_loosely_typed_export(export: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the rows that conform to the event schema, and quarantine the rest unmodified.

    Returns all rows cast to the event schema, with a ``reject_reason`` for the quarantined ones.
    """
    validated = export.withColumn(REJECT_REASON, first_invalid_field(export))
    accepted = warehouse.replace(
        "events", cast_to_event_schema(validated.filter(F.isnull(REJECT_REASON)))
    )
    rejected = warehouse.replace(
        "quarantine", validated.filter(F.isnotnull(REJECT_REASON))
    )
    return accepted.unionByName(
        cast_to_event_schema(rejected, REJECT_REASON), allowMissingColumns=True
    )
