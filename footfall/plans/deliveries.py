"""Incremental updates to stored tables from the deliveries that follow the initial export.

The export is read only on the first run and becomes commit 0. Each delivery becomes the next
commit. Its log entry is written last, so an interrupted run resumes from the first unlogged
delivery. A delivery must be complete when it is first seen.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from footfall.functions.dates import iso_week
from footfall.functions.relational import join_null_safe
from footfall.operators import conversion, outcomes
from footfall.operators.sessions import (
    assemble_sessions,
    select_first_slices,
    filter_to_first_slices,
    session_params,
    session_starts,
)
from footfall.schema import (
    ACCOUNT,
    EVENT_COLUMNS,
    REPORTED_SLOTS,
    SESSION,
    bigint_schema,
)
from footfall.sources.commits import (
    AppendTable,
    KeyedTable,
    key_partition,
    collect_partitions,
)
from footfall.sources.event_store import EventStore
from footfall.sources.scratch import materialize
from footfall.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Delivery:
    """A pending delivery and its assigned commit number."""

    number: int
    rows: int
    commit: int


class DeliveryLog:
    """One row per applied delivery: ``delivery_no``, ``received`` and additional named counts."""

    def __init__(self, warehouse: Warehouse, name: str, *counts: str):
        schema = bigint_schema("delivery_no", "received", *counts)
        self._spark = warehouse.spark
        self._table = AppendTable(warehouse, name, schema)

    def pending(self, deliveries: DataFrame) -> list[Delivery]:
        """Return the deliveries that are not yet logged, in ascending order.

        Raises ValueError if a delivery arrives after a higher-numbered one has been applied.
        """
        applied = {row["delivery_no"] for row in self.read().collect()}
        row_counts = dict(deliveries.groupBy("delivery_no").count().collect())
        unapplied = sorted(row_counts.keys() - applied)
        if applied and unapplied and unapplied[0] < max(applied):
            raise ValueError(
                f"Delivery {unapplied[0]} came after {max(applied)}; renumber it"
            )
        numbered = enumerate(unapplied, start=len(applied) + 1)
        return [
            Delivery(number, row_counts[number], commit) for commit, number in numbered
        ]

    def record(self, delivery: Delivery, **counts: int) -> None:
        """Mark a delivery as applied."""
        entry = {"delivery_no": delivery.number, "received": delivery.rows, **counts}
        columns = (
            F.lit(value).cast("long").alias(name) for name, value in entry.items()
        )
        self._table.write(
            delivery.commit, self._spark.range(1, numPartitions=1).select(*columns)
        )

    def read(self) -> DataFrame:
        """Read the stored log."""
        return self._table.read()


def merge_events(
    export: DataFrame, deliveries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Deduplicate delivered events, insert those not yet stored, and return the delivery log.

    Events have no id, so duplicates are matched on all six columns. The stored digests are scanned
    once for all pending deliveries; a new event is assigned to the first delivery containing it.
    """
    store = EventStore(warehouse, "merged_events")
    log = DeliveryLog(
        warehouse, "merged_deliveries", "inserted", "skipped", "stored_rows"
    )
    if store.is_new():
        store.write(0, export)
    pending = log.pending(deliveries)
    if not pending:
        return log.read()

    delivered = deliveries.filter(_delivery_filter(pending))
    deduped = delivered.groupBy(*EVENT_COLUMNS).agg(
        F.min("delivery_no").alias("delivery_no")
    )
    new_events = materialize(
        store.unknown(deduped, pending[0].commit), partition_by="delivery_no"
    )
    stored_rows = store.events.read(before=pending[0].commit).count()
    for delivery in pending:
        inserted = store.write(
            delivery.commit, new_events.filter(_delivery_filter([delivery]))
        ).count()
        stored_rows += inserted
        log.record(
            delivery,
            inserted=inserted,
            skipped=delivery.rows - inserted,
            stored_rows=stored_rows,
        )
    return log.read()


def upsert_sessions(
    export: DataFrame, deliveries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert into the session table so that it matches a full rebuild, and return it.

    A late event can move its session to an earlier week, so appending to a stored session is not
    enough. Each delivery rebuilds the affected sessions from their stored parameters and writes
    only those, setting ``last_delivery_no`` to its delivery number.
    """
    exported = _session_params(export)
    history = AppendTable(
        warehouse, "session_params", exported.schema, key_partition(SESSION)
    )
    schema = assemble_sessions(exported).schema.add("last_delivery_no", LongType())
    sessions = KeyedTable(warehouse, "current_sessions", schema, [SESSION])
    log = DeliveryLog(warehouse, "session_deliveries")

    def rebuild_sessions(
        commit: int, params: DataFrame, delivery_no: int | None
    ) -> None:
        rebuilt = assemble_sessions(params)
        last_delivery_no = F.lit(delivery_no).cast("long")
        sessions.merge(commit, rebuilt.withColumn("last_delivery_no", last_delivery_no))

    if sessions.next_commit() == 0:
        # A session's start can only move earlier, so its later weeks can be dropped. The exception
        # is a late-December week that shares its year/week label with early January.
        is_year_boundary_week = iso_week().isin(1, 52, 53)
        initial_params = filter_to_first_slices(
            exported, session_starts(exported), spare=is_year_boundary_week
        )
        rebuild_sessions(0, history.write(0, initial_params), None)
    pending = log.pending(deliveries)
    if not pending:
        return sessions.read()

    delivered = materialize(
        _session_params(deliveries.filter(_delivery_filter(pending)), "delivery_no"),
        "delivery_no",
    )
    # Read the affected partitions once for all pending deliveries.
    pruned_history = history.read(
        pending[0].commit, collect_partitions(delivered, key_partition(SESSION))
    )
    existing_params = materialize(_semi_join_sessions(pruned_history, delivered))
    for delivery in pending:
        new_params = history.write(
            delivery.commit, delivered.filter(_delivery_filter([delivery]))
        )
        cumulative_params = delivered.filter(
            F.col("delivery_no") <= delivery.number
        ).drop("delivery_no")
        rebuild_sessions(
            delivery.commit,
            _semi_join_sessions(existing_params.union(cumulative_params), new_params),
            delivery.number,
        )
        log.record(delivery)
    return sessions.read()


def _session_params(events: DataFrame, *extra_columns: str) -> DataFrame:
    return session_params(events, list(REPORTED_SLOTS), *extra_columns).drop(
        "event_name", ACCOUNT
    )


def restate_conversion(
    export: DataFrame, deliveries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Store the export's counts per year, week and step, and restate them for the deliveries.

    Only sessions that appear in the deliveries are recounted. Returns the stored change set,
    which holds absolute counts rather than deltas, so applying it is idempotent.
    """
    week_keys = ["year", "week"]
    if not warehouse.has("exported_outcomes"):
        warehouse.replace("exported_outcomes", outcomes.slice_outcomes(export))
    slices = warehouse.read("exported_outcomes")
    published = conversion.count_steps(select_first_slices(slices), week_keys)
    report = KeyedTable(
        warehouse, "weekly_conversion", published.schema, [*week_keys, "step"]
    )
    if report.next_commit() == 0:
        report.merge(0, published)

    old_slices = _semi_join_sessions(slices, deliveries)
    new_slices = outcomes.merge_slice_outcomes(
        old_slices, outcomes.slice_outcomes(deliveries)
    )
    count_updates = conversion.compute_count_updates(
        report.read(before=1),
        select_first_slices(old_slices),
        select_first_slices(new_slices),
        week_keys,
    )
    change_type = (
        F.when(F.col("old_total") == 0, "insert")
        .when(F.col("new_total") == 0, "delete")
        .otherwise("update")
        .alias("change_type")
    )
    changes = warehouse.replace(
        "conversion_changes", count_updates.select("*", change_type)
    )
    report.merge(
        1,
        changes.withColumnsRenamed({"new_total": "total", "new_dropped": "dropped"}),
        delete_where=F.col("change_type") == "delete",
    )
    return changes


def _delivery_filter(deliveries: list[Delivery]) -> Column:
    return F.col("delivery_no").isin([delivery.number for delivery in deliveries])


def _semi_join_sessions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` whose session id occurs in ``right``, using a null-safe join."""
    return join_null_safe(
        left, right.select(SESSION).distinct(), [SESSION], "left_semi"
    )
