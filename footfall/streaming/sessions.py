"""Streaming queries that track individual sessions, visits and checkouts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import (
    DAY_MS,
    MINUTE_MS,
    saturating_subtract_ms,
    time_bucket,
)
from footfall.operators.events import int_value_for_key, step_hits, string_value_for_key
from footfall.operators.sessions import last_string_value, aggregate_whole_sessions
from footfall.operators.visitors import (
    VISIT_GAP_MS,
    build_activity_spans,
    assign_visit_numbers,
)
from footfall.schema import DEVICE, SESSION, TIME
from footfall.sources.commits import KeyedTable, day_partition, day_partitions_within
from footfall.sources.warehouse import Warehouse
from footfall.streaming.runner import cached, maintain_aggregate, run

# Partition for the few visits longer than a day, which an event of any date may belong to.
_LONG_VISITS_PARTITION = -1


def live_sessions(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Maintain each session's time span, size, last step and spend, using fixed-size state."""
    sessions = aggregate_whole_sessions(
        events,
        ["step", "amount"],
        last_string_value(string_value_for_key("step").isNotNull()).alias("last_step"),
        F.bool_or(string_value_for_key("step").eqNullSafe("purchase")).alias(
            "purchased"
        ),
        F.sum(int_value_for_key("amount")).alias("amount"),
    )
    return maintain_aggregate(sessions, warehouse, "live_sessions", [SESSION], interval)


def live_visits(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    gap_ms: int = VISIT_GAP_MS,
) -> DataFrame:
    """Maintain each device's visits, merging those that a late event connects.

    Spark's session windows either drop late events or re-emit every visit in each batch, so the
    visits table serves as the state instead. Each batch reads the partitions near its own dates.
    """
    schema = build_activity_spans(events, gap_ms).drop("period").schema
    is_long = saturating_subtract_ms(F.col("end_ms"), F.col("start_ms")) > DAY_MS
    partition_expr = F.when(is_long, _LONG_VISITS_PARTITION).otherwise(
        day_partition("start_ms")
    )
    visits_table = KeyedTable(
        warehouse, "live_visits", schema, [DEVICE, "start_ms", "end_ms"], partition_expr
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(build_activity_spans(batch, gap_ms).drop("period")) as spans:
            partitions = [
                _LONG_VISITS_PARTITION,
                *day_partitions_within(spans, "start_ms", DAY_MS + 2 * gap_ms),
            ]
            stored = visits_table.read(batch_id, partitions).join(
                spans, DEVICE, "left_semi"
            )
            visits_table.merge(
                batch_id,
                _merge_visits(stored, spans, gap_ms),
                delete_where=F.col("outgrown"),
            )

    writer = events.select(DEVICE, TIME).writeStream.foreachBatch(process_batch)
    run(writer, warehouse, "live_visits", interval)
    return visits_table.read()


def _merge_visits(stored: DataFrame, spans: DataFrame, gap_ms: int) -> DataFrame:
    """Return the visits that new spans create or update, plus superseded ones (``outgrown``)."""
    stored = stored.withColumn("stored_as", F.struct("start_ms", "end_ms"))
    extent = F.struct(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    )
    return (
        assign_visit_numbers(
            stored.unionByName(spans, allowMissingColumns=True), gap_ms
        )
        .groupBy(DEVICE, "visit_no")
        .agg(
            extent.alias("extent"),
            F.sum("event_count").alias("event_count"),
            F.collect_list("stored_as").alias("old_extents"),
            F.bool_or(F.isnull("stored_as")).alias("has_grown"),
        )
        .filter("has_grown")
        .select("*", F.inline(F.array_union("old_extents", F.array("extent"))))
        .withColumn("outgrown", F.struct("start_ms", "end_ms") != F.col("extent"))
    )


def checkout_outcomes(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    timeout_ms: int = 30 * MINUTE_MS,
) -> DataFrame:
    """Match each checkout with its session's first purchase within ``timeout_ms``.

    A checkout is marked ``timed_out`` until it has a matching purchase, regardless of arrival
    order. Both are stored in a table partitioned by day, and each batch recomputes only the
    periods it affects.
    """
    hits = (
        step_hits(events)
        .filter(F.col("step").isin("checkout", "purchase"))
        .drop("param_pos")
    )
    hits_table = KeyedTable(
        warehouse, "checkouts_and_purchases", hits.schema, hits.columns, day_partition()
    )
    schema = _match_checkouts(_bucket_by_period(hits, timeout_ms), timeout_ms).schema
    outcomes_table = KeyedTable(
        warehouse, "checkout_outcomes", schema, [SESSION, "checkout_ms"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as new_hits:
            hits_table.merge(batch_id, new_hits)
            candidates = hits_table.read(
                batch_id + 1, day_partitions_within(new_hits, TIME, 3 * timeout_ms)
            )
            bucketed = _bucket_by_period(candidates, timeout_ms)
            affected = bucketed.join(
                _bucket_by_period(new_hits, timeout_ms),
                [SESSION, "period"],
                "left_semi",
            )
            outcomes_table.merge(batch_id, _match_checkouts(affected, timeout_ms))

    run(
        hits.writeStream.foreachBatch(process_batch),
        warehouse,
        "checkout_outcomes",
        interval,
    )
    return outcomes_table.read()


def _bucket_by_period(hits: DataFrame, timeout_ms: int) -> DataFrame:
    """Bucket hits by period. Purchases also go into the previous period to match its checkouts."""
    period = time_bucket(timeout_ms)
    first_period = F.when(F.col("step") == "purchase", period - 1).otherwise(period)
    return hits.withColumn("period", F.explode(F.sequence(first_period, period)))


def _match_checkouts(hits: DataFrame, timeout_ms: int) -> DataFrame:
    lookahead_window = Window.partitionBy(SESSION, "period").orderBy(F.desc(TIME))
    next_purchase_ms = F.min(F.when(F.col("step") == "purchase", F.col(TIME))).over(
        lookahead_window
    )
    within_timeout = (
        saturating_subtract_ms(F.col("upcoming"), F.col(TIME)) <= timeout_ms
    )
    return (
        hits.withColumn("upcoming", next_purchase_ms)
        .filter(F.col("step") == "checkout")
        .select(
            SESSION,
            F.col(TIME).alias("checkout_ms"),
            F.when(within_timeout, F.col("upcoming")).alias("purchase_ms"),
            F.when(within_timeout, "purchased").otherwise("timed_out").alias("outcome"),
        )
    )
