"""Streaming event ingestion: plain append, deduplication and late-data routing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from footfall.functions.dates import DAY_MS, saturating_subtract_ms, utc_date
from footfall.schema import EVENT_COLUMNS, TIME, bigint_schema
from footfall.sources.commits import AppendTable, KeyedTable
from footfall.sources.event_store import EventStore
from footfall.sources.tasks import limit_scan_partition_size
from footfall.sources.warehouse import Warehouse
from footfall.streaming.runner import cached, run

ROUTES = ("on_time", "late", "invalid")

_LOG_SCHEMA = bigint_schema("delivery_no", "watermark_ms", "newest_ms", *ROUTES)


def append_events(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Append every event exactly once to a table partitioned by UTC ``event_date``."""
    name = "daily_events"
    dated_events = events.withColumn("event_date", utc_date())
    # A live batch is nearly all one date, so there is no shuffle: each task writes what it reads.
    # Each task first sorts its input by date in memory, so the scan partition size must be limited.
    writer = dated_events.writeStream.partitionBy("event_date").format("parquet")
    with limit_scan_partition_size(events.sparkSession):
        run(writer.option("path", warehouse.path(name)), warehouse, name, interval)
    return warehouse.read(name, dated_events.schema)


def append_distinct(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Append the first occurrence of each event, dropping duplicates however late they arrive.

    Each batch is partially deduplicated before the shuffle, which a streaming ``dropDuplicates``
    would not do. Duplicates of events from earlier batches are detected using stored digests.
    """
    store = EventStore(warehouse, "distinct_events")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        store.write(batch_id, store.unknown(batch.distinct(), before=batch_id))

    writer = events.select(*EVENT_COLUMNS).writeStream.foreachBatch(append_batch)
    run(writer, warehouse, "distinct_events", interval)
    return store.events.read()


def route_by_lateness(
    deliveries: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_lateness_ms: int = 3 * DAY_MS,
) -> DataFrame:
    """Store on-time rows, queue late and invalid rows with a ``reason``, and return their counts.

    A row is invalid if its timestamp is null or later than ``received_at``. It is late if it is
    more than ``max_lateness_ms`` behind the latest valid row of the lower-numbered deliveries.
    Unlike Spark's watermark, this one advances per delivery, so micro-batch boundaries do not
    affect it. The stream fails if a delivery arrives after a higher-numbered one has been routed.
    """
    on_time_table = AppendTable(warehouse, "timely_events", deliveries.schema)
    queue_schema = StructType([*deliveries.schema, StructField("reason", StringType())])
    correction_queue = AppendTable(warehouse, "correction_queue", queue_schema)
    log_table = KeyedTable(warehouse, "routing_log", _LOG_SCHEMA, ["delivery_no"])
    valid_ms = F.when(F.col(TIME) <= F.unix_millis("received_at"), F.col(TIME))
    reason = (
        F.when(valid_ms.isNull(), "invalid")
        .when(valid_ms < F.col("watermark_ms"), "late")
        .otherwise("on_time")
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        log_df = log_table.read(before=batch_id)
        incoming = batch.groupBy("delivery_no").agg(F.max(valid_ms).alias("newest_ms"))
        watermarks = F.broadcast(_compute_watermarks(log_df, incoming, max_lateness_ms))
        with cached(
            batch.join(watermarks, "delivery_no").withColumn("reason", reason)
        ) as routed:
            on_time_table.write(batch_id, routed.filter(F.col("reason") == "on_time"))
            correction_queue.write(
                batch_id, routed.filter(F.col("reason") != "on_time")
            )
            log_table.merge(
                batch_id,
                _update_delivery_log(log_df, routed.withColumn("newest_ms", valid_ms)),
            )

    run(
        deliveries.writeStream.foreachBatch(route_batch),
        warehouse,
        "routing_log",
        interval,
    )
    return log_table.read().drop("newest_ms")


def _update_delivery_log(log_df: DataFrame, routed: DataFrame) -> DataFrame:
    """Add the routed row counts to the log. A delivery may span several micro-batches."""
    indicators = {name: (F.col("reason") == name).cast("long") for name in ROUTES}
    return (
        log_df.union(routed.withColumns(indicators).select(*log_df.columns))
        .groupBy("delivery_no", "watermark_ms")
        .agg(
            F.max("newest_ms").alias("newest_ms"),
            *(F.sum(name).alias(name) for name in ROUTES),
        )
    )


def _compute_watermarks(
    log_df: DataFrame, incoming: DataFrame, max_lateness_ms: int
) -> DataFrame:
    """Compute each delivery's ``watermark_ms`` from the logged and incoming ``newest_ms``."""
    highest = log_df.agg(F.max("delivery_no")).first()[0]
    if (
        highest is not None
        and not incoming.filter(F.col("delivery_no") < highest).isEmpty()
    ):
        raise ValueError(
            f"A lower-numbered delivery arrived after delivery {highest} was routed"
        )
    # One row per delivery, which is small enough for a single partition and for a broadcast.
    preceding_window = Window.orderBy("delivery_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        incoming.unionByName(log_df.select(*incoming.columns))
        .groupBy("delivery_no")
        .agg(F.max("newest_ms").alias("newest_ms"))
        .withColumn(
            "watermark_ms",
            saturating_subtract_ms(
                F.max("newest_ms").over(preceding_window), max_lateness_ms
            ),
        )
        .drop("newest_ms")
    )
