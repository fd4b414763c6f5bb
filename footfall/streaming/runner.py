"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from footfall.sources.commits import KeyedTable
from footfall.sources.scratch import setting
from footfall.sources.warehouse import Warehouse

# State is never evicted, so default to RocksDB to keep it on disk instead of on the heap.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> None:
    """Process all available data, or trigger every ``interval`` ("5 minutes") until stopped."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    checkpoint = warehouse.path(f"checkpoints/{name}")
    spark = warehouse.spark
    with setting(spark, _STATE_STORE, spark.conf.get(_STATE_STORE, _ROCKSDB)):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache micro-batch rows for reuse across several writes. Lost blocks are recomputed."""
    try:
        # Materialize the cache first so that two branches of one plan do not both compute it.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def maintain_aggregate(
    aggregate: DataFrame,
    warehouse: Warehouse,
    name: str,
    keys: Sequence[str],
    interval: str | None,
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregate into a table and return its contents."""
    table = KeyedTable(warehouse, name, aggregate.schema, keys)

    def upsert(updates: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, updates)

    run(
        aggregate.writeStream.outputMode("update").foreachBatch(upsert),
        warehouse,
        name,
        interval,
    )
    return table.read()
