"""An append-only event table that supports deduplication against previously stored events."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructType

from footfall.functions.params import event_digest
from footfall.schema import EVENT_SCHEMA, TIME
from footfall.sources.commits import AppendTable, day_partition, collect_partitions
from footfall.sources.warehouse import Warehouse

_DIGEST_SCHEMA = StructType().add(TIME, LongType()).add("digest", BinaryType())


class EventStore:
    """The event table ``name`` and an index of its distinct event digests, partitioned by day.

    Lookups read only the index partitions that match the dates of the incoming events.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.events = AppendTable(warehouse, name, EVENT_SCHEMA)
        self._digests = AppendTable(
            warehouse, f"{name}_digests", _DIGEST_SCHEMA, day_partition()
        )

    def is_new(self) -> bool:
        """Return whether the store has no completed commits."""
        return not self._digests.commits()

    def write(self, commit: int, events_df: DataFrame) -> DataFrame:
        """Write the events and their digests as the given commit and return the stored events."""
        df = self.events.write(commit, events_df)
        self._digests.write(
            commit, df.select(TIME, event_digest().alias("digest")).distinct()
        )
        return df

    def unknown(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows of ``df`` whose event is not in any commit earlier than ``before``."""
        seen_df = self._digests.read(
            before, collect_partitions(df, day_partition())
        ).select("digest")
        hashed_df = df.withColumn("digest", event_digest())
        return hashed_df.join(seen_df, "digest", "left_anti").drop("digest")
