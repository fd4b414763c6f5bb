"""Serialize integer columns into compressed *packets* and shuffle them by key.

A Spark row costs tens of bytes and about a microsecond, which is too expensive for per-token
processing. Packing thousands of entries into one row reduces this to one or two bytes per value.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from footfall.llm.batches import run_offsets

Columns = Sequence[np.ndarray]
Source = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

ENTRIES_PER_CHUNK = 1 << 20


def pack_columns(columns: Columns) -> bytes:
    """Compress non-empty, equal-length columns into a packet, one byte plane at a time."""
    bases = [int(column.min()) for column in columns]
    widths = [
        ((int(c.max()) - base).bit_length() + 7) // 8 for c, base in zip(columns, bases)
    ]
    header = np.array([len(columns), len(columns[0]), *bases, *widths], "<i8")
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * len(columns[0])
    )
    parts = [header.tobytes()]
    for column, base, width in zip(columns, bases, widths, strict=True):
        delta_bytes = (column - base).view(np.uint8)
        for byte in range(width):
            parts.append(
                compressor.compress(delta_bytes[byte :: column.itemsize].copy())
            )
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack_columns(packet: bytes | pa.Buffer, dtype: str = "<i8") -> Columns:
    """Decompress a packet into its columns."""
    num_columns, num_entries = np.frombuffer(packet, "<i8", 2).tolist()
    bases, widths = (
        np.frombuffer(packet, "<i8", 2 * num_columns, 16).reshape(2, -1).tolist()
    )
    payload = zstandard.decompress(memoryview(packet)[16 * (num_columns + 1) :])
    planes = iter(np.frombuffer(payload, np.uint8).reshape(-1, num_entries))
    columns = np.zeros((num_columns, num_entries), dtype)
    for column, base, width in zip(columns, bases, widths, strict=True):
        for byte in range(width):
            column.view(np.uint8)[byte :: column.itemsize] = next(planes)
        column += base
    return columns


@dataclass(frozen=True)
class HashPartitioner:
    """Partitions entries into ``places`` buckets by the hash ``key`` computes from the columns.

    With millions of buckets, a task would rarely have two entries for the same one. Each shuffle
    stage therefore has at most ``fan_out`` destinations, where packets are merged and partitioned
    again, as in a radix sort.
    """

    places: int
    key: Callable[[Columns], np.ndarray]
    fan_out: int = 4096

    def send(self, df: DataFrame, source: Source) -> DataFrame:
        """Apply ``source`` to ``df`` and partition its output into packets.

        Returns rows of ``place`` (the bucket id) and ``packet``, not yet grouped by bucket.
        """
        stride = 1
        while stride * self.fan_out < self.places:
            stride *= self.fan_out
        while True:
            df = df.mapInArrow(
                partial(self._deal, source, stride), "place long, packet binary"
            )
            if stride == 1:
                return df
            df = rebalance_packets(df)
            source = _forward_packets
            stride = stride // self.fan_out

    def _deal(
        self, source: Source, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in source(batches):
            buckets = self.key(columns) % self.places // stride
            order = np.argsort(
                buckets.astype(np.min_scalar_type(self.places)), kind="stable"
            )
            groups = [
                order[start:end] for start, end in pairwise(run_offsets(buckets[order]))
            ]
            packets = [
                pack_columns([column[group] for column in columns]) for group in groups
            ]
            yield pa.record_batch(
                {
                    "place": pa.array(
                        [int(buckets[group[0]]) for group in groups], pa.int64()
                    ),
                    "packet": pa.array(packets, pa.binary()),
                }
            )


def rebalance_packets(packets: DataFrame) -> DataFrame:
    """Shuffle packets by bucket, allowing Spark to split a skewed bucket across tasks."""
    return packets.hint("rebalance", "place").sortWithinPartitions("place")


def repartition_packets(packets: DataFrame) -> DataFrame:
    """Shuffle packets by bucket so that each bucket is processed by a single task."""
    return packets.repartition("place").sortWithinPartitions("place")


def read_packets(
    batches: Iterator[pa.RecordBatch], chunk_size: int = ENTRIES_PER_CHUNK
) -> Iterator[tuple[int, Iterator[Columns]]]:
    """Yield each bucket id with its packets merged into chunks of about ``chunk_size`` entries."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["place"].to_pylist(), batch["packet"])
    )
    for bucket, packets in groupby(rows, itemgetter(0)):
        yield bucket, _merge_into_chunks(
            (unpack_columns(packet.as_buffer()) for _, packet in packets), chunk_size
        )


def _merge_into_chunks(tables: Iterator[Columns], chunk_size: int) -> Iterator[Columns]:
    buffer, num_entries = [], 0
    for table in tables:
        buffer.append(table)
        num_entries += len(table[0])
        if num_entries >= chunk_size:
            chunk = np.concatenate(buffer, axis=1)
            buffer = []
            num_entries = 0
            yield chunk
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _forward_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return (chunk for _, chunks in read_packets(batches) for chunk in chunks)
