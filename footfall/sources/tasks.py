"""Task sizing for operations that hold full events in memory, such as grouping and sorting.

An event is about 20 times larger in memory than in Parquet. Spark sizes tasks by on-disk bytes and
lets them grow with the input up to 128 MB each, so these operations would need gigabytes per task.
These configs cap task size so that larger inputs produce more tasks instead. Spark reads them at
execution time, so the result must be written inside the ``with`` block.
"""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.scratch import setting

TASK_BYTES = 16 << 20

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SKEW_THRESHOLD = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit each scan partition to ``TASK_BYTES``, or to one row group if that is larger."""
    return _cap_size_config(spark, "spark.sql.files.maxPartitionBytes", TASK_BYTES)


@contextmanager
def small_tasks(source: DataFrame) -> Iterator[None]:
    """Apply ``limit_scan_partition_size`` and use at least one shuffle partition per scan task.

    AQE still coalesces small partitions and splits skewed join partitions. ``source`` should be a
    plain scan, since counting its partitions would execute any shuffle in its plan.
    """
    spark = source.sparkSession
    with limit_scan_partition_size(spark):
        num_scan_tasks = source.select().rdd.getNumPartitions()
        num_partitions = max(num_scan_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
        with (
            setting(spark, _SHUFFLE_PARTITIONS, str(num_partitions)),
            _cap_size_config(
                spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES
            ),
            _cap_size_config(spark, _SKEW_THRESHOLD, 2 * TASK_BYTES),
        ):
            yield


def concurrent_partition_writes(
    spark: SparkSession, folders: int
) -> AbstractContextManager[None]:
    """Let each task write up to ``folders`` output partitions concurrently to avoid a sort."""
    # Add one because Spark falls back to sorting as soon as the open writer limit is reached.
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(folders + 1))


def _cap_size_config(
    spark: SparkSession, key: str, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap a size config such as "128m" at ``max_bytes``, keeping smaller values."""
    number, unit = re.match(
        r"(\d+)([kmgtp]?)", spark.conf.get(key).strip().lower()
    ).groups()
    size_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return setting(spark, key, str(min(size_bytes, max_bytes)))
