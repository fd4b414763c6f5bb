"""Working space in the folder that all of the cluster shares, ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.filesystem import TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Use small row groups and check their size from the first row, so even wide rows read in small
# batches.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def unique_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{_get_scratch_root(spark).rstrip('/')}/footfall-{label}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty scratch folder that is deleted on application exit."""
    return TemporaryFolder(spark, unique_scratch_path(spark, "work"))


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame backed by that copy.

    Use this for results that are read several times, or to truncate lineage in loops. The copy
    survives executor loss and lasts until application exit. Parquet also gives the planner accurate
    size statistics, so joins broadcast the copy exactly when it is small enough.
    """
    return _write_through(
        rows, create_scratch_folder(rows.sparkSession).location, partition_by
    )


@contextmanager
def materialized(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy after the ``with`` block. Use for large results."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_through(rows, folder.location, partition_by)
    finally:
        folder.remove()


def _write_through(
    rows: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to an empty location and read them back, cleaning up their shuffle files."""
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP, "true"):
        writer = rows.write.options(**_PARQUET_OPTIONS).mode("append")
        writer.parquet(location, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()
