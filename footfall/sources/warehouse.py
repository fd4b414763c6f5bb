"""Output storage for a job, with one folder per named table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sources.filesystem import (
    TemporaryFolder,
    exists,
    list_completed_folders,
    rename,
)
from footfall.sources.scratch import unique_scratch_path

logger = logging.getLogger(__name__)

# Resuming relies on the _SUCCESS marker, which some clusters disable by default.
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root``. Jobs write their own tables and leave other paths untouched."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Warehouse":
        """Return a warehouse rooted at ``output_dir``, or at a new scratch path if it is None."""
        return cls(spark, output_dir or unique_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.root.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a table exists and has a ``_SUCCESS`` marker."""
        return name in list_completed_folders(self.spark, self.root)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def new_version(self, name: str) -> str:
        """Return a unique path for a table under ``versions/``. Paths sort chronologically."""
        return self.path(
            f"versions/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a Parquet table with ``df`` and return the stored table.

        A failed write leaves the existing table unchanged. A successful write archives the previous
        version under ``versions/`` for rollback.
        """
        self._write(name, df.write.option(_MARK_SUCCESS, True).parquet)
        return self.read(name, df.schema)

    def replace_json(self, name: str, df: DataFrame) -> None:
        """Like ``replace``, but write a folder of JSON Lines, including null fields."""
        self._write(name, df.write.option("ignoreNullFields", False).json)

    def read_json(self, name: str, schema: StructType) -> DataFrame:
        """Parse JSON Lines, keeping each raw line in ``record`` and failing on malformed lines."""
        lines_df = self.spark.read.text(self.path(name)).toDF("record")
        parsed = F.from_json("record", schema, {"mode": "FAILFAST"})
        return lines_df.withColumn("fields", parsed).select("fields.*", "record")

    def _write(self, name: str, write_fn: Callable[[str], None]) -> None:
        table_path = self.path(name)
        if exists(self.spark, table_path):
            staging_dir = TemporaryFolder(self.spark, self.path(f"draft-{uuid4().hex}"))
            write_fn(f"{staging_dir.location}/table")
            rename(self.spark, table_path, self.new_version(name))
            rename(self.spark, f"{staging_dir.location}/table", table_path)
            staging_dir.remove()
        else:
            write_fn(table_path)
        logger.info("Wrote %s", table_path)
