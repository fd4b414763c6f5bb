"""Corpus input tables, stored in one directory as ``<name>.parquet`` files or subdirectories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` falls in ``fold`` of a deterministic, uniform hash split.

    A null id belongs to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
