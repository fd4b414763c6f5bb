"""Detect per-file schemas from Parquet footers, since Spark infers a schema from only one file."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

_FILES_PER_TASK = 200


def group_by_schema(spark: SparkSession, files: Sequence[str]) -> list[list[str]]:
    """Group Parquet file URIs by schema, reading the footers on the executors."""
    if len(files) < 2:
        return [list(files)]
    files_df = spark.createDataFrame(pa.table({"file": files}))
    partitioned_df = files_df.repartition(1 + len(files) // _FILES_PER_TASK)
    schemas = dict(
        partitioned_df.mapInArrow(_read_footers, "file string, schema string").collect()
    )

    # Fall back to Spark for storage that PyArrow cannot open. This runs one small job per file.
    fallback_files = [file for file, schema in schemas.items() if schema is None]
    with ThreadPoolExecutor() as pool:
        inferred = pool.map(
            lambda file: read_files(spark, [file]).schema.json(), fallback_files
        )
        schemas |= zip(fallback_files, inferred, strict=True)

    files_by_schema = defaultdict(list)
    for file in sorted(schemas):
        files_by_schema[schemas[file]].append(file)
    return list(files_by_schema.values())


def read_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read the Parquet files at the given URIs, escaping any glob characters in their paths."""
    return spark.read.parquet(
        *(re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files)
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_schema(file: str) -> str | None:
        try:
            fs, path = FileSystem.from_uri(file)
            schema = pq.read_schema(path, filesystem=fs)
        except (pa.ArrowException, OSError):
            return None
        return sha256(schema.remove_metadata().serialize()).hexdigest()

    for batch in batches:
        schema_hashes = pa.array(
            map(hash_schema, batch["file"].to_pylist()), pa.string()
        )
        yield batch.append_column("schema", schema_hashes)
