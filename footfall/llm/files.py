"""Read and write NumPy array files on shared storage directly from Spark tasks.

Each file contains concatenated arrays in ``.npy`` format, each padded to a 64-byte boundary.
"""

import re
from collections.abc import Iterable
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from footfall.sources.filesystem import qualify_path

_ALIGNMENT = 64


def resolve_executor_uri(spark: SparkSession, directory: str) -> str:
    """Convert a Spark directory path to a URI that PyArrow can resolve on any executor."""
    return quote(re.sub("^s3a:", "s3:", qualify_path(spark, directory)), safe=":/@")


def save_arrays(dir_uri: str, name: str, arrays: Iterable[np.ndarray]) -> None:
    """Write one-dimensional arrays to a file.

    Data is written to a temporary file and renamed on completion, so partial output from a failed
    task attempt is never read and retries are idempotent.
    """
    filesystem, path = FileSystem.from_uri(dir_uri)
    filesystem.create_dir(path)
    temp_path = f"{path}/_{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        for array in map(np.ascontiguousarray, arrays):
            npy.write_array_header_1_0(stream, npy.header_data_from_array_1_0(array))
            stream.write(array.data)
            stream.write(bytes(-array.nbytes % _ALIGNMENT))
    filesystem.move(temp_path, f"{path}/{name}")


def load_arrays(dir_uri: str, name: str) -> list[np.ndarray]:
    """Load a file's arrays, memory-mapping locally mounted files and reading others into memory."""
    filesystem, path = FileSystem.from_uri(dir_uri)
    is_local = isinstance(filesystem, LocalFileSystem)
    arrays = []
    with (pa.memory_map if is_local else filesystem.open_input_file)(
        f"{path}/{name}"
    ) as stream:
        while stream.tell() < stream.size():
            npy.read_magic(stream)
            (count,), _, dtype = npy.read_array_header_1_0(stream)
            size = count * dtype.itemsize
            buffer = stream.read_buffer(size + -size % _ALIGNMENT)
            arrays.append(np.frombuffer(buffer, dtype, count))
    return arrays
