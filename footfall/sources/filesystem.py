"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can read and write.
"""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI with a scheme and absolute path."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def list_completed_folders(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the names of the folders in ``parent_dir`` that have a ``_SUCCESS`` marker."""
    fs, pattern = _resolve_path(spark, f"{parent_dir}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. The target must not already exist."""
    (fs, src_path), (_, dst_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not rename {source} to {target}")


class TemporaryFolder:
    """A newly created folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._filesystem, self._path = _resolve_path(spark, location)
        if self._filesystem.exists(self._path):
            raise FileExistsError(location)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
