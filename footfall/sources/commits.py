"""Parquet tables stored as numbered commits, for incremental and streaming jobs.

A commit is a single Spark write to the folder ``commit=N`` and becomes visible once its
``_SUCCESS`` marker exists. A job reads only earlier commits when computing commit N, so retries are
idempotent: writing N again replaces that folder without duplicating rows.

Tables used for lookups are logically partitioned by day or key hash. Rows are clustered by the
``part`` column, so reads can use Parquet statistics to skip the partitions they do not need.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from footfall.functions.dates import DAY_MS, time_bucket
from footfall.functions.relational import first_per_group, join_null_safe
from footfall.schema import TIME
from footfall.sources.filesystem import list_completed_folders
from footfall.sources.warehouse import Warehouse

NUM_PARTITIONS = 4096

# Compaction factor for keyed tables: a commit number divisible by FOLD**k covers FOLD**k commits.
FOLD = 16


def key_partition(key: str) -> Column:
    """Return the hash partition ID for a key that is unrelated to time."""
    return F.pmod(F.xxhash64(key), F.lit(NUM_PARTITIONS))


def day_partition(time_col: str = TIME) -> Column:
    """Return the day partition ID for an epoch-millisecond column. Nulls map to partition 0."""
    return F.pmod(F.zeroifnull(time_bucket(DAY_MS, time_col)), F.lit(NUM_PARTITIONS))


def collect_partitions(df: DataFrame, part_expr: Column) -> list[int]:
    """Collect the distinct partition IDs in ``df``. There are at most ``NUM_PARTITIONS``."""
    return [part for (part,) in df.select(part_expr).distinct().collect()]


def day_partitions_within(df: DataFrame, time_col: str, tolerance_ms: int) -> list[int]:
    """Return the day partitions that may hold a timestamp within ``tolerance_ms`` of any row."""
    days = -(-tolerance_ms // DAY_MS)
    parts = collect_partitions(df, day_partition(time_col))
    return sorted(
        {
            (part + offset) % NUM_PARTITIONS
            for part in parts
            for offset in range(-days, days + 1)
        }
    )


class AppendTable:
    """An append-only table: the union of its commits, optionally partitioned by ``part_expr``."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        part_expr: Column | None = None,
    ):
        self._warehouse = warehouse
        self.name = name
        self._schema = schema
        self._part = part_expr

    def commits(self, before: int | None = None) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        folders = list_completed_folders(
            self._warehouse.spark, self._warehouse.path(self.name)
        )
        commits = (int(folder.removeprefix("commit=")) for folder in folders)
        return sorted(commit for commit in commits if before is None or commit < before)

    def write(self, commit: int, df: DataFrame) -> DataFrame:
        """Write or overwrite a commit with ``df`` and return the stored rows."""
        df = df.select(*self._schema.names)
        if self._part is not None:
            df = df.withColumn("part", self._part)
            df = df.hint("rebalance", "part").sortWithinPartitions("part")
        return self._warehouse.replace(f"{self.name}/commit={commit}", df).drop("part")

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to commits below ``before`` and to ``parts``."""
        return self.read_commits(self.commits(before), parts).drop("commit")

    def read_commits(
        self, commits: Sequence[int], parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given commits, with each row's commit number in the ``commit`` column."""
        spark = self._warehouse.spark
        root = self._warehouse.path(self.name)
        schema = (
            StructType(list(self._schema))
            .add("part", LongType())
            .add("commit", LongType())
        )
        if not commits or (parts is not None and not parts):
            columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return spark.range(1).select(*columns).drop("part").limit(0)
        paths = (f"{root}/commit={commit}" for commit in commits)
        df = spark.read.schema(schema).option("basePath", root).parquet(*paths)
        if parts is not None:
            # Use a SQL string because ``isin`` makes one JVM call per value.
            df = df.filter(f"part IN ({', '.join(f'{part:d}L' for part in parts)})")
        return df.drop("part")


class KeyedTable:
    """A merge-on-read table with one row per key, where each commit stores only changed rows.

    Compaction is tiered: every ``FOLD``-th commit compacts the changes since the previous such
    commit, every ``FOLD**2``-th does the same at the next tier, and so on. Reads therefore open few
    folders, each change is rewritten a logarithmic number of times, and the first commit is never
    rewritten. ``part_expr`` must be determined by the key columns.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        part_expr: Column | None = None,
    ):
        self._keys = list(keys)
        self._columns = schema.names
        self._changes = AppendTable(
            warehouse,
            name,
            StructType(list(schema)).add("deleted", BooleanType()),
            part_expr,
        )

    def next_commit(self) -> int:
        """Return the last completed commit number plus one, or 0 if there are no commits."""
        return max(self._changes.commits(), default=-1) + 1

    def merge(
        self, commit: int, df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert the rows of ``df``, treating those that match ``delete_where`` as deletes.

        ``df`` must have at most one row per key. It is evaluated exactly once, as required for a
        stateful stream's micro-batch.
        """
        is_deleted = F.lit(False) if delete_where is None else delete_where
        changes_df = df.select(
            *self._columns, is_deleted.alias("deleted"), F.lit(commit).alias("commit")
        )
        if to_compact := [
            c for c in self._needed(commit) if c > commit - _commit_span(commit)
        ]:
            changes_df = self._latest(
                changes_df.union(self._changes.read_commits(to_compact))
            )
        self._changes.write(commit, changes_df)

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to commits below ``before`` and to ``parts``."""
        commits = self._needed(before)
        base, deltas = (
            self._changes.read_commits(c, parts) for c in (commits[:1], commits[1:])
        )
        df = join_null_safe(base, deltas, self._keys, "left_anti").union(
            self._latest(deltas)
        )
        return df.filter(~F.col("deleted")).select(*self._columns)

    def _needed(self, before: int | None) -> list[int]:
        """Return the commits not superseded by a later compaction, in ascending order."""
        live_commits = []
        for commit in reversed(self._changes.commits(before)):
            if not live_commits or commit <= live_commits[-1] - _commit_span(
                live_commits[-1]
            ):
                live_commits.append(commit)
        return live_commits[::-1]

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return first_per_group(changes_df, self._keys, F.desc("commit"))


def _commit_span(commit: int) -> int:
    """Return the number of commits compacted into ``commit``, including itself."""
    return FOLD * _commit_span(commit // FOLD) if commit and commit % FOLD == 0 else 1


def read_committed(
    warehouse: Warehouse, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Read the latest committed snapshot of a table. Keyed tables require ``keys``."""
    folders = list_completed_folders(warehouse.spark, warehouse.path(name))
    if not folders:
        raise FileNotFoundError(f"Nothing has been committed to {warehouse.path(name)}")
    sample_df = warehouse.read(f"{name}/{folders[0]}").drop("part")
    if keys:
        return KeyedTable(
            warehouse, name, sample_df.drop("deleted").schema, keys
        ).read()
    return AppendTable(warehouse, name, sample_df.schema).read()
