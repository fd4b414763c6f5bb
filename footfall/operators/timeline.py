"""Skew-resistant, order-dependent operations per session or device.

A window partitioned by session sorts the whole session in one task, and a single hot key (such as
a stuck id) can account for a third of all events. These operators bucket each key's rows by hour,
process the buckets in parallel, and then combine them using one or two rows per hour.

``order_cols`` always lists the sort columns, starting with an epoch-millisecond timestamp. After
deduplication with ``collapse_duplicates``, group size is bounded by the length of an hour in the
first stage and by the length of the history in the second, regardless of event volume.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import HOUR_MS, time_bucket

Aggregate = Callable[[Column | str], Column]

_COPIES_PER_BLOCK = 100_000


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count them in ``copies``. Duplicates are combined before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(deduplicated: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, with a zero-based ``copy`` index.

    Large groups are distributed across partitions.
    """
    last, start = F.col("copies") - 1, F.col("_start")
    end = F.least(last, start + _COPIES_PER_BLOCK - 1)
    return (
        deduplicated.filter(last >= 0)
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(0), last, F.lit(_COPIES_PER_BLOCK)))
        )
        .repartition(*deduplicated.columns, start)
        .withColumn("copy", F.explode(F.sequence(start, end)))
        .drop("_start")
    )


def with_next_row(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Add an ``is_first`` flag and ``next``, the ``order_cols`` of the key's next row, if any.

    Rows must be unique on ``key`` and ``order_cols``.
    """
    next_row = F.lead(F.struct(*order_cols))
    hour_window = Window.partitionBy(key, "_hour").orderBy(*order_cols)
    linked = df.withColumn("_hour", time_bucket(HOUR_MS, order_cols[0])).withColumns(
        {
            "next": next_row.over(hour_window),
            "is_first": F.row_number().over(hour_window) == 1,
        }
    )
    # The first and last row of each hour get a null here, so they share one window partition per
    # key. Interior rows already have their next row and stay partitioned by hour.
    inner_hour = F.when(~F.col("is_first") & F.col("next").isNotNull(), F.col("_hour"))
    boundary_window = Window.partitionBy(key, "_inner_hour").orderBy(*order_cols)
    return linked.withColumn("_inner_hour", inner_hour).select(
        *df.columns,
        F.coalesce("next", next_row.over(boundary_window)).alias("next"),
        (F.col("is_first") & (F.row_number().over(boundary_window) == 1)).alias(
            "is_first"
        ),
    )


def build_transitions(
    deduplicated: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Build transitions between each key's consecutive rows from ``collapse_duplicates`` output.

    Returns the key, ``origin`` and ``target`` (structs of ``order_cols``) and the transition count
    in ``moves``. Each key's first transition has a null origin and its last has a null target.
    """
    current_row = F.struct(*order_cols)

    def make_transition(origin: Column, target: Column, count: Column) -> Column:
        return F.struct(
            origin.alias("origin"), target.alias("target"), count.alias("moves")
        )

    transitions = F.array(
        make_transition(F.lit(None), current_row, F.col("is_first").cast("long")),
        make_transition(current_row, current_row, F.col("copies") - 1),
        make_transition(current_row, F.col("next"), F.lit(1).cast("long")),
    )
    return (
        with_next_row(deduplicated, key, order_cols)
        .select(key, F.inline(transitions))
        .filter(F.col("moves") > 0)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows of a key, excluding the current row."""

    value: Column | str
    aggregate: Aggregate
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    def over(
        self,
        value: Column | str,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
    ) -> Column:
        """Return the aggregate of ``value`` as a window expression."""
        # Look-ahead aggregates reverse the sort, as unbounded-following frames take quadratic time.
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(self.direction, order_cols)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column | str) -> RunningAggregate:
    """Return a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), F.asc
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return a running maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest, F.asc)


def min_after(value: Column | str) -> RunningAggregate:
    """Return a running minimum over the following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add one column per measure. The key must not be null.

    Each measure is computed within the row's hour, then combined with the other hours' totals.
    """
    bucket_cols = [key, "_hour"]
    totals = [m.aggregate(m.value).alias(name) for name, m in measures.items()]
    across_hours = {
        f"_{name}": m.over(name, [key], ["_hour"]) for name, m in measures.items()
    }
    within_hour = {
        name: m.over(m.value, bucket_cols, order_cols) for name, m in measures.items()
    }
    combined = {
        name: m.combine(F.col(name), F.col(f"_{name}")) for name, m in measures.items()
    }

    hourly = df.withColumn("_hour", time_bucket(HOUR_MS, order_cols[0]))
    cumulative = (
        hourly.groupBy(*bucket_cols)
        .agg(*totals)
        .withColumns(across_hours)
        .drop(*measures)
    )
    return (
        hourly.withColumns(within_hour)
        .join(cumulative.dropna("all", subset=list(across_hours)), bucket_cols, "left")
        .withColumns(combined)
        .select(*df.columns, *measures)
    )


@dataclass(frozen=True)
class OrderedLists:
    """Aggregates that collect the last ``order`` column into ordered lists, preserving nulls.

    ``lists`` maps each list's name to its row filter. ``totals`` maps additional columns to an
    aggregate that can be reapplied to partial results, such as sum or min. Each list must fit in
    one row, so use this only when the output itself has to be a list.
    """

    order: Sequence[str]
    lists: Mapping[str, Column]
    totals: Mapping[str, Aggregate]

    def of_rows(self) -> list[Column]:
        """Return the aggregate expressions for input rows."""
        lists = (
            _collect_sorted_values(condition, *self.order).alias(n)
            for n, condition in self.lists.items()
        )
        return [*lists, *self._totals()]

    def of_hours(self) -> list[Column]:
        """Return the aggregate expressions that merge per-``_hour`` results of ``of_rows``."""
        lists = (
            F.flatten(_collect_sorted_values(F.size(n) > 0, "_hour", n)).alias(n)
            for n in self.lists
        )
        return [*lists, *self._totals()]

    def _totals(self) -> list[Column]:
        return [aggregate(name).alias(name) for name, aggregate in self.totals.items()]


def collect_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    lists: Mapping[str, Column],
    totals: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Compute ``OrderedLists`` aggregates per key.

    Hourly buckets are sorted in parallel, and only their values are concatenated.
    """
    aggregates = OrderedLists(order_cols, lists, totals or {})
    hourly = df.groupBy(*keys, time_bucket(HOUR_MS, order_cols[0]).alias("_hour"))
    return hourly.agg(*aggregates.of_rows()).groupBy(*keys).agg(*aggregates.of_hours())


def _collect_sorted_values(condition: Column, *fields: str) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))[
        fields[-1]
    ]
