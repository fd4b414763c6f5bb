"""Aggregate events into sessions.

The weekly reports assign each session to exactly one week. Its parameters are grouped into *slices*
by ``report_week``, and only the slice with the earliest parameter is kept, so activity in later
weeks is dropped. Parameters with a null timestamp form a slice that sorts last. Null session ids
are treated as a single session. Use ``build_whole_sessions`` to retain activity from all weeks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import (
    HOUR_MS,
    iso_week,
    iso_year,
    report_week,
    time_bucket,
)
from footfall.functions.params import has_key, param_count
from footfall.functions.relational import (
    find_hot_keys,
    first_per_group,
    join_null_safe,
    join_salted,
)
from footfall.operators.events import (
    PARAM_ORDER,
    filter_with_time_and_ids,
    int_value_for_key,
    key_is,
    string_value_for_key,
    unnest_params,
)
from footfall.operators.timeline import OrderedLists, collect_in_order
from footfall.schema import DEVICE, REPORTED_SLOTS, SESSION, TIME
from footfall.sources.scratch import materialize

# Maps a timestamp column to the named columns that identify its slice.
SliceSpec = Callable[[str], dict[str, Column]]


def week_number(ms: str) -> dict[str, Column]:
    """Return the slice key for step paths: the ISO week number, ignoring the year."""
    return {"week": iso_week(ms)}


def session_params(
    events: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return the parameters matching ``keys``, plus the first parameter of each event.

    Non-matching first parameters have ``key`` and ``string_value`` set to null. Any parameter can
    create a session or determine its week, so every event must remain represented.
    """
    is_requested = F.col("key").isin(*keys)
    return (
        unnest_params(events, *extra_cols)
        .filter(is_requested | (F.col("param_pos") == 0))
        .withColumns(
            {
                name: F.when(is_requested, F.col(name))
                for name in ("key", "string_value")
            }
        )
    )


def aggregate_slices(
    params: DataFrame, *aggregates: Column, slicing: SliceSpec = report_week
) -> DataFrame:
    """Return one row per session and slice, with ``first_ms`` and the given aggregates."""
    slice_cols = slicing(TIME)
    slices = params.withColumns(slice_cols).groupBy(SESSION, *slice_cols)
    return slices.agg(F.min(TIME).alias("first_ms"), *aggregates)


def select_first_slices(slices: DataFrame) -> DataFrame:
    """Return the earliest slice of each session."""
    return first_per_group(slices, [SESSION], F.asc_nulls_last("first_ms"))


def first_string_value(condition: Column) -> Column:
    """Return an aggregate for the ``string_value`` of the first matching parameter."""
    return F.min(F.when(condition, F.struct(*PARAM_ORDER)))["string_value"]


def last_string_value(condition: Column) -> Column:
    """Return an aggregate for the ``string_value`` of the last matching parameter."""
    return F.max(F.when(condition, F.struct(*PARAM_ORDER)))["string_value"]


def build_sessions(events: DataFrame) -> DataFrame:
    """Build the session table: user, week, year, ordered steps, product, amount and currency.

    Multiple purchases in a session are merged: products are concatenated (A and B give "AB"), as
    are currencies, and amounts are summed. An attribute with no input values is null.
    """
    params = session_params(events, list(REPORTED_SLOTS))
    return assemble_sessions(params, events.filter(param_count() > 0))


def assemble_sessions(
    params: DataFrame, activity: DataFrame | None = None
) -> DataFrame:
    """Build the session table from the output of ``session_params``.

    ``activity`` is an optional cheaper source of the same session ids and timestamps, such as the
    original events.
    """
    list_filters = {
        "steps": key_is("step"),
        "products": string_value_for_key("product").isNotNull(),
        "currencies": string_value_for_key("currency").isNotNull(),
    }
    aggregates = OrderedLists(
        PARAM_ORDER, list_filters, {DEVICE: F.min, "amount": F.sum}
    )
    with_amount = params.withColumn("amount", int_value_for_key("amount"))
    return _aggregate_first_slices(
        with_amount, activity or params, report_week, aggregates
    ).select(
        SESSION,
        DEVICE,
        "week",
        "year",
        F.when(F.size("steps") > 0, F.col("steps")).alias("steps"),
        _concat_or_null("products").alias("product"),
        "amount",
        _concat_or_null("currencies").alias("currency"),
    )


def step_paths(events: DataFrame) -> DataFrame:
    """Return each session's ordered steps, using only step parameters to determine its week."""
    steps = unnest_params(events).filter(key_is("step"))
    aggregates = OrderedLists(PARAM_ORDER, {"steps": F.lit(True)}, {})
    return _aggregate_first_slices(
        steps, events.filter(has_key("step")), week_number, aggregates
    )


def session_purchases(events: DataFrame) -> DataFrame:
    """Return ``week``, ``product`` and ``amount`` for sessions that have a product or an amount.

    Values match the session table. The first slice is derived from each session's start time, so
    only purchase parameters are collected into lists.
    """
    purchase_events = events.filter(has_key("product") | has_key("amount"))
    params = unnest_params(purchase_events).filter(
        F.col("key").isin("product", "amount")
    )
    first_slices = filter_to_first_slices(
        params, session_starts(events.filter(param_count() > 0))
    )
    purchases = collect_in_order(
        first_slices.withColumns(
            {**week_number(TIME), "amount": int_value_for_key("amount")}
        ),
        [SESSION, "week"],
        PARAM_ORDER,
        lists={"products": string_value_for_key("product").isNotNull()},
        totals={"amount": F.sum},
    )
    return purchases.select(
        SESSION, "week", _concat_or_null("products").alias("product"), "amount"
    )


def session_starts(activity: DataFrame) -> DataFrame:
    """Return each session's ``first_ms``, given the rows that can start a session."""
    return activity.groupBy(SESSION).agg(F.min(TIME).alias("first_ms"))


def filter_to_first_slices(
    params: DataFrame,
    starts: DataFrame,
    slicing: SliceSpec = report_week,
    spare: Column | bool = False,
) -> DataFrame:
    """Drop the later slices of the sessions in ``starts``, except for rows matching ``spare``."""

    def slice_key(time_col: str) -> Column:
        return F.array(*slicing(time_col).values())

    first_slices = starts.select(SESSION, slice_key("first_ms").alias("kept_slice"))
    return join_null_safe(params, first_slices, [SESSION], "left").filter(
        F.isnull("kept_slice") | (F.col("kept_slice") == slice_key(TIME)) | spare
    )


def _aggregate_first_slices(
    params: DataFrame, activity: DataFrame, slicing: SliceSpec, aggregates: OrderedLists
) -> DataFrame:
    """Aggregate the first slice of each session, using a single shuffle for most sessions.

    To handle skew, the later slices of hot sessions are filtered out during the scan. Their
    remaining rows are partitioned by hour, and only the sorted hourly results are shuffled again.
    """
    slice_cols = slicing(TIME)
    hot_keys = find_hot_keys(activity, [SESSION], F.min(TIME).alias("first_ms"))
    hour = F.when(F.isnotnull("kept_slice"), F.zeroifnull(time_bucket(HOUR_MS)))
    salted = filter_to_first_slices(params, hot_keys, slicing).withColumn("_hour", hour)
    salted = salted.repartition(SESSION, "_hour")

    def aggregate_subset(condition: Column, *extra_aggs: Column) -> DataFrame:
        # spark_partition_id() blocks predicate pushdown past the shuffle, so the hot and regular
        # branches share one scan.
        df = salted.filter(F.when(F.spark_partition_id() >= 0, condition)).withColumns(
            slice_cols
        )
        return df.groupBy(SESSION, "_hour", *slice_cols).agg(
            *aggregates.of_rows(), *extra_aggs
        )

    slices = aggregate_subset(F.isnull("_hour"), F.min(TIME).alias("first_ms"))
    regular = first_per_group(slices, [SESSION, "_hour"], F.asc_nulls_last("first_ms"))
    hot = (
        aggregate_subset(F.isnotnull("_hour"))
        .groupBy(SESSION, *slice_cols)
        .agg(*aggregates.of_hours())
    )
    return regular.select(*hot.columns).union(hot)


def _concat_or_null(array_col: str) -> Column:
    return F.when(F.size(array_col) > 0, F.array_join(array_col, ""))


def annotate_events(events: DataFrame) -> DataFrame:
    """Enrich each event with its session's aggregates for that week.

    Aggregates and joins back because a window would send an entire slice to one task.
    """
    slices = aggregate_slices(
        session_params(_pad_empty_params(events), ["step", "product", "amount"]),
        F.count_if(F.col("param_pos") == 0).alias("rows"),
        F.count_if(key_is("step")).alias("step_count"),
        last_string_value(key_is("step")).alias("last_step"),
        F.count_if(key_is("product")).alias("product_count"),
        F.sum(int_value_for_key("amount")).alias("amount"),
    )
    with_week = events.select(SESSION, TIME, "event_name").withColumns(report_week())
    joined = join_salted(
        with_week, materialize(slices.drop("first_ms")), [SESSION, "year", "week"]
    )
    return joined.fillna(0, ["step_count", "product_count"])


def _pad_empty_params(events: DataFrame) -> DataFrame:
    """Pad empty parameter arrays with a null entry so that every event has a first parameter."""
    padded = F.when(param_count() > 0, F.col("event_params")).otherwise(
        F.array(F.lit(None))
    )
    return events.withColumn("event_params", padded)


def aggregate_whole_sessions(
    events: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate all timestamped events to one row per session id. Also supports streaming input.

    Returns ``start_ms``, ``end_ms``, ``event_count`` and the aggregates over ``session_params``.
    """
    params = session_params(
        _pad_empty_params(filter_with_time_and_ids(events, SESSION)), keys
    )
    return params.groupBy(SESSION).agg(
        F.min(TIME).alias("start_ms"),
        F.max(TIME).alias("end_ms"),
        F.count_if(F.col("param_pos") == 0).alias("event_count"),
        *aggregates,
    )


def build_whole_sessions(events: DataFrame) -> DataFrame:
    """Build sessions without truncating them at week boundaries.

    Each session is assigned to the ISO week it starts in and has an array of distinct products.
    """
    is_step = string_value_for_key("step").isNotNull()
    return aggregate_whole_sessions(
        events,
        ["step", "product", "amount"],
        F.count_if(is_step).alias("step_count"),
        first_string_value(is_step).alias("first_step"),
        last_string_value(is_step).alias("last_step"),
        F.sort_array(F.collect_set(string_value_for_key("product"))).alias("products"),
        F.sum(int_value_for_key("amount")).alias("amount"),
    ).select(
        SESSION,
        "start_ms",
        "end_ms",
        iso_year("start_ms").alias("iso_year"),
        iso_week("start_ms").alias("iso_week"),
        "event_count",
        "step_count",
        "first_step",
        "last_step",
        "products",
        "amount",
    )
