"""Unnest, filter, pivot and deduplicate the events table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.params import (
    INT_VALUES,
    PARAM_KEYS,
    STRING_VALUES,
    first_param_value,
    param_count,
)
from footfall.operators.timeline import collapse_duplicates
from footfall.schema import ACCOUNT, DEVICE, EVENT_COLUMNS, SESSION, TIME

# Timestamps can tie and events have no id. Break ties by array position and then by value, so
# that results never depend on the physical row order.
PARAM_ORDER = (TIME, "param_pos", "string_value")
HIT_ORDER = (TIME, "param_pos", "step")

# The parameters that get a column in the wide table, and the value field each is read from.
WIDE_COLUMN_FIELDS = {
    "step": STRING_VALUES,
    "product": STRING_VALUES,
    "currency": STRING_VALUES,
    "source": STRING_VALUES,
    "device_type": STRING_VALUES,
    "page": STRING_VALUES,
    "amount": INT_VALUES,
    "engagement_ms": INT_VALUES,
}


def unnest_params(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``event_params`` into one row per entry, nulls included, with its 0-based position.

    The other event columns and any ``extra_cols`` are repeated on each row.
    """
    # Exploding only the keys lets the scan prune a value field that the caller never reads.
    with_values = events.withColumns(
        {"ints": F.col(INT_VALUES), "texts": F.col(STRING_VALUES)}
    )
    return with_values.select(
        "*", F.posexplode(PARAM_KEYS).alias("param_pos", "key")
    ).select(
        TIME,
        "event_name",
        "key",
        F.get("ints", "param_pos").alias("int_value"),
        F.get("texts", "param_pos").alias("string_value"),
        ACCOUNT,
        DEVICE,
        SESSION,
        "param_pos",
        *extra_cols,
    )


def key_is(key: str) -> Column:
    """Check whether an unnested parameter has the given key."""
    return F.col("key") == key


def string_value_for_key(key: str) -> Column:
    """Return an unnested parameter's ``string_value`` if its key matches, otherwise null."""
    return F.when(key_is(key), F.col("string_value"))


def int_value_for_key(key: str) -> Column:
    """Return an unnested parameter's ``int_value`` if its key matches, otherwise null."""
    return F.when(key_is(key), F.col("int_value"))


def filter_with_time_and_ids(events: DataFrame, *id_cols: str) -> DataFrame:
    """Keep events whose timestamp and ``id_cols`` are all non-null."""
    for col_name in (TIME, *id_cols):
        events = events.filter(F.col(col_name).isNotNull())
    return events


def step_hits(events: DataFrame, entity_col: str = SESSION) -> DataFrame:
    """Return *hits*: step parameters with a value, timestamp and entity id (session or device)."""
    params = unnest_params(filter_with_time_and_ids(events, entity_col))
    return params.filter(key_is("step") & F.col("string_value").isNotNull()).select(
        entity_col, TIME, "param_pos", F.col("string_value").alias("step")
    )


def distinct_steps(events: DataFrame) -> DataFrame:
    """Return the distinct values of the step parameter, including null."""
    return (
        unnest_params(events).filter(key_is("step")).select("string_value").distinct()
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events on all six columns, recording the number of occurrences in ``copies``.

    A task holds all of its distinct events in memory, so compute this under ``small_tasks``.
    """
    return collapse_duplicates(events.select(*EVENT_COLUMNS))


def pivot_params(events: DataFrame) -> DataFrame:
    """Pivot each known key into a typed column, using its first occurrence in the event."""
    return events.select(
        TIME,
        "event_name",
        ACCOUNT,
        DEVICE,
        SESSION,
        *(
            first_param_value(key, field).alias(key)
            for key, field in WIDE_COLUMN_FIELDS.items()
        ),
        param_count().alias("param_count"),
    )
