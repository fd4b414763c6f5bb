"""Column expressions for querying ``event_params`` without exploding it.

Each expression reads the keys and the required value field as separate arrays, so the Parquet scan
can prune the other value field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schema import EVENT_COLUMNS

PARAM_KEYS = "event_params.key"
INT_VALUES = "event_params.value.int_value"
STRING_VALUES = "event_params.value.string_value"


def param_count() -> Column:
    """Return the number of parameters, or 0 if the array is null."""
    return F.coalesce(F.array_size(PARAM_KEYS), F.lit(0))


def has_key(key: str) -> Column:
    """Return whether any parameter has the given key. Never null."""
    return F.coalesce(F.array_contains(PARAM_KEYS, key), F.lit(False))


def has_step(step: str) -> Column:
    """Return whether the event has the given funnel step. Never null."""
    step_entry = F.struct(F.lit("step").alias("key"), F.lit(step).alias("value"))
    return F.coalesce(
        F.array_contains(_param_entries(STRING_VALUES), step_entry), F.lit(False)
    )


def first_param_value(key: str, value_field: str) -> Column:
    """Return the first ``INT_VALUES`` or ``STRING_VALUES`` value for ``key``, even if null."""
    return F.get(value_field, (F.array_position(PARAM_KEYS, key) - 1).cast("int"))


def all_param_values(key: str, value_field: str) -> Column:
    """Return all ``value_field`` values for ``key`` in array order, including nulls."""
    return F.filter(_param_entries(value_field), lambda entry: entry["key"] == key)[
        "value"
    ]


def event_amount() -> Column:
    """Return the sum of the event's amounts as a bigint, or null if it has none."""
    total = F.aggregate(
        all_param_values("amount", INT_VALUES),
        F.lit(None).cast("long"),
        lambda acc, amount: F.coalesce(acc + amount, acc, amount),
    )
    # Higher-order functions are interpreted, so skip events without an amount (the vast majority).
    return F.when(has_key("amount"), total)


def event_digest() -> Column:
    """Return the SHA-256 of all six columns, a 32-byte fingerprint of a multi-kilobyte event."""
    return F.unhex(F.sha2(F.to_json(F.struct(*EVENT_COLUMNS)), 256))


def _param_entries(value_field: str) -> Column:
    return F.arrays_zip(
        F.col(PARAM_KEYS).alias("key"), F.col(value_field).alias("value")
    )
