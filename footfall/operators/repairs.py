"""Repair data quality issues in events where the correct value can be inferred."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import epoch_ms
from footfall.operators.audits import (
    CURRENCY_CODE_PATTERN,
    MIN_EVENT_DATE,
    MAX_EVENT_DATE,
    RECOVERABLE_AMOUNT_PATTERN,
)
from footfall.schema import DEVICE, EVENT_COLUMNS, SESSION, TIME

# The step and product lookup maps are sent to every task, so their size is capped.
MOST_LISTED_VALUES = 100_000


def repair_events(
    events: DataFrame, funnel_steps: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return all events with repairs applied and listed in ``changes``. Repairs are idempotent.

    - A plausible timestamp in seconds is converted to milliseconds.
    - An amount sent as a string is moved to ``int_value``.
    - A step or product gets its canonical spelling if it matches exactly one reference value,
      ignoring surrounding spaces and ASCII case.
    - A currency is trimmed and uppercased if the result is a three-letter code.
    """
    lookups = {"step": funnel_steps, "product": catalog}
    events = events.withColumns(
        {name: _build_canonical_map(table, name) for name, table in lookups.items()}
    )

    def is_recoverable_amount(param: Column) -> Column:
        key = param.key
        int_value = param.value.int_value
        text = param.value.string_value
        return (
            (key == "amount")
            & int_value.isNull()
            & text.rlike(RECOVERABLE_AMOUNT_PATTERN)
        )

    def repair_string_value(param: Column) -> Column:
        key, text = param.key, param.value.string_value
        repaired = F.when(is_recoverable_amount(param), None)
        repaired = repaired.when(
            (key == "currency") & _normalize_text(text).rlike(CURRENCY_CODE_PATTERN),
            _normalize_text(text),
        )
        for name in lookups:
            repaired = repaired.when(
                key == name, F.coalesce(F.col(name)[_normalize_text(text)], text)
            )
        return repaired.otherwise(text)

    def needs_repair(param: Column) -> Column:
        text = param.value.string_value
        return text.isNotNull() & ~text.eqNullSafe(repair_string_value(param))

    def repair_param(param: Column) -> Column:
        amount = F.when(
            is_recoverable_amount(param), param.value.string_value.cast("int")
        )
        repaired = param.withField(
            "value.int_value", amount.otherwise(param.value.int_value)
        )
        return repaired.withField("value.string_value", repair_string_value(param))

    def build_change(pos: Column, field: Column, old: Column, new: Column) -> Column:
        values = old.cast("string").alias("old_value"), new.cast("string").alias(
            "new_value"
        )
        return F.struct(
            pos.cast("int").alias("param_pos"), field.alias("field"), *values
        )

    def diff_param(param: Column, pos: Column) -> Column:
        old = F.get("old_params", pos)["value"]["string_value"]
        value = param["value"]
        new = F.nvl(value.string_value, value.int_value.cast("string"))
        return F.when(
            ~old.eqNullSafe(value.string_value), build_change(pos, param.key, old, new)
        )

    time, old_time = F.col(TIME), F.col("old_time")
    min_seconds, max_seconds = (
        epoch_ms(day) // 1000 for day in (MIN_EVENT_DATE, MAX_EVENT_DATE)
    )
    is_in_seconds = (time >= min_seconds) & (time < max_seconds)
    time_change = F.when(
        time != old_time, build_change(F.lit(None), F.lit(TIME), old_time, time)
    )
    changes = F.array_append(
        F.nvl(F.transform("event_params", diff_param), F.array()), time_change
    )
    # Higher-order functions are interpreted, so only rebuild and diff the arrays that need repair.
    events = events.withColumn("faulty", F.exists("event_params", needs_repair))
    is_faulty = F.col("faulty")
    params = F.col("event_params")
    changes = F.when(
        is_faulty | (time != old_time), F.array_compact(changes)
    ).otherwise(F.array())
    return events.withColumns(
        {
            "old_time": time,
            "old_params": params,
            TIME: F.when(is_in_seconds, time * 1000).otherwise(time),
            "event_params": F.when(
                is_faulty, F.transform(params, repair_param)
            ).otherwise(params),
        }
    ).select(*EVENT_COLUMNS, changes.alias("changes"))


def repair_log(repaired: DataFrame) -> DataFrame:
    """Return one row per change, with the repaired event's timestamp and ids."""
    return repaired.select(TIME, SESSION, DEVICE, F.inline("changes"))


def _normalize_text(text: Column) -> Column:
    return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)


def _build_canonical_map(table: DataFrame, name: str) -> Column:
    """Build a map from normalized text to its canonical value, omitting ambiguous entries."""
    values = table.select(name).dropna()
    if (
        table.count() > MOST_LISTED_VALUES
        and values.distinct().count() > MOST_LISTED_VALUES
    ):
        raise ValueError(f"More than {MOST_LISTED_VALUES} values of {name} are listed")
    grouped = values.groupBy(_normalize_text(F.col(name)).alias("folded"))
    unique = grouped.agg(F.min(name).alias(name), F.max(name).alias("other")).filter(
        f"{name} = other"
    )
    return unique.agg(
        F.map_from_entries(F.collect_list(F.struct("folded", name)))
    ).scalar()
