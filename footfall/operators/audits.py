"""Data quality checks for issues that would go unnoticed in the weekly reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import (
    DAY_MS,
    calendar_year,
    epoch_ms,
    iso_week,
    time_bucket,
    week_start,
)
from footfall.functions.params import (
    PARAM_KEYS,
    event_digest,
    has_key,
    has_step,
    param_count,
)
from footfall.functions.relational import join_null_safe
from footfall.operators import sessions
from footfall.operators.events import (
    HIT_ORDER,
    deduplicate_events,
    int_value_for_key,
    key_is,
    step_hits,
    string_value_for_key,
    unnest_params,
)
from footfall.operators.timeline import with_next_row
from footfall.schema import (
    ACCOUNT,
    DEVICE,
    EVENT_COLUMNS,
    REPORTED_SLOTS,
    SESSION,
    TIME,
)

# Event times outside this range indicate an incorrect clock.
MIN_EVENT_DATE = date(2020, 1, 1)
MAX_EVENT_DATE = date(2030, 1, 1)

CURRENCY_CODE_PATTERN = r"\A[A-Z]{3}\z"
RECOVERABLE_AMOUNT_PATTERN = r"\A-?[0-9]{1,9}\z"


def event_rejection_reason() -> Column:
    """Return the first reason an event must not be published, or null if the event is valid."""
    string_keys = [
        key for key, slot in REPORTED_SLOTS.items() if slot == "string_value"
    ]

    def is_missing_value(param: Column) -> Column:
        return ((param["key"] == "amount") & param["value"]["int_value"].isNull()) | (
            param["key"].isin(string_keys) & param["value"]["string_value"].isNull()
        )

    def is_negative_amount(param: Column) -> Column:
        return (param["key"] == "amount") & (param["value"]["int_value"] < 0)

    is_incomplete = (
        F.isnull(TIME) | F.isnull(SESSION) | F.isnull(DEVICE) | (param_count() == 0)
    )
    return (
        F.when(is_incomplete, "incomplete")
        .when(F.exists("event_params", is_missing_value), "wrong_type")
        .when(F.exists("event_params", is_negative_amount), "negative_amount")
        .when(has_step("purchase") & ~has_key("product"), "no_product")
    )


def completeness(events: DataFrame) -> DataFrame:
    """Count null and empty values per week and event column. Only the account may be missing."""
    sizes = {name: F.octet_length(name) for name in ("event_name", ACCOUNT, DEVICE)}
    sizes |= {name: F.when(F.isnotnull(name), 1) for name in (TIME, SESSION)}
    sizes["event_params"] = F.array_size(PARAM_KEYS)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(sizes[name].isNull()).alias("null_count"),
            F.count_if(sizes[name] == 0).alias("empty_count"),
        )
        for name in EVENT_COLUMNS
    ]
    is_complete = F.col("null_count") + F.col("empty_count") == 0
    return (
        events.groupBy(week_start().alias("week_start"))
        .agg(F.array(*column_stats).alias("tallies"))
        .select("week_start", F.inline("tallies"))
        .withColumn("passed", is_complete | (F.col("column_name") == ACCOUNT))
    )


def value_types(events: DataFrame) -> DataFrame:
    """For each key used by the reports, count how often its value is in the expected type slot."""
    has_int = F.isnotnull("int_value")
    has_string = F.isnotnull("string_value")
    in_expected_slot = F.when(key_is("amount"), has_int).otherwise(has_string)
    in_wrong_slot = F.when(key_is("amount"), has_string).otherwise(has_int)
    is_parsable_amount = string_value_for_key("amount").rlike(
        RECOVERABLE_AMOUNT_PATTERN
    )
    counts = (
        unnest_params(events)
        .filter(F.col("key").isin(*REPORTED_SLOTS))
        .groupBy("key")
        .agg(
            F.count("*").alias("param_count"),
            F.count_if(in_expected_slot & ~in_wrong_slot).alias("right_slot"),
            F.count_if(~in_expected_slot & in_wrong_slot).alias("wrong_slot"),
            F.count_if(in_expected_slot & in_wrong_slot).alias("both_slots"),
            F.count_if(~in_expected_slot & ~in_wrong_slot).alias("no_value"),
            F.count_if(~in_expected_slot & is_parsable_amount).alias("recoverable"),
        )
    )
    keys = events.sparkSession.range(1).select(
        F.explode(F.lit(list(REPORTED_SLOTS))).alias("key")
    )
    return keys.join(counts, "key", "left").fillna(0)


def value_ranges(
    events: DataFrame, funnel_steps: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per out-of-range time or amount and per invalid currency, step or product."""
    time = F.col(TIME)
    invalid_times = events.filter(
        (time < epoch_ms(MIN_EVENT_DATE)) | (time >= epoch_ms(MAX_EVENT_DATE))
    ).select(F.lit("bad_time"), SESSION, TIME, time.cast("string").alias("bad_value"))

    allowed_values = (
        funnel_steps.select(F.lit("step"), "step")
        .union(catalog.select(F.lit("product"), "product"))
        .toDF("key", "string_value")
    )
    violated_rule = (
        F.when(int_value_for_key("amount") < 0, "negative_amount")
        .when(
            ~string_value_for_key("currency").rlike(CURRENCY_CODE_PATTERN),
            "bad_currency",
        )
        .when(string_value_for_key("step").isNotNull(), "unknown_step")
        .when(string_value_for_key("product").isNotNull(), "unknown_product")
    )
    value = F.coalesce(int_value_for_key("amount").cast("string"), "string_value")
    invalid_params = (
        unnest_params(events)
        .filter(violated_rule.isNotNull())
        .join(allowed_values, ["key", "string_value"], "left_anti")
        .select(
            violated_rule.alias("rule_name"), SESSION, TIME, value.alias("bad_value")
        )
    )
    return invalid_params.union(invalid_times)


def session_uniqueness(events: DataFrame) -> DataFrame:
    """Find session ids that have duplicate rows or span multiple devices, accounts or weeks."""
    # Three distinct counts expand the input threefold, so pre-aggregate to unique combinations.
    session_counts = (
        events.groupBy(
            SESSION, DEVICE, ACCOUNT, (calendar_year() * 100 + iso_week()).alias("week")
        )
        .count()
        .groupBy(SESSION)
        .agg(
            F.sum("count").alias("event_count"),
            F.count_distinct(DEVICE).alias("device_count"),
            F.count_distinct(ACCOUNT).alias("account_count"),
            F.count_distinct("week").alias("week_count"),
        )
    )
    duplicate_counts = (
        deduplicate_events(events)
        .filter(F.col("copies") > 1)
        .groupBy(SESSION)
        .agg(F.sum(F.col("copies") - 1).alias("repeated_rows"))
    )
    count_cols = ["device_count", "account_count", "week_count"]
    return (
        join_null_safe(session_counts, duplicate_counts, [SESSION], "left")
        .filter(F.isnotnull("repeated_rows") | (F.greatest(*count_cols) > 1))
        .select(SESSION, "event_count", "repeated_rows", *count_cols)
        .fillna(0, "repeated_rows")
    )


def find_dominant_ids(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find session, device and account ids that have at least ``min_share`` of all events.

    No real visitor has that much traffic: such an id is cached in a page, shared, or a crawler's.
    """
    id_cols = [F.col(name).cast("string") for name in (SESSION, DEVICE, ACCOUNT)]
    return (
        events.unpivot(TIME, id_cols, "id_column", "id")
        .filter(F.isnotnull("id"))
        .groupBy("id_column", "id")
        .agg(
            F.min(TIME).alias("first_ms"),
            F.max(TIME).alias("last_ms"),
            F.count("*").alias("event_count"),
        )
        .withColumn(
            "event_share", F.col("event_count") / events.agg(F.count("*")).scalar()
        )
        .filter(F.col("event_share") >= min_share)
    )


def delivery_delays(deliveries: DataFrame, export: DataFrame) -> DataFrame:
    """Count new events by whole days until first receipt, with the cumulative share received.

    Redelivered events and events already in the export change no report, so they are excluded.
    The delay is unknown if the event time is missing, implausibly old or later than the receipt.
    Such events are counted in a row with null ``delay_days`` and excluded from the shares.
    """
    digest = event_digest().alias("digest")
    received_ms = F.unix_millis(F.min("received_at"))
    is_plausible = F.col(TIME).between(epoch_ms(MIN_EVENT_DATE), received_ms)
    delays = (
        deliveries.groupBy(TIME, digest)
        .agg(F.when(is_plausible, received_ms - F.col(TIME)).alias("delay_ms"))
        .join(export.select(digest).distinct(), "digest", "left_anti")
        .groupBy(time_bucket(DAY_MS, "delay_ms").alias("delay_days"))
        .agg(F.count("*").alias("event_count"))
    )
    # One row per day of delay, so a single partition is enough.
    running_window = Window.orderBy("delay_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(F.when(F.isnotnull("delay_days"), F.col("event_count")))
    return delays.withColumn(
        "received_share", total.over(running_window) / total.over(full_window)
    )


def purchase_consistency(events: DataFrame) -> DataFrame:
    """Return one row per session and type of inconsistency in its purchase data."""
    slices = sessions.aggregate_slices(
        sessions.session_params(events, list(REPORTED_SLOTS)),
        (F.count_if(string_value_for_key("step") == "purchase") > 0).alias("purchase"),
        (F.count(string_value_for_key("product")) > 0).alias("product"),
        (F.count(int_value_for_key("amount")) > 0).alias("amount"),
        F.min(string_value_for_key("currency")).alias("least_currency"),
        F.max(string_value_for_key("currency")).alias("greatest_currency"),
    )
    has_purchase = F.col("purchase")
    has_product = F.col("product")
    has_amount = F.col("amount")
    checks = {
        "purchase_without_product": has_purchase & ~has_product,
        "product_without_purchase": has_product & ~has_purchase,
        "product_without_amount": has_product & ~has_amount,
        "amount_without_currency": has_amount & F.isnull("least_currency"),
        "mixed_currency": F.col("least_currency") != F.col("greatest_currency"),
    }
    findings = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return (
        sessions.select_first_slices(slices)
        .select(SESSION, F.explode(findings).alias("finding"), "year", "week")
        .filter(F.isnotnull("finding"))
    )


def find_backward_transitions(
    events: DataFrame, funnel_steps: DataFrame, funnel: str = "main"
) -> DataFrame:
    """Find transitions to an earlier funnel step per session, ignoring steps outside the funnel."""
    ranks = (
        funnel_steps.filter(F.col("funnel") == funnel)
        .groupBy("step")
        .agg(F.min("step_no").alias("rank"))
    )
    hits = step_hits(events).join(ranks, "step").distinct()
    return (
        with_next_row(hits, SESSION, [*HIT_ORDER, "rank"])
        .filter(F.col("next.rank") < F.col("rank"))
        .groupBy(
            SESSION,
            F.col("step").alias("from_step"),
            F.col("next.step").alias("to_step"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.min(F.col("next")[TIME]).alias("first_move_ms"),
        )
    )


def profile_param_keys(events: DataFrame) -> DataFrame:
    """Compute counts, value statistics and the time range per event type and parameter key."""
    group_keys = ["event_name", "key"]
    # Exploding each event's distinct keys reads no values and counts events without an event id.
    event_counts = (
        events.select(
            "event_name", F.explode(F.array_distinct(PARAM_KEYS)).alias("key")
        )
        .groupBy(*group_keys)
        .agg(F.count("*").alias("event_count"))
    )
    measures = {
        "int_count": F.count("int_value"),
        "string_count": F.count("string_value"),
        "distinct_strings": F.count_distinct("string_value"),
        "min_int": F.min("int_value"),
        "max_int": F.max("int_value"),
        "max_length": F.max(F.char_length("string_value")),
        "first_ms": F.min(TIME),
        "last_ms": F.max(TIME),
    }
    value_stats = (
        unnest_params(events)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("param_count"),
            *(m.alias(name) for name, m in measures.items())
        )
    )
    return join_null_safe(value_stats, event_counts, group_keys).select(
        *group_keys, "param_count", "event_count", *measures
    )
