"""Input table schemas and constants for the event export."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event columns used by most operators. TIME is in epoch milliseconds. Users are counted by DEVICE;
# ACCOUNT is only populated after a visitor signs in.
TIME = "event_timestamp"
SESSION = "session_id"
DEVICE = "user_pseudo_id"
ACCOUNT = "user_id"

# Funnel steps that have a column in the weekly traffic report, in funnel order.
NAMED_STEPS = ("landing", "checkout", "login-options", "sign-up", "purchase")

# Maps each parameter key used in reports to the struct field that holds its value.
REPORTED_SLOTS = {
    "step": "string_value",
    "product": "string_value",
    "amount": "int_value",
    "currency": "string_value",
}

VALUE_SCHEMA = (
    StructType().add("int_value", IntegerType()).add("string_value", StringType())
)

PARAM_SCHEMA = StructType().add("key", StringType()).add("value", VALUE_SCHEMA)

EVENT_SCHEMA = (
    StructType()
    .add(TIME, LongType())
    .add("event_name", StringType())
    .add("event_params", ArrayType(PARAM_SCHEMA))
    .add(ACCOUNT, StringType())
    .add(DEVICE, StringType())
    .add(SESSION, LongType())
)

EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

DELIVERY_SCHEMA = (
    StructType(list(EVENT_SCHEMA))
    .add("delivery_no", LongType())
    .add("received_at", TimestampType())
)

FUNNEL_STEP_SCHEMA = (
    StructType()
    .add("funnel", StringType())
    .add("step_no", LongType())
    .add("step", StringType())
)

CATALOG_SCHEMA = (
    StructType()
    .add("product", StringType())
    .add("category", StringType())
    .add("list_amount", IntegerType())
)

RATE_SCHEMA = (
    StructType()
    .add("currency", StringType())
    .add("rate_date", DateType())
    .add("usd_rate", DecimalType(12, 6))
    .add("published_at", TimestampType())
)


def bigint_schema(*names: str) -> StructType:
    """Build a schema of BIGINT columns for a log or manifest."""
    return StructType([StructField(name, LongType()) for name in names])
