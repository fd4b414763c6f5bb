"""Validate event exports and cast them to the event schema.

Collectors use different types and field orders, and add their own fields. Fields are therefore
matched by name rather than by position as in a struct cast, and extra fields are dropped.
"""

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from footfall.functions.params import INT_VALUES
from footfall.schema import ACCOUNT, DEVICE, EVENT_COLUMNS, EVENT_SCHEMA, SESSION, TIME
from footfall.sources.footers import group_by_schema, read_files

REJECT_REASON = "reject_reason"

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


class InvalidExportError(ValueError):
    """Raised when an export fails validation.

    ``rows`` is the total row count and ``unfit_rows`` is the number of invalid rows.
    """

    def __init__(self, reason: str, row_count: int, invalid_row_count: int):
        super().__init__(reason)
        self.rows = row_count
        self.unfit_rows = invalid_row_count


def load_export(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file, folder or glob as events, rejecting lossy casts.

    Each file is read with its own schema. Validation is eager and raises ``InvalidExportError`` if
    any file is missing a field or has a value that cannot be cast to its target type.
    """
    export_df = spark.read.parquet(location)
    groups = group_by_schema(spark, export_df.inputFiles())
    group_dfs = (
        [read_files(spark, files) for files in groups]
        if len(groups) > 1
        else [export_df]
    )

    errors, conformed_dfs = Counter(), []
    for df in group_dfs:
        if missing := _missing_fields(df):
            errors[f"The export lacks {missing}"] += df.count()
        elif (
            df.select(*EVENT_COLUMNS).schema.simpleString()
            == EVENT_SCHEMA.simpleString()
        ):
            conformed_dfs.append(df.select(*EVENT_COLUMNS))
        else:
            invalid_df = df.select(first_invalid_field(df).alias("field")).dropna()
            for field, row_count in invalid_df.groupBy("field").count().collect():
                errors[
                    f"A value in the export does not fit the type of {field}"
                ] += row_count
            conformed_dfs.append(cast_to_event_schema(df))
    if errors:
        raise InvalidExportError(
            "; ".join(sorted(errors)), export_df.count(), errors.total()
        )
    return reduce(lambda acc, next_df: acc.union(next_df), conformed_dfs)


def cast_to_event_schema(export_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast the six event columns and append ``extra_cols``. Invalid values become null."""
    types = _field_types(export_df.schema)

    def cast_param(param: Column) -> Column:
        value = param["value"]
        value_struct = F.struct(
            _to_integer(value["int_value"], types[INT_VALUES], "int").alias(
                "int_value"
            ),
            value["string_value"].cast("string").alias("string_value"),
        )
        param_struct = F.struct(
            param["key"].cast("string").alias("key"),
            F.when(value.isNotNull(), value_struct).alias("value"),
        )
        return F.when(param.isNotNull(), param_struct)

    return export_df.select(
        _to_integer(F.col(TIME), types[TIME], "long").alias(TIME),
        F.col("event_name").cast("string"),
        F.transform("event_params", cast_param).alias("event_params"),
        F.col(ACCOUNT).cast("string"),
        F.col(DEVICE).cast("string"),
        _to_integer(F.col(SESSION), types[SESSION], "long").alias(SESSION),
        *extra_cols,
    )


def first_invalid_field(export_df: DataFrame) -> Column:
    """Return the name of each row's first invalid field, or null if all fields are valid.

    A field is invalid if ``cast_to_event_schema`` would replace its non-null value with null.
    """
    if missing := _missing_fields(export_df):
        raise ValueError(f"The export lacks {missing}")
    types = _field_types(export_df.schema)

    def is_invalid(value: Column, field: str, to_type: str) -> Column:
        return value.isNotNull() & _to_integer(value, types[field], to_type).isNull()

    return (
        F.when(is_invalid(F.col(TIME), TIME, "long"), TIME)
        .when(is_invalid(F.col(SESSION), SESSION, "long"), SESSION)
        .when(
            F.exists(INT_VALUES, lambda value: is_invalid(value, INT_VALUES, "int")),
            "int_value",
        )
    )


def _to_integer(value: Column, from_type: DataType, to_type: str) -> Column:
    """Cast ``value`` to ``to_type``, returning null for non-integer or out-of-range values."""
    number = value.try_cast(to_type)
    is_exact = (
        value.rlike(_INTEGER_PATTERN)
        if isinstance(from_type, StringType)
        else number == value
    )
    return F.when(is_exact, number)


def _missing_fields(df: DataFrame) -> str:
    return ", ".join(
        sorted(_field_types(EVENT_SCHEMA).keys() - _field_types(df.schema).keys())
    )


def _field_types(
    data_type: DataType, path: tuple[str, ...] = ()
) -> dict[str, DataType]:
    """Map each leaf field's dotted path to its type, recursing into structs and arrays."""
    if isinstance(data_type, ArrayType):
        return _field_types(data_type.elementType, path)
    if not isinstance(data_type, StructType):
        return {".".join(path): data_type}
    types = {}
    for field in data_type:
        types |= _field_types(field.dataType, (*path, field.name.lower()))
    return types
