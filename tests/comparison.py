"""Helpers for comparing Spark results with DuckDB query results, ignoring row order."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.sources.dataset import TABLE_SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against views of the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in (*TABLE_SCHEMAS, "raw_events"):
            path = table_path(data_dir, table)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column order, scalar types and rows match."""
    table = actual.toArrow()
    assert table.column_names == expected.column_names
    for actual_field, expected_field in zip(table.schema, expected.schema, strict=True):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    assert_same_rows(to_tuples(table), to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match as multisets, with a float tolerance to allow for summation order."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def to_tuples(rows: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Convert rows to plain tuples, with structs as dictionaries."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return rows


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-10)
    return ours == theirs
