"""Builders for small test input tables."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.sources.dataset import TABLE_SCHEMAS, table_path

_RAW_VALUE = pa.struct(
    {"string_value": pa.string(), "int_value": pa.int64(), "double_value": pa.float64()}
)
_SCHEMAS = {name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()}
_SCHEMAS["raw_events"] = pa.schema(
    {
        "export_date": pa.date32(),
        "event_name": pa.string(),
        "event_timestamp": pa.string(),
        "session_id": pa.string(),
        "user_pseudo_id": pa.string(),
        "user_id": pa.int64(),
        "event_params": pa.list_(pa.struct({"key": pa.string(), "value": _RAW_VALUE})),
        "tag_version": pa.string(),
    }
)


def to_epoch_ms(timestamp: str) -> int:
    """Convert an ISO date or datetime in UTC to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def param(key: str | None, value: int | str | None) -> dict:
    """Build an event parameter, storing the value in the field for its type."""
    value_field = "int_value" if isinstance(value, int) else "string_value"
    return {
        "key": key,
        "value": {"int_value": None, "string_value": None, value_field: value},
    }


def event(
    time: int | str | None,
    session: int | None = 1,
    device: str | None = "device",
    account: str | None = None,
    **params: int | str | list | None,
) -> dict:
    """Build an event with one parameter per extra keyword; a list value repeats the key."""
    return {
        "event_timestamp": to_epoch_ms(time) if isinstance(time, str) else time,
        "event_name": "funnel_step",
        "event_params": [
            param(key, value)
            for key, values in params.items()
            for value in (values if isinstance(values, list) else [values])
        ],
        "user_id": account,
        "user_pseudo_id": device,
        "session_id": session,
    }


def walk(session: int, *steps: str) -> list[dict]:
    """Build a session with one event per step, spaced one second apart."""
    return [event(1000 * index, session, step=step) for index, step in enumerate(steps)]


def delivery_rows(
    delivery_no: int, rows: list[dict], received: str = "2025-03-01"
) -> list[dict]:
    """Add ``delivery_no`` and ``received_at`` to each event."""
    received_at = datetime.fromisoformat(received).replace(tzinfo=UTC)
    return [
        {**row, "delivery_no": delivery_no, "received_at": received_at} for row in rows
    ]


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(rows, _SCHEMAS[table])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table, empty unless provided, and return the data directory."""
    for table in _SCHEMAS:
        add_file(str(folder), table, tables.get(table, []))
    return str(folder)


def add_file(data_dir: str, table: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table's directory."""
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, which Spark skips, so a running stream never sees a partial write.
    name = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(table, rows), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)
