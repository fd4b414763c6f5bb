"""Tests for export loading and warehouse table writes."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.queries.loads import atomic_reload, ingest_events
from footfall.queries.revenue import json_records
from footfall.queries.sql import build_statements
from footfall.queries.tables import preview_events
from footfall.sources import commits, scratch
from footfall.sources.commits import AppendTable, KeyedTable, read_committed
from footfall.sources.dataset import read_events
from footfall.sources.exports import load_export
from tests.builders import delivery_rows, event, write_tables
from tests.comparison import assert_same_rows, assert_same_table, run_sql


@pytest.fixture
def load(spark, frame, warehouse):
    """Return a loader for a one-event export, with columns dropped or overridden by SQL."""

    def load_with_overrides(*drop_columns: str, **overrides: str):
        override_exprs = {
            name: F.expr(expression) for name, expression in overrides.items()
        }
        export_df = (
            frame([event(5, amount=7)]).withColumns(override_exprs).drop(*drop_columns)
        )
        warehouse.replace("export", export_df)
        return load_export(spark, warehouse.path("export"))

    return load_with_overrides


def amount_param(fields: str) -> str:
    return f"array(named_struct('value', named_struct({fields}), 'key', 'amount'))"


def test_export_is_conformed_by_field_name(load, frame):
    loaded_df = load(
        event_timestamp="' +5 '",
        session_id="1.0D",
        event_params=amount_param(
            "'extra', 0.5, 'string_value', string(NULL), 'int_value', 7L"
        ),
        unknown_column="true",
    )
    assert_same_table(loaded_df, frame([event(5, amount=7)]).toArrow())


def test_export_with_missing_field_is_rejected(load):
    with pytest.raises(ValueError, match="event_params.value.string_value, session_id"):
        load("session_id", event_params=amount_param("'int_value', 7"))


@pytest.mark.parametrize(
    ("field", "columns"),
    [
        ("event_timestamp", {"event_timestamp": "'soon'"}),
        ("session_id", {"session_id": "1.5D"}),
        (
            "int_value",
            {"event_params": amount_param(f"'string_value', '', 'int_value', {2**31}")},
        ),
    ],
)
def test_invalid_or_lossy_cast_fails_load(load, field, columns):
    with pytest.raises(ValueError, match=f"does not fit the type of {field}"):
        load(**columns)


@pytest.fixture
def export_folder(frame, tmp_path):
    """Return a writer for a two-file export: one valid, one with overridden or dropped columns."""

    def write_export(modified_name: str, **overrides: str | None) -> str:
        valid_df = frame([event(5, amount=7)])
        modified_df = valid_df.withColumns(
            {name: F.expr(sql) for name, sql in overrides.items() if sql}
        )
        modified_df = modified_df.drop(
            *(name for name, sql in overrides.items() if not sql)
        )
        (tmp_path / "export").mkdir()
        for name, df in (("middle", valid_df), (modified_name, modified_df)):
            pq.write_table(df.toArrow(), tmp_path / "export" / f"{name}.parquet")
        return str(tmp_path / "export")

    return write_export


@pytest.mark.parametrize("bad_file", ["first", "the last"])
@pytest.mark.parametrize(
    ("fault", "columns"),
    [
        ("lacks session_id", {"session_id": None}),
        (
            "lacks event_params.value.string_value",
            {"event_params": amount_param("'int_value', 7")},
        ),
        ("type of event_timestamp", {"event_timestamp": "'soon'"}),
    ],
)
def test_any_invalid_file_fails_load_and_preserves_table(
    spark, frame, warehouse, export_folder, bad_file, fault, columns
):
    original_rows = warehouse.replace("clicks", frame([event(1)])).collect()
    with pytest.raises(ValueError, match=fault):
        ingest_events(
            spark, "", warehouse.root, export_folder(bad_file, **columns), "clicks"
        )
    assert warehouse.read("clicks").collect() == original_rows


def test_files_with_compatible_schemas_load_together(spark, frame, export_folder):
    export_dir = export_folder("odd [name] 100%", event_timestamp="'5'", extra="true")
    assert_same_rows(load_export(spark, export_dir), frame([event(5, amount=7)] * 2))


def test_files_are_validated_on_hadoop_only_filesystem(spark, export_folder):
    export_dir = export_folder("the last", session_id=None)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./in", f"file://{export_dir}"
    )
    with pytest.raises(ValueError, match="lacks session_id"):
        load_export(spark, "viewfs://shop/in")


def test_failed_overwrite_preserves_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(
            "numbers", spark.range(100).selectExpr("1 div (id - 99) AS id")
        )
    assert warehouse.read("numbers").count() == 3
    assert warehouse.replace("numbers", spark.range(5)).count() == 5
    assert warehouse.read("versions/numbers/*").count() == 3


def test_failed_reload_preserves_named_table_and_view(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        web_events=[event(1, amount=[5, 6], page="/")],
        raw_events=[{"session_id": text} for text in ("1", "one", "1.5")],
        event_deliveries=delivery_rows(1, [event(2, page="/")] * 2),
    )
    assert atomic_reload(spark, data_dir, table="order", view="select").collect() == [
        (1, "web_events", 1, 0, "replaced", 1, 3, 11),
        (2, "raw_events", 3, 2, "failed", 1, 3, 11),
        (3, "event_deliveries", 2, 0, "replaced", 2, 2, None),
    ]


def test_preview_returns_ten_stored_events(spark, messy_dir):
    preview_df = preview_events(spark, messy_dir)
    assert (
        preview_df.count() == 10
        and preview_df.exceptAll(read_events(spark, messy_dir)).isEmpty()
    )


def test_json_records_round_trip_preserves_nulls(spark, data_dir):
    records_df = json_records(spark, data_dir)
    expected = run_sql(build_statements()["revenue_by_product_week"], data_dir)
    assert_same_table(records_df.drop("record"), expected)
    for *values, json_line in records_df.collect():
        fields = json.loads(json_line)
        assert list(fields) == expected.column_names and list(fields.values()) == values


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, warehouse):
    table = AppendTable(warehouse, "numbers", spark.range(1).schema)
    table.write(0, spark.range(2))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(50).write.options(**no_success_marker).parquet(
        warehouse.path("numbers/commit=1")
    )
    assert table.read().count() == 2
    table.write(1, spark.range(2, 5))
    assert_same_rows(read_committed(warehouse, "numbers"), spark.range(5))


def test_keyed_table_compacts_without_rewriting_unchanged_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(commits, "FOLD", 2)
    history = [
        {"a": 1, "b": 1, None: 1, "idle": 1},
        {"a": 2, "b": 0},
        {None: 3},
        {"a": 0, "c": 4},
    ]
    history += [{"b": 5}, {"c": 6}]
    change_dfs = [
        spark.createDataFrame(list(c.items()), "name string, n int") for c in history
    ]
    table = KeyedTable(warehouse, "counts", change_dfs[0].schema, ["name"])
    for commit, change_df in enumerate(change_dfs):
        table.merge(commit, change_df, delete_where=F.col("n") == 0)
    assert dict(table.read(before=3).collect()) == {"a": 2, None: 3, "idle": 1}
    assert_same_rows(table.read(), [(None, 3), ("c", 6), ("b", 5), ("idle", 1)])
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"commit=0", "commit=4", "commit=5"}
    assert warehouse.read("counts/commit=4").filter("name = 'idle'").isEmpty()


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.unique_scratch_path(session, "work").startswith(
        "hdfs:///shared/footfall-work-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.unique_scratch_path(make_cluster_session({}), "work")
