"""Tests that streams match batch results regardless of arrival order, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from footfall.queries import streams
from footfall.queries.sql import build_statements
from footfall.sources import commits
from footfall.sources.commits import read_committed
from footfall.sources.dataset import read_table, stream_table
from footfall.streaming import reports
from tests import messy_shop
from tests.builders import add_file, delivery_rows, event, write_tables
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.failures import stopped_before_writing

# The table that each stream writes last in a micro-batch; None if it uses Spark's file sink.
LAST_WRITES = {
    "stream_ingest_events": None,
    "stream_dedupe_deliveries": "distinct_events_digests",
    "stream_late_events": "routing_log",
    "stream_session_table": "live_sessions",
    "stream_gap_sessions": "live_visits",
    "stream_checkout_outcomes": "checkout_outcomes",
    "stream_funnel_conversion": "live_conversion",
    "stream_daily_revenue": "daily_revenue",
    "stream_step_traffic": "step_traffic",
}


@pytest.mark.parametrize(("name", "last_write"), LAST_WRITES.items())
def test_stream_recovers_from_failed_second_batch(
    spark, tmp_path, warehouse, monkeypatch, name, last_write
):
    monkeypatch.setattr(commits, "FOLD", 2)
    tables = messy_shop.generate_tables(seed=1)
    events = tables.pop("web_events")
    deliveries = sorted(
        tables.pop("event_deliveries"), key=lambda row: row["delivery_no"]
    )
    data_dir = write_tables(tmp_path / "input", **tables)

    def add_input_batch(index: int) -> None:
        for table, rows in (("web_events", events), ("event_deliveries", deliveries)):
            add_file(
                data_dir,
                table,
                rows[index * len(rows) // 3 : (index + 1) * len(rows) // 3],
            )

    def run_stream():
        return getattr(streams, name)(spark, data_dir, warehouse.root)

    add_input_batch(0)
    run_stream()
    add_input_batch(1)
    if last_write:
        with stopped_before_writing(f"{last_write}/commit=1"):
            run_stream()
    add_input_batch(2)
    assert_same_table(run_stream(), run_sql(build_statements()[name], data_dir))


def test_backlog_is_split_into_batches_and_stale_counts_are_retracted(
    spark, tmp_path, warehouse
):
    for day, step in (("2024-01-09", "gone"), ("2024-01-02", "a"), ("2024-01-03", "b")):
        add_file(str(tmp_path), "web_events", [event(day, step=step)])
    per_file_stream = stream_table(
        spark, str(tmp_path), "web_events", max_batch_bytes=1
    )

    report_df = reports.funnel_conversion(per_file_stream, warehouse)

    assert_same_rows(report_df, [(1, 0, 100.0, "a", 1), (1, 1, 0.0, "b", 1)])
    assert warehouse.read("live_conversion/commit=0").count() == 1
    assert (
        "RocksDB"
        in Path(warehouse.path("checkpoints/live_conversion/offsets/0")).read_text()
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "input", web_events=[event(1)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.stream_session_table, spark, data_dir, warehouse.root, "1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            add_file(data_dir, "web_events", [event(2, step="purchase")])
            query.processAllAvailable()
            query.stop()
    assert future.result().collect() == [(1, 1, 2, 2, "purchase", True, None)]


def test_routing_preserves_all_rows_and_rejects_out_of_order_deliveries(
    spark, tmp_path, warehouse
):
    next_events = [
        event(day)
        for day in ("2025-01-07", "2025-01-06 23:59:59.999", "2025-03-02", None)
    ]
    rows = delivery_rows(2, [event("2025-01-10")]) + delivery_rows(3, next_events)
    data_dir = write_tables(tmp_path / "input", event_deliveries=rows)

    streams.stream_late_events(spark, data_dir, warehouse.root)

    queued_df = read_committed(warehouse, "correction_queue")
    assert sorted(row.reason for row in queued_df.collect()) == [
        "invalid",
        "invalid",
        "late",
    ]
    stored_df = read_committed(warehouse, "timely_events").union(
        queued_df.drop("reason")
    )
    assert_same_rows(stored_df, read_table(spark, data_dir, "event_deliveries"))
    add_file(data_dir, "event_deliveries", delivery_rows(1, next_events))
    with pytest.raises(Exception, match="arrived after delivery 3"):
        streams.stream_late_events(spark, data_dir, warehouse.root)
