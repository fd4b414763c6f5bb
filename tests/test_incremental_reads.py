"""Test that small incremental updates need little I/O, regardless of table size."""

import pytest
from pyspark.sql import DataFrame

from footfall.functions.dates import DAY_MS, MINUTE_MS
from footfall.plans import backfill, deliveries
from footfall.queries import streams
from footfall.queries.sql import build_statements
from footfall.sources.commits import AppendTable, key_partition, collect_partitions
from tests.builders import add_file, delivery_rows, event, to_epoch_ms, write_tables
from tests.comparison import assert_same_rows, assert_same_table, run_sql

START = to_epoch_ms("2024-01-08")
HISTORICAL_EVENTS = [
    event(START + day * DAY_MS, day, step="checkout") for day in range(200)
]
LATE_EVENTS = [event(START + 50 * DAY_MS + MINUTE_MS, 50, step="purchase")]


@pytest.fixture
def rows_read(monkeypatch) -> dict[str, list[DataFrame]]:
    """Record the DataFrames read from each AppendTable, keyed by table name."""
    reads, read_commits = {}, AppendTable.read_commits

    def record_read(table: AppendTable, *args) -> DataFrame:
        reads.setdefault(table.name, []).append(df := read_commits(table, *args))
        return df

    monkeypatch.setattr(AppendTable, "read_commits", record_read)
    return reads


def test_scan_skips_pages_of_other_partitions(spark, warehouse):
    table = AppendTable(
        warehouse, "numbers", spark.range(1).schema, key_partition("id")
    )
    table.write(0, spark.range(500_000))
    pruned = table.read(
        parts=collect_partitions(spark.range(7, 9), key_partition("id"))
    )
    assert {7, 8} <= {row.id for row in pruned.collect()}
    scan = pruned._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (deliveries.merge_events, "merged_events_digests"),
        (deliveries.upsert_sessions, "session_params"),
    ],
)
def test_delivery_reads_only_affected_partitions(
    frame, warehouse, rows_read, job, state
):
    job(
        frame(HISTORICAL_EVENTS),
        frame(delivery_rows(1, LATE_EVENTS), "event_deliveries"),
        warehouse,
    )
    assert sum(df.count() for df in rows_read[state]) == 1


@pytest.mark.parametrize(
    ("name", "state"),
    [
        ("stream_gap_sessions", "live_visits"),
        ("stream_checkout_outcomes", "checkouts_and_purchases"),
        ("stream_funnel_conversion", "counted_outcomes"),
    ],
)
def test_micro_batch_reads_only_affected_partitions(
    spark, tmp_path, warehouse, rows_read, name, state
):
    data_dir = write_tables(tmp_path / "input", web_events=HISTORICAL_EVENTS)
    getattr(streams, name)(spark, data_dir, warehouse.root)
    add_file(data_dir, "web_events", LATE_EVENTS)
    rows_read.clear()

    result = getattr(streams, name)(spark, data_dir, warehouse.root)

    assert_same_table(result, run_sql(build_statements()[name], data_dir))
    # The visits table is also the output, so exclude the last two reads, which return the result.
    lookups = rows_read[state][: -2 if state == "live_visits" else None]
    assert 0 < sum(df.count() for df in lookups) <= 5


def test_late_event_merges_into_visit_started_days_earlier(spark, tmp_path, warehouse):
    timestamps = range(START, START + 5 * DAY_MS, 30 * MINUTE_MS)
    for batch in (timestamps[:2], timestamps[2:], [timestamps[-9] + 1]):
        add_file(str(tmp_path), "web_events", [event(ts) for ts in batch])
        visits = streams.stream_gap_sessions(spark, str(tmp_path), warehouse.root)
    assert_same_rows(visits, [("device", START, timestamps[-1], len(timestamps) + 1)])


def test_backfill_builds_sessions_only_for_requested_week(
    frame, warehouse, monkeypatch
):
    backfill.backfill_sessions(frame(HISTORICAL_EVENTS[:21]), warehouse)
    build_inputs = []
    original_build = backfill.build_sessions
    monkeypatch.setattr(
        backfill,
        "build_sessions",
        lambda df: build_inputs.append(df) or original_build(df),
    )
    for weeks in ([(2024, 3)], []):
        assert (
            backfill.backfill_sessions(
                frame(HISTORICAL_EVENTS[:21]), warehouse, weeks
            ).count()
            == 3
        )
    assert [events.count() for events in build_inputs] == [7, 0]
