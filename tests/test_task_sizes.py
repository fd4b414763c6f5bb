"""Tests that stages holding full events in memory scale task count, not task size, with input."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pytest

from footfall.queries.registry import QUERIES
from footfall.queries.sql import build_statements
from footfall.sources.dataset import read_events
from footfall.sources.scratch import setting
from footfall.sources.tasks import small_tasks
from tests.builders import add_file, event, write_tables
from tests.comparison import assert_same_table, run_sql

NUM_FILES = 24

# With Spark's open cost, each file counts as just over 4 MB, so a 16 MB task reads at most four.
MIN_TASKS = NUM_FILES // 4


@pytest.fixture
def backlog(spark, tmp_path) -> Iterator[str]:
    """Yield a dataset whose files share a duplicate event and would normally scan in one task."""
    for session_id in range(NUM_FILES):
        add_file(
            str(tmp_path),
            "web_events",
            [event(0, step="a"), event(1, session_id, step="b")],
        )
    with setting(spark, "spark.sql.files.minPartitionNum", "1"):
        yield write_tables(tmp_path)


@pytest.fixture
def scan_tasks(spark, backlog) -> Callable[[str], int]:
    """Return a function that verifies a query on the backlog and reports its max tasks per scan."""

    def count_scan_tasks(name: str) -> int:
        context = spark.sparkContext
        job_group = uuid4().hex
        context.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            assert_same_table(
                QUERIES[name](spark, backlog),
                run_sql(build_statements()[name], backlog),
            )
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        tracker = context.statusTracker()
        scan_stage_ids = (
            min(tracker.getJobInfo(job_id).stageIds)
            for job_id in tracker.getJobIdsForGroup(job_group)
        )
        return max(
            stage.numTasks
            for stage in map(tracker.getStageInfo, scan_stage_ids)
            if stage
        )

    return count_scan_tasks


def test_shuffle_partitions_scale_with_scan_and_config_is_restored(spark, backlog):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1MB"):
        original_conf = spark.conf.getAll
        with small_tasks(read_events(spark, backlog)):
            assert spark.conf.get("spark.sql.shuffle.partitions") == str(NUM_FILES + 1)
        assert spark.conf.getAll == original_conf


def test_events_are_deduplicated_in_small_tasks(scan_tasks):
    assert scan_tasks("dedupe_events") >= MIN_TASKS


def test_events_are_validated_in_small_tasks(scan_tasks, monkeypatch):
    # Skip the Parquet footer reads, whose many tasks could be mistaken for the event scan.
    monkeypatch.setattr(
        "footfall.sources.exports.group_by_schema", lambda spark, files: [files]
    )
    assert scan_tasks("validated_refresh") >= MIN_TASKS


def test_streamed_events_are_partitioned_by_date_in_small_tasks(
    spark, backlog, warehouse
):
    [daily_summary] = QUERIES["stream_ingest_events"](
        spark, backlog, warehouse.root
    ).collect()
    assert daily_summary.event_count == 2 * NUM_FILES
    # All events share one date, so each task writes one file.
    assert len(warehouse.read("daily_events").inputFiles()) >= MIN_TASKS


def test_duplicate_rows_are_audited_in_small_tasks(scan_tasks):
    assert scan_tasks("audit_session_uniqueness") >= MIN_TASKS
