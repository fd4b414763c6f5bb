"""Test physical plan properties that results on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F

from footfall.operators import sessions
from footfall.queries.registry import QUERIES
from footfall.sources.dataset import read_events
from footfall.sources.scratch import setting

# Maximum number of shuffles for each query that compiles to a single lazy plan.
SHUFFLE_BUDGETS = {
    "unnest_params": 0,
    "distinct_steps": 1,
    "audit_completeness": 1,
    "approx_step_users": 1,
    "approx_frequent_values": 2,
    "step_distinct_users": 2,
    "whole_session_conversion": 2,
    "user_funnel_conversion": 2,
    "funnel_by_segment": 2,
    "funnel_conversion": 3,
    "event_funnel_conversion": 3,
    "event_revenue_by_product_week": 3,
    "revenue_reconciliation": 3,
    "funnel_step_counts": 4,
    "step_conversion_union": 4,
    "rolling_active_users": 4,
    "approx_step_dwell_quantiles": 4,
}


@pytest.fixture
def plan_of(spark, shop_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, shop_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("name", "budget"), SHUFFLE_BUDGETS.items())
def test_plan_has_one_scan_bounded_shuffles_and_no_slow_operators(
    plan_of, name, budget
):
    plan = plan_of(name)
    assert plan.count("web_events.parquet") == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= budget
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("build", [sessions.build_sessions, sessions.step_paths])
def test_non_skewed_session_arrays_are_shuffled_once(spark, shop_dir, capsys, build):
    df = build(read_events(spark, shop_dir("sf0.01")))
    df.toArrow()
    df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    # One scan and one shuffle only count the hot keys; another shuffle merges their hourly buckets.
    assert (
        plan.count("FileScan") == 2 and plan.count("- Exchange hashpartitioning") == 3
    )
    assert re.search("ReusedExchange .*_hour", plan)


def test_revenue_builds_only_product_lists(plan_of):
    plan = plan_of("revenue_by_product_week")
    assert not re.search("steps|currenc|user_pseudo_id", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= 6


def test_annotate_events_spreads_duplicates_across_partitions(spark, shop_dir):
    df = read_events(spark, shop_dir("sf0.001")).limit(1)
    copies = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(1_000_000)))
    ).drop("copy")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        counts = (
            sessions.annotate_events(copies)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in counts) < 300_000


def test_conversion_never_builds_step_lists(plan_of):
    assert "collect_list" not in plan_of("funnel_conversion")


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("funnel_conversion", "int_value|user_pseudo_id"),
        ("retention_cohorts", "string_value|session_id"),
        ("audit_completeness", "_value"),
        ("rolling_active_users", "event_params"),
    ],
)
def test_scan_prunes_unused_columns(plan_of, name, unread):
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert not re.search(unread, read_schema)


def test_range_audit_avoids_shuffle_and_pushes_down_timestamp_filter(plan_of):
    plan = plan_of("audit_value_ranges")
    assert not re.search(r"\) Exchange", plan)
    assert re.search(r"PushedFilters: \[Or\(LessThan\(event_timestamp", plan)


def test_cutoff_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters.*LessThan\(event_timestamp", plan_of("time_to_first_purchase")
    )
