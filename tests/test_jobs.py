"""Test batch job outputs, recovery after interruption, and idempotent reruns."""

import pytest
from pyspark.sql import functions as F

from footfall.functions import relational
from footfall.operators import conversion, outcomes, repairs
from footfall.operators.sessions import build_sessions
from footfall.plans import backfill, deliveries, refresh, star
from footfall.queries import loads
from footfall.queries.sql import build_statements
from footfall.sources.commits import read_committed
from footfall.sources.dataset import read_events, table_path
from tests.builders import delivery_rows, event
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.failures import data_files, stopped_before_writing


def test_refresh_overwrites_all_outputs_after_interrupted_run(
    spark, frame, messy_dir, warehouse
):
    with stopped_before_writing("funnel_conversion"):
        refresh.refresh(frame([event(0, step="stale", product="stale")]), warehouse)

    report = loads.full_refresh(spark, messy_dir, warehouse.root)

    queries = {"events": "ingest_events", "sessions": "session_table"}
    for table in (
        *queries,
        "revenue_by_product_week",
        "funnel_step_counts",
        "funnel_conversion",
    ):
        expected = run_sql(build_statements()[queries.get(table, table)], messy_dir)
        assert_same_table(warehouse.read(table), expected)
    json_report = warehouse.read_json("funnel_conversion_json", report.schema)
    assert_same_rows(json_report.drop("record"), report)
    assert json_report.filter(F.col("record").contains('"week":null')).count() > 0
    expected = run_sql(build_statements()["unnest_params"], messy_dir)
    assert_same_table(spark.table(refresh.PARAM_VIEW), expected)


def test_validation_stores_or_quarantines_every_event(spark, messy_dir, warehouse):
    summary = loads.validated_refresh(spark, messy_dir, warehouse.root)
    clean = warehouse.read("events")
    classified = clean.withColumn("outcome", F.lit("clean")).union(
        warehouse.read("quarantine")
    )
    assert_same_rows(classified.drop("outcome"), read_events(spark, messy_dir))
    outcome_counts = summary.groupBy("outcome").sum("event_count")
    assert_same_rows(classified.groupBy("outcome").count(), outcome_counts)
    assert_same_rows(warehouse.read("sessions"), build_sessions(clean))


def test_repairs_are_logged_reported_and_idempotent(frame, warehouse):
    steps = frame(
        [{"step": step} for step in ("landing", "landing", "Up", "uP")], "funnel_steps"
    )
    catalog = frame([{"product": "Thé"}], "product_catalog")
    # These invalid values are synthetic. The last value for each key cannot be repaired.
    invalid = {
        "step": [" LANDING", "up"],
        "product": ["thé ", "THÉ"],
        "currency": ["usd", "us"],
    }
    repaired = {
        "step": ["landing", "up"],
        "product": ["Thé", "THÉ"],
        "currency": ["USD", "us"],
    }
    export = frame(
        [event(1_577_836_800, **invalid, amount=["-07", "1.5"]), event(1_577_836_799)]
    )

    stored = refresh.refresh_with_repairs(export, steps, catalog, warehouse)

    expected = [
        event(1_577_836_800_000, **repaired, amount=[-7, "1.5"]),
        event(1_577_836_799),
    ]
    assert_same_rows(stored.drop("repairs"), frame(expected))
    assert_same_rows(
        warehouse.read("repair_log").select(
            "param_pos", "field", "old_value", "new_value"
        ),
        [
            (None, "event_timestamp", "1577836800", "1577836800000"),
            (0, "step", " LANDING", "landing"),
            (2, "product", "thé ", "Thé"),
            (4, "currency", "usd", "USD"),
            (6, "amount", "-07", "-7"),
        ],
    )
    assert_same_rows(warehouse.read("revenue_by_product_week"), [("ThéTHÉ", 1, 1, -7)])
    assert repairs.repair_log(repairs.repair_events(stored, steps, catalog)).isEmpty()


def test_rejected_raw_rows_are_quarantined_unchanged(spark, messy_dir, warehouse):
    raw = spark.read.parquet(table_path(messy_dir, "raw_events"))
    loads.ingest_raw_export(spark, messy_dir, warehouse.root)
    quarantined = warehouse.read("quarantine").drop("reject_reason")
    assert quarantined.exceptAll(raw).isEmpty()
    assert 0 < quarantined.count() == raw.count() - warehouse.read("events").count()


def test_republishing_replaces_relations(spark, shop_dir, messy_dir):
    loads.sql_views(spark, shop_dir("sf0.001"), database="shop")
    sizes = loads.sql_views(spark, messy_dir, database="shop")
    assert_same_table(sizes, run_sql(build_statements()["sql_views"], messy_dir))
    assert spark.catalog.getTable("shop.events_unnested").tableType == "VIEW"
    expected = run_sql(build_statements()["unnest_params"], messy_dir)
    assert_same_table(spark.sql("SELECT * FROM shop.events_unnested"), expected)


def test_merge_resumes_and_deduplicates_delivered_events(frame, warehouse):
    old, first, second = (event(ts, step="landing") for ts in (None, 1, 2))
    export = frame([old, old])
    rows = delivery_rows(1, [old, first, first]) + delivery_rows(5, [first, second])
    incoming = frame(rows, "event_deliveries")
    with stopped_before_writing("merged_deliveries/commit=2"):
        deliveries.merge_events(export, incoming, warehouse)
    committed_files = data_files(warehouse, "merged_events/commit=1")

    for _ in range(2):
        log = deliveries.merge_events(export, incoming, warehouse)
        assert_same_rows(log, [(1, 3, 1, 2, 3), (5, 2, 1, 1, 4)])
    assert_same_rows(
        read_committed(warehouse, "merged_events"), frame([old, old, first, second])
    )
    assert data_files(warehouse, "merged_events/commit=1") == committed_files
    with pytest.raises(ValueError, match="Delivery 3 came after 5"):
        deliveries.merge_events(
            export, frame(delivery_rows(3, [old]), "event_deliveries"), warehouse
        )


def test_merge_distinguishes_null_empty_and_nested_null_params(frame, warehouse):
    param_lists = [None, [], [None], [{}], [{"value": {}}]]
    rows = [
        event(None, None, None) | {"event_params": params} for params in param_lists
    ]
    incoming = frame(delivery_rows(1, rows), "event_deliveries")
    log = deliveries.merge_events(frame([rows[0], rows[3]]), incoming, warehouse)
    assert_same_rows(log, [(1, 5, 3, 2, 5)])


def test_upsert_resumes_and_rewrites_only_affected_sessions(
    frame, warehouse, monkeypatch
):
    monkeypatch.setattr(relational, "BUSY_ROWS", 1)
    export = frame(
        [
            event("2024-06-03", 1, step="june"),
            event("2024-12-30", 1, step="december"),
            event("2024-06-03", 2, step="untouched"),
        ]
    )
    # The January event moves session 1 to week 1 of 2024, which also contains the December event.
    first = [event("2024-06-04", 1, step="june"), event("2024-06-04", None, step="new")]
    second = [event("2024-01-02", 1, step="january")]
    incoming = frame(
        delivery_rows(1, first) + delivery_rows(2, second), "event_deliveries"
    )
    with stopped_before_writing("session_deliveries/commit=2"):
        deliveries.upsert_sessions(export, incoming, warehouse)

    table = deliveries.upsert_sessions(export, incoming, warehouse)

    assert_same_rows(
        table.select("session_id", "steps", "last_delivery_no"),
        [(1, ["january", "december"], 2), (2, ["untouched"], None), (None, ["new"], 1)],
    )
    assert warehouse.read("current_sessions/commit=2").count() == 1
    files = data_files(warehouse, "")
    deliveries.upsert_sessions(export, incoming, warehouse)
    assert data_files(warehouse, "") == files


def test_restatement_is_idempotent_and_matches_full_rebuild(frame, warehouse):
    stored = [
        event("2024-01-09", n, step=step) for n, step in enumerate(["a", "b", "c"])
    ]
    late = [event("2024-01-02", 0, step="a"), event("2024-01-10", 1, step=None)]
    all_outcomes = outcomes.session_outcomes(frame(stored + late))
    rebuilt = conversion.count_steps(all_outcomes, ["year", "week"])
    for _ in range(2):
        incoming = frame(delivery_rows(1, late), "event_deliveries")
        changes = deliveries.restate_conversion(frame(stored), incoming, warehouse)
        expected = [(1, "a", "insert"), (2, "a", "delete"), (2, "b", "update")]
        assert_same_rows(changes.select("week", "step", "change_type"), expected)
        report = read_committed(
            warehouse, "weekly_conversion", ["year", "week", "step"]
        )
        assert_same_rows(report, rebuilt)


def test_star_schema_preserves_surrogate_keys_and_values_on_resume(frame, warehouse):
    export = frame([event(1, 7, "", step=["a", None], amount=5), event(2, None, None)])
    rows = delivery_rows(3, [event(3, 7, "d", "a", step="a")] * 2) + delivery_rows(
        8, [event(4, product="a")]
    )
    incoming = frame(rows, "event_deliveries")
    with stopped_before_writing("param_facts/commit=2"):
        star.load_star_schema(export, incoming, warehouse)
    committed_members = warehouse.read("members/commit=1").drop("part").collect()

    members = star.load_star_schema(export, incoming, warehouse).collect()

    expected = [
        ("session", "7", None, 3),
        ("device", "", None, 1),
        ("step", "a", None, 3),
    ]
    expected += [("device", "d", 3, 2), ("account", "a", 3, 2)]
    expected += [
        ("session", "1", 8, 1),
        ("device", "device", 8, 1),
        ("product", "a", 8, 1),
    ]
    assert_same_rows([(*row[:2], *row[3:]) for row in members], expected)
    by_id = {row.member_id: row for row in members}
    assert [by_id[n].first_delivery_no for n in sorted(by_id)] == [
        row[2] for row in expected
    ]
    assert min(by_id) > 0 and all(
        by_id[row.member_id][:4] == row for row in committed_members
    )

    facts, params = (
        read_committed(warehouse, name) for name in ("event_facts", "param_facts")
    )
    joined = params.join(
        facts.filter("event_timestamp = 1"), ["load_no", "event_no"]
    ).collect()
    values = {None: None} | {
        member_id: row.member_value for member_id, row in by_id.items()
    }
    rebuilt = [
        (r.param_pos, r.key, values[r.member_id], r.int_value, values[r.session])
        for r in joined
    ]
    assert sorted(rebuilt) == [
        (0, "step", "a", None, "7"),
        (1, "step", None, None, "7"),
        (2, "amount", None, 5, "7"),
    ]
    with pytest.raises(ValueError, match="not stored"):
        star.validate_and_count_references(
            facts, params, warehouse.read("members/commit=0")
        )


class TestBackfill:
    EVENTS = [
        event(ts, session, amount=session)
        for session, ts in enumerate(["2024-01-02", "2024-01-09", "2024-01-16", None])
    ]

    @staticmethod
    def assert_stores(warehouse, events):
        expected = build_sessions(events)
        stored = warehouse.read(backfill.TABLE, expected.schema)
        assert_same_rows(stored.select(*expected.columns), expected)

    def test_resumes_from_uncommitted_weeks(self, frame, warehouse):
        with stopped_before_writing("weekly_manifest/commit=1"):
            backfill.backfill_sessions(frame(self.EVENTS), warehouse, weeks_per_write=2)
        files_before = data_files(warehouse, backfill.TABLE)

        # The backfill resumes from the staged sessions, so no input events are needed.
        assert backfill.backfill_sessions(frame([]), warehouse).count() == 4

        unchanged_files = files_before & data_files(warehouse, backfill.TABLE)
        assert {file.split("/")[1] for file in unchanged_files} == {"week=1", "week=2"}
        self.assert_stores(warehouse, frame(self.EVENTS))

    def test_rebuilds_selected_weeks_without_duplicating_moved_session(
        self, frame, warehouse
    ):
        backfill.backfill_sessions(frame(self.EVENTS), warehouse)
        week_one_files = data_files(warehouse, f"{backfill.TABLE}/year=2024/week=1")
        events = frame([*self.EVENTS, event("2024-01-10", 2, amount=50)])
        with pytest.raises(ValueError, match=r"also rebuild \[\(2024, 3\)\]"):
            backfill.backfill_sessions(events, warehouse, rebuild=[(2024, 2)])

        manifest = backfill.backfill_sessions(
            events, warehouse, rebuild=[(2024, 2), (2024, 3)]
        )

        assert_same_rows(
            manifest, [(2024, 1, 1, 0, 0), (2024, 2, 2, 0, 51), (None, None, 1, 0, 3)]
        )
        assert (
            data_files(warehouse, f"{backfill.TABLE}/year=2024/week=1")
            == week_one_files
        )
        self.assert_stores(warehouse, events)
