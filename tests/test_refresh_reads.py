"""Test the refresh jobs' event I/O and their handling of malformed events."""

from datetime import date

import pytest

from footfall.operators import repairs
from footfall.plans import refresh
from tests.builders import event, param
from tests.comparison import assert_same_rows
from tests.work import measured

VALID_EVENTS = [event(ts, ts % 10, step="landing") for ts in range(2000)]

# These malformed parameters are synthetic.
MALFORMED_PARAMS = [None, param(None, "usd"), {"key": "page", "value": None}]


def test_validation_scans_once_for_summary_and_quarantines_invalid_rows(
    spark, frame, warehouse
):
    payment = event(1, amount=[5, 2])
    refund = event(2, amount=-3)
    incomplete = event(None, None, None) | {"event_params": None}
    malformed = event(3) | {"event_params": MALFORMED_PARAMS}
    export = frame(
        [*VALID_EVENTS, *[payment] * 3, *[refund, incomplete, malformed] * 2]
    )

    with measured(spark) as metrics:
        summary = refresh.validated_refresh(export, warehouse)

    # Expect one scan each for the events table and the summary, and two for the sessions.
    assert len(VALID_EVENTS) < metrics.rows_read < 4.5 * len(VALID_EVENTS)
    week = date(1969, 12, 29)
    expected = [(week, "clean", len(VALID_EVENTS) + 2, 7), (week, "repeat", 3, 14)]
    expected += [(week, "negative_amount", 2, -6), (None, "incomplete", 2, None)]
    assert_same_rows(summary, expected)
    assert_same_rows(
        warehouse.read("events"), frame([*VALID_EVENTS, payment, malformed])
    )
    expected_quarantine = frame([malformed, *[payment, refund, incomplete] * 2])
    assert_same_rows(warehouse.read("quarantine").drop("outcome"), expected_quarantine)


def test_validation_of_empty_input_writes_empty_tables(frame, warehouse):
    assert refresh.validated_refresh(frame([]), warehouse).isEmpty()
    assert all(warehouse.read(table).isEmpty() for table in ("events", "quarantine"))


def test_repair_log_reads_only_repaired_events_from_malformed_input(
    spark, frame, warehouse
):
    steps = frame(
        [{"step": step} for step in ("landing", "landing", None)], "funnel_steps"
    )
    # The misspelt step and the timestamp in seconds are synthetic.
    misspelt, corrected = (
        event(None, None, None)
        | {"event_params": [*MALFORMED_PARAMS, param("step", step)]}
        for step in ("Landing ", "landing")
    )
    in_seconds, in_ms = (
        event(1_600_000_000 * unit) | {"event_params": None} for unit in (1, 1000)
    )
    unchanged = [
        *VALID_EVENTS,
        event(1),
        event(None) | {"event_params": None},
        event(2, step=[None, ""]),
    ]
    export = frame([*unchanged, misspelt, misspelt, in_seconds])

    with measured(spark) as metrics:
        stored = refresh.refresh_with_repairs(
            export, steps, frame([], "product_catalog"), warehouse
        )

    # Expect one scan for the events table and two for the sessions.
    assert len(VALID_EVENTS) < metrics.rows_read < 3.5 * len(VALID_EVENTS)
    assert_same_rows(stored.filter("repairs = 0").drop("repairs"), frame(unchanged))
    assert_same_rows(
        stored.filter("repairs = 1").drop("repairs"),
        frame([corrected, corrected, in_ms]),
    )
    logged = warehouse.read("repair_log").select("param_pos", "old_value")
    assert_same_rows(logged, [(3, "Landing "), (3, "Landing "), (None, "1600000000")])


def test_repair_of_empty_input_writes_empty_tables(frame, warehouse):
    lookup_tables = frame([], "funnel_steps"), frame([], "product_catalog")
    assert refresh.refresh_with_repairs(frame([]), *lookup_tables, warehouse).isEmpty()
    assert warehouse.read("repair_log").isEmpty()


def test_lookup_size_limit_counts_only_distinct_values(frame, monkeypatch):
    def repair_with_steps(steps: str):
        step_lookup = frame([{"step": step} for step in steps], "funnel_steps")
        return repairs.repair_events(
            frame([]), step_lookup, frame([], "product_catalog")
        )

    monkeypatch.setattr(repairs, "MOST_LISTED_VALUES", 2)
    assert repair_with_steps("abab").isEmpty()
    with pytest.raises(ValueError, match="More than 2 values of step"):
        repair_with_steps("abc")
