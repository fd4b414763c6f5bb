"""Boundary-condition tests for reports and audits against hand-calculated results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from footfall.functions.dates import DAY_MS, MINUTE_MS
from footfall.queries.registry import QUERIES
from tests.builders import delivery_rows, event, to_epoch_ms, walk, write_tables
from tests.comparison import assert_same_rows

MONDAY = date(2024, 1, 8)
START = to_epoch_ms("2024-01-08")
WEEK_MS = 7 * DAY_MS
FUNNEL = [
    {"funnel": "main", "step_no": n, "step": step}
    for n, step in enumerate("abc", start=1)
]
CATALOG = [{"product": "Tea"}]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given events and any additional tables."""

    def run_query(name: str, events: list[dict], **tables: list[dict]):
        return QUERIES[name](spark, write_tables(tmp_path, web_events=events, **tables))

    return run_query


def test_attribution_lookback_window_is_exactly_thirty_days(run):
    events = [
        event(START - 30 * DAY_MS - 1, source="too early"),
        event(START - 30 * DAY_MS, source="ad"),
        event(START, source=["mail", "mail", "blog"], step="purchase", amount=[60, 40]),
        event(START + 1, source="too late"),
        event(START, 2, "untouched", step="purchase"),
    ]
    expected = [("first", "ad", 1.0, 100.0), ("last", "blog", 1.0, 100.0)]
    expected += [("linear", "ad", 0.25, 25.0), ("linear", "mail", 0.5, 50.0)]
    expected += [("linear", "blog", 0.25, 25.0)]
    expected += [(model, None, 1.0, 0.0) for model in ("first", "last", "linear")]
    assert_same_rows(run("purchase_attribution", events), expected)


def test_checkout_recovery_window_is_exactly_seven_days(run):
    events = [
        *(
            event(0, n, device, step="checkout")
            for n, device in enumerate(["tie", "back", "late"])
        ),
        event(0, 0, "tie", step="purchase"),
        *(event(WEEK_MS, session, "back", step="purchase") for session in (9, 8)),
        *(event(time, 7, "late", step="purchase") for time in (0, WEEK_MS + 1)),
    ]
    expected = [(1, "back", 0, WEEK_MS, 8), (2, "late", 0, None, None)]
    assert_same_rows(run("abandoned_checkouts", events), expected)


def test_ordered_funnel_allows_intervening_steps_but_enforces_order(run):
    tied_events = [
        event(0, 4, step="b"),
        event(0, 4, step="a"),
        event(0, 5, step=["b", "a"]),
    ]
    events = [*walk(1, *"axbc"), *walk(2, *"bac"), *walk(3, *"bc"), *tied_events]
    report_df = run("ordered_funnels", events, funnel_steps=FUNNEL)
    expected = [(1, "a", 4, None), (2, "b", 2, 0.5), (3, "c", 1, 0.5)]
    assert_same_rows(
        report_df, [(date(1969, 12, 29), "main", *row) for row in expected]
    )


def test_cross_session_funnel_ends_seven_days_after_first_entry(run):
    hits = {
        "in time": [(0, "a"), (1000, "b"), (WEEK_MS, "c")],
        "too slow": [(0, "a"), (2000, "a"), (3000, "b"), (WEEK_MS + 1, "c")],
    }
    events = [
        event(t, t, device, step=step) for device in hits for t, step in hits[device]
    ]
    expected = [(1, "a", 2, 0.0), (2, "b", 2, 2000.0), (3, "c", 1, float(WEEK_MS))]
    report_df = run("cross_session_funnels", events, funnel_steps=FUNNEL)
    assert_same_rows(report_df, [("main", *row) for row in expected])


def test_median_transition_time_averages_two_middle_values(run):
    events = [event(0, n, step="a") for n in range(4)] + [event(0, 0, step="a")]
    events += [event(gap_ms, n, step="b") for n, gap_ms in enumerate([1, 10, 25, 9000])]
    expected = [
        (None, "a", 4, 1.0, None),
        ("a", "a", 1, 0.2, 0.0),
        ("a", "b", 4, 0.8, 17.5),
    ]
    assert_same_rows(
        run("step_transitions", events), [*expected, ("b", None, 4, 1.0, None)]
    )


def test_revenue_uses_latest_exchange_rate_within_seven_days(run):
    quotes = [
        ("EUR", 1, "9", 1),
        ("EUR", 1, "1.25", 2),
        ("EUR", 1, "1.5", 2),
        ("EUR", 7, None, 8),
    ]
    quotes += [("EUR", 10, "9", 10)]
    rates = [
        {
            "currency": currency,
            "rate_date": date(2024, 1, day),
            "usd_rate": rate and Decimal(rate),
            "published_at": datetime(2024, 1, published_day, tzinfo=UTC),
        }
        for currency, day, rate, published_day in quotes
    ]
    events = [
        event(
            "2024-01-08 23:59", product=["A", "B"], amount=100, currency=["EUR", "USD"]
        ),
        event("2024-01-09", product="A", amount=1000, currency="EUR"),
        event("2024-01-09", product="A", amount=7, currency="USD"),
    ]
    expected = [(MONDAY, "A", 3, 1, Decimal("157.000000")), (MONDAY, "B", 1, 1, None)]
    assert_same_rows(
        run("revenue_usd_by_product_week", events, currency_rates=rates), expected
    )


def test_reconciliation_accounts_for_every_amount(run):
    events = [
        event(START - 1, 1, product=["A", "B"], amount=10),
        event(START, 1, product=None, amount=200),
        event(START, 2, amount=30),
        event(START, None, product="A", amount=4),
    ]
    expected = [(2024, 1, 10, 10, 0, 0, 30), (2024, 2, 234, 4, 30, 200, 600)]
    assert_same_rows(run("revenue_reconciliation", events), expected)


def test_alert_baseline_covers_exactly_eight_preceding_weeks(run):
    events = [event(START, 1, step="a"), event(START, 2, step=["a", "b"])]
    events += [event(START + 8 * WEEK_MS, n, step="a") for n in range(10, 26)]
    events += [event(START + 9 * WEEK_MS, 30, step="a")]
    expected = [
        (MONDAY, "a", 2, 1, None, None, False),
        (MONDAY, "b", 1, 1, None, None, False),
        (date(2024, 3, 4), "a", 16, 16, 0.5, 4.0, True),
        (date(2024, 3, 11), "a", 1, 1, 1.0, None, False),
    ]
    assert_same_rows(run("conversion_alerts", events), expected)


def test_gap_of_exactly_thirty_minutes_does_not_split_visit(run):
    gap_ms = 30 * MINUTE_MS
    events = [
        event(0, 1),
        event(0, 1),
        event(gap_ms, 2, step="purchase"),
        event(2 * gap_ms + 1, None),
    ]
    expected = [
        (1, 0, gap_ms, 3, 2, True),
        (2, 2 * gap_ms + 1, 2 * gap_ms + 1, 1, 0, False),
    ]
    assert_same_rows(
        run("gap_sessions", events), [("device", *row) for row in expected]
    )


def test_cohort_week_ends_at_sunday_midnight(run):
    events = [
        event(START, 1, "x", amount=10),
        event(START + WEEK_MS - 1, 2, "y"),
        event(START + WEEK_MS, 2, "y"),
        event(START + 3 * WEEK_MS, 1, "x", amount=[20, 30]),
    ]
    expected = [
        (0, 2, 2, 1.0, 10, 5.0),
        (1, 2, 1, 0.5, 0, 5.0),
        (3, 2, 1, 0.5, 50, 30.0),
    ]
    assert_same_rows(
        run("retention_cohorts", events), [(MONDAY, *row) for row in expected]
    )


def test_rolling_windows_span_exactly_7_and_28_days(run):
    activity = [(1, "a"), (7, ""), (8, ""), (28, "c"), (29, "c")]
    events = [event(f"2024-01-{day:02}", device=device) for day, device in activity]
    expected = [
        (1, 1, 1, 1, 1),
        (7, 1, 2, 2, 1),
        (8, 1, 1, 2, 0),
        (28, 1, 1, 3, 1),
        (29, 1, 1, 2, 0),
    ]
    report_df = run("rolling_active_users", events)
    assert_same_rows(
        report_df, [(date(2024, 1, day), *counts) for day, *counts in expected]
    )


def test_purchase_at_cutoff_is_censored(run):
    cutoff_ms = to_epoch_ms("2025-01-16")
    purchase_timings = {
        "quick": (9, DAY_MS - 1),
        "next day": (9, DAY_MS),
        "cut": (1, DAY_MS),
        "slow": (9, 3 * DAY_MS),
    }
    events = []
    for device, (days_before_cutoff, delay_ms) in purchase_timings.items():
        first_seen_ms = cutoff_ms - days_before_cutoff * DAY_MS
        events += [
            event(first_seen_ms, 1, device),
            event(first_seen_ms + delay_ms, 1, device, step="purchase"),
        ]
    expected = [(0, 4, 1, 0, 0.75), (1, 3, 1, 1, 0.5), (3, 1, 1, 0, 0.0)]
    assert_same_rows(run("time_to_first_purchase", events), expected)


def test_burst_window_excludes_lower_bound_and_spans_midnight(run):
    events = [
        event(START - MINUTE_MS + 1, 1, "bot"),
        event(START - MINUTE_MS, 1, "human"),
    ]
    events += [
        event(START, n % 2, device) for n in range(29) for device in ("bot", "human")
    ]
    assert_same_rows(run("automated_traffic", events), [("bot", MONDAY, 30, 29, 2)])


def test_completeness_audit_distinguishes_null_from_empty(run):
    events = [event(START, None, " ", page="/"), event(START, 1, "")]
    column_stats = {
        "event_timestamp": (0, 0, True),
        "event_name": (0, 0, True),
        "user_id": (2, 0, True),
    }
    column_stats |= {"event_params": (0, 1, False), "user_pseudo_id": (0, 1, False)}
    column_stats |= {"session_id": (1, 0, False)}
    expected = [(MONDAY, column, 2, *stats) for column, stats in column_stats.items()]
    assert_same_rows(run("audit_completeness", events), expected)


def test_value_type_audit_counts_each_combination_of_populated_fields(run):
    row = event(0, amount=[5, "-999999999", "1234567890", "5 ", None])
    row["event_params"].append(
        {"key": "amount", "value": {"int_value": 1, "string_value": "1"}}
    )
    assert_same_rows(
        run("audit_value_types", [row]).filter("key = 'amount'"),
        [("amount", 6, 1, 3, 1, 1, 1)],
    )


def test_value_range_audit_handles_boundary_values(run):
    start_ms = to_epoch_ms("2020-01-01")
    end_ms = to_epoch_ms("2030-01-01")
    events = [event(time) for time in (start_ms - 1, end_ms - 1, end_ms)]
    events += [
        event(
            start_ms,
            amount=[0, -1],
            currency=["USD", "USD\n"],
            step=["a", "A", None],
            product=["Tea", ""],
        )
    ]
    violations = [
        ("negative_amount", "-1"),
        ("bad_currency", "USD\n"),
        ("unknown_step", "A"),
    ]
    expected = [
        (rule, 1, start_ms, value)
        for rule, value in [*violations, ("unknown_product", "")]
    ]
    expected += [("bad_time", 1, time, str(time)) for time in (start_ms - 1, end_ms)]
    report_df = run(
        "audit_value_ranges", events, funnel_steps=FUNNEL, product_catalog=CATALOG
    )
    assert_same_rows(report_df, expected)


def test_session_uniqueness_audit_detects_each_violation_type(run):
    events = [event(START, 1), event(None, 1), event(START, 2), event(START, 2)]
    events += [
        event(START - 1, 3),
        event(START, 3),
        event(0, None, "", "x"),
        event(0, None, "a", "y"),
    ]
    expected = [(2, 2, 1, 1, 0, 1), (3, 2, 0, 1, 0, 2), (None, 2, 0, 2, 2, 1)]
    assert_same_rows(run("audit_session_uniqueness", events), expected)


def test_purchase_consistency_audit_checks_only_first_week(run):
    events = [
        event(START, 1, step="purchase", product="", amount=0, currency="USD"),
        event(START, 2, step="purchase", amount=5),
        event(START + WEEK_MS, 2, product="A", currency="USD"),
        event(START, 3, product="A", currency=["USD", "usd"]),
    ]
    violations = [
        (2, "purchase_without_product"),
        (2, "amount_without_currency"),
        (3, "mixed_currency"),
    ]
    violations += [(3, "product_without_purchase"), (3, "product_without_amount")]
    assert_same_rows(
        run("audit_purchase_consistency", events),
        [(*row, 2024, 2) for row in violations],
    )


def test_step_order_audit_ignores_unknown_and_repeated_steps(run):
    report_df = run("audit_step_order", walk(1, *"abbxacba"), funnel_steps=FUNNEL)
    assert_same_rows(report_df, [(1, "b", "a", 2, 4000), (1, "c", "b", 1, 6000)])


def test_dominant_id_threshold_is_one_thousandth_of_events(run):
    events = [
        event(5, 1, None),
        event(9, 1, None),
        event(0, 2, None),
        *[event(0, None, None)] * 1997,
    ]
    assert_same_rows(
        run("audit_dominant_ids", events), [("session_id", "1", 5, 9, 2, 0.001)]
    )


@pytest.mark.parametrize("errors_end_checkouts", [False, True])
def test_conversion_loss_is_reported_only_when_errors_end_sessions(
    run, errors_end_checkouts
):
    # Engagement is a confounder: engaged visitors view more pages, hit more errors and get
    # further through the funnel, regardless of the errors' effect.
    casual = (1, [1] * 3 + [2, 3], [False] * 4 + [True])
    engaged = (5, [1, 2] + [3] * 6, [False, True])
    events = []
    for page_views, depths, error_outcomes in (casual, engaged):
        for depth, *error_flags in (
            (d, a, b, False)
            for d in depths
            for a in error_outcomes
            for b in error_outcomes
        ):
            session = len(events)
            for step, has_error in zip(
                ["landing", "checkout", "purchase"][:depth], error_flags
            ):
                events += [event(len(events), session, step=step)]
                for name in ["page_view"] * page_views + ["script_error"] * has_error:
                    events += [event(len(events), session) | {"event_name": name}]
                if step == "checkout" and has_error and errors_end_checkouts:
                    break
    rows_by_step = {
        row.step: row for row in run("conversion_by_script_error", events).collect()
    }
    assert rows_by_step["landing"].error_rate == pytest.approx(
        rows_by_step["landing"].expected_rate
    )
    losses = {step: row.lost_stays for step, row in rows_by_step.items()}
    assert losses == {
        "landing": 0,
        "checkout": 5 + 12 if errors_end_checkouts else 0,
        "purchase": 0,
    }


@pytest.mark.parametrize("resend", [False, True])
def test_delay_audit_counts_only_first_delivery_of_new_events(run, resend):
    existing = event("2024-01-01")
    on_time = event("2025-02-28 00:00:01")
    late = event("2025-02-28")
    rows = delivery_rows(
        1, [on_time, late, event(None), event(0), event("2025-03-02")], "2025-03-01"
    )
    rows += delivery_rows(
        2, [existing, on_time, late, event(None)] * resend, "2025-06-01"
    )
    report_df = run("delivery_delays", [existing], event_deliveries=rows)
    assert_same_rows(report_df, [(0, 1, 0.5), (1, 1, 1.0), (None, 3, None)])


def test_conversion_change_decomposes_into_mix_and_rate_effects(run):
    visits = [(0, "ad", "a"), (0, "ad", "ab"), (0, "mail", "ab"), (0, "mail", "ab")]
    visits += [(1, "ad", "a")] * 3 + [(1, "ad", "ab")]
    events = [
        event(START + week * WEEK_MS, session, source=source, step=list(steps))
        for session, (week, source, steps) in enumerate(visits)
    ]
    report_df = run("conversion_change_drivers", events).filter("step = 'a'")
    expected = [
        ("ad", None, 4, 3, 2, 1, 18.75, -18.75),
        ("mail", None, 0, 0, 2, 0, -50.0, 0.0),
    ]
    assert_same_rows(report_df, [(date(2024, 1, 15), "a", *row) for row in expected])


@pytest.mark.parametrize(
    "name",
    """
    step_transitions approx_step_dwell_quantiles gap_sessions purchase_attribution unusual_sessions
    delivery_delays abandoned_checkouts cross_session_funnels time_to_first_purchase
    automated_traffic stream_gap_sessions stream_checkout_outcomes stream_step_traffic
    stream_late_events
    """.split(),
)
def test_queries_handle_min_and_max_int64_timestamps(run, name):
    timestamps = [-(2**63), START, 2**63 - 1]
    steps = [["a", "checkout", "purchase"], ["b", "checkout"], ["c", "purchase"]]
    events = [
        event(ts, step=step, source="ad") for ts, step in zip(timestamps, steps)
    ] * 30
    events += [event(timestamps[0], 2, step="checkout")]
    deliveries = delivery_rows(1, events[:1]) + delivery_rows(
        2, [event(ts, 3) for ts in timestamps]
    )
    assert run(name, events, event_deliveries=deliveries, funnel_steps=FUNNEL).collect()
