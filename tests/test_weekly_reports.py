"""Tests for the session table and weekly reports against hand-calculated results."""

import pytest

from footfall.functions import relational
from footfall.operators import conversion, outcomes, revenue, sessions
from footfall.operators.events import unnest_params
from tests.builders import event, walk
from tests.comparison import assert_same_rows

EVENTS = [
    # A complete funnel.
    event("2024-01-02 10:00", 1, "u1", step="landing"),
    event("2024-01-02 10:01", 1, "u1", step="login-options"),
    event("2024-01-02 10:02", 1, "u1", step="sign-up"),
    event("2024-01-02 10:03", 1, "u1", step="checkout"),
    event(
        "2024-01-02 10:04",
        1,
        "u1",
        step="purchase",
        product="A",
        amount=100,
        currency="USD",
    ),
    # A second session for the same user.
    event("2024-01-03 09:00", 2, "u1", step="landing"),
    # Stored out of order, with a repeated step.
    event("2024-01-04 12:02", 3, "u2", step="landing"),
    event("2024-01-04 12:00", 3, "u2", step="landing"),
    event("2024-01-04 12:01", 3, "u2", step="checkout"),
    # Two purchases.
    event(
        "2024-01-05 08:00",
        4,
        "u3",
        step="purchase",
        product="A",
        amount=10,
        currency="USD",
    ),
    event(
        "2024-01-05 08:05",
        4,
        "u3",
        step="purchase",
        product="B",
        amount=20,
        currency="EUR",
    ),
    # A session spanning the week boundary (Sunday midnight).
    event("2024-01-07 23:59", 5, "u4", step="landing"),
    event(
        "2024-01-08 00:01",
        5,
        "u4",
        step="purchase",
        product="B",
        amount=50,
        currency="USD",
    ),
    # No step or amount, an empty parameter list, and a null parameter list.
    event("2024-01-09 10:00", 6, "u5", product="C"),
    event("2024-01-09 11:00", 7, "u6"),
    event("2024-01-09 12:00", 8, "u6") | {"event_params": None},
    # Two users with a null session ID.
    event("2024-01-10 10:00", None, "u7", step="checkout"),
    event("2024-01-10 11:00", None, "u8", step="purchase", amount=-5),
    # ISO week 1 at the end of 2024, and at the start of 2025.
    event("2024-12-30 10:00", 9, "u9", step="landing"),
    event("2025-01-02 10:00", 10, "u9", step="landing"),
    event(
        "2025-01-02 10:01",
        10,
        "u9",
        step="purchase",
        product="A",
        amount=7,
        currency="USD",
    ),
    # A session with no step in its first week.
    event("2024-01-07 23:58", 11, "u10", currency="USD"),
    event("2024-01-08 00:02", 11, "u10", step="sign-up"),
]

EXPECTED_CONVERSION = [
    (6, 4, 33.33, "landing", 1),
    (2, 0, 100.0, "checkout", 1),
    (1, 0, 100.0, "login-options", 1),
    (1, 0, 100.0, "sign-up", 1),
    (3, 3, 0.0, "purchase", 1),
    (1, 0, 100.0, "checkout", 2),
    (1, 1, 0.0, "purchase", 2),
]


@pytest.fixture
def events(frame):
    return frame(EVENTS)


def test_unnest_returns_one_row_per_parameter(events):
    assert unnest_params(events).count() == 37


def test_sessions_keep_first_week_and_concatenate_purchases(events):
    funnel = ["landing", "login-options", "sign-up", "checkout", "purchase"]
    assert_same_rows(
        sessions.build_sessions(events),
        [
            (1, "u1", 1, 2024, funnel, "A", 100, "USD"),
            (2, "u1", 1, 2024, ["landing"], None, None, None),
            (3, "u2", 1, 2024, ["landing", "checkout", "landing"], None, None, None),
            (4, "u3", 1, 2024, ["purchase", "purchase"], "AB", 30, "USDEUR"),
            (5, "u4", 1, 2024, ["landing"], None, None, None),
            (6, "u5", 2, 2024, None, "C", None, None),
            (9, "u9", 1, 2024, ["landing"], None, None, None),
            (10, "u9", 1, 2025, ["landing", "purchase"], "A", 7, "USD"),
            (11, "u10", 1, 2024, None, None, None, "USD"),
            (None, "u7", 2, 2024, ["checkout", "purchase"], None, -5, None),
        ],
    )


@pytest.mark.parametrize("broadcast", [4, 100])
def test_prefiltering_skewed_sessions_preserves_results(events, monkeypatch, broadcast):
    builders = (sessions.build_sessions, sessions.step_paths)
    expected = [build(events).collect() for build in builders]
    monkeypatch.setattr(relational, "BUSY_ROWS", 0)
    monkeypatch.setattr(relational, "BUSIEST_KEYS", broadcast)
    for build, expected_rows in zip(builders, expected, strict=True):
        assert_same_rows(build(events), expected_rows)


def test_revenue_is_sorted_by_week_and_product(events):
    report_df = revenue.session_revenue(sessions.build_sessions(events))
    assert report_df.collect() == [
        ("A", 1, 2, 107),
        ("AB", 1, 1, 30),
        ("C", 2, 1, None),
    ]


def test_paired_revenue_fans_out_amounts_across_products(events):
    expected = [("A", 137, 4, 1), ("B", 30, 2, 1), ("B", 50, 1, 2)]
    assert_same_rows(revenue.paired_revenue(events), expected)


def test_step_traffic_reports_earliest_year_per_week(events):
    report_df = conversion.step_traffic(outcomes.session_outcomes(events))
    assert_same_rows(report_df, [(5, 2, 1, 1, 2, 2024, 1), (0, 1, 0, 0, 1, 2024, 2)])


def test_step_conversion_reports_earliest_year_per_week(events):
    report_df = conversion.step_conversion(
        outcomes.session_outcomes(events), ["landing"]
    )
    assert_same_rows(report_df, [(5, 4, 20.0, "landing", 1, 2024)])


def test_funnel_conversion_merges_years_for_events_and_session_table(events):
    sessions_df = sessions.build_sessions(events)
    for source in (
        outcomes.session_outcomes(events),
        outcomes.stored_outcomes(sessions_df),
    ):
        assert_same_rows(
            conversion.funnel_conversion(source),
            [(*row, 2024) for row in EXPECTED_CONVERSION],
        )


def test_step_paths_use_week_of_first_step(events):
    report_df = conversion.week_number_conversion(outcomes.path_outcomes(events))
    assert_same_rows(report_df, [*EXPECTED_CONVERSION, (1, 1, 0.0, "sign-up", 2)])


def test_conversion_rate_is_null_for_week_without_step(events):
    report_df = conversion.step_conversion_every_week(
        outcomes.path_outcomes(events), "landing"
    )
    assert_same_rows(
        report_df, [(1, 6, 4, 100 / 3, "landing"), (2, 0, 0, None, "landing")]
    )


def test_users_are_counted_once_across_sessions(events):
    assert ("landing", 4, 1) in conversion.step_users(events).collect()


def test_timestamp_ties_are_broken_by_position_then_value(frame):
    rows = [event(0, step=["z", "a"]), event(0, step="m"), event(0, step=None)]
    assert sessions.build_sessions(frame(rows)).first().steps == [None, "m", "z", "a"]


def test_session_ending_on_null_step_has_no_drop_off(frame):
    outcomes_df = outcomes.session_outcomes(frame(walk(1, "it's", None)))
    assert_same_rows(
        conversion.step_conversion(outcomes_df, ["it's"]),
        [(1, 0, 100.0, "it's", 1, 1970)],
    )


def test_conversion_rate_rounds_half_up(frame):
    rows = [event(0, n, step=["a"] if n < 19 else ["a", "b"]) for n in range(4000)]
    report_df = conversion.step_conversion(
        outcomes.session_outcomes(frame(rows)), ["a"]
    )
    assert report_df.first().conversion_rate == 99.53
