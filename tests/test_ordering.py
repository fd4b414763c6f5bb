"""Test that skew handling for hot session and device keys does not change results."""

import itertools
import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.functions import dates, relational
from footfall.functions.dates import DAY_MS, HOUR_MS
from footfall.operators import paths, timeline
from footfall.operators.events import HIT_ORDER, step_hits
from footfall.operators.journeys import build_journeys
from footfall.schema import SESSION, TIME
from footfall.sources.dataset import read_events
from tests.builders import event, walk
from tests.comparison import assert_same_rows
from tests.plain_python import build_timelines


@pytest.fixture
def hits(spark, messy_dir):
    return timeline.collapse_duplicates(step_hits(read_events(spark, messy_dir)))


def test_with_next_row_matches_single_window_per_session(hits):
    window = Window.partitionBy(SESSION).orderBy(*HIT_ORDER)
    expected = hits.select(
        "*", F.lead(F.struct(*HIT_ORDER)).over(window), F.row_number().over(window) == 1
    )
    assert_same_rows(
        timeline.with_next_row(hits, SESSION, HIT_ORDER).collect(), expected.collect()
    )


def test_with_running_aggregates_matches_single_window_per_session(hits):
    window = Window.partitionBy(SESSION).orderBy(*HIT_ORDER)
    purchase_ms = F.when(F.col("step") == "purchase", F.col(TIME))
    aggregates = {
        "seen": timeline.sum_before("copies"),
        "last": timeline.max_before(purchase_ms),
        "next": timeline.min_after(purchase_ms),
    }
    expected = hits.select(
        "*",
        F.sum("copies").over(window) - F.col("copies"),
        F.max(purchase_ms).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(purchase_ms).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(
        timeline.with_running_aggregates(hits, SESSION, HIT_ORDER, aggregates), expected
    )


def test_salted_join_matches_unsalted_join(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(relational, "BUSY_ROWS", 0)
    monkeypatch.setattr(relational, "BUSIEST_KEYS", 20)
    events = read_events(spark, messy_dir).select(SESSION, TIME).repartition(5)
    sessions = events.filter(F.col(TIME) > 0).groupBy(SESSION)
    session_stats = sessions.agg(
        F.count("*").alias("rows"), F.max(TIME).alias("last_ms")
    )
    expected = relational.join_null_safe(events, session_stats, [SESSION], "left").drop(
        "rows"
    )
    assert_same_rows(relational.join_salted(events, session_stats, [SESSION]), expected)


def test_expand_duplicates_assigns_each_copy_a_unique_index(spark):
    counts = spark.sql(
        "VALUES ('none', 0L), ('one', 1L), ('many', 250001L) AS rows(name, copies)"
    )
    summary = (
        timeline.expand_duplicates(counts)
        .groupBy("name")
        .agg(F.count("*"), F.count_distinct("copy"), F.max("copy"))
    )
    assert_same_rows(summary, [("one", 1, 1, 0), ("many", 250_001, 250_001, 250_000)])


def earliest_match(hits: list[tuple], sequence: tuple[str, ...]) -> list[int | None]:
    remaining = iter(hits)
    return [
        next((ts for ts, _, s in remaining if s == step), None) for step in sequence
    ]


def test_pruning_long_journeys_preserves_earliest_matches(frame):
    rng = random.Random(1)
    times = [
        rng.randrange(100) * DAY_MS + rng.randrange(2 * HOUR_MS) for _ in range(1500)
    ]
    rows = [
        event(
            rng.choice(times),
            rng.randrange(3),
            step=rng.choices("abcd", [300, 100, 5, 1])[0],
        )
        for _ in range(6000)
    ]
    rows += [event(5, 3, step="a")] * 500 + walk(4, *"abc")
    unpruned = build_timelines(rows, SESSION)

    pruned = dict(
        build_journeys(step_hits(frame(rows)), SESSION, depth=4, short=10).collect()
    )

    assert pruned.keys() == unpruned.keys() and max(map(len, pruned.values())) < 70
    for session, sequence in itertools.product(
        unpruned, itertools.product("abcd", repeat=4)
    ):
        expected = earliest_match(unpruned[session], sequence)
        assert earliest_match(pruned[session], sequence) == expected


@pytest.mark.parametrize("count", [2, 10])
def test_top_routes_ranks_long_and_short_routes_consistently(frame, count):
    routes = ["abab", "aabbab", "abab", "b", "b", "a", "baba", "abcabc"]
    rows = [
        row for session, route in enumerate(routes) for row in walk(session, *route)
    ]
    ranking = [("abab", 3), ("b", 2), ("a", 1), ("baba", 1), ("abcabc", 1)][:count]
    assert_same_rows(
        paths.top_routes(frame(rows), count, short=2),
        [
            (rank, list(route), n, n / 8)
            for rank, (route, n) in enumerate(ranking, start=1)
        ],
    )


def test_calendar_fields_use_utc_and_handle_extreme_or_null_timestamps(frame):
    df = frame([event(ts) for ts in (-1, "2021-01-01", "2024-12-30", 2**63 - 1, None)])
    fields = (
        dates.utc_date,
        dates.week_start,
        dates.calendar_year,
        dates.iso_year,
        dates.iso_week,
    )
    assert df.select(*(field() for field in fields)).collect() == [
        (date(1969, 12, 31), date(1969, 12, 29), 1969, 1970, 1),
        (date(2021, 1, 1), date(2020, 12, 28), 2021, 2020, 53),
        (date(2024, 12, 30), date(2024, 12, 30), 2024, 2025, 1),
        (None,) * 5,
        (None,) * 5,
    ]
