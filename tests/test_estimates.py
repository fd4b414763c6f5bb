"""Tests that approximate queries match exact results within their error bounds."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from footfall.operators import conversion, sketches
from footfall.queries import estimates
from tests.builders import event, walk
from tests.comparison import assert_same_rows
from tests.plain_python import (
    period_starts,
    read_rows,
    step_paths,
    iter_string_params,
    build_timelines,
)


@pytest.fixture(scope="module")
def events(data_dir):
    return read_rows(data_dir)


def hits_by_period(events: list[dict]) -> dict[tuple, list[tuple]]:
    """Return the (device, day) of each hit, grouped by (grain, period start, step)."""
    grouped_hits = defaultdict(list)
    for device, hits in build_timelines(events, "user_pseudo_id").items():
        for timestamp, _, step in hits:
            starts = period_starts(timestamp)
            for grain in ("week", "month", "all"):
                grouped_hits[grain, starts[grain], step].append((device, starts["day"]))
    return grouped_hits


def test_weekly_users(spark, data_dir, events):
    exact = {
        key[1:]: hits
        for key, hits in hits_by_period(events).items()
        if key[0] == "week"
    }
    for week, step, hit_count, users in estimates.approx_step_users(
        spark, data_dir
    ).collect():
        hits = exact.pop((week, step))
        assert hit_count == len(hits)
        assert users == pytest.approx(len(dict(hits)), rel=0.05, abs=3)
    assert not exact


def test_user_rollup(spark, data_dir, events):
    exact = hits_by_period(events)
    for *key, active_days, users in estimates.user_summary_rollup(
        spark, data_dir
    ).collect():
        hits = exact.pop(tuple(key))
        assert active_days == len({day for _, day in hits})
        assert users == pytest.approx(len(dict(hits)), rel=0.05, abs=3)
    assert not exact


def test_overlap(spark, data_dir, events):
    users_by_step = defaultdict(set)
    for row in events:
        for _, step in (
            iter_string_params(row, "step") if row["user_pseudo_id"] is not None else ()
        ):
            users_by_step[step].add(row["user_pseudo_id"])
    rows = sorted(estimates.approx_step_overlap(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(
        itertools.combinations(sorted(users_by_step), 2)
    )
    for a, b, approx_union, approx_intersection in rows:
        exact_union = len(users_by_step[a] | users_by_step[b])
        assert approx_union == pytest.approx(exact_union, rel=0.05, abs=3)
        assert approx_intersection == pytest.approx(
            len(users_by_step[a] & users_by_step[b]), abs=max(3, 0.08 * exact_union)
        )
        assert 0 <= approx_intersection <= approx_union


def test_sketches_stay_accurate_when_cardinality_exceeds_sketch_size(spark, frame):
    def make_step_events(step: str, ids: range):
        id_expr = f"explode(sequence({ids.start}, {ids.stop - 1})) AS id"
        df = frame([event(0, step=step)]).selectExpr("*", id_expr)
        return df.withColumn("user_pseudo_id", df["id"].cast("string"))

    events_df = make_step_events("a", range(200_000)).union(
        make_step_events("b", range(150_000, 250_000))
    )
    users = {
        row.step: row.users for row in sketches.weekly_step_users(events_df).collect()
    }
    assert users == pytest.approx({"a": 200_000, "b": 100_000}, rel=0.05)
    assert sketches.step_overlap(events_df).first()[2:] == pytest.approx(
        (250_000, 50_000), rel=0.05
    )


def test_dwell_quantiles(spark, data_dir, events):
    exact = defaultdict(list)
    for hits in build_timelines(events, "session_id").values():
        for (timestamp, _, step), (next_timestamp, *_) in itertools.pairwise(hits):
            exact[period_starts(timestamp)["month"], step].append(
                next_timestamp - timestamp
            )
    for month, step, n, *quantiles in estimates.approx_step_dwell_quantiles(
        spark, data_dir
    ).collect():
        dwell_times = sorted(exact.pop((month, step)))
        assert n == len(dwell_times) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n))
            assert dwell_times[min_rank - 1] <= value <= dwell_times[max_rank - 1]
    assert not exact


def test_frequent_values(spark, data_dir, events):
    keys = {
        param["key"] for row in events for param in row["event_params"] or [] if param
    } - {None}
    exact = Counter(
        (key, value)
        for row in events
        for key in keys
        for _, value in iter_string_params(row, key)
    )
    totals = Counter(key for key, _ in exact.elements())
    frequent_df = estimates.approx_frequent_values(spark, data_dir)
    for key, value, occurrences, total in frequent_df.collect():
        count = exact.pop((key, value))
        assert total == totals[key] and count >= 0.005 * total
        assert abs(occurrences - count) <= 0.005 * total
    assert all(count < 0.01 * totals[key] for (key, _), count in exact.items())


def test_finds_frequent_value_among_many_rare_values(frame):
    pages = [f"/{n}" if n % 100 else "/home" for n in range(50_000)]
    events_df = frame(
        [event(0, page=pages[start : start + 50]) for start in range(0, len(pages), 50)]
    )
    [(_, page, occurrences, total)] = sketches.frequent_values(
        events_df.repartition(7)
    ).collect()
    assert (page, total) == ("/home", 50_000) and occurrences == pytest.approx(
        500, abs=250
    )


def test_sample_fraction_is_about_ten_percent(spark, data_dir, events):
    totals = Counter(step for path in step_paths(events) for step in set(path))
    drop_offs = Counter(path[-1] for path in step_paths(events))
    sample = {
        row.step: row[1:3]
        for row in estimates.sampled_conversion(spark, data_dir).collect()
    }
    for step in totals:
        sample_total, sample_drop_offs = sample.get(step, (0, 0))
        exact_counts = (totals[step], drop_offs[step], totals[step] - drop_offs[step])
        for sampled, n in zip(
            (sample_total, sample_drop_offs, sample_total - sample_drop_offs),
            exact_counts,
            strict=True,
        ):
            assert abs(sampled - n / 10) <= 3 + 1.5 * math.sqrt(n)


def test_samples_whole_sessions_regardless_of_row_order(frame):
    rows = [
        row for session in range(300) for row in walk(session, f"own-{session}", "end")
    ]
    sample = conversion.sampled_conversion(frame(rows)).collect()
    assert ("end", len(sample) - 1, len(sample) - 1, 0.0) in sample
    assert_same_rows(
        conversion.sampled_conversion(frame(rows[::-1]).repartition(3)), sample
    )
    assert set(conversion.sampled_conversion(frame(rows), seed=1).collect()) != set(
        sample
    )
