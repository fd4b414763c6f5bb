"""Test that models beat their baselines on held-out data, with no leakage from after the cutoff."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from footfall.functions.dates import DAY_MS, MINUTE_MS, epoch_ms
from footfall.models import (
    anomalies,
    forecast,
    next_step,
    propensity,
    recommendations,
    segments,
)
from footfall.queries import predictions
from tests.builders import event, to_epoch_ms, walk
from tests.comparison import assert_same_rows, run_sql, to_tuples
from tests.plain_python import read_rows, iter_string_params, build_timelines

CUTOFF = epoch_ms(predictions.CUTOFF)
WEEK_MS = 7 * DAY_MS


def group_dated_events(events: list[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in events:
        if row[key] is not None and row["event_timestamp"] is not None:
            groups[row[key]].append(row)
    return groups


def buys(row: dict) -> bool:
    return any(step == "purchase" for _, step in iter_string_params(row, "step"))


def products_by_device(data_dir: str) -> tuple[set, dict, dict]:
    """Return the catalog and each device's catalog purchases before and after the cutoff."""
    catalog = {row["product"] for row in read_rows(data_dir, "product_catalog")}
    query = """
        SELECT user_pseudo_id, event_timestamp, param.value.string_value
        FROM (SELECT *, unnest(event_params) AS param FROM web_events)
        WHERE param.key = 'product' AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
    """
    purchased = defaultdict(set)
    holdout = defaultdict(set)
    for device, ts, product in to_tuples(run_sql(query, data_dir)):
        if product in catalog:
            (purchased if ts < CUTOFF else holdout)[device].add(product)
    return catalog, purchased, holdout


class TestPropensity:
    def test_scores_exactly_the_holdout_sessions(self, spark, data_dir):
        expected = [
            (session, start, any(map(buys, rows)))
            for session, rows in group_dated_events(
                read_rows(data_dir), "session_id"
            ).items()
            if (start := min(row["event_timestamp"] for row in rows)) >= CUTOFF
        ]
        scores = predictions.purchase_propensity(spark, data_dir).collect()
        assert_same_rows([row[:3] for row in scores], expected)
        assert all(0 < row.probability < 1 for row in scores)

    def test_beats_base_rate_and_reports_metrics(self, spark, shop_dir, warehouse):
        data_dir = shop_dir("sf0.01")
        scores = predictions.purchase_propensity(
            spark, data_dir, warehouse.root
        ).toPandas()
        n_pos = scores.purchased.sum()
        n_neg = (~scores.purchased).sum()
        auc = (
            scores.probability.rank()[scores.purchased].mean() - (n_pos + 1) / 2
        ) / n_neg
        loss = -np.log(
            scores.probability.where(scores.purchased, 1 - scores.probability)
        ).mean()
        report = warehouse.read("propensity_quality").first()
        assert auc >= 0.62 and loss < report.baseline_log_loss
        assert report[:3] == pytest.approx((len(scores), auc, loss), abs=1e-3)

    def test_predicts_one_half_without_training_data(self, frame, warehouse):
        events = frame([event(CUTOFF, source="search", step="purchase")])
        [row] = propensity.predict_purchases(events, CUTOFF, warehouse).collect()
        assert row.probability == 0.5

    def test_training_examples_have_no_feature_or_label_leakage(self, frame):
        rows = [event(CUTOFF - 9, step="a"), event(CUTOFF - 1, source="x")]
        rows.append(event(CUTOFF, step="purchase"))
        examples = propensity.build_training_examples(
            propensity.build_session_features(frame(rows)), CUTOFF
        )
        [example] = examples.where("step IS NOT NULL").collect()
        assert (example.step, example.source, example.label) == ("a", None, 0)


class TestNextStep:
    def test_scores_exactly_the_holdout_hits(self, spark, data_dir):
        expected, seen_steps = [], {None}
        for session, hits in build_timelines(read_rows(data_dir), "session_id").items():
            next_steps = [step for *_, step in hits[1:]] + [None]
            for index, (ts, _, step) in enumerate(hits):
                if ts >= CUTOFF:
                    expected.append((session, index + 1, step, next_steps[index]))
                else:
                    seen_steps.add(step)
        scores = predictions.next_step_prediction(spark, data_dir).collect()
        assert_same_rows([row[:4] for row in scores], expected)
        assert all(
            row.predicted_next in seen_steps and 0 <= row.probability <= 1
            for row in scores
        )

    def test_beats_always_exit_baseline(self, spark, shop_dir):
        scores = predictions.next_step_prediction(spark, shop_dir("sf0.01")).collect()
        accuracy = np.mean([row.predicted_next == row.actual_next for row in scores])
        assert accuracy >= np.mean([row.actual_next is None for row in scores]) + 0.04

    def test_uses_previous_step_and_excludes_transitions_across_cutoff(
        self, frame, warehouse
    ):
        train = [
            row for n in range(60) for row in walk(n, *("axb" if n % 2 else "cxd"))
        ]
        train += walk(100, "c") + walk(101, "z")
        test = [event(CUTOFF, 100, step="x"), event(CUTOFF, 101, step=["y", "z"])]
        scores = next_step.predict_next_steps(
            frame(train + test), CUTOFF, warehouse
        ).collect()
        assert {row.step: row.predicted_next for row in scores} == {
            "x": "d",
            "y": None,
            "z": None,
        }


class TestSegments:
    def test_counts_activity_per_device(self, spark, data_dir):
        expected = [
            (
                device,
                len({row["session_id"] for row in rows} - {None}),
                len(rows),
                len({row["event_timestamp"] // DAY_MS for row in rows}),
                sum(map(buys, rows)),
            )
            for device, rows in group_dated_events(
                read_rows(data_dir), "user_pseudo_id"
            ).items()
        ]
        devices = predictions.visitor_segments(spark, data_dir).collect()
        assert_same_rows([row[:5] for row in devices], expected)
        assert len({row[1:] for row in devices}) == len({row[1:5] for row in devices})

    def test_finds_four_compact_clusters(self, spark, shop_dir, warehouse):
        devices = predictions.visitor_segments(
            spark, shop_dir("sf0.01"), warehouse.root
        ).toPandas()
        log_counts = np.log1p(devices[list(segments.COUNT_COLUMNS)])
        features = (log_counts - log_counts.mean()) / log_counts.std(ddof=0)
        centroids = features.groupby(devices.segment).mean()
        distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assert list(centroids.index) == [0, 1, 2, 3]
        assert distances[devices.index, devices.segment].sum() <= 0.4 * features.size
        assert (distances.argmin(axis=1) == devices.segment).mean() >= 0.95
        stored = [
            row.centre for row in sorted(warehouse.read("segment_centres").collect())
        ]
        assert np.allclose(stored, centroids, atol=0.05)

    def test_identical_devices_share_one_segment(self, frame, warehouse):
        events = frame([event(0, device=name) for name in "abc"])
        assert {
            row.segment for row in segments.segment_devices(events, warehouse).collect()
        } == {0}


class TestForecast:
    def test_reports_actual_and_baseline_for_the_whole_catalog(self, spark, data_dir):
        units = Counter(
            (product, (row["event_timestamp"] - to_epoch_ms("2024-11-04")) // WEEK_MS)
            for row in read_rows(data_dir)
            if row["event_timestamp"] is not None
            for _, product in iter_string_params(row, "product")
        )
        products = [row["product"] for row in read_rows(data_dir, "product_catalog")]
        baselines = {
            name: sum(units[name, week] for week in range(-8, 0)) / 8
            for name in products
        }
        expected = [
            (name, date(2024, 11, 4 + 7 * week), units[name, week], baseline)
            for name, baseline in baselines.items()
            for week in range(4)
        ]
        rows = predictions.purchase_forecast(spark, data_dir).collect()
        assert_same_rows([row[:4] for row in rows], expected)
        assert all(0 <= row.forecast < math.inf for row in rows)

    def test_error_is_within_tolerance_of_baseline(self, spark, shop_dir):
        rows = predictions.purchase_forecast(spark, shop_dir("sf0.1")).toPandas()
        error = rows[["forecast", "baseline"]].sub(rows.actual, axis=0).abs().sum()
        assert rows.actual.sum() >= 500 and error.forecast <= 1.2 * error.baseline

    def test_follows_trend_and_ignores_post_cutoff_data(self, frame):
        start = to_epoch_ms("2024-11-04")
        uptrend = [
            event(start + n * WEEK_MS, product=["A"] * (40 + n)) for n in range(-30, 0)
        ]
        catalog = frame([{"product": "A"}], "product_catalog")
        events = frame([*uptrend, event(start, product=["A"] * 1000)])
        for row in forecast.forecast_units(
            events, catalog, date(2024, 11, 4)
        ).collect():
            assert row.baseline < row.forecast < 40


class TestRecommendations:
    def test_recommends_three_unpurchased_products_in_score_order(
        self, spark, data_dir
    ):
        catalog, purchased, _ = products_by_device(data_dir)
        recs = defaultdict(list)
        for row in sorted(
            predictions.product_recommendations(spark, data_dir).collect()
        ):
            recs[row.user_pseudo_id].append(row)
        assert recs.keys() <= purchased.keys()
        for device, products in purchased.items():
            rows, expected_count = recs[device], min(3, len(catalog - products))
            assert [row.pick_no for row in rows] == list(range(1, expected_count + 1))
            assert (
                len({row.product for row in rows} & (catalog - products))
                == expected_count
            )
            assert rows == sorted(rows, key=lambda row: (-row.score, row.product))

    def test_beats_popularity_baseline(self, spark, shop_dir):
        catalog, purchased, holdout = products_by_device(shop_dir("sf0.1"))
        buyer_counts = Counter(
            product for products in purchased.values() for product in products
        )
        ranking = sorted(catalog, key=lambda product: (-buyer_counts[product], product))
        baseline_hits = sum(
            not holdout[device].isdisjoint(
                [name for name in ranking if name not in products][:3]
            )
            for device, products in purchased.items()
        )
        recs = predictions.product_recommendations(spark, shop_dir("sf0.1")).collect()
        assert (
            len({row[0] for row in recs if row.product in holdout[row[0]]})
            > baseline_hits
        )

    def test_uses_co_purchases_and_ignores_post_cutoff_data(self, frame, warehouse):
        baskets = ["AB"] * 20 + ["C"] * 30 + ["A", "ABCD"]
        train = [
            event(0, device=f"{b}{n}", product=list(b)) for n, b in enumerate(baskets)
        ]
        test = [event(CUTOFF, device=f"new{n}", product=["A", "D"]) for n in range(500)]
        catalog = frame(
            [{"product": name, "category": name} for name in "ABCD"], "product_catalog"
        )
        recs = recommendations.recommend_products(
            frame(train + test), catalog, CUTOFF, warehouse
        )
        actual = recs.where("user_pseudo_id IN ('A50', 'ABCD51')").drop("score")
        assert_same_rows(actual, [("A50", 1, "B"), ("A50", 2, "C"), ("A50", 3, "D")])


class TestUnusualSessions:
    def test_ranks_by_score(self, spark, data_dir):
        rows = predictions.unusual_sessions(spark, data_dir).collect()
        assert len(rows) >= 0.01 * len(
            group_dated_events(read_rows(data_dir), "session_id")
        )
        for row in rows:
            assert row.anomaly_rank == 1 + sum(
                r.anomaly_score > row.anomaly_score for r in rows
            )

    def test_detects_injected_anomalies_and_reports_reasons(
        self, shop_dir, frame, warehouse
    ):
        crawler = [event(CUTOFF + 100 * n, -1, page="/") for n in range(400)]
        error = {"event_name": "script_error"}
        error_events = [
            event(CUTOFF + 80 * MINUTE_MS * n, -2, page="/") | error for n in range(12)
        ]
        events = frame(read_rows(shop_dir("sf0.01")) + crawler + error_events)
        ranked = anomalies.rank_anomalous_sessions(events, warehouse).collect()
        reasons = {
            row.session_id: row.reason for row in ranked if row.anomaly_rank <= 50
        }
        assert reasons[-1] in ("events_per_minute", "event_count")
        assert reasons[-2] == "script_errors"
        assert len(reasons) < 100

    def test_ranks_many_bots_first_and_counts_null_timestamps_as_invalid(
        self, frame, warehouse
    ):
        humans = [
            event(MINUTE_MS * n, s, page="/")
            for s in range(950)
            for n in range(1 + s % 3)
        ]
        bots = [
            event(100 * n, -bot, page="/")
            for bot in range(1, 51)
            for n in range(8 * bot)
        ]
        undated = [event(None, 1000, page="/")] * 2
        ranked = anomalies.rank_anomalous_sessions(
            frame(humans + bots + undated), warehouse
        )
        top = {
            row.session_id: row.reason
            for row in ranked.where("anomaly_rank <= 51").collect()
        }
        assert top.keys() == {*range(-50, 0), 1000} and top[1000] == "faulty_events"
        assert ranked.count() == 1001
