"""Test identity stitching and Markov chains on graph topologies that random data does not cover."""

import numpy as np
import pytest

from footfall.operators import chains, identity, markov
from footfall.sources.scratch import materialize
from tests.builders import event, walk
from tests.comparison import assert_same_rows


def test_long_chain_and_hub_each_resolve_to_one_person(frame):
    chain = [
        event(0, 1, f"c{n + offset:03}", f"a{n}")
        for n in range(300)
        for offset in (0, 1)
    ]
    hub = [
        event(0, 1, device, f"b{n}")
        for n in range(300)
        for device in ("kiosk", f"own{n}")
    ]
    # Neither a device ID that equals an account ID nor a shared blank account links devices.
    isolated = [
        event(0, 1, "a1"),
        event(0, 1, "x", ""),
        event(0, 1, "y", ""),
        event(0, 1, "", "a1"),
    ]
    devices = identity.stitch_identities(frame(chain + hub + isolated))
    people = devices.groupBy("person_id", "device_count", "account_count").count()
    singletons = [(device, 1, 0, 1) for device in ("a1", "x", "y")]
    assert_same_rows(
        people, [("c000", 301, 300, 301), ("kiosk", 301, 300, 301), *singletons]
    )


def test_markov_chain_handles_long_paths_and_returns_exact_zeros(frame):
    rows = [
        *[event(-1, 1, step="stuck")] * 5000,
        *walk(1, "purchase"),
        *walk(2, "a", "b", "a"),
    ]
    by_step = {
        row.step: row[2:]
        for row in markov.purchase_probabilities(frame(rows)).collect()
    }
    assert by_step["stuck"] == pytest.approx((1, 5000))
    assert by_step["a"] == (0, pytest.approx(3))


def test_non_converting_source_has_no_removal_effect(frame):
    rows = [
        event(0, 1, "buyer", source="ad", step="purchase"),
        event(0, 2, "idler", source="blog"),
    ]
    assert sorted(markov.removal_effects(frame(rows)).collect()) == [
        ("ad", 1, 1),
        ("blog", 1, 0),
    ]
    assert markov.removal_effects(frame(rows[1:])).collect() == [("blog", 1, None)]


def solve(spark, transitions: list[tuple], **options: int):
    chain = spark.createDataFrame(
        transitions, "state string, next_state string, buys boolean, share double"
    )
    return chains.solve_absorbing_chain(materialize(chain), **options)


@pytest.mark.parametrize("group_size", [12, 500])
def test_state_elimination_matches_matrix_inverse_for_any_group_size(spark, group_size):
    rng, n = np.random.default_rng(0), 40
    probs = rng.random((n, n + 2)) * (rng.random((n, n + 2)) < 0.05)
    probs[:, -1], probs[::9, -2] = 0.1, 0.3
    probs /= probs.sum(axis=1, keepdims=True)
    states = ["", "start", "buy", *map(str, range(3, n)), None, None]
    transitions = [
        (states[i], states[j], bool(j == n), float(probs[i, j]))
        for i, j in np.argwhere(probs)
    ]
    transitions += [(None, state, False, 0.25) for state in states[:4]]

    visits = sum(np.linalg.matrix_power(probs[:, :n], length) for length in range(800))
    hit_probs = visits[:4].mean(axis=0) / visits.diagonal()
    expected = zip(
        states,
        *np.array([visits @ probs[:, n], visits.sum(axis=1), hit_probs]).tolist(),
    )
    assert_same_rows(solve(spark, transitions, group_size=group_size), list(expected))


def test_symmetric_random_walk_over_thousands_of_states(spark):
    # Gambler's ruin: from state k, P(reaching n) is k / n and the mean duration is k (n - k) steps.
    n = 6000
    edges = [(None, "1", False, 1.0)]
    for k in range(1, n):
        edges += [
            (str(k), str(j) if 0 < j < n else None, j == n, 0.5) for j in (k - 1, k + 1)
        ]
    rows = solve(spark, edges).collect()
    k, *actual = np.array(rows, float).T
    assert len(rows) == n - 1
    assert np.allclose(actual, [k / n, k * (n - k), 1 / k], rtol=1e-8, atol=0)
