"""Brute-force reference implementations of queries that SQL cannot express, for small inputs."""

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq

from footfall.sources.dataset import table_path

START, BOUGHT, LEFT = object(), object(), object()


def read_rows(data_dir: str, table: str = "web_events") -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def period_starts(timestamp_ms: int) -> dict[str, date | None]:
    """Return the start date of the period containing the timestamp, for each grain."""
    day = date(1970, 1, 1) + timedelta(milliseconds=timestamp_ms)
    week_start = day - timedelta(day.weekday())
    return {"day": day, "week": week_start, "month": day.replace(day=1), "all": None}


def iter_string_params(event: dict, key: str) -> Iterator[tuple[int, str]]:
    """Yield (position, value) for event parameters with this key and a non-null string value."""
    for position, param in enumerate(event["event_params"] or []):
        if param and param["key"] == key and param["value"]:
            if (value := param["value"]["string_value"]) is not None:
                yield position, value


def build_timelines(
    events: list[dict], group_col: str, key: str = "step"
) -> dict[object, list[tuple]]:
    """Return sorted (timestamp, position, value) tuples for ``key``, grouped by ``group_col``."""
    timelines = defaultdict(list)
    for event in events:
        if event[group_col] is not None and event["event_timestamp"] is not None:
            for position, value in iter_string_params(event, key):
                timelines[event[group_col]].append(
                    (event["event_timestamp"], position, value)
                )
    return {group_id: sorted(entries) for group_id, entries in timelines.items()}


def step_paths(events: list[dict]) -> list[list[str]]:
    return [
        [step for *_, step in hits]
        for hits in build_timelines(events, "session_id").values()
    ]


def contains(path: list[str], sequence: tuple[str, ...]) -> bool:
    remaining = iter(path)
    return all(step in remaining for step in sequence)


def frequent_sequences(events: list[dict]) -> list[tuple]:
    path_counts = Counter(map(tuple, step_paths(events)))
    steps = set(itertools.chain(*path_counts))
    total = path_counts.total()
    rows, frequent = [], [()]
    for _ in range(5):
        support = {
            sequence: sum(
                n for path, n in path_counts.items() if contains(path, sequence)
            )
            for sequence in [(*prefix, step) for prefix in frequent for step in steps]
        }
        frequent = [
            sequence for sequence, n in support.items() if n >= 2 and 100 * n >= total
        ]
        rows += [
            (list(s), support[s], support[s] / total) for s in frequent if len(s) > 1
        ]
    return rows


def solve_chain(paths: list[list], removed_state: object = None) -> dict[object, tuple]:
    """Return each state's transition count, purchase probability and expected steps to absorption."""
    transition_counts = Counter(
        transition for path in paths for transition in itertools.pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    state_index = {state: i for i, state in enumerate(outgoing_counts)}
    coefficients = np.eye(len(state_index))
    rhs = np.array([[0.0, 1.0]] * len(state_index))
    for (from_state, to_state), count in transition_counts.items():
        if to_state is BOUGHT:
            rhs[state_index[from_state], 0] = count / outgoing_counts[from_state]
        elif to_state in state_index and to_state != removed_state:
            coefficients[state_index[from_state], state_index[to_state]] -= (
                count / outgoing_counts[from_state]
            )
    solution = (
        np.linalg.solve(coefficients, rhs).round(14).tolist() if state_index else []
    )
    return {
        state: (outgoing_counts[state], *solution[i])
        for state, i in state_index.items()
    }


def purchase_chances(events: list[dict]) -> list[tuple]:
    paths = [
        (
            [*path[: path.index("purchase")], BOUGHT]
            if "purchase" in path
            else [*path, LEFT]
        )
        for path in step_paths(events)
    ]
    return [(step, *metrics) for step, metrics in solve_chain(paths).items()]


def removal_effects(events: list[dict]) -> list[tuple]:
    hits = build_timelines(events, "user_pseudo_id")
    paths = []
    for device, touches in build_timelines(events, "user_pseudo_id", "source").items():
        purchase_times = [
            timestamp
            for timestamp, _, step in hits.get(device, [])
            if step == "purchase"
        ]
        sources = [
            source
            for timestamp, _, source in touches
            if not purchase_times or timestamp <= purchase_times[0]
        ]
        if sources:
            paths.append([START, *sources, BOUGHT if purchase_times else LEFT])
    state_metrics = solve_chain(paths)
    baseline_prob = state_metrics.pop(START)[1] if state_metrics else 0
    return [
        (
            source,
            n_touches,
            (
                1 - solve_chain(paths, source)[START][1] / baseline_prob
                if baseline_prob
                else None
            ),
        )
        for source, (n_touches, *_) in state_metrics.items()
    ]


def people(events: list[dict]) -> list[tuple]:
    components = {}
    for event in events:
        if event["user_pseudo_id"]:
            nodes = {
                (id_type, event[id_type])
                for id_type in ("user_pseudo_id", "user_id")
                if event[id_type]
            }
            merged = nodes.union(*(components.get(node, ()) for node in nodes))
            if any(len(components.get(node, ())) < len(merged) for node in nodes):
                components |= dict.fromkeys(merged, merged)
    rows = []
    for (id_type, device), component in components.items():
        if id_type == "user_pseudo_id":
            devices = [
                node_id for node_type, node_id in component if node_type == id_type
            ]
            rows.append(
                (device, min(devices), len(devices), len(component) - len(devices))
            )
    return rows


def person_conversion(events: list[dict]) -> list[tuple]:
    person_by_device = {device: person for device, person, *_ in people(events)}
    stitched_events = [
        event | {"person": person_by_device.get(event["user_pseudo_id"])}
        for event in events
    ]
    totals, drop_offs = Counter(), Counter()
    for hits in build_timelines(stitched_events, "person").values():
        for week, week_hits in itertools.groupby(
            hits, lambda hit: period_starts(hit[0])["week"]
        ):
            steps = [step for *_, step in week_hits]
            totals.update((week, step) for step in set(steps))
            drop_offs[week, steps[-1]] += 1
    return [
        (
            *key,
            n,
            drop_offs[key],
            math.floor((n - drop_offs[key]) / n * 100 * 100 + 0.5) / 100,
        )
        for key, n in totals.items()
    ]
