"""Generate a small random shop dataset with a high density of edge cases.

Timestamps tie and fall exactly on the boundaries of hours, weeks, years and every query window.
Every column and nesting level of the parameter list has nulls, some sessions have no timestamps,
and rows are duplicated. One session and device has a third of all events, enough to count as a
hot key. All data, including the malformed text, is synthetic.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from footfall.functions.dates import DAY_MS, HOUR_MS, MINUTE_MS
from footfall.schema import NAMED_STEPS
from tests.builders import delivery_rows, event, to_epoch_ms, param

_DAYS = [
    "1970-01-01",
    "2020-01-01",
    "2021-01-01",
    "2021-01-04",
    "2023-01-01",
    "2023-12-31",
    "2024-01-01",
    "2024-01-08",
    "2024-01-15",
    "2024-02-26",
    "2024-03-04",
    "2024-09-24",
    "2024-10-01",
    "2024-11-04",
    "2024-12-30",
    "2025-01-01",
    "2025-01-16",
    "2030-01-01",
]
_OFFSETS = [
    0,
    0,
    MINUTE_MS,
    30 * MINUTE_MS,
    HOUR_MS,
    6 * HOUR_MS,
    7 * DAY_MS,
    30 * DAY_MS,
]
_STEPS = [
    *NAMED_STEPS * 4,
    "what's-new",
    "Landing",
    "",
    "a>b",
    "確認",
    "Ａ",
    "\U0001f600",
]
_PRODUCTS = ["A", "B", "C", "D", "E", "AB", "", 'say "hi",\nthen\\go']
_VALUES = {
    "step": _STEPS,
    "product": _PRODUCTS,
    "amount": [
        0,
        1,
        250,
        999,
        -40,
        2**31 - 1,
        -(2**31),
        "12",
        "-7",
        "12\n",
        "1234567890",
    ],
    "currency": ["USD", "USD", "EUR", "GBP", "usd", "EUR\n", ""],
    "source": ["search", "direct", "social", "purchase", ""],
    "device_type": ["mobile", "desktop"],
    "page": ["/", "/shop"],
    "engagement_ms": [5, 900],
    "Step": ["landing"],
    None: ["stray"],
}
_KEYS = [*_VALUES, *["step"] * 6, "product", "amount", "source"]
_NUMERIC_STRINGS = [
    "12",
    " 12 ",
    "+007",
    "-0",
    "0" * 30 + "5",
    str(2**63 - 1),
    str(-(2**63)),
    str(2**63),
    None,
    "",
    " ",
    "\t12",
    "12\n",
    "1,000",
    "1.0",
    "1e3",
    "1 2",
    "+",
    "١٢",
    "soon",
    "2024-01-01",
]
_DELIVERY_DAYS = {7: "2025-01-16", -2: "1969-01-01", 0: "2024-01-15", 3: "2024-10-01"}
_FUNNELS = {
    "main": [*NAMED_STEPS, "checkout"],
    "again": ["checkout", "checkout", "landing", "checkout"],
    "unused": ["landing", "gift-card", "purchase"],
    "single": ["確認"],
}


def generate_tables(seed: int = 0, size: int = 4000) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    events = _random_events(rng, size) + _burst_events()
    redelivered = [
        *_random_events(rng, 20),
        *rng.sample(events, 20),
        event("2024-01-15", 7, step="landing"),
    ]
    return {
        "web_events": events,
        "event_deliveries": [
            row
            for delivery_id, day in _DELIVERY_DAYS.items()
            for row in delivery_rows(
                delivery_id,
                _random_events(rng, size // 20) + rng.sample(redelivered, 25),
                day,
            )
        ],
        "raw_events": [_random_raw_event(rng) for _ in range(300)],
        "funnel_steps": [
            {"funnel": funnel, "step_no": 10 * index - 10, "step": step}
            for funnel, steps in _FUNNELS.items()
            for index, step in enumerate(steps)
        ],
        "product_catalog": [
            {"product": product, "category": category}
            for product, category in zip(
                [*"ABCDEZ", ""], [*"xxyy", None, "x", None], strict=True
            )
        ],
        "currency_rates": [_random_quote(rng) for _ in range(150)],
    }


def _random_events(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        session = 0 if rng.random() < 1 / 3 else rng.randrange(-3, 800)
        use_session_day = session != 0 and rng.random() < 0.9
        day = _DAYS[session % len(_DAYS)] if use_session_day else rng.choice(_DAYS)
        device = session % 240 if rng.random() < 0.95 else rng.randrange(240)
        row = {
            "event_timestamp": to_epoch_ms(day)
            + rng.choice(_OFFSETS)
            + rng.choice([0, 0, 0, 0, 1, -1]),
            "event_name": rng.choice(["funnel_step", "purchase", ""]),
            "event_params": [
                _random_param(rng) for _ in range(rng.choice([0, 1, 1, 2, 3, 6]))
            ],
            "user_id": rng.choice([None] * 30 + ["", f"d{rng.randrange(100)}"]),
            "user_pseudo_id": "" if device == 1 else f"d{device}",
            "session_id": session,
        }
        row = {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }
        if session % 20 == 7:
            row["event_timestamp"] = None
        rows += [row] * rng.choice([1] * 15 + [2, 3, 7])
    rng.shuffle(rows)
    return rows


def _random_param(rng: random.Random) -> dict | None:
    key = rng.choice(_KEYS)
    if rng.random() < 0.9:
        return param(key, rng.choice(_VALUES[key]))
    mixed_type_param = {
        "key": key,
        "value": {"int_value": -3, "string_value": "purchase"},
    }
    return rng.choice(
        [None, {"key": key}, param(key, None), param(key, 4), mixed_type_param]
    )


def _burst_events() -> list[dict]:
    """Return two 30-event bursts across midnight, spanning just under and exactly one minute."""
    start = to_epoch_ms("2024-03-03 23:59:30")
    return [
        event(timestamp, 900, device, step="landing")
        for device, span_ms in [("fast", MINUTE_MS - 1), ("brisk", MINUTE_MS)]
        for timestamp in [start] * 16 + [start + span_ms] * 14
    ]


def _random_raw_event(rng: random.Random) -> dict:
    def make_raw_param() -> dict | None:
        int_value = rng.choice([None, 5, 5, 2**31 - 1, -(2**31), 2**31, -(2**31) - 1])
        value = {
            "string_value": rng.choice([None, "x"]),
            "int_value": int_value,
            "double_value": 1.5,
        }
        return rng.choice([None, {"key": "amount"}, {"key": "amount", "value": value}])

    return {
        "export_date": date(2024, 1, 1),
        "event_name": "purchase",
        "event_timestamp": rng.choice(_NUMERIC_STRINGS + ["1"] * 20),
        "session_id": rng.choice(_NUMERIC_STRINGS + ["1"] * 20),
        "user_pseudo_id": rng.choice([None, "d1"]),
        "user_id": rng.choice([None, -5, 2**62]),
        "event_params": rng.choice([None, [], [make_raw_param(), make_raw_param()]]),
        "tag_version": "1",
    }


def _random_quote(rng: random.Random) -> dict:
    rate_date = date.fromisoformat(rng.choice(_DAYS)) - timedelta(
        rng.choice([0, 0, 1, 7, 8])
    )
    return {
        "currency": rng.choice(["EUR", "EUR", "GBP", "USD"]),
        "rate_date": rate_date,
        "usd_rate": rng.choice([None, Decimal(rng.randrange(1, 10**12)).scaleb(-6)]),
        "published_at": datetime(2024, 1, rng.choice([1, 2]), tzinfo=UTC),
    }
