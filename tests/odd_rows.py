"""Small edge-case tables: nulls, duplicates, ties, boundary values, cycles and malformed bodies.

All data is synthetic, and the malformed bodies are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tests.support import message

# Timestamps cluster around the period boundaries used by the built-in jobs.
BASE_TIMESTAMPS = [
    datetime(*day, tzinfo=UTC)
    for day in ((2023, 12, 31), (2024, 1, 11), (2024, 1, 21), (2024, 1, 30))
]
OFFSETS_US = [
    0,
    0,
    1,
    -1,
    1_000_000,
    1_000_001,
    2_000_000,
    3_000_000,
    6_000_000,
    9_000_001,
    30_000_000,
    600_000_000,
]
DESTINATIONS = [
    "queue://orders",
    "queue://Orders",
    "queue://payments",
    "queue://accounts.changes",
    "queue://exports",
    "queue://invoices",
    "queue://quotes.request",
    "queue://büro/a=b%20c {x}",
    "topic://orders",
    "topic://invoices.relay",
    "topic://telemetry.north",
    "temp-queue://ID:1",
]
TEXTS = [
    None,
    "",
    " ",
    "null",
    "a,b",
    "[x]",
    'say "hi"',
    "two\nlines",
    "é🛰",
    "testingFail",
]
CLIENT_IDS = [None, "", "a", "A", "b"]
JMS_TYPES = [None, "", "t", "T", "t "]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every table in a data directory."""
    rng = random.Random(seed)
    messages = _messages(rng)
    ids = [row["message_id"] for row in messages] + ["ID:unknown:1"]
    return {
        "messages": _with_duplicates(rng, messages),
        "acks": _with_duplicates(
            rng,
            [
                (rng.choice(ids), rng.choice(CLIENT_IDS), _random_timestamp(rng))
                for _ in range(400)
            ],
        ),
        "rollbacks": _with_duplicates(
            rng, [_random_rollback_row(rng, ids[::25]) for _ in range(200)]
        ),
        "subscriptions": [_session(rng, i) for i in range(40)],
        "destinations": [
            (
                name,
                rng.choice([None, 0, 24, 240, 480]),
                rng.choice([None, 0, 1000, 2**62]),
            )
            for name in [*DESTINATIONS[1:], "queue://unused"]
        ],
        "routes": [_random_route_row(rng, i) for i in range(30)],
        "sink_rows": [
            row for call_id in range(60) for row in _random_sink_call_rows(rng, call_id)
        ],
        "accounts": [
            (i, rng.choice(TEXTS), rng.choice(TEXTS), rng.randrange(6))
            for i in range(-1, 6)
        ],
        "outbox": [_random_outbox_row(rng, i) for i in range(-2, 80)],
        "events": _with_duplicates(
            rng,
            [
                (
                    rng.randrange(-3, 30),
                    rng.choice([None, -5, 0]),
                    rng.choice(JMS_TYPES),
                    _random_json_body(rng, k=1),
                )
                for _ in range(80)
            ],
        ),
        "documents": [
            (i, text) for i, text in enumerate([*TEXTS, "long\r\n" * 20_000])
        ],
    }


def _messages(rng: random.Random) -> list[dict]:
    ids = [
        f"ID:{rng.choice(['p', 'P', 'p:1'])}:{sequence}"
        for sequence in rng.sample(range(2000), 700)
    ]
    ids += ["ID:p:007", "ID:p:7", "ID:p:" + "9" * 19, "no number", ":5", ""]
    rows: list[dict] = []
    for message_id in dict.fromkeys(ids):
        queue = rng.choice(DESTINATIONS)
        enqueued_at = _random_timestamp(rng)
        row = message(
            message_id,
            _body(rng, queue, rows),
            queue,
            correlation_id=rng.choice(
                [
                    None,
                    "",
                    "hot",
                    "hot",
                    "key",
                    message_id,
                    rng.choice(ids),
                    rng.choice(ids),
                ]
            ),
            jms_type=rng.choice(JMS_TYPES),
            body_kind=rng.choices(["text", "TEXT", "bytes"], [18, 1, 1])[0],
            sent_at=rng.choice(
                [
                    None,
                    enqueued_at,
                    enqueued_at - timedelta(minutes=10),
                    _random_timestamp(rng),
                ]
            ),
            enqueued_at=enqueued_at,
        )
        requests = [
            previous_row
            for previous_row in rows
            if previous_row["queue"] == "queue://quotes.request"
        ]
        if requests and rng.random() < 0.15:
            request = rng.choice(requests)
            row |= {
                "correlation_id": request["message_id"],
                "enqueued_at": _add_random_offset(rng, request["enqueued_at"]),
            }
        elif rows and rng.random() < 0.15:
            original = rng.choice(rows[-5:])
            row = original | {
                "message_id": message_id,
                "enqueued_at": _add_random_offset(rng, original["enqueued_at"]),
            }
        rows.append(row)
    for child, parent in zip(rows[:3], [*rows[1:3], rows[0]], strict=True):
        child["correlation_id"] = parent["message_id"]
    return rows


def _body(rng: random.Random, queue: str, previous_rows: list[dict]) -> str | None:
    line = {
        "sku": rng.choice(["K", "k", 5]),
        "qty": rng.choice([1, -2, "3"]),
        "unit_cents": 7,
    }
    invoices = [row for row in previous_rows if row["queue"] == "queue://invoices"]
    if rng.random() < 0.15:
        return rng.choice(TEXTS)
    if queue == "queue://orders":
        lines = rng.choice([[line, line, 4, None], [line], line, "[]"])
        return _random_json_body(
            rng,
            order_id=rng.randrange(12),
            account_id=rng.randrange(8),
            total_cents=10,
            currency="€",
            lines=lines,
        )
    if queue == "queue://payments":
        return _random_json_body(
            rng, order_id=rng.randrange(4, 40), paid_cents=rng.choice([5, 10])
        )
    if queue == "queue://accounts.changes":
        op = rng.choice(["upsert", "upsert", "delete", "Upsert"])
        return _random_json_body(
            rng,
            op=op,
            account_id=rng.randrange(8),
            version=rng.randrange(6),
            account_name=rng.choice(TEXTS),
            tier="x",
        )
    if queue == "queue://exports":
        key = rng.choice([rng.randrange(80), "007", -1, ""])
        amount = rng.choice(["0.50", "-3.00", "null", "1.5"])
        return (
            f"[{key},{rng.choice(['', 'null', 'x'])},{amount},{rng.choice(TEXTS[1:])}]"
            + rng.choice(["", "", "\n"])
        )
    if queue == "topic://invoices.relay" and invoices:
        fields = map(
            rng.choice(invoices).get,
            ("content", "correlation_id", "jms_type", "message_id", "queue"),
        )
        return (
            "[" + ",".join("null" if field is None else field for field in fields) + "]"
        )
    if queue == "topic://telemetry.north":
        devices = ["d", "D", "e", ""]
        values = ["1", "-0.5", "2.25", "1.", "1.234", " 1"]
        return f"{rng.choice(devices)},{rng.choice('vV')},{rng.choice(values)}"
    return rng.choice(TEXTS)


def _random_json_body(rng: random.Random, **fields: object) -> str | None:
    """Serialize the fields as JSON, occasionally with a wrongly typed field or a body that is not a valid object."""
    if rng.random() < 0.3:
        fields[rng.choice(list(fields))] = rng.choice(
            [None, "1", 1.0, True, 2**63, [1], {"a": 1}]
        )
    text = json.dumps(fields, indent=rng.choice([None, 2]))
    return rng.choices(
        [text, f" {text}\n", text[:-1], f"{text} x", f"[{text}]", None],
        [14, 2, 1, 1, 1, 1],
    )[0]


def _random_rollback_row(rng: random.Random, ids: list[str]) -> tuple:
    error = rng.choice([None, "", "at 12\nmore", "at 3", "At 4", "\nblank", "٣"])
    return rng.choice(ids), rng.choice(CLIENT_IDS), _random_timestamp(rng), error


def _session(rng: random.Random, session_id: int) -> tuple:
    topic = rng.choice(["topic://orders", "topic://telemetry.north", "topic://idle"])
    return (
        session_id,
        topic,
        rng.choice(CLIENT_IDS),
        _random_timestamp(rng),
        None if rng.random() < 0.1 else _random_timestamp(rng),
    )


def _random_route_row(rng: random.Random, route_id: int) -> tuple:
    source = rng.choice(
        [*DESTINATIONS[:3], "queue://hop", "topic://orders", "topic://sample_topic"]
    )
    to_topic = rng.choice([None, None, "", "orders"])
    to_queue = rng.choice([None, "hop", "orders"])
    return route_id, source, rng.choice(JMS_TYPES), to_topic, to_queue


def _random_sink_call_rows(rng: random.Random, call_id: int) -> list[tuple]:
    writer = rng.choice("wWx")
    batch_id = call_id // 6 + rng.randrange(-2, 2)
    completed = rng.random() < 0.6
    return [
        (writer, "shared", call_id, batch_id, completed, rng.choice(TEXTS[1:4]))
        for _ in range(rng.randrange(1, 7))
    ]


def _random_outbox_row(rng: random.Random, row_id: int) -> tuple:
    names = [None, "", " ", "x", "X", "prüf/eu 1"]
    return (
        row_id,
        rng.choice([None, -1, 2**62]),
        rng.choice(TEXTS),
        rng.choice([None, Decimal("0.50"), Decimal("-3.00"), Decimal("9999999999.99")]),
        rng.choice(
            [
                None,
                0.0,
                -0.0,
                12.0,
                1e-3,
                5e-4,
                1e7,
                2e23,
                1 / 3,
                float("nan"),
                float("inf"),
                float("-inf"),
            ]
        ),
        rng.choice([None, True, False]),
        rng.choice([None, date(2024, 2, 29), date(1969, 1, 1)]),
        rng.choice(
            [
                _random_timestamp(rng),
                datetime(1969, 12, 31, 23, 59, 59, 250_000, UTC),
                datetime(2024, 11, 3, 4, 0, 0, 0, UTC),
            ]
        ),
        rng.choice(TEXTS),
        rng.choice([None, [], [None], ["", "a, b", None]]),
        rng.choice([None, {"city": None, "zone": None}, {"city": "", "zone": -3}]),
        rng.choice([None, b"", b"\x00\xff"]),
        rng.choice(names),
        rng.choice(names),
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return _add_random_offset(rng, _add_random_offset(rng, rng.choice(BASE_TIMESTAMPS)))


def _add_random_offset(rng: random.Random, timestamp: datetime) -> datetime:
    return timestamp + timedelta(microseconds=rng.choice(OFFSETS_US))


def _with_duplicates(rng: random.Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(all_rows)
    return all_rows
