"""A small synthetic capture that covers every kind of edge-case row.

It contains nulls in every column, NaN and infinity, timestamps at the int64 and calendar
limits, tied timestamps and ids, non-ASCII ids, a large group of duplicate rows, late trades,
trade bursts that span midnight and deliberately malformed lines.
"""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.messages import MESSAGE_SCHEMA, CORRECTION_SCHEMA, WIRE_TYPES
from ticksieve.functions.times import MIN_EPOCH_MS, MAX_EPOCH_MS

# 2025-03-10 00:00:00 UTC
MIDNIGHT_MS = 1_741_564_800_000
HOUR_MS = 3_600_000

PAIRS = ["X:BTC-USD", "X:ETH-USD", "X:FLAT-USD", "X:ÄÖ-USD"]
BATCH_NUMBERS = (5, 6, 7)

SCHEMAS = {
    "trade_messages": MESSAGE_SCHEMA,
    "trade_lines": pa.schema(
        [("line_id", pa.int64()), ("batch_no", pa.int32()), ("raw_line", pa.string())]
    ),
    "backfill_messages": pa.schema(WIRE_TYPES),
    "trade_corrections": CORRECTION_SCHEMA,
    "pairs": pa.schema(
        [("pair", pa.string()), ("sector", pa.string()), ("price_band", pa.float64())]
    ),
    "exchanges": pa.schema(
        [
            ("exchange_id", pa.int64()),
            ("exchange_name", pa.string()),
            ("home_region", pa.string()),
        ]
    ),
}

_INVALID_VALUES = {
    "ev": [None, "", "xt", "XQ", " XT"],
    "pair": [None, "", "x:btc-usd"],
    "p": [None, 0.0, -1.5, math.nan, math.inf, -math.inf, 1.005, 9_000.0],
    "s": [None, 0.0, -2.0, math.nan, math.inf, 1e-9, 5_000.0],
    "t": [
        None,
        0,
        -1,
        -90_000,
        MIN_EPOCH_MS,
        MIN_EPOCH_MS - 1,
        MAX_EPOCH_MS + 1,
        -(2**63),
        2**63 - 1,
    ],
    "c": [None, [], [None], [1, 2], [2, 2, None, 7], [1, None]],
    "i": [None, "", " 7", "007", "-3", "9" * 18, "9" * 19, "12\n", "٣", "￿", "𝕋"],
    "x": [None, 99, -1],
    "r": [None, 0, MIN_EPOCH_MS, MAX_EPOCH_MS, -(2**63), 2**63 - 1],
}

_EDGE_CASE_LINES = [
    "",
    " \t ",
    "[]",
    "{}",
    "null",
    "42",
    '"text"',
    "link down",
    "[1, 2]",
    '[{"ev": "XT"}, 3]',
    '{"ev": "XT", "p": 1',
    "{'ev': 'XT'}",
    '{"ev": "XT", "p": "1.5", "s": 2, "t": 1741564800000}',
    '{"ev": "XT", "P": 1.5, "s": 2e0, "t": 1741564800000.5, "c": 3, "i": 77}',
    '{"ev": "XT", "p": 7, "s": 1, "t": 1741564800000, "x": 3000000000, "c": [1, "a"]}',
    '{"ev": "XT", "p": "+INF", "s": NaN, "t": 1741564800000}',
    '{"e\\u0076": "XT", "p": true, "meta": {"p": [1]}, "fresh": false}',
]


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    messages = _generate_messages(rng)
    return {
        "trade_messages": messages,
        "trade_lines": _generate_lines(messages),
        "backfill_messages": _generate_backfill(rng, messages),
        "trade_corrections": _generate_corrections(rng, messages),
        "pairs": [
            {"pair": PAIRS[0], "sector": "money", "price_band": 0.5},
            {"pair": PAIRS[1], "sector": None, "price_band": 1e-17},
            {"pair": PAIRS[2], "sector": "unknown", "price_band": math.nan},
            {"pair": PAIRS[3], "sector": "money", "price_band": None},
            {"pair": "X:IDLE-USD", "sector": "games", "price_band": 1.0},
        ],
        "exchanges": [
            {"exchange_id": 1, "exchange_name": "North"},
            {"exchange_id": 2, "exchange_name": "North"},
            {"exchange_id": 2**40, "exchange_name": "Süd"},
        ],
    }


def write(capture_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write ``rows_by_table`` as a Parquet capture. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
        pq.write_table(table, capture_dir / f"{name}.parquet", row_group_size=300)
    return str(capture_dir)


def _generate_messages(rng: random.Random) -> list[dict]:
    def make_trade(pair: str, t: int, **overrides) -> dict:
        price = (
            100.0
            if pair == PAIRS[2]
            else round(100 + 3 * math.sin(t / HOUR_MS) + rng.random(), 2)
        )
        batch_no = BATCH_NUMBERS[
            min(max((t - MIDNIGHT_MS + 10 * HOUR_MS) // (7 * HOUR_MS), 0), 2)
        ]
        return {
            "ev": "XT",
            "pair": pair,
            "p": price,
            "s": rng.choice([0.5, 1.0, 150.0, round(rng.uniform(0.001, 20), 3)]),
            "t": t,
            "c": rng.choice([[1], [2], [2, 4], [0]]),
            "i": str(rng.randrange(900)),
            "x": rng.choice([1, 1, 2, 3]),
            "r": t + rng.choice([0, 40, 40, 900, 130_000, -70_000]),
            "batch_no": batch_no if rng.random() < 0.9 else rng.choice(BATCH_NUMBERS),
            **overrides,
        }

    def random_time_ms() -> int:
        return (
            MIDNIGHT_MS
            + rng.randrange(-60, 60) * HOUR_MS // 6
            + rng.choice([0, 0, 1, 59_999, 60_000])
        )

    rows = [make_trade(rng.choice(PAIRS), random_time_ms()) for _ in range(1_200)]
    gaps_ms = [0, 0, 1, 400, 999, 1_000, 1_000, 1_000] * 4 + [1_001]
    t = MIDNIGHT_MS - 25_000
    for _ in range(120):
        t += rng.choice(gaps_ms)
        rows.append(make_trade(PAIRS[0], t, x=1))
    for key, values in _INVALID_VALUES.items():
        rows += [
            make_trade(**{"pair": PAIRS[0], "t": random_time_ms()}) | {key: v}
            for v in values * 3
        ]
    for scale in (1e-3, 10**3, 10**6):
        row = make_trade(PAIRS[1], random_time_ms())
        rows.append(row | {"t": int(row["t"] * scale)})
    for row in rng.sample(rows, 150):
        override = rng.choice(
            [{}, {"batch_no": 7}, {"r": None}, {"p": 101.0}, {"s": 3.0}]
        )
        rows.append(row | override)
    rows += [make_trade(PAIRS[0], MIDNIGHT_MS + HOUR_MS, i="copied", x=2)] * 700
    rng.shuffle(rows)
    return rows


def _generate_lines(messages: list[dict]) -> list[dict]:
    def to_json_line(row: dict) -> str:
        line = json.dumps({key: row[key] for key, _ in WIRE_TYPES}, ensure_ascii=False)
        return line.replace("NaN", '"NaN"').replace("Infinity", "1e999")

    lines = [(row["batch_no"], to_json_line(row)) for row in messages[30:]]
    lines.append(
        (BATCH_NUMBERS[1], "[" + ",".join(map(to_json_line, messages[:30])) + "]")
    )
    lines += [(BATCH_NUMBERS[n % 3], line) for n, line in enumerate(_EDGE_CASE_LINES)]
    return [
        {"line_id": line_id, "batch_no": batch_no, "raw_line": line}
        for line_id, (batch_no, line) in enumerate(lines)
    ]


def _generate_backfill(rng: random.Random, messages: list[dict]) -> list[dict]:
    overrides = [{}, {}, {"s": 7.0}, {"r": None}, {"p": None}]
    overrides += [{"i": "new1"}, {"i": "new2", "r": None}]
    return [
        row | rng.choice(overrides)
        for row in rng.sample(messages, 400)
        for _ in range(2)
    ]


def _generate_corrections(rng: random.Random, messages: list[dict]) -> list[dict]:
    invalid_rows = [
        row
        for row in messages
        if row["p"] is None or row["s"] == 0 or row["ev"] != "XT"
    ]
    amendments = [
        {},
        {"new_p": 99.5, "new_s": 2.0, "new_ev": "XT"},
        {"new_p": -1.0},
        {"new_p": math.nan},
        {"new_ev": "XQ"},
        {"new_t": MIDNIGHT_MS + 30 * HOUR_MS},
        {"new_t": 2**62},
    ]
    targets = (
        rng.choices(messages, k=250)
        + invalid_rows
        + [row for row in messages if row["t"] == -1]
    )
    return [
        {
            "correction_id": correction_id,
            "issued_at": rng.randrange(3),
            **{key: row[key] for key in ("x", "pair", "i")},
            "kind": rng.choice(["amend", "amend", "amend", "cancel", "AMEND", None]),
            **rng.choice(amendments),
        }
        for correction_id, row in enumerate(targets)
    ]
