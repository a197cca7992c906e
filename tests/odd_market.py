"""Input tables for a small synthetic market with far more dirty data than a real feed."""

import json
import random
from datetime import timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from candlemill.schemas import MEASURES
from candlemill.sources.dataset import INPUT_SCHEMAS
from tests.building import INF, NAN, make_arrow_table, at

# The last two stock symbols sort differently by code point than by UTF-16 code unit.
MARKET_SYMBOLS = {
    "stocks": [
        *(f"S{n}" for n in range(9)),
        "HOT",
        "FLAT",
        "",
        "s0",
        "S0 ",
        "Ａ",
        "\U0001d400",
    ],
    "etfs": ["É", "É", 'Q"\\', "X" * 600],
    "indices": ["^ONE", "^FLAT"],
    "currencies": [
        "AAA=X",
        "AAAUSD=X",
        "BBBAAA=X",
        "BBBCCC=X",
        "CCCAAA=X",
        "DDDEEE=X",
        "AAA=X\n",
    ],
}
CRYPTO_SYMBOLS = {
    "crypto_currency": [*(f"C{n}-USD" for n in range(10)), "HOT", "FLAT", "X-INF"]
}

_EDGE_CASE_MEASURES = [None, NAN, INF, -INF, 0.0, -1.0, 999.0, 16_777_217.0]
_EDGE_CASE_CATEGORIES = ["", "Stocks", "etfs ", "etfs", "crypto_currency"]

# UTC minutes of day around midnight and the session open and close, in both DST and standard time.
_BOUNDARY_MINUTES = [
    0,
    1,
    809,
    810,
    811,
    869,
    870,
    871,
    875,
    880,
    1199,
    1200,
    1205,
    1259,
    1260,
    1439,
]

# Synthetic payloads, deliberately corrupted for the tests.
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"[1]",
    b"\xff\xfe",
    b'{"symbol": "S0"',
    b'{"symbol": 7}',
    b"busy",
]


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    # Sequence numbers start negative and grow in large steps to exercise all 64 bits.
    seqs = count(-(2**62), 2**48 + 12_345)
    market_bars = _generate_bars(rng, seqs, MARKET_SYMBOLS, "2025-02-01", days=39)
    crypto_bars = _generate_bars(rng, seqs, CRYPTO_SYMBOLS, "2025-02-01", days=39)
    all_symbols = {**MARKET_SYMBOLS, **CRYPTO_SYMBOLS}
    recent_bars = [
        row for row in market_bars + crypto_bars if row[1] >= at("2025-03-05")
    ]
    category_by_symbol = {
        symbol: category
        for category, symbols in reversed(all_symbols.items())
        for symbol in symbols
    }
    tables = {
        "watchlist": [
            entry for entry in category_by_symbol.items() if entry[0] != "s0"
        ],
        "market_history": _sample_exported_bars(rng, market_bars),
        "crypto_history": _sample_exported_bars(rng, crypto_bars)
        + rng.sample(market_bars, 20),
        "hot_bars": _generate_hot_bars(recent_bars, seqs),
        "backfill_bars": _generate_backfill(
            rng, _generate_bars(rng, seqs, all_symbols, "2025-02-07", days=3)
        ),
        "quote_polls": _generate_polls(rng, recent_bars),
        "bar_messages": _generate_messages(
            rng, _generate_bars(rng, seqs, all_symbols, "2025-03-07", days=4)
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_bars(rng, seqs, symbols_by_category, start_date, days):
    trend = [rng.gauss(0, 0.04) for _ in range(days)]
    deliveries = []
    for category, symbols in symbols_by_category.items():
        for symbol in symbols:
            price, beta = 20.0, rng.choice([0, 1, 1])
            for day_offset in range(days):
                price *= 1 + beta * trend[day_offset] + rng.gauss(0, 0.02)
                midnight = at(start_date) + timedelta(days=day_offset)
                for _ in range(
                    40 if symbol == "HOT" else rng.choice([0, 1, 2, 2, 3, 5])
                ):
                    deliveries += _generate_bar_versions(
                        rng, midnight, symbol, category, price
                    )
    deliveries.sort(key=lambda delivery: delivery[0])
    rows = [(next(seqs), *row) for _, row in deliveries]
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_bar_versions(rng, midnight, symbol, category, price):
    """Return an ``(arrival_time, row)`` pair for each delivery of a single bar."""
    minute = (
        rng.choice(_BOUNDARY_MINUTES) if rng.random() < 0.6 else rng.randrange(1440)
    )
    event_time = midnight + timedelta(
        minutes=minute, seconds=rng.choice([0] * 12 + [0.5, 59.999999])
    )
    arrival_time = event_time + timedelta(hours=rng.choice([0] * 9 + [30]))
    deliveries, measures = [], None
    for _ in range(rng.choice([1, 1, 1, 2, 4])):
        if measures is None or rng.random() < 0.4:
            open_, close = (round(price * rng.uniform(0.99, 1.01), 1) for _ in range(2))
            valid_measures = [
                open_,
                max(open_, close) + 0.1,
                min(open_, close),
                close,
                rng.randrange(9) ** 3.0,
            ]
            measures = [
                rng.choice(_EDGE_CASE_MEASURES) if rng.random() < 0.04 else x
                for x in valid_measures
            ]
        reported_category = (
            rng.choice(_EDGE_CASE_CATEGORIES) if rng.random() < 0.04 else category
        )
        values = [5.0] * 5 if "FLAT" in symbol else measures
        deliveries.append(
            (arrival_time, (event_time, symbol, *values, reported_category))
        )
    return deliveries


def _sample_exported_bars(rng, rows):
    return [row for row in rows if row[1] < at("2025-03-05") or rng.random() < 0.7]


def _generate_hot_bars(rows, seqs):
    out_of_range_rows = [
        (next(seqs), at(date_str), *rows[0][2:])
        for date_str in ("1970-01-01", "2025-04-01")
    ]
    return [
        tuple(0.0 if value is None else value for value in row)
        for row in rows + out_of_range_rows
    ]


def _generate_backfill(rng, rows):
    null_index_by_seq = {row[0]: rng.choice([1, 2, 8, *[None] * 12]) for row in rows}
    return [
        tuple(None if i == null_index_by_seq[row[0]] else x for i, x in enumerate(row))
        for row in rows
    ]


def _generate_polls(rng, rows):
    polls = []
    for seq, (_, event_time, symbol, *measures, _) in enumerate(rows):
        poll_delay = timedelta(minutes=rng.choice([0, 1, 1, 5, 1440, 1441]))
        polled_at = event_time.replace(second=0, microsecond=0) + poll_delay
        utc_offset = rng.choice([-300, -240, 0, 330, -30, 1080, 1081, None, -(2**31)])
        if rng.random() < 0.1:
            event_time = None
            utc_offset = None
            measures = [None] * 5
        elif rng.random() < 0.1:
            event_time += timedelta(minutes=2)
        polls.append((seq, polled_at, symbol, event_time, utc_offset, *measures))
    return polls


def _generate_messages(rng, rows):
    messages = []
    for seq, (_, event_time, symbol, *measures, topic) in enumerate(rows):
        tz = timezone(timedelta(minutes=rng.choice([-240, 0, 540])))
        iso_timestamp = event_time.astimezone(tz).isoformat(rng.choice(" T"))
        fields = [
            ("symbol", symbol),
            ("timestamp", iso_timestamp),
            *zip(MEASURES, measures),
        ]
        if rng.random() < 0.2:
            fields = rng.sample([*fields, ("extra", {"symbol": "}"})], 7)
        if rng.random() < 0.1:
            fields.append(
                (rng.choice(["timestamp", "open"]), rng.choice(["NaN", "12.5", True]))
            )
        value = json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5).encode()
        if rng.random() < 0.05:
            value = rng.choice(_MALFORMED_PAYLOADS)
        sent_at = event_time + timedelta(
            minutes=rng.choice([-1, 0, 1, 1, 5, 6, 246, 2000])
        )
        key = rng.choice([symbol.encode()] * 8 + [None, b"\xff"])
        messages.append((seq, len(symbol) % 10, sent_at, key, value, topic))
    return messages
