"""Test indicators that SQL cannot express against reference loops over each full series."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate
from unittest.mock import patch

import pytest

from candlemill import sql_terms
from candlemill.analytics import queries
from candlemill.operators import swings as zigzag
from candlemill.operators.series import Slicing
from candlemill.operators.swings import find_swing_points
from tests.building import at, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def load_crypto_closes(input_dir) -> dict[str, list[tuple]]:
    valid_bars_sql = f"{sql_terms.latest_bars_sql('crypto_history')} WHERE {sql_terms.finite_positive_sql('close')}"
    series = defaultdict(list)
    closes = run_sql(
        f"SELECT symbol, timestamp, close FROM {valid_bars_sql}", input_dir
    )
    for symbol, *point in collect_sorted_rows(closes):
        series[symbol].append(tuple(point))
    return series


def ema(values, span):
    return [
        *accumulate(values, lambda mean, value: mean + 2 / (span + 1) * (value - mean))
    ]


def reference_swings(series, fall, rise):
    for symbol, points in series.items():
        kind, extreme, swing_number = "peak", points[0], 0
        for timestamp, close in points[1:]:
            if (
                close < extreme[1] * fall
                if kind == "peak"
                else close > extreme[1] * rise
            ):
                swing_number += 1
                yield (symbol, swing_number, kind, *extreme, timestamp)
                kind = "trough" if kind == "peak" else "peak"
                extreme = (timestamp, close)
            else:
                select_extreme = max if kind == "peak" else min
                extreme = select_extreme(
                    extreme, (timestamp, close), key=lambda point: point[1]
                )


def test_macd_lines(spark, folder):
    expected = []
    for symbol, points in load_crypto_closes(folder).items():
        timestamps, closes = zip(*points)
        fast_ema, slow_ema = ema(closes, 12), ema(closes, 26)
        macd_line = [fast - slow for fast, slow in zip(fast_ema, slow_ema)]
        expected += [
            (symbol, *row)
            for row in zip(timestamps, fast_ema, slow_ema, macd_line, ema(macd_line, 9))
        ]

    def shift_to_price_level(rows):
        return [(*row[:4], row[3] + row[4], row[3] + row[5]) for row in rows]

    actual = collect_sorted_rows(queries.ema_macd(spark, folder))
    assert_same_rows(
        shift_to_price_level(actual),
        shift_to_price_level(expected),
        rel_tol=1e-12,
        abs_tol=0,
    )


def test_swing_points_match_reference_on_crypto_history(spark, folder):
    expected = reference_swings(load_crypto_closes(folder), 0.97, 1.03)
    assert_same_rows(queries.price_swing_points(spark, folder), expected)


@pytest.mark.parametrize(
    ("slice_minutes", "fall", "rise"),
    [
        (1, 0.97, 1.03),
        (7, 0.97, 1.03),
        (40, 0.97, 1.03),
        (11, 0.99, 1.05),
        (11, 0.95, 1.01),
        (5, 0.8, 1.25),
    ],
)
def test_swing_points_match_reference_near_thresholds(spark, slice_minutes, fall, rise):
    rng = random.Random(slice_minutes)
    start = at("2025-03-10")
    multipliers_by_pattern = {
        "flat": [1.0],
        "falling": [0.999],
        "quiet": [0.999, 1.0, 1.001],
        "lively": [0.98, 0.99, 1.0, 1.01, 1.02],
        "staircase": [0.9698, 0.9702, 1.0302, 1.0306, 0.9995],
        "exact": [fall, rise, 1 / fall, 1 / rise, 1.0],
    }
    timestamps = [start + timedelta(minutes=n) for n in range(200)]
    series = {
        f"{pattern}{n}": [
            *zip(
                timestamps,
                accumulate(rng.choices(multipliers, k=200), lambda acc, x: acc * x),
            )
        ]
        for pattern, multipliers in multipliers_by_pattern.items()
        for n in range(8)
    }
    rows = [(symbol, *point) for symbol, points in series.items() for point in points]
    closes_df = make_df(spark, rows, "symbol string, timestamp timestamp, close double")
    boundaries = tuple(boundary.timestamp() for boundary in timestamps[::slice_minutes])
    slicing = Slicing(("symbol",), "timestamp", boundaries)
    assert_same_rows(
        find_swing_points(closes_df, slicing, fall, rise),
        reference_swings(series, fall, rise),
    )


def test_decreasing_series_sends_few_bars_per_slice_to_single_task(spark):
    timestamps = [at("2025-03-10") + timedelta(minutes=n) for n in range(2000)]
    series = {"hot": [(timestamp, 0.9999**n) for n, timestamp in enumerate(timestamps)]}
    rows = [("hot", *point) for point in series["hot"]]
    closes_df = make_df(spark, rows, "symbol string, timestamp timestamp, close double")
    slicing = Slicing(
        ("symbol",),
        "timestamp",
        tuple(boundary.timestamp() for boundary in timestamps[::200]),
    )
    with patch.object(zigzag, "_stretches", wraps=zigzag._stretches) as stretches_spy:
        actual_df = find_swing_points(closes_df, slicing, 0.97, 1.03)
    assert stretches_spy.call_args.args[0].count() == 20
    assert_same_rows(actual_df, reference_swings(series, 0.97, 1.03))
