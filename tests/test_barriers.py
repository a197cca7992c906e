"""Test trade exits against hand-computed results and a brute-force scan of subsequent bars."""

from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlemill.analytics.risk import simulate_trade_outcomes
from candlemill.operators.barriers import (
    ExitRule,
    find_first_exits,
    find_first_crossings,
)
from candlemill.operators.series import Slicing
from tests.building import NAN, at, make_bar, make_df
from tests.comparing import assert_same_rows


def reference_barrier_exits(rows, rule):
    for _, entry_time, symbol, _, _, _, entry_price, *_ in rows:
        stop = entry_price * rule.stop
        target = entry_price * rule.target
        outcome = ("no_data", None, None)
        for _, bar_time, bar_symbol, _, high, low, close, *_ in rows:
            if (
                bar_symbol != symbol
                or not entry_time < bar_time <= entry_time + rule.time_limit
            ):
                continue
            if low <= stop or high >= target:
                outcome = (
                    ("stop", bar_time, stop)
                    if low <= stop
                    else ("target", bar_time, target)
                )
                break
            outcome = ("timeout", bar_time, close)
        yield (symbol, entry_time, entry_price, *outcome)


@given(st.lists(st.integers(0, 9), max_size=40), st.integers(0, 10))
def test_tree_search_finds_first_value_at_or_above_threshold(values, threshold):
    starts = np.arange(len(values) + 1)
    actual = find_first_crossings(
        np.array(values, float), starts, np.full(len(starts), threshold)
    )
    crossing_indices = [
        i for i, value in enumerate([*values, threshold]) if value >= threshold
    ]
    assert actual.tolist() == [
        min(i for i in crossing_indices if i >= start) for start in starts
    ]


@pytest.mark.parametrize("hours_per_slice", [1, 7, 500])
def test_exits_are_independent_of_slice_boundaries(spark, hours_per_slice):
    rng = np.random.default_rng(3)
    start = at("2025-03-01")
    rows = []
    for symbol, volatility in {"CALM": 0.0005, "WILD": 0.004}.items():
        minutes = np.cumsum(
            rng.choice([10, 60, 1500], 200, p=[0.7, 0.28, 0.02])
        ).tolist()
        prices = np.exp(np.cumsum(rng.normal(0, volatility, 200))).tolist()
        for minute, price in zip(minutes, prices):
            bar_time = start + timedelta(minutes=minute)
            rows.append(
                make_bar(
                    minute,
                    bar_time,
                    symbol,
                    price,
                    high=price + volatility,
                    low=price - volatility,
                )
            )
    boundaries = tuple(
        start.timestamp() + 3600 * hour for hour in range(1, 200, hours_per_slice)
    )
    slicing = Slicing(("symbol",), "timestamp", boundaries)
    rule = ExitRule()
    expected = list(reference_barrier_exits(rows, rule))
    assert {row[3] for row in expected} == {"stop", "target", "timeout", "no_data"}
    assert_same_rows(
        find_first_exits(make_df(spark, rows), slicing, rule, trades_per_search=5),
        expected,
    )


def test_stop_takes_precedence_over_target_and_time_limit_is_inclusive(spark):
    rows = [
        make_bar(1, "2025-03-01 00:00", price=100.0),
        make_bar(2, "2025-03-01 01:00", price=1.0),
        make_bar(3, "2025-03-01 01:00", price=NAN),
        make_bar(4, "2025-03-01 02:00", price=100.0, high=50.0, low=60.0),
        make_bar(5, "2025-03-02 00:00", price=100.0, high=102.0, low=99.0),
        make_bar(6, "2025-03-03 00:00:00.000001", price=200.0),
    ]
    expected = [
        ("AAA", at("2025-03-01"), 100.0, "stop", at("2025-03-02"), 99.0),
        ("AAA", at("2025-03-02"), 100.0, "no_data", None, None),
        ("AAA", at("2025-03-03 00:00:00.000001"), 200.0, "no_data", None, None),
    ]
    assert_same_rows(simulate_trade_outcomes(make_df(spark, rows + rows)), expected)
