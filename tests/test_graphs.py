"""Test tiled correlation, connected components and currency conversion paths against brute force."""

import random
from datetime import timedelta
from itertools import pairwise, permutations
from statistics import correlation

import pytest

from candlemill.analytics.currencies import compute_usd_rates
from candlemill.analytics.peers import compute_betas
from candlemill.operators.components import connected_components
from candlemill.operators.correlation import (
    find_top_correlated_peers,
    build_return_series,
    find_spanning_edges,
)
from tests.building import make_bar, day, make_df
from tests.comparing import assert_same_rows

FIRST_DAY = day("2025-01-01")
MIN_DAYS = 8


def generate_returns() -> dict[tuple[str, str], dict[int, float]]:
    rng = random.Random(7)
    factors = [[rng.gauss(0, 0.02) for _ in range(16)] for _ in range(6)]
    series = {}
    for n in range(70):
        factor = rng.choice(factors)
        days = rng.sample(range(16), rng.choice([5, 11, 14, 16]))
        series[f"S{n}", rng.choice("ab")] = {
            d: factor[d] + rng.gauss(0, 0.012) for d in days
        }
    shared_returns = dict(enumerate(factors[0]))
    series |= {
        (symbol, "a"): shared_returns
        for symbol in ["", "T", "t", "T ", "É", "Ａ", "\U0001d400"]
    }
    series["flat", "a"] = dict.fromkeys(range(16), 0.1)
    series["flat at first", "a"] = {d: 0.1 if d < 8 else d / 7 for d in range(24)}
    series["first days only", "a"] = {d: shared_returns[d] for d in range(8)}
    series["wild later", "a"] = {
        d: shared_returns[d] if d < 16 else 1e9 + d for d in range(40)
    }
    return series


def make_returns_df(spark, series):
    rows = [
        (*key, FIRST_DAY + timedelta(days=d), daily_return)
        for key, returns in series.items()
        for d, daily_return in returns.items()
    ]
    return make_df(
        spark, rows, "symbol string, category string, trade_date date, change double"
    )


def brute_force_pairs(series):
    for (symbol, category), (peer, peer_category) in permutations(series, 2):
        returns, peer_returns = series[symbol, category], series[peer, peer_category]
        common_days = sorted(returns.keys() & peer_returns.keys())
        aligned_returns = [returns[d] for d in common_days], [
            peer_returns[d] for d in common_days
        ]
        has_variance = all(len(set(values)) > 1 for values in aligned_returns)
        if category == peer_category and len(common_days) >= MIN_DAYS and has_variance:
            yield symbol, category, peer, len(common_days), round(
                correlation(*aligned_returns), 6
            )


def reference_component_roots(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


@pytest.mark.parametrize("block_size", [4, 1000])
def test_tiled_correlation_finds_same_peers_as_brute_force(spark, block_size):
    series, expected = generate_returns(), []
    pairs = sorted(brute_force_pairs(series), key=lambda pair: (-pair[4], pair[2]))
    for symbol, _ in series:
        top_pairs = [pair for pair in pairs if pair[0] == symbol][:5]
        expected += [
            (*pair[:3], rank, *pair[3:]) for rank, pair in enumerate(top_pairs, start=1)
        ]
    vectors = build_return_series(make_returns_df(spark, series), "change", "category")
    assert_same_rows(
        find_top_correlated_peers(vectors, 5, MIN_DAYS, block_size), expected
    )


@pytest.mark.parametrize("block_size", [4, 1000])
def test_spanning_edges_preserve_correlation_graph_components(spark, block_size):
    series = generate_returns()
    expected = reference_component_roots(
        (pair[0], pair[2]) for pair in brute_force_pairs(series) if pair[4] >= 0.8
    )
    vectors = build_return_series(make_returns_df(spark, series), "change", "category")
    edges_df = find_spanning_edges(vectors, 0.8, MIN_DAYS, block_size)
    assert_same_rows(connected_components(edges_df), expected)


def test_connected_components_handles_long_chain_hub_and_self_loops(spark):
    rng = random.Random(9)
    chain_edges = [*pairwise(rng.sample(range(150), 150))]
    hub_edges = [(999, n) for n in range(500, 600)]
    random_edges = [
        (rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)
    ]
    edges = chain_edges + hub_edges + random_edges + [(7777, 7777), *hub_edges[:5]]
    actual_df = connected_components(make_df(spark, edges, "one int, other int"))
    assert_same_rows(actual_df, reference_component_roots(edges))


def test_beta_is_null_when_peer_returns_are_constant(spark):
    rng = random.Random(1)
    series = {
        ("steady", "a"): dict.fromkeys(range(12), 0.1),
        ("lively", "a"): {d: rng.gauss(0, 0.3) for d in range(12)},
        ("alone", "b"): {d: rng.gauss(0, 0.3) for d in range(12)},
    }
    expected = [
        ("lively", "a", 12, None, None, None),
        ("steady", "a", 12, 0.0, 0.1, None),
    ]
    assert_same_rows(compute_betas(make_returns_df(spark, series)), expected)


def test_usd_rates_use_shortest_path_and_break_ties_by_symbol(spark):
    closes = {
        "AAA=X": 2.0,
        "BBBUSD=X": 3.0,
        "AAABBB=X": 99.0,
        "CCCAAA=X": 99.0,
        "BBBCCC=X": 6.0,
        "DDDCCC=X": 4.0,
        "DDDDDD=X": 99.0,
        "EEEFFF=X": 99.0,
        "USD=X": 99.0,
    }
    rows = [
        make_bar(1, "2025-01-01", pair, close, "currencies")
        for pair, close in closes.items()
    ]
    expected = [
        ("AAA", 1, "AAA=X", 0.5),
        ("BBB", 1, "BBBUSD=X", 3.0),
        ("CCC", 2, "BBBCCC=X", 0.5),
        ("DDD", 3, "DDDCCC=X", 2.0),
        ("EEE", None, None, None),
        ("FFF", None, None, None),
    ]
    assert_same_rows(
        compute_usd_rates(make_df(spark, rows)).drop("trade_date"), expected
    )
