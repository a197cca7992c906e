"""Test minimum-variance portfolios against hand-computed weights and the full covariance matrix."""

from datetime import timedelta

import numpy as np
import pytest

from candlemill.analytics.peers import compute_watchlist_returns
from candlemill.markets import MARKET
from candlemill.models.portfolio import compute_minimum_variance_weights
from candlemill.models.queries import minimum_variance_portfolio
from candlemill.sources.dataset import Dataset
from tests.building import INF, day, make_df
from tests.comparing import assert_same_rows


def make_returns_df(spark, returns_by_symbol):
    rows = [
        (
            symbol,
            "stocks",
            day("2025-01-01") + timedelta(day_offset),
            float(daily_return),
        )
        for symbol, series in returns_by_symbol.items()
        for day_offset, daily_return in enumerate(series)
        if not np.isnan(daily_return)
    ]
    return make_df(
        spark, rows, "symbol string, category string, trade_date date, change double"
    )


def assert_minimum_variance(returns_df, portfolios):
    """Assert minimum variance, bounding the optimality gap by gradient and diagonal curvature."""
    portfolios = portfolios.toPandas().set_index("symbol")
    checked_count = 0
    for _, rows in returns_df.toPandas().groupby("category"):
        returns = rows.pivot(index="trade_date", columns="symbol", values="change")
        returns = returns.loc[:, (returns.count() >= 20) & (returns.nunique() > 1)]
        if returns.empty:
            continue
        deviations = (
            ((returns - returns.mean()) / np.sqrt(returns.count())).fillna(0).to_numpy()
        )
        covariance = deviations.T @ deviations
        portfolio = portfolios.loc[returns.columns]
        weights = portfolio["weight"].to_numpy()
        gradient = (covariance + np.diag(covariance.diagonal())) / 2 @ weights
        variance = weights @ gradient
        assert portfolio["days"].tolist() == returns.count().tolist()
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(portfolio["variance"], covariance.diagonal())
        np.testing.assert_allclose(portfolio["portfolio_vol"], np.sqrt(variance))
        kkt_residuals = np.where(
            weights > 0, variance - gradient, np.maximum(variance - gradient, 0)
        )
        assert 2 * (kkt_residuals**2 / covariance.diagonal()).sum() <= 1e-4 * variance
        checked_count += len(portfolio)
    assert checked_count == len(portfolios)


def test_uncorrelated_symbols_get_inverse_variance_weights(spark):
    returns_by_symbol = {
        "CALM": [0.01, -0.01] * 10,
        "WILD": [0.02, 0.02, -0.02, -0.02] * 5,
        "LEVERED": [0.1, -0.1] * 10,
        "OVERFLOWING": [1e200, -1.0] * 10,
        "FLAT": [0.01] * 20,
        "YOUNG": [0.001, -0.001] * 9 + [0.0],
    }
    holdings = [
        ("CALM", 1e-4, 0.8),
        ("WILD", 4e-4, 0.2),
        ("LEVERED", 0.01, 0),
        ("OVERFLOWING", INF, 0),
    ]
    expected = [(symbol, "stocks", 20, *rest, 8e-5**0.5) for symbol, *rest in holdings]
    assert_same_rows(
        compute_minimum_variance_weights(make_returns_df(spark, returns_by_symbol)),
        expected,
    )


def test_minimizes_variance_with_common_factors_gaps_and_mixed_volatilities(spark):
    rng = np.random.default_rng(5)
    returns = rng.normal(1, 1, (300, 3)) @ rng.normal(size=(3, 30))
    returns += rng.normal(0, 0.3, returns.shape)
    returns *= 10 ** rng.uniform(-4, 1, (300, 1))
    returns[rng.random(returns.shape) < 0.2] = np.nan
    returns_df = make_returns_df(
        spark, {f"S{n}": series for n, series in enumerate(returns)}
    )
    assert_minimum_variance(returns_df, compute_minimum_variance_weights(returns_df))


def test_portfolio_minimizes_variance_per_category(spark, folder):
    dataset = Dataset(spark, folder)
    returns_df = compute_watchlist_returns(
        dataset.history(MARKET), dataset.read("watchlist")
    )
    assert_minimum_variance(returns_df, minimum_variance_portfolio(spark, folder))
