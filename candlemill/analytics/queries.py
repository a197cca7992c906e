"""Entry points that run each market report on a folder of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import (
    currencies,
    indicators,
    momentum,
    peers,
    prices,
    risk,
    volume,
)
from candlemill.markets import CRYPTO, FEEDS, MARKET
from candlemill.operators.bars import get_latest_bars, merge_bar_tables
from candlemill.operators.movers import (
    compute_open_to_close_returns,
    explode_categories,
)
from candlemill.sources.dataset import Dataset


def unified_bar_view(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both history tables and the hot table into one deduplicated view of current bars."""
    dataset = Dataset(spark, folder)
    tables_by_precedence = ("market_history", "crypto_history", "hot_bars")
    return merge_bar_tables({name: dataset.read(name) for name in tables_by_precedence})


def minute_grid_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill missing minutes for each market symbol and day."""
    return prices.forward_fill_minutes(Dataset(spark, folder).history(MARKET))


def point_in_time_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Join each poll to its symbol's latest completed hot bar as of the poll time."""
    dataset = Dataset(spark, folder)
    return prices.join_prices_as_of(
        dataset.read("quote_polls"), dataset.read("hot_bars")
    )


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample market bars to 5-, 15- and 60-minute intervals."""
    return prices.resample(Dataset(spark, folder).history(MARKET))


def crypto_calendar_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily, weekly and monthly bars for each crypto symbol."""
    return prices.build_calendar_bars(Dataset(spark, folder).history(CRYPTO))


def overnight_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return from each session's close to the next session's open."""
    return prices.compute_overnight_gaps(Dataset(spark, folder).history(MARKET))


def running_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running intraday volume-weighted average price (VWAP) at each market bar."""
    return volume.compute_running_vwap(Dataset(spark, folder).history(MARKET))


def intraday_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's volume distribution across the session's 30-minute buckets."""
    return volume.compute_intraday_profile(Dataset(spark, folder).history(MARKET))


def most_active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the five most traded symbols per market category and day."""
    return volume.rank_most_active_symbols(Dataset(spark, folder).history(MARKET))


def unusual_volume_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a symbol's volume exceeded three times its baseline."""
    return volume.find_unusual_volume_days(Dataset(spark, folder).history(MARKET))


def turnover_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate turnover by category and day, with subtotals and a grand total."""
    return volume.compute_turnover_subtotals(Dataset(spark, folder).history(MARKET))


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each crypto symbol's daily realized volatility from five-minute returns."""
    return risk.compute_realized_volatility(Dataset(spark, folder).history(CRYPTO))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market symbol's maximum drawdown and recovery date."""
    return risk.compute_max_drawdown(Dataset(spark, folder).history(MARKET))


def approx_minute_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of each market symbol's one-minute returns."""
    return risk.estimate_return_quantiles(Dataset(spark, folder).history(MARKET))


def moving_average_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 5- and 20-day SMAs of the close, with Bollinger Bands at two standard deviations."""
    return indicators.compute_moving_average_bands(
        Dataset(spark, folder).history(MARKET)
    )


def ema_macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute EMAs and the MACD lines over each crypto symbol's full bar history."""
    return indicators.compute_macd(Dataset(spark, folder).history(CRYPTO))


def rsi_and_true_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-day relative strength index and average true range per market symbol."""
    return indicators.compute_rsi_and_atr(Dataset(spark, folder).history(MARKET))


def price_swing_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find each crypto symbol's swing highs and lows using a 3% reversal threshold."""
    return indicators.find_price_swings(Dataset(spark, folder).history(CRYPTO))


def crossover_backtest_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a moving average crossover strategy on each crypto symbol for nine window pairs."""
    return indicators.backtest_crossovers(Dataset(spark, folder).history(CRYPTO))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all open-to-close returns eligible for a movers mart, not just the top movers."""
    dataset = Dataset(spark, folder)
    market, crypto = (
        explode_categories(compute_open_to_close_returns(dataset.history(feed)), feed)
        for feed in FEEDS
    )
    return market.union(crypto)


def weekly_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top five weekly gainers and losers per category, including overnight moves."""
    dataset = Dataset(spark, folder)
    market, crypto = (
        momentum.rank_weekly_movers(dataset.history(feed), feed) for feed in FEEDS
    )
    return market.union(crypto)


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Count each weekday's advancers and decliners per category, with the advance-decline line."""
    return momentum.compute_market_breadth(
        Dataset(spark, folder).history(MARKET), MARKET
    )


def mover_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find crypto symbols that stayed among the top gainers or losers on consecutive days."""
    return momentum.find_mover_streaks(Dataset(spark, folder).history(CRYPTO), CRYPTO)


def movers_next_day_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the returns of the market's top movers on their next trading day."""
    return momentum.summarize_next_day_returns(
        Dataset(spark, folder).history(MARKET), MARKET
    )


def category_index_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-weighted index for each watchlist category."""
    return peers.compute_index_levels(_load_watchlist_returns(Dataset(spark, folder)))


def category_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each watchlist symbol's beta against the rest of its category."""
    return peers.compute_betas(_load_watchlist_returns(Dataset(spark, folder)))


def return_correlation_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each watchlist symbol's five most correlated peers."""
    return peers.find_correlated_peers(_load_watchlist_returns(Dataset(spark, folder)))


def correlation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster watchlist symbols linked directly or transitively by strong correlations."""
    return peers.find_correlation_clusters(
        _load_watchlist_returns(Dataset(spark, folder))
    )


def usd_rates_by_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each currency's daily USD rate along the shortest path of quoted pairs."""
    return currencies.compute_usd_rates(Dataset(spark, folder).history(MARKET))


def currency_triangle_mispricing(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize triangular arbitrage opportunities per day and currency triangle."""
    return currencies.compute_triangle_mispricing(
        Dataset(spark, folder).history(MARKET)
    )


def value_at_risk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest rolling value at risk and expected shortfall against realized crypto losses."""
    return risk.backtest_value_at_risk(Dataset(spark, folder).history(CRYPTO))


def stop_and_target_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate buying at each crypto bar with a 2% target, 1% stop loss and one-day time limit."""
    return risk.simulate_trade_outcomes(Dataset(spark, folder).history(CRYPTO))


def _load_watchlist_returns(dataset: Dataset) -> DataFrame:
    return peers.compute_watchlist_returns(
        dataset.history(MARKET), dataset.read("watchlist")
    )
