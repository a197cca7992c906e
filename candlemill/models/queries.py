"""Entry points that run the models on a folder of input tables.

A fitted model is saved to ``model_path``, by default a new path in the session's shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics.peers import compute_watchlist_returns
from candlemill.markets import CRYPTO, MARKET
from candlemill.models import anomalies, behaviour, factors, forecasts, garch, portfolio
from candlemill.operators.bars import current_bars
from candlemill.schemas import BAR_KEY
from candlemill.sources.dataset import Dataset
from candlemill.sources.scratch import new_scratch_path
from candlemill.sources.tables import Warehouse


def symbol_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster market symbols into five groups by volatility, trading frequency and trade size."""
    return behaviour.cluster_by_behaviour(Dataset(spark, folder).history(MARKET))


def return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top three common factors of daily returns and each market symbol's loadings."""
    return factors.compute_factor_loadings(Dataset(spark, folder).history(MARKET))


def per_symbol_garch_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH model to each crypto symbol's hourly returns and forecast its next-day risk."""
    return garch.forecast_risk(Dataset(spark, folder).history(CRYPTO))


def anomalous_bar_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score hot bars for anomalies against profiles fitted on all other market and crypto bars."""
    dataset = Dataset(spark, folder)
    profiles = Warehouse.scratch(spark).table(anomalies.TRADING_PROFILES)
    hot_bars = dataset.read("hot_bars")
    history = dataset.history(MARKET).unionByName(dataset.history(CRYPTO))
    baseline_bars = current_bars(history).join(
        hot_bars.select(*BAR_KEY).distinct(), [*BAR_KEY], "left_anti"
    )
    anomalies.fit_profiles(baseline_bars, profiles)
    return anomalies.score_bars(hot_bars, profiles.read())


def minimum_variance_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the long-only minimum-variance portfolio of each category's watchlist symbols."""
    dataset = Dataset(spark, folder)
    returns = compute_watchlist_returns(
        dataset.history(MARKET), dataset.read("watchlist")
    )
    return portfolio.compute_minimum_variance_weights(returns)
