"""Co-movement of watchlist symbols within a category: index levels, betas, peers and clusters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.measures import spread_of
from candlemill.operators.components import connected_components
from candlemill.operators.correlation import (
    find_top_correlated_peers,
    build_return_series,
    find_spanning_edges,
)
from candlemill.operators.days import get_daily_closes, with_gross_return
from candlemill.sources.scratch import materialize

MIN_SHARED_DAYS = 20


def compute_watchlist_returns(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute daily close-to-close returns (``change``) per watchlist symbol, with its category."""
    gross_returns = with_gross_return(get_daily_closes(bars)).filter(
        F.col("growth").isNotNull()
    )
    daily_return = (F.col("growth") - 1).alias("change")
    return gross_returns.join(watchlist, "symbol").select(
        "symbol", "category", "trade_date", daily_return
    )


def compute_index_levels(returns: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute an equal-weighted index per category by compounding mean daily returns."""
    index_returns = returns.groupBy("category", "trade_date").agg(
        F.count("*").alias("members"), F.avg("change").alias("index_return")
    )
    cumulative_window = Window.partitionBy("category").orderBy("trade_date")
    return index_returns.withColumn(
        "index_level",
        base_level * F.product(1 + F.col("index_return")).over(cumulative_window),
    )


def compute_betas(returns: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares regression of each symbol's return on the mean return of its peers."""
    stats = (
        _with_peer_mean(returns)
        .groupBy("symbol", "category")
        .agg(
            F.count("*").alias("days"),
            F.avg("change").alias("own_mean"),
            F.avg("peers").alias("peer_mean"),
            spread_of("change").alias("own_spread"),
            spread_of("peers").alias("peer_spread"),
            F.covar_pop("change", "peers").alias("covariance"),
        )
    )
    beta = F.try_divide("covariance", F.col("peer_spread") ** 2)
    return stats.filter(F.col("days") >= min_days).select(
        "symbol",
        "category",
        "days",
        beta.alias("beta"),
        (F.col("own_mean") - beta * F.col("peer_mean")).alias("alpha"),
        F.try_divide("covariance", F.col("own_spread") * F.col("peer_spread")).alias(
            "correlation"
        ),
    )


def _with_peer_mean(returns: DataFrame) -> DataFrame:
    """Add ``peers``, the leave-one-out mean return for the symbol's category and date.

    The symbol's return is subtracted from the category total in decimal arithmetic wherever the
    values fit. With doubles, the rounding error would depend on the symbol's own return, making
    constant peer returns appear correlated with it.
    """
    decimal_return = F.col("change").try_cast("decimal(27, 18)")
    totals = returns.groupBy("category", "trade_date").agg(
        F.count("*").alias("members"),
        F.sum("change").alias("total"),
        F.when(F.count(decimal_return) == F.count("*"), F.sum(decimal_return)).alias(
            "exact_total"
        ),
    )
    peer_total = F.coalesce(
        (F.col("exact_total") - decimal_return).cast("double"),
        F.col("total") - F.col("change"),
    )
    with_totals = returns.join(
        totals.filter(F.col("members") > 1), ["category", "trade_date"]
    )
    return with_totals.withColumn("peers", peer_total / (F.col("members") - 1))


def find_correlated_peers(
    returns: DataFrame, k: int = 5, min_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Find each symbol's top ``k`` peers in its category by return correlation."""
    return find_top_correlated_peers(
        materialize(build_return_series(returns, "change", "category")), k, min_days
    )


def find_correlation_clusters(
    returns: DataFrame, threshold: float = 0.7, min_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Cluster symbols into the connected components of the thresholded correlation graph.

    ``cluster_id`` is the smallest symbol in the cluster.
    """
    series = materialize(build_return_series(returns, "change", "category"))
    components = connected_components(find_spanning_edges(series, threshold, min_days))
    components = components.toDF("symbol", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    return (
        series.join(components, "symbol", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "symbol"))
        .join(cluster_sizes, "cluster_id", "left")
        .fillna({"cluster_size": 1})
        .select("symbol", "category", "cluster_id", "cluster_size")
    )
