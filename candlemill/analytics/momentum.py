"""Momentum reports based on the open-to-close returns ranked in the movers marts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import is_trading_day
from candlemill.markets import Feed
from candlemill.operators.movers import (
    unpivot_by_side,
    day_ends,
    compute_daily_returns,
    merge_day_ends,
    compute_open_to_close_returns,
    explode_categories,
    rank_movers,
)
from candlemill.operators.series import Slicing, compute_exact_medians
from candlemill.operators.staging import stage_bars
from candlemill.sources.scratch import materialize


def compute_market_breadth(bars: DataFrame, feed: Feed) -> DataFrame:
    """Compute daily breadth counts, median return and the advance-decline line per category."""
    group_keys = ["category", "trade_day"]
    return_pct = F.col("return_pct")
    returns = materialize(
        explode_categories(compute_open_to_close_returns(bars), feed).select(
            *group_keys, return_pct
        )
    )
    counts = returns.groupBy(*group_keys).agg(
        F.count_if(return_pct > 0).alias("advancers"),
        F.count_if(return_pct < 0).alias("decliners"),
        F.count_if(return_pct == 0).alias("unchanged"),
    )
    medians = compute_exact_medians(
        returns, Slicing.of(returns, group_keys, "return_pct")
    )
    daily_breadth = counts.join(
        medians.withColumnRenamed("median", "median_return"), group_keys
    )
    cumulative_window = Window.partitionBy("category").orderBy("trade_day")
    net_advances = F.col("advancers") - F.col("decliners")
    return daily_breadth.withColumn(
        "advance_decline_line", F.sum(net_advances).over(cumulative_window)
    )


def rank_weekly_movers(bars: DataFrame, feed: Feed) -> DataFrame:
    """Rank top movers by return from the first open to the last close of each trading week.

    Dates are truncated to the week's Monday so the daily ranking logic can be reused.
    """
    daily_endpoints = day_ends(stage_bars(bars)).filter(
        is_trading_day(feed, "trade_date")
    )
    weekly_endpoints = merge_day_ends(
        daily_endpoints.withColumn("trade_date", F.trunc("trade_date", "week"))
    )
    return rank_movers(compute_daily_returns(weekly_endpoints), feed).withColumnRenamed(
        "trade_day", "week_start"
    )


def find_mover_streaks(bars: DataFrame, feed: Feed, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive calendar days on which a symbol stayed a top gainer or loser."""
    movers = unpivot_by_side(rank_movers(compute_open_to_close_returns(bars), feed))
    row_number = F.row_number().over(
        Window.partitionBy("symbol", "side").orderBy("trade_day")
    )
    streaks = (
        movers.withColumn("streak", F.unix_date("trade_day") - row_number)
        .groupBy("symbol", "side", "streak")
        .agg(
            F.min("trade_day").alias("first_day"),
            F.max("trade_day").alias("last_day"),
            F.count("*").alias("days"),
        )
    )
    return streaks.filter(F.col("days") >= min_days).drop("streak")


def summarize_next_day_returns(bars: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate top movers' returns on their next trading day by category, side and rank."""
    returns = compute_open_to_close_returns(bars).filter(
        is_trading_day(feed, "trade_day")
    )
    next_return = F.lead("return_pct").over(
        Window.partitionBy("symbol").orderBy("trade_day")
    )
    events = unpivot_by_side(
        rank_movers(returns.withColumn("next_return", next_return), feed)
    )
    return events.groupBy("category", "side", "mover_rank").agg(
        F.count("*").alias("events"),
        F.count("next_return").alias("followed"),
        F.count_if(F.col("next_return") > 0).alias("rose"),
        F.avg("next_return").alias("mean_next_return"),
    )
