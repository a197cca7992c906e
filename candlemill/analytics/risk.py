"""Risk metrics: realized volatility, drawdowns and tail risk."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.measures import is_positive, simple_return
from candlemill.functions.times import HOUR, MINUTE, bucket_start, utc_date
from candlemill.operators.barriers import ROWS_PER_SEARCH, ExitRule, find_first_exits
from candlemill.operators.bars import get_period_closes, current_bars
from candlemill.operators.days import get_daily_closes
from candlemill.operators.series import Slicing

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000


def compute_realized_volatility(
    bars: DataFrame, interval: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute daily realized volatility from closes sampled every ``interval``.

    The result is the square root of the sum of squared log returns and is not annualized.
    """
    closes = get_period_closes(bars, bucket_start("timestamp", interval).alias("step"))
    closes_with_date = closes.withColumn("trade_date", utc_date("step"))
    prev_close = F.lag("close").over(
        Window.partitionBy("symbol", "trade_date").orderBy("step")
    )
    returns = closes_with_date.withColumn("change", F.ln(F.col("close") / prev_close))
    return returns.groupBy("symbol", "trade_date").agg(
        F.count("change").alias("return_count"),
        F.sqrt(F.sum(F.col("change") * F.col("change"))).alias("realized_vol"),
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown of daily closes, with peak, trough and recovery dates.

    Ties between peaks or drawdowns go to the earliest date. Dates are null if there is no drawdown.
    """
    symbol_window = Window.partitionBy("symbol")
    close = F.col("close")
    trade_date = F.col("trade_date")
    tiebreaker = -F.unix_date(trade_date)
    running_peak = F.max(F.struct(close, tiebreaker, trade_date)).over(
        symbol_window.orderBy(trade_date)
    )
    drawdown = (1 - close / F.col("peak.close")).alias("drawdown")
    max_drawdown = F.max(F.struct(drawdown, tiebreaker, trade_date, "peak")).over(
        symbol_window
    )
    daily_closes = (
        get_daily_closes(bars)
        .withColumn("peak", running_peak)
        .withColumn("worst", max_drawdown)
    )

    has_recovered = (trade_date > F.col("worst.trade_date")) & (
        close >= F.col("worst.peak.close")
    )
    symbol_stats = daily_closes.groupBy("symbol").agg(
        F.max("worst").alias("worst"),
        F.min(F.when(has_recovered, trade_date)).alias("recovered_on"),
    )
    has_drawdown = F.col("worst.drawdown") > 0
    return symbol_stats.select(
        "symbol",
        F.col("worst.drawdown").alias("max_drawdown"),
        F.when(has_drawdown, F.col("worst.peak.trade_date")).alias("peak_date"),
        F.when(has_drawdown, F.col("worst.trade_date")).alias("trough_date"),
        F.when(has_drawdown, F.col("recovered_on")).alias("recovery_date"),
    )


def estimate_return_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate quantiles of open-to-close bar returns using one mergeable sketch per symbol."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        simple_return("open", "close"), probabilities, _QUANTILE_ACCURACY
    )
    symbol_stats = (
        current_bars(bars)
        .filter(is_positive("open", "close"))
        .groupBy("symbol")
        .agg(F.count("*").alias("bars"), quantiles.alias("quantiles"))
    )
    exploded = symbol_stats.select(
        "*", F.posexplode_outer("quantiles").alias("place", "return_quantile")
    )
    percentile = F.get(F.lit(list(percentiles)), "place").alias("percent")
    return exploded.select("symbol", percentile, "bars", "return_quantile")


def backtest_value_at_risk(
    bars: DataFrame, lookback: int = 250, tail_divisor: int = 20
) -> DataFrame:
    """Backtest historical value at risk (VaR) against each symbol's hourly losses.

    The tail is the largest ``1 / tail_divisor`` of the previous ``lookback`` losses.
    ``value_at_risk`` is its minimum and ``expected_shortfall`` its mean. Hours with fewer than
    ``tail_divisor`` prior losses are dropped. ``breach_rate`` is the cumulative fraction of hours
    in which the loss exceeded VaR.
    """
    hour_window = Window.partitionBy("symbol").orderBy("hour_start")
    hourly_closes = get_period_closes(
        bars, bucket_start("timestamp", HOUR).alias("hour_start")
    )
    sample_size = F.size("earlier")
    tail_losses = F.col("worst")
    is_breach = F.col("loss") > F.array_min(tail_losses)
    return (
        hourly_closes.withColumn(
            "loss", 1 - F.col("close") / F.lag("close").over(hour_window)
        )
        .withColumn(
            "earlier",
            F.collect_list("loss").over(hour_window.rowsBetween(-lookback, -1)),
        )
        .filter(sample_size >= tail_divisor)
        .withColumn(
            "worst",
            F.slice(
                F.sort_array("earlier", False), 1, F.ceil(sample_size / tail_divisor)
            ),
        )
        .select(
            "symbol",
            "hour_start",
            "loss",
            sample_size.cast("long").alias("window_size"),
            F.array_min(tail_losses).alias("value_at_risk"),
            (F.aggregate(tail_losses, F.lit(0.0), _add) / F.size(tail_losses)).alias(
                "expected_shortfall"
            ),
            is_breach.alias("breached"),
        )
        .withColumn(
            "breach_rate", F.avg(F.col("breached").cast("double")).over(hour_window)
        )
    )


def simulate_trade_outcomes(bars: DataFrame, rule: ExitRule = ExitRule()) -> DataFrame:
    """Simulate the outcome of a long position opened at each bar's close; see ``find_first_exits``.

    Only the latest version of each bar is used, and only if its high, low and close are finite
    and positive and its low does not exceed its high.
    """
    is_valid = is_positive("high", "low", "close") & (F.col("low") <= F.col("high"))
    slicing = Slicing.of(bars, ["symbol"], "timestamp", ROWS_PER_SEARCH)
    return find_first_exits(current_bars(bars).filter(is_valid), slicing, rule)


def _add(total: Column, value: Column) -> Column:
    return total + value
