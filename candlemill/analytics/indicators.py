"""Technical indicators and a moving average crossover backtest.

The number of daily or hourly closes is bounded by the date range regardless of bar density, so
those series use windows partitioned by symbol. Bar-level series are split into time slices; see
``operators.series``.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.measures import is_positive
from candlemill.functions.times import HOUR, bucket_start
from candlemill.operators.bars import (
    build_symbol_time_slicing,
    get_period_closes,
    get_current_closes,
)
from candlemill.operators.days import get_daily_closes, summarize_days
from candlemill.operators.smoothing import (
    Recurrence,
    with_exponential_averages,
    with_recurrences,
)
from candlemill.operators.staging import stage_bars
from candlemill.operators.swings import find_swing_points

# The fast SMA must exceed the slow SMA by this factor so rounding error never triggers a trade.
CROSSOVER_MARGIN = 1.000000001


def _rolling_aggregate(
    aggregate: Column, window: WindowSpec, window_size: int
) -> Column:
    """Aggregate the last ``window_size`` rows, including the current row; null if too few exist."""
    frame = window.rowsBetween(1 - window_size, 0)
    return F.when(F.row_number().over(window) >= window_size, aggregate.over(frame))


def compute_moving_average_bands(
    bars: DataFrame,
    short_window: int = 5,
    long_window: int = 20,
    num_stddevs: float = 2.0,
) -> DataFrame:
    """Compute short and long simple moving averages (SMAs) and Bollinger Bands of daily closes.

    The bands lie ``num_stddevs`` population standard deviations above and below the long SMA.
    """
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    long_sma = _rolling_aggregate(F.avg("close"), date_window, long_window)
    band_offset = num_stddevs * _rolling_aggregate(
        F.stddev_pop("close"), date_window, long_window
    )
    return get_daily_closes(bars).select(
        "symbol",
        "trade_date",
        F.col("close").alias("day_close"),
        _rolling_aggregate(F.avg("close"), date_window, short_window).alias(
            f"sma_{short_window}"
        ),
        long_sma.alias(f"sma_{long_window}"),
        (long_sma + band_offset).alias("upper_band"),
        (long_sma - band_offset).alias("lower_band"),
    )


def compute_macd(
    bars: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, MACD and signal line over each symbol's full history.

    An EMA of an EMA is a weighted difference of the two single EMAs with those spans. The signal
    line can therefore be derived from three EMAs of the close without a second pass.
    """
    if len({fast_span, slow_span, signal_span}) < 3:
        raise ValueError("the three spans must differ")
    alphas = {
        f"ema_{span}": 2 / (span + 1) for span in (fast_span, slow_span, signal_span)
    }
    fast_ema, slow_ema, signal_ema = alphas

    def apply_signal_smoothing(ema_col: str) -> Column:
        alpha = alphas[ema_col]
        signal_alpha = alphas[signal_ema]
        weight = signal_alpha * (1 - alpha) / (signal_alpha - alpha)
        return F.col(signal_ema) + weight * (F.col(ema_col) - F.col(signal_ema))

    slicing = build_symbol_time_slicing(bars)
    emas = with_exponential_averages(get_current_closes(bars), slicing, "close", alphas)
    return emas.select(
        "symbol",
        "timestamp",
        fast_ema,
        slow_ema,
        (F.col(fast_ema) - F.col(slow_ema)).alias("macd"),
        (apply_signal_smoothing(fast_ema) - apply_signal_smoothing(slow_ema)).alias(
            "macd_signal"
        ),
    )


def compute_rsi_and_atr(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute the relative strength index (RSI) and average true range (ATR) of daily bars.

    Both use Wilder's smoothing, seeded with the simple mean of the first ``period`` changes, so
    they are null for each symbol's first ``period`` days.
    """
    valid_bars = stage_bars(bars.filter(is_positive("high", "low", "close")))
    daily_bars = summarize_days(valid_bars, high=F.max, low=F.min)
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    high = F.col("high")
    low = F.col("low")
    close = F.col("last.close")
    prev_close = F.lag(close).over(date_window)
    changes = daily_bars.select(
        "symbol",
        "trade_date",
        (F.row_number().over(date_window) - 1).alias("change_no"),
        F.greatest(close - prev_close, F.lit(0.0)).alias("gain"),
        F.greatest(prev_close - close, F.lit(0.0)).alias("loss"),
        F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close)).alias(
            "range"
        ),
    )
    change_no = F.col("change_no")

    def build_wilder_recurrence(col_name: str) -> Recurrence:
        seed_mean = F.avg(col_name).over(date_window.rowsBetween(1 - period, 0))
        input_term = F.when(change_no > period, F.col(col_name) / period)
        input_term = input_term.when(change_no == period, seed_mean).otherwise(0.0)
        return Recurrence(F.lit(1 - 1 / period), input_term)

    recurrences = {
        f"mean_{name}": build_wilder_recurrence(name)
        for name in ("gain", "loss", "range")
    }
    gain_ratio = F.try_divide("mean_gain", F.col("mean_gain") + F.col("mean_loss"))
    rsi = 100 * F.coalesce(gain_ratio, F.lit(0.5))
    return with_recurrences(changes, ["symbol"], "trade_date", recurrences).select(
        "symbol",
        "trade_date",
        F.when(change_no >= period, rsi).alias(f"rsi_{period}"),
        F.when(change_no >= period, F.col("mean_range")).alias(f"atr_{period}"),
    )


def find_price_swings(
    bars: DataFrame, fall: float = 0.97, rise: float = 1.03
) -> DataFrame:
    """Find swing highs and lows in each symbol's closes, using the given reversal factors."""
    return find_swing_points(
        get_current_closes(bars), build_symbol_time_slicing(bars), fall, rise
    )


def backtest_crossovers(
    bars: DataFrame,
    fast_windows: Sequence[int] = (3, 6, 12),
    slow_windows: Sequence[int] = (24, 48, 96),
) -> DataFrame:
    """Backtest holding a symbol for the next hour whenever its fast SMA is above its slow SMA.

    Transaction costs are ignored. Each SMA is computed once and each window pair has its own
    columns, so the parameter grid takes one pass over the hourly closes and only the aggregates
    are exploded into rows.
    """
    hour_window = Window.partitionBy("symbol").orderBy("hour")
    sma_cols = {
        f"mean_{window_size}": _rolling_aggregate(
            F.avg("close"), hour_window, window_size
        )
        for window_size in (*fast_windows, *slow_windows)
    }
    hourly_closes = (
        get_period_closes(bars, bucket_start("timestamp", HOUR).alias("hour"))
        .withColumns(sma_cols)
        .withColumn("growth", F.lead("close").over(hour_window) / F.col("close"))
    )

    flags, aggregates = {}, []
    for fast, slow in product(fast_windows, slow_windows):
        fast_above_slow = F.col(f"mean_{fast}") > CROSSOVER_MARGIN * F.col(
            f"mean_{slow}"
        )
        is_long = (
            F.coalesce(fast_above_slow, F.lit(False)) & F.col("growth").isNotNull()
        )
        held_col = f"held_{fast}_{slow}"
        entered_col = f"entered_{fast}_{slow}"
        flags |= {
            held_col: is_long,
            entered_col: is_long & ~F.lag(is_long, default=False).over(hour_window),
        }
        aggregates.append(
            F.struct(
                F.lit(fast).alias("fast_window"),
                F.lit(slow).alias("slow_window"),
                F.count_if(held_col).alias("held_steps"),
                F.count_if(entered_col).alias("trades"),
                F.product(
                    F.when(F.col(held_col), F.col("growth")).otherwise(1.0)
                ).alias("growth"),
            )
        )
    results = (
        hourly_closes.withColumns(flags)
        .groupBy("symbol")
        .agg(F.array(*aggregates).alias("grid"))
    )
    return results.select("symbol", F.inline_outer("grid"))
