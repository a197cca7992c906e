"""Triple-barrier exits: find whether the target, stop or time limit is hit first after each bar.

A range join would produce a row for every pair of bars within the time limit. Instead, each task
searches one slice of a series, followed by one summary bar per later slice in range, holding that
slice's first timestamp, lowest low and highest high. If a trade exits on a summary bar, a second
pass finds the exact exit within that slice, so each trade is searched at most twice.
"""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.series import SLICE_COLUMN, Slicing
from candlemill.operators.shipping import register_module_by_value
from candlemill.sources.scratch import materialize

register_module_by_value(__name__)

ROWS_PER_SEARCH = 1_000_000

_OUTCOMES = ("no_data", "stop", "target", "timeout")
_TRADE_SCHEMA = (
    "symbol string, time long, entry_price double,"
    " outcome string, exit_time long, exit_price double, stands_for int"
)


@dataclass(frozen=True)
class ExitRule:
    """Target and stop levels as multiples of the entry price, and the maximum holding period."""

    target: float = 1.02
    stop: float = 0.99
    time_limit: timedelta = timedelta(hours=24)

    @property
    def micros(self) -> int:
        return self.time_limit // timedelta(microseconds=1)


def find_first_exits(
    bars: DataFrame,
    slicing: Slicing,
    rule: ExitRule,
    trades_per_search: int = ROWS_PER_SEARCH,
) -> DataFrame:
    """Find the ``outcome``, ``exit_at`` and ``exit_price`` of a long entry at each bar's close.

    The trade exits at the barrier price on the first later bar within the time limit that hits a
    barrier; ``stop`` takes precedence if it hits both. Otherwise the outcome is ``timeout`` at the
    close of the last bar within the limit, or ``no_data`` if there is none. Prices must be finite,
    and timestamps unique per symbol.
    """
    time_micros = F.unix_micros("timestamp").alias("time")
    sliced = slicing.apply(bars).select(
        "symbol", SLICE_COLUMN, time_micros, "low", "high", "close"
    )
    sliced = sliced.withColumn("stands_for", F.lit(None).cast("int"))

    def simulate_trades(slice_bars: pa.Table) -> pa.Table:
        entry_bars = slice_bars.filter(slice_bars["stands_for"].is_null())
        return _search_exits(
            entry_bars.append_column("entry_price", entry_bars["close"]),
            slice_bars,
            rule,
        )

    with_summaries = sliced.unionByName(
        _build_slice_summary_bars(sliced, rule), allowMissingColumns=True
    )
    trades = materialize(
        with_summaries.groupBy("symbol", SLICE_COLUMN).applyInArrow(
            simulate_trades, _TRADE_SCHEMA
        )
    )
    cross_slice_exits = _resolve_cross_slice_exits(
        trades.filter("stands_for IS NOT NULL"), sliced, rule, trades_per_search
    )
    return (
        trades.filter("stands_for IS NULL")
        .union(cross_slice_exits)
        .select(
            "symbol",
            F.timestamp_micros("time").alias("timestamp"),
            "entry_price",
            "outcome",
            F.timestamp_micros("exit_time").alias("exit_at"),
            "exit_price",
        )
    )


def find_first_crossings(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index from each start where the value is at least its threshold.

    The result is ``len(values)`` where there is no crossing. The vectorized search ascends a
    segment tree of block maxima, skipping blocks below the threshold, and then descends it.
    """
    padding = (1 << len(values).bit_length()) - len(values)
    tree = [np.append(values, np.full(padding, np.inf))]
    while len(tree[-1]) > 1:
        tree.append(np.maximum(tree[-1][0::2], tree[-1][1::2]))
    indices = starts.copy()
    for height, maxima in enumerate(tree):
        blocks = indices >> height
        indices += (blocks & (maxima[blocks] < thresholds)) << height
    for height, maxima in reversed(list(enumerate(tree))):
        indices += (maxima[indices >> height] < thresholds).astype(np.int64) << height
    return indices


def _build_slice_summary_bars(sliced: DataFrame, rule: ExitRule) -> DataFrame:
    """For each slice, build one summary bar per later slice in which its trades could exit."""
    summaries = sliced.groupBy("symbol", F.col(SLICE_COLUMN).alias("stands_for")).agg(
        F.min("time").alias("time"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    time_window = Window.partitionBy("symbol").orderBy("time")
    summary_list = F.collect_list(F.struct("stands_for", "time", "low", "high"))
    lookahead = summaries.select(
        "symbol",
        F.lag("stands_for").over(time_window).alias(SLICE_COLUMN),
        summary_list.over(time_window.rangeBetween(0, rule.micros)).alias("reached"),
    )
    return lookahead.filter(F.col(SLICE_COLUMN).isNotNull()).select(
        "symbol", SLICE_COLUMN, F.inline("reached")
    )


def _resolve_cross_slice_exits(
    trades: DataFrame, sliced: DataFrame, rule: ExitRule, trades_per_search: int
) -> DataFrame:
    """Find each trade's exact exit within the slice its summary bar represents.

    A market crash closes all open trades in the same slice. To handle this skew, trades are salted
    and the slice's bars are replicated for each salt value.
    """
    keys = ["symbol", SLICE_COLUMN]
    trades = trades.select(
        "symbol", F.col("stands_for").alias(SLICE_COLUMN), "time", "entry_price"
    )
    salt_counts = materialize(
        trades.groupBy(keys).agg(
            F.ceil(F.count("*") / trades_per_search).alias("parts")
        )
    )
    salted_trades = trades.join(salt_counts, keys).withColumn(
        "part", F.pmod(F.xxhash64("time"), "parts")
    )
    salt_values = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    replicated_bars = sliced.join(salt_counts, keys).withColumn("part", salt_values)
    left, right = (
        df.drop("parts").groupBy(*keys, "part")
        for df in (salted_trades, replicated_bars)
    )
    return left.cogroup(right).applyInArrow(
        lambda entries, bars: _search_exits(entries, bars, rule), _TRADE_SCHEMA
    )


def _search_exits(trades: pa.Table, bars: pa.Table, rule: ExitRule) -> pa.Table:
    bars = bars.drop_columns("symbol").sort_by("time")
    times, lows, highs, closes = (
        bars[name].to_numpy() for name in ("time", "low", "high", "close")
    )
    entry_times = trades["time"].to_numpy()
    entry_prices = trades["entry_price"].to_numpy()
    stops = entry_prices * rule.stop
    targets = entry_prices * rule.target
    first_idx = np.searchsorted(times, entry_times, "right")
    last_idx = np.searchsorted(times, entry_times + rule.micros, "right") - 1
    stop_idx = find_first_crossings(-lows, first_idx, -stops)
    target_idx = find_first_crossings(highs, first_idx, targets)
    exit_idx = np.minimum(last_idx, np.minimum(stop_idx, target_idx))
    conditions = [last_idx < first_idx, exit_idx == stop_idx, exit_idx == target_idx]
    exit_prices = np.select(conditions[1:], [stops, targets], closes[exit_idx])
    return pa.table(
        {
            "symbol": trades["symbol"],
            "time": entry_times,
            "entry_price": entry_prices,
            "outcome": pa.array(_OUTCOMES).take(
                np.select(conditions, range(len(conditions)), len(conditions))
            ),
            "exit_time": pa.array(times[exit_idx], mask=conditions[0]),
            "exit_price": pa.array(exit_prices, mask=conditions[0]),
            "stands_for": bars["stands_for"].take(exit_idx),
        }
    )
