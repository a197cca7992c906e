"""Aggregate bars to one row per symbol and day, the grain that most reports read.

After this step a symbol's row count is bounded by the number of dates, whatever the bar frequency,
so windows partitioned only by symbol are safe.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.measures import is_positive
from candlemill.operators.staging import stage_bars

# Bits left for ``seq`` in a 63-bit sort key: time of day takes 17 in seconds, 37 in microseconds.
_SEQ_BITS_SECOND_PRECISION = 46
_SEQ_BITS_MICROSECOND_PRECISION = 26


def summarize_days(
    staged: DataFrame, **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Return the ``first`` and ``last`` bar per symbol and ``trade_date``, by time then arrival.

    Both are structs of ``ts``, ``seq`` and the ``open`` or ``close``, even if that price is null.
    ``aggregations`` maps extra columns to functions that can re-aggregate their own partial
    results, such as ``F.sum``.
    """
    return merge_daily_summaries(
        preaggregate_days(staged, **aggregations), **aggregations
    )


def preaggregate_days(
    staged: DataFrame, **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Partially aggregate bars to a few rows per symbol and day, for ``summarize_days``.

    Aggregating structs would make Spark sort every bar. To get a hash aggregation instead, the time
    of day and the low bits of ``seq`` are packed into an integer sort key. The high bits, which
    seldom vary, become a grouping key. Whole-second timestamps leave more bits for ``seq``, so
    those bars are grouped separately.
    """
    is_whole_second = "unix_micros(ts) % 1000000 = 0"
    seq_bits = f"if({is_whole_second}, {_SEQ_BITS_SECOND_PRECISION}, {_SEQ_BITS_MICROSECOND_PRECISION})"
    time_of_day = (
        f"pmod(unix_micros(ts), 86400000000) div if({is_whole_second}, 1000000, 1)"
    )
    packed = staged.selectExpr("*", f"{seq_bits} AS seq_bits").selectExpr(
        "*",
        "shiftright(seq, seq_bits) AS high_seq",
        f"shiftleft({time_of_day}, seq_bits) | (seq & ~shiftleft(-1L, seq_bits)) AS place",
    )

    def select_bar(agg_name: str, price_col: str) -> Column:
        fields = ", ".join(
            f"{agg_name}_by({name}, place) AS {name}" for name in ("seq", price_col)
        )
        return F.expr(f"({agg_name}(ts) AS ts, {fields})")

    return packed.groupBy("symbol", "trade_date", "seq_bits", "high_seq").agg(
        select_bar("min", "open").alias("first"),
        select_bar("max", "close").alias("last"),
        *[aggregate(name).alias(name) for name, aggregate in aggregations.items()],
    )


def merge_daily_summaries(
    summaries: DataFrame, **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Merge the ``summarize_days`` results of several sets of bars."""
    return summaries.groupBy("symbol", "trade_date").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *[aggregate(name).alias(name) for name, aggregate in aggregations.items()],
    )


def aggregate_daily_bars(staged: DataFrame) -> DataFrame:
    """Build the daily mart's OHLCV rows. Volume sums every stored row, including duplicates."""
    return summarize_days(staged, low=F.min, high=F.max, volume=F.sum).selectExpr(
        "symbol",
        "trade_date",
        "low AS day_low",
        "high AS day_high",
        "first.open AS day_open",
        "last.close AS day_close",
        "volume AS total_volume",
    )


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last finite, positive ``close`` per symbol and ``trade_date``, if there is one."""
    summaries = summarize_days(stage_bars(bars.filter(is_positive("close"))))
    return summaries.select("symbol", "trade_date", "last.close")


def with_gross_return(closes: DataFrame) -> DataFrame:
    """Add ``growth``: the daily close divided by the previous one, null on a symbol's first day."""
    prev_close = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return closes.withColumn("growth", F.col("close") / prev_close)
