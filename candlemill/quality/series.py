"""Time series quality checks: gaps, stale feeds, price spikes and category changes."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import (
    MINUTE,
    SESSION_MINUTES,
    exchange_date,
    exchange_instant,
    in_session,
    to_utc,
    timestamp_literal,
    is_weekday,
    session_minute,
)
from candlemill.markets import SESSION_OPEN
from candlemill.operators.bars import (
    build_symbol_time_slicing,
    current_bars,
    get_current_closes,
    with_finite_measures,
)
from candlemill.operators.series import Slicing, find_runs, with_neighbours
from candlemill.schemas import MEASURES

FRESHNESS_THRESHOLD = 15 * MINUTE

_WORD_BITS = 60
_SESSION_WORDS = ceil(SESSION_MINUTES / _WORD_BITS)


def get_feed_status(
    bars: DataFrame,
    watchlist: DataFrame,
    as_of: datetime,
    max_age: timedelta = FRESHNESS_THRESHOLD,
) -> DataFrame:
    """Classify each watched or received symbol as live, stale, silent or unlisted at ``as_of``."""
    symbol_stats = (
        bars.filter(F.col("timestamp") <= timestamp_literal(as_of))
        .groupBy("symbol")
        .agg(
            F.max("timestamp").alias("last_bar_at"),
            F.count_distinct("timestamp").alias("bars"),
        )
    )
    status = (
        F.when(F.col("category").isNull(), "unlisted")
        .when(F.col("last_bar_at").isNull(), "silent")
        .when(
            F.col("last_bar_at") >= timestamp_literal(to_utc(as_of) - max_age), "live"
        )
        .otherwise("stale")
    )
    symbols = watchlist.join(symbol_stats, "symbol", "full").fillna({"bars": 0})
    return symbols.withColumn("status", status)


def find_category_outages(bars: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Find runs of trading minutes in which a category has no bars, including entire sessions.

    Checks every weekday between the first and last dates on which any of the categories traded.
    """
    bars = bars.filter(F.col("category").isin(*categories) & in_session("timestamp"))
    bounds = (exchange_date(agg_fn("timestamp")) for agg_fn in (F.min, F.max))
    days = bars.agg(F.sequence(*bounds).alias("days")).select(
        F.explode("days").alias("session_date")
    )
    expected_sessions = days.withColumn("category", F.explode(F.lit([*categories])))
    return find_session_gaps(
        bars, "category", expected_sessions.filter(is_weekday("session_date"))
    )


def find_session_gaps(
    bars: DataFrame,
    group_col: str = "symbol",
    expected_sessions: DataFrame | None = None,
) -> DataFrame:
    """Find runs of missing minutes in each trading session, per symbol or category.

    By default, only sessions in which the group has at least one bar are checked. Pass
    ``expected_sessions``, keyed by ``group_col`` and ``session_date``, to check those instead.

    Minute coverage is stored as a bitmap of a few integers, so partial aggregation reduces the
    bars to one small row per group and session before the shuffle.
    """
    minutes = bars.filter(in_session("timestamp")).select(
        group_col,
        exchange_date("timestamp").alias("session_date"),
        session_minute("timestamp").alias("minute"),
    )
    word_index = (F.col("minute") / _WORD_BITS).cast("int")
    bit = F.expr(f"shiftleft(1L, minute % {_WORD_BITS})")
    words = [
        F.bit_or(F.when(word_index == n, bit).otherwise(0))
        for n in range(_SESSION_WORDS)
    ]
    bit_string = F.concat(
        *[F.rpad(F.reverse(F.bin(word)), _WORD_BITS, "0") for word in words]
    )
    # One digit per minute, with a sentinel "1" at each end for the time outside the session.
    bitmap = F.concat(
        F.lit("1"), F.substring(bit_string, 1, SESSION_MINUTES), F.lit("1")
    )
    sessions = minutes.groupBy(group_col, "session_date").agg(
        bitmap.cast("binary").alias("chart")
    )
    if expected_sessions is not None:
        empty_bitmap = F.lit(b"1" + b"0" * SESSION_MINUTES + b"1")
        sessions = expected_sessions.join(sessions, [group_col, "session_date"], "left")
        sessions = sessions.withColumn("chart", F.coalesce("chart", empty_bitmap))

    # A gap starts where a covered minute is followed by a missing one.
    minute_offsets = F.explode(F.sequence(F.lit(0), F.lit(SESSION_MINUTES - 1)))
    start = F.col("start")
    gaps = sessions.withColumn("start", minute_offsets).filter(
        F.substring("chart", start + 1, 2) == F.lit(b"10")
    )
    end = F.position(F.lit("1"), F.col("chart").cast("string"), start + 2) - 2
    open_seconds = F.unix_seconds(exchange_instant("session_date", SESSION_OPEN))
    return gaps.select(
        group_col,
        "session_date",
        F.timestamp_seconds(open_seconds + start * 60).alias("gap_start"),
        F.timestamp_seconds(open_seconds + end * 60).alias("gap_end"),
        (end - start).cast("long").alias("missing_minutes"),
    )


def find_stale_runs(bars: DataFrame, min_deliveries: int = 3) -> DataFrame:
    """Find runs of consecutive identical bars in each symbol's feed, in arrival order."""
    compare_cols = ["timestamp", *MEASURES]
    deliveries = with_finite_measures(bars).select("seq", "symbol", *compare_cols)
    slicing = Slicing.of(bars, ["symbol"], "seq", count_repeats=True)
    deduplicated = slicing.thin_out(deliveries, DataFrame.distinct)
    stale_runs = find_runs(deduplicated, slicing, compare_cols, min_deliveries)
    return stale_runs.select(
        "symbol",
        "timestamp",
        F.col("run_first").alias("first_seq"),
        F.col("run_last").alias("last_seq"),
        F.col("run_length").alias("deliveries"),
    )


def build_category_periods(bars: DataFrame) -> DataFrame:
    """Build each symbol's category history (SCD type 2). The latest ``valid_to`` is null."""
    periods = find_runs(
        current_bars(bars), build_symbol_time_slicing(bars), ["category"]
    )
    return periods.select(
        "symbol",
        "category",
        F.col("run_first").alias("valid_from"),
        F.col("run_next").alias("valid_to"),
        F.col("run_length").alias("bars"),
    )


def detect_price_spikes(
    bars: DataFrame, radius: int = 5, factor: float = 2.0
) -> DataFrame:
    """Find closes that differ from their centred rolling median by more than the given factor.

    The window covers the bar and up to ``radius`` bars on each side, and needs at least three bars.
    For an even count the lower median is used, so the median is always an actual quoted price.
    """
    close = F.col("close")
    count = F.size("nearby")
    median = F.col("median_close")

    def is_outlier(low: Column, high: Column) -> Column:
        return (close > low * factor) | (close < high / factor)

    # Prefilter on the window's min and max so the median is computed for only a few candidates.
    is_candidate = is_outlier(F.array_min("nearby"), F.array_max("nearby"))
    return (
        with_neighbours(
            get_current_closes(bars),
            build_symbol_time_slicing(bars),
            "close",
            radius,
            is_candidate,
        )
        .withColumn("nearby", F.sort_array(F.array_compact("nearby")))
        .withColumn("median_close", F.get("nearby", ((count - 1) / 2).cast("int")))
        .filter((count >= 3) & is_outlier(median, median))
        .select("symbol", "timestamp", close, median, (close / median).alias("ratio"))
    )
