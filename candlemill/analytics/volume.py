"""Trading volume reports. All reports use only the latest version of each bar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.measures import is_nonnegative, is_positive
from candlemill.functions.times import (
    exchange_date,
    in_session,
    session_minute,
    utc_date,
)
from candlemill.markets import MARKET_CATEGORIES
from candlemill.operators.bars import current_bars, deduplicate_bars_in_slices
from candlemill.operators.series import Slicing, running_sums


def compute_running_vwap(bars: DataFrame) -> DataFrame:
    """Compute cumulative volume and typical-price VWAP at each bar, per symbol and day."""
    day = utc_date("timestamp").alias("day")
    typical_price = (F.col("high") + F.col("low") + F.col("close")) / 3
    # Keep invalid versions with a null volume so they still supersede earlier versions.
    volume = F.when(
        is_positive("high", "low", "close") & is_nonnegative("volume"), F.col("volume")
    )
    value = (typical_price * volume).alias("value")
    versions = bars.select(
        "symbol", day, "timestamp", "seq", volume.alias("volume"), value
    )
    slicing = Slicing.of(versions, ["symbol", "day"], "timestamp", count_repeats=True)
    valid_bars = deduplicate_bars_in_slices(versions, slicing).filter(
        F.col("volume").isNotNull()
    )
    running_totals = running_sums(
        valid_bars, slicing, cum_volume="volume", cum_value="value"
    )
    vwap = F.try_divide("cum_value", "cum_volume").alias("vwap")
    return running_totals.select("symbol", "timestamp", "cum_volume", vwap)


def compute_intraday_profile(bars: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Compute each symbol's volume distribution by time slot, numbered from the session open."""
    session_bars = current_bars(bars.filter(in_session("timestamp"))).filter(
        is_nonnegative("volume")
    )
    slot = (session_minute("timestamp") / slot_minutes).cast("int").alias("slot")
    slot_volumes = session_bars.groupBy("symbol", slot).agg(
        F.count_distinct(exchange_date("timestamp")).alias("days"),
        F.sum("volume").alias("volume"),
    )
    total_volume = F.sum("volume").over(Window.partitionBy("symbol"))
    return slot_volumes.withColumn("volume_share", F.try_divide("volume", total_volume))


def rank_most_active_symbols(bars: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` symbols by volume per market category and day; ties share a rank.

    Category totals are joined rather than computed in the window, so each task can apply the
    top-k filter locally before the shuffle.
    """
    group_keys = ["category", "trade_day"]
    volumes = (
        current_bars(bars)
        .filter(F.col("category").isin(*MARKET_CATEGORIES) & is_positive("volume"))
        .groupBy("category", utc_date("timestamp").alias("trade_day"), "symbol")
        .agg(F.sum("volume").alias("total_volume"))
    )
    totals = volumes.groupBy(*group_keys).agg(
        F.sum("total_volume").alias("category_volume")
    )
    rank = F.rank().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("total_volume"))
    )
    top_symbols = volumes.withColumn("place", rank).filter(F.col("place") <= k)
    return top_symbols.join(totals, group_keys).select(
        *volumes.columns,
        (F.col("total_volume") / F.col("category_volume")).alias("volume_share"),
        F.col("place").cast("long").alias("volume_rank"),
    )


def find_unusual_volume_days(
    bars: DataFrame, threshold: float = 3.0, lookback_days: int = 20, min_days: int = 10
) -> DataFrame:
    """Find days when a symbol's volume exceeds ``threshold`` times its trailing average.

    The average covers up to ``lookback_days`` prior trading days, with ``min_days`` required.
    """
    daily_volumes = (
        current_bars(bars)
        .filter(is_positive("volume"))
        .groupBy("symbol", utc_date("timestamp").alias("trade_date"))
        .agg(F.sum("volume").alias("day_volume"))
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy("trade_date")
        .rowsBetween(-lookback_days, -1)
    )
    ratios = daily_volumes.withColumns(
        {
            "usual_volume": F.avg("day_volume").over(window),
            "prior_days": F.count("*").over(window),
        }
    ).withColumn("volume_ratio", F.col("day_volume") / F.col("usual_volume"))
    return ratios.filter(
        (F.col("prior_days") >= min_days) & (F.col("volume_ratio") > threshold)
    )


def compute_turnover_subtotals(bars: DataFrame) -> DataFrame:
    """Sum turnover (close * volume) per category and day, per category, per day, and overall.

    Bars are pre-aggregated by symbol and day, so the cube expands only those aggregates into its
    four grouping sets.
    """
    daily_turnover = (
        current_bars(bars)
        .filter(is_positive("close") & is_nonnegative("volume"))
        .groupBy("category", utc_date("timestamp").alias("trade_date"), "symbol")
        .agg(
            F.count("*").alias("bars"),
            F.sum(F.col("close") * F.col("volume")).alias("turnover"),
        )
    )
    subtotals = daily_turnover.cube("category", "trade_date").agg(
        F.grouping_id().cast("int").alias("level_no"),
        F.sum("bars").alias("bars"),
        F.count_distinct("symbol").alias("symbols"),
        F.sum("turnover").alias("turnover"),
    )
    level = F.get(
        F.lit(["category_day", "category", "day", "total"]), "level_no"
    ).alias("level")
    return subtotals.select(
        level, "category", "trade_date", "bars", "symbols", "turnover"
    )
