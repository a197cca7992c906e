"""Open-to-close returns, and each day's top gainers and losers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import true_condition_names
from candlemill.functions.measures import simple_return
from candlemill.functions.times import is_trading_day
from candlemill.markets import CATEGORIES, Feed
from candlemill.operators.days import merge_daily_summaries, summarize_days
from candlemill.operators.ranking import get_top_and_bottom_k
from candlemill.operators.staging import stage_bars

MOVERS_PER_SIDE = 5

_CATEGORY_BITS = {category: 1 << index for index, category in enumerate(CATEGORIES)}


def day_ends(staged: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` bar and a ``categories`` bitmask per symbol and date.

    The first and last bars are selected across all of the symbol's categories.
    """
    cases = " ".join(
        f"WHEN '{name}' THEN {bit}" for name, bit in _CATEGORY_BITS.items()
    )
    flagged = staged.withColumn(
        "categories", F.expr(f"CASE category {cases} ELSE 0 END")
    )
    return summarize_days(flagged, categories=F.bit_or)


def merge_day_ends(ends: DataFrame) -> DataFrame:
    """Merge several ``day_ends`` results. Input order and duplicates do not affect the output."""
    return merge_daily_summaries(ends, categories=F.bit_or)


def compute_daily_returns(ends: DataFrame) -> DataFrame:
    """Compute ``return_pct``, as a fraction, from each day's first open to its last close.

    A day is dropped if either price is null or the open is not positive, with no fallback to
    another bar.
    """
    prices = ends.selectExpr(
        "symbol",
        "trade_date AS trade_day",
        "categories",
        "first.open AS open_price",
        "last.close AS close_price",
    )
    valid_prices = prices.filter("open_price > 0 AND close_price IS NOT NULL")
    return valid_prices.withColumn(
        "return_pct", simple_return("open_price", "close_price")
    )


def compute_open_to_close_returns(bars: DataFrame) -> DataFrame:
    """Stage raw bars and compute their daily returns. See ``compute_daily_returns``."""
    return compute_daily_returns(day_ends(stage_bars(bars)))


def has_category(category: str) -> Column:
    """Check whether the symbol had a bar in the category that day."""
    return F.expr(f"(categories & {_CATEGORY_BITS[category]}) != 0")


def explode_categories(returns: DataFrame, *feeds: Feed) -> DataFrame:
    """Explode the bitmask into one row per category of the feeds, on each feed's trading days."""
    conditions = {
        category: has_category(category) & is_trading_day(feed, "trade_day")
        for feed in feeds
        for category in feed.categories
    }
    other_cols = [
        name for name in returns.columns if name not in ("symbol", "categories")
    ]
    return returns.select(
        "symbol",
        F.explode(true_condition_names(conditions)).alias("category"),
        *other_cols,
    )


def rank_movers(
    returns: DataFrame, *feeds: Feed, k: int = MOVERS_PER_SIDE
) -> DataFrame:
    """Rank returns per day and category, keeping a ``gain_rank`` or ``loss_rank`` up to ``k``.

    Returns are not filtered by sign, and a symbol in both rankings appears once.
    """
    candidates = explode_categories(returns, *feeds)
    ranked = get_top_and_bottom_k(
        candidates, ["trade_day", "category"], "return_pct", k, "symbol"
    )
    return ranked.withColumnsRenamed(
        {"top_rank": "gain_rank", "bottom_rank": "loss_rank"}
    )


def get_top_movers(
    staged: DataFrame, feed: Feed, k: int = MOVERS_PER_SIDE
) -> DataFrame:
    """Build the rows of a feed's movers mart from its staged bars."""
    return rank_movers(compute_daily_returns(day_ends(staged)), feed, k=k)


def unpivot_by_side(movers: DataFrame, k: int = MOVERS_PER_SIDE) -> DataFrame:
    """Unpivot gain and loss ranks into ``side`` and ``mover_rank``, keeping ranks up to ``k``."""
    sides = F.stack(F.lit(2), F.lit("gain"), "gain_rank", F.lit("loss"), "loss_rank")
    return movers.select("*", sides.alias("side", "mover_rank")).filter(
        F.col("mover_rank") <= k
    )
