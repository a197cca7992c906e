"""Export bars from the short-retention hot table to the permanent history tables."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import exchange_instant, is_on_dates, utc_date
from candlemill.markets import Feed
from candlemill.schemas import BAR, MEASURES, VERSION_KEY
from candlemill.sources.tables import Table

log = logging.getLogger(__name__)


def export_deadline(feed: Feed) -> Column:
    """Return the export deadline for a bar's date. Bars arriving at or after it miss the export."""
    run_date = F.date_add(utc_date("timestamp"), feed.export_lag_days)
    return exchange_instant(run_date, feed.export_time)


def filter_feed_bars(bars: DataFrame, feed: Feed, days: Collection[date]) -> DataFrame:
    """Filter bars to a feed's categories and the given UTC dates."""
    return bars.filter(
        is_on_dates("timestamp", days) & F.col("category").isin(*feed.categories)
    )


def get_unexported_bars(
    hot: DataFrame, history: Table, feed: Feed, days: Collection[date]
) -> DataFrame:
    """Return the feed's unexported bar versions for ``days``, deduplicated, with NaN as null."""
    bars = (
        filter_feed_bars(hot, feed, days)
        .select(BAR.names)
        .dropDuplicates(list(VERSION_KEY))
    )
    new_bars = history.unstored(bars, VERSION_KEY, days)
    return new_bars.withColumns({name: F.nanvl(name, F.lit(None)) for name in MEASURES})


def export_days(
    hot: DataFrame, history: Table, feed: Feed, days: Collection[date]
) -> int:
    """Append the feed's hot bars for the given UTC dates to its history; return the number added.

    Existing rows are never modified, so rerunning after the hot bars have expired deletes nothing,
    and rerunning after a failure adds only the missing rows. An empty slice just logs a warning.
    """
    history.create()
    dates_text = ", ".join(map(str, days)) or "any date"
    added_count = history.append(
        get_unexported_bars(hot, history, feed, days), one_day=len(days) == 1
    ).count()
    if not added_count and filter_feed_bars(hot, feed, days).isEmpty():
        log.warning("The hot table has no %s bars of %s", feed.name, dates_text)
    else:
        log.info("Added %d bars of %s to %s", added_count, dates_text, history.name)
    return added_count


def export_day(hot: DataFrame, history: Table, feed: Feed, run_date: date) -> int:
    """Run the daily export: the run date's market bars, or the previous day's crypto bars."""
    return export_days(hot, history, feed, [feed.exported_day(run_date)])
