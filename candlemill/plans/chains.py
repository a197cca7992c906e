"""End-to-end pipelines, from the feed to the marts.

Pipelines do not track their own progress. Every stage is idempotent, so an interrupted pipeline
can simply be rerun with the same warehouse and checkpoint folder.
"""

import logging
import time
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import DAY, to_utc
from candlemill.markets import CATEGORIES, FEEDS, MARKET, Feed
from candlemill.operators.movers import get_top_movers
from candlemill.plans.export import export_days, export_deadline
from candlemill.plans.maintenance import expire_bars
from candlemill.plans.marts import MOVER_KEY, refresh_daily_bars, read_staged_history
from candlemill.plans.publish import publish_quotes
from candlemill.sources import layouts
from candlemill.sources.brokers import Broker
from candlemill.sources.tables import Table, Warehouse
from candlemill.streaming.ingest import ingest_bars
from candlemill.streaming.runner import StreamRun

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)


def run_quotes_to_daily_bars(
    polls: DataFrame,
    watchlist: DataFrame,
    broker: Broker,
    warehouse: Warehouse,
    checkpoint: str,
) -> None:
    """Publish polled quotes, ingest the messages, export every market date and build daily bars."""
    hot = warehouse.table(layouts.HOT_BARS)
    history = warehouse.table(layouts.history(MARKET))
    publish_quotes(polls, watchlist, broker)
    _ingest_available_messages(broker.subscribe(CATEGORIES), hot, checkpoint)
    days = hot.days()
    export_days(hot.read(days), history, MARKET, days)
    refresh_daily_bars(history, warehouse.table(layouts.DAILY_BARS), days)


def run_daily_schedule(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    until: datetime | None = None,
    retry_delay: timedelta = RETRY_DELAY,
) -> None:
    """Update both history tables and movers marts as if the daily schedule had run.

    Runs all exports due by ``until``, or by default those for every date in the log. The system
    clock is never read: the hot table stores each bar's ``sent_at``, and an export includes only
    bars that arrived before its deadline. This lets a feed's due dates be exported in one pass.
    """
    hot = warehouse.table(layouts.TIMED_HOT_BARS)
    _ingest_available_messages(messages, hot, checkpoint)
    days = hot.days()
    if not days:
        return

    for feed in FEEDS:
        due_days = [
            day
            for day in days
            if feed.trades_on(day) and _is_export_due(feed, day, until)
        ]
        history = warehouse.table(layouts.history(feed))
        on_time_bars = hot.read(due_days).filter(
            F.col("sent_at") < export_deadline(feed)
        )
        retry_once(
            partial(export_days, on_time_bars, history, feed, due_days), retry_delay
        )
        mart = warehouse.table(layouts.top_movers(feed)).create()
        mart.upsert(
            get_top_movers(read_staged_history(history, due_days), feed), MOVER_KEY
        )

    # Retain bars past their TTL while an export for their date is still pending.
    pending_days = [
        day
        for day in days
        if not all(_is_export_due(feed, day, until) for feed in FEEDS)
    ]
    expire_bars(hot, until or _get_last_export_time(days[-1]), spared_days=pending_days)


def retry_once[T](step: Callable[[], T], delay: timedelta = RETRY_DELAY) -> T:
    """Run a step, retrying once after a delay if it fails. A second failure propagates."""
    try:
        return step()
    except Exception:
        log.exception("The step failed; trying once more in %s", delay)
    time.sleep(delay.total_seconds())
    return step()


def _ingest_available_messages(
    messages: DataFrame, hot: Table, checkpoint: str
) -> None:
    quarantine = hot.warehouse.table(layouts.REJECTED_MESSAGES)
    ingest_bars(messages, hot, quarantine, StreamRun(checkpoint)).awaitTermination()


def _is_export_due(feed: Feed, day: date, until: datetime | None) -> bool:
    return until is None or (
        day <= to_utc(until).date() and feed.export_instant(day) <= until
    )


def _get_last_export_time(day: date) -> datetime:
    # Clamp the date: an outlier bar dated date.max would overflow the next-day export time.
    return max(feed.export_instant(min(day, date.max - DAY)) for feed in FEEDS)
