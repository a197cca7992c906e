"""Entry points for running the data quality reports on a folder of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from candlemill.markets import FEEDS, MARKET
from candlemill.operators.bars import union_with_labels
from candlemill.operators.movers import get_top_movers
from candlemill.operators.staging import stage_bars
from candlemill.plans.queries import market_movers_refresh
from candlemill.quality import coverage, messages, series, stored_bars
from candlemill.sources.dataset import Dataset
from candlemill.sources.layouts import REJECTED_MESSAGES
from candlemill.sources.tables import Warehouse


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine messages that cannot be decoded and return them with their rejection reasons."""
    quarantine = Warehouse.scratch(spark).table(REJECTED_MESSAGES)
    messages.quarantine_malformed(
        Dataset(spark, folder).read("bar_messages"), quarantine
    )
    value_bytes = F.length("value").cast("long").alias("value_bytes")
    return quarantine.read().select("seq", "topic", "sent_at", "reason", value_bytes)


def single_precision_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision loss from decoding as 32-bit floats, per topic and measure."""
    return messages.measure_precision_loss(Dataset(spark, folder).read("bar_messages"))


def approx_feed_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the delay from bar timestamp to broker arrival, per topic and day."""
    return messages.estimate_delay_quantiles(
        Dataset(spark, folder).read("bar_messages")
    )


def frequent_message_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that dominate a topic and cause partition skew."""
    return messages.find_frequent_keys(Dataset(spark, folder).read("bar_messages"))


def hot_history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the hot and history tables to check that all bars were exported unchanged."""
    dataset = Dataset(spark, folder)
    return stored_bars.reconcile(
        dataset.read("hot_bars"), [dataset.history(feed) for feed in FEEDS]
    )


def bar_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Record the stored bars that violate a quality rule, and count them per table and rule."""
    dataset = Dataset(spark, folder)
    tables = {
        name: dataset.read(name)
        for name in ("hot_bars", "market_history", "crypto_history")
    }
    failures = Warehouse.scratch(spark).table(stored_bars.FAILING_BARS)
    return stored_bars.check_bars(tables, dataset.read("watchlist"), failures)


def duplicate_volume_overcount(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate loads and resent bars inflate the daily mart's volume."""
    return stored_bars.measure_volume_overcount(Dataset(spark, folder).history(MARKET))


def bars_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Count both history tables' bars by trading session, including those outside market hours."""
    dataset = Dataset(spark, folder)
    histories = union_with_labels(
        {feed.name: dataset.history(feed) for feed in FEEDS}, "source"
    )
    return stored_bars.count_by_session(histories, "source")


def missing_minute_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps in each session where a symbol has no bars, as candidates for backfill."""
    return series.find_session_gaps(Dataset(spark, folder).history(MARKET))


def category_feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the intervals of a session in which no symbol in a market category has a bar."""
    return series.find_category_outages(
        Dataset(spark, folder).history(MARKET), MARKET.categories
    )


def stale_feed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive identical bars, which indicate a stale feed."""
    return series.find_stale_runs(Dataset(spark, folder).history(MARKET))


def price_spike_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bad ticks: close prices that deviate sharply from those of neighboring bars."""
    return series.detect_price_spikes(Dataset(spark, folder).history(MARKET))


def category_membership_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods during which each symbol belonged to each category."""
    return series.build_category_periods(Dataset(spark, folder).history(MARKET))


def approx_distinct_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct symbols and bars per day, week and month from stored daily sketches."""
    summary_table = Warehouse.scratch(spark).table(coverage.DAILY_COVERAGE)
    coverage.summarize_coverage(Dataset(spark, folder).history(MARKET), summary_table)
    return coverage.coverage_by_period(summary_table.read())
