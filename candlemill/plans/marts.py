"""Build and refresh the daily bar and top movers marts."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import DAY, date_literal, is_on_or_after
from candlemill.markets import CRYPTO, MARKET, Feed
from candlemill.operators.days import aggregate_daily_bars
from candlemill.operators.movers import get_top_movers
from candlemill.operators.staging import register_staging_view
from candlemill.plans.export import export_day
from candlemill.sources.scratch import cached
from candlemill.sources.tables import Table

MOVER_KEY = ("symbol", "trade_day", "category")
DEFAULT_LOOKBACK = DAY


def read_staged_history(
    history: Table, days: Collection[date] | None = None
) -> DataFrame:
    """Register and read a history table's staging view, optionally filtered to ``days``."""
    staged = register_staging_view(history.read_partitioned(), history.layout.name)
    if days is None:
        return staged
    return staged.filter(F.col("trade_date").isin([date_literal(day) for day in days]))


def is_built(mart: Table) -> bool:
    """Return whether a build of the mart has completed. Interrupted builds do not count."""
    return mart.create().last_rewrite() is not None


def build_daily_bars(staged: DataFrame, mart: Table) -> None:
    """Fully rebuild the daily bar mart, overwriting any existing data."""
    mart.create().replace(aggregate_daily_bars(staged))


def refresh_daily_bars(
    history: Table, mart: Table, changed_days: Collection[date]
) -> None:
    """Recompute daily bars for the changed dates and for any dates missing from the mart."""
    days = {*changed_days, *(set(history.days()) - set(mart.create().days()))}
    mart.replace(aggregate_daily_bars(read_staged_history(history, days)), days)


def append_daily_bars(staged: DataFrame, snapshots: Table, *run_dates: date) -> None:
    """Append a snapshot of all daily bars up to each run date, skipping dates that have one.

    Existing snapshots are not modified, so the table shows the data as of each run. Run dates
    passed in the same call share a single scan of the history.
    """
    existing_run_dates = snapshots.create().days()
    with cached(aggregate_daily_bars(staged)) as daily_bars:
        for run_date in sorted(set(run_dates).difference(existing_run_dates)):
            snapshot = daily_bars.filter(F.col("trade_date") <= date_literal(run_date))
            snapshots.append(snapshot.withColumn("run_date", date_literal(run_date)))


def build_movers(staged: DataFrame, mart: Table, feed: Feed) -> None:
    """Fully rebuild a feed's movers mart, overwriting any existing data."""
    mart.create().replace(get_top_movers(staged, feed))


def filter_lookback_window(
    staged: DataFrame, run_date: date, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the bars for an incremental run, from ``run_date - lookback`` onward."""
    first_day = run_date - lookback
    # The predicates are equivalent: the date prunes table partitions, the timestamp row groups.
    date_filter = F.col("trade_date") >= date_literal(first_day)
    timestamp_filter = is_on_or_after("ts", first_day)
    return staged.filter(date_filter & timestamp_filter)


def refresh_movers(
    staged: DataFrame,
    mart: Table,
    feed: Feed,
    run_date: date,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> None:
    """Build a movers mart on the first run, and upsert the lookback window on later runs.

    The upsert never deletes, so a symbol that drops out of a day's rankings keeps its stale row.
    Use ``replace_movers`` to overwrite entire dates instead.
    """
    if is_built(mart):
        mart.upsert(
            get_top_movers(filter_lookback_window(staged, run_date, lookback), feed),
            MOVER_KEY,
        )
    else:
        build_movers(staged, mart, feed)


def replace_movers(
    history: Table, mart: Table, feed: Feed, days: Collection[date]
) -> None:
    """Recompute and overwrite the rankings for ``days``, or build the mart if it is not yet built.

    All stale ranks are removed, and a date that no longer has any movers is cleared.
    """
    if is_built(mart):
        mart.replace(get_top_movers(read_staged_history(history, days), feed), days)
    else:
        build_movers(read_staged_history(history), mart, feed)


def run_market_end_of_day(
    hot: DataFrame, history: Table, daily_mart: Table, run_date: date
) -> None:
    """Export the run date's market bars and, on success, refresh the daily bar mart."""
    export_day(hot, history, MARKET, run_date)
    refresh_daily_bars(history, daily_mart, [MARKET.exported_day(run_date)])


def run_crypto_end_of_day(
    hot: DataFrame, history: Table, movers_mart: Table, run_date: date
) -> None:
    """Export the previous day's crypto bars and, on success, refresh the crypto movers mart."""
    export_day(hot, history, CRYPTO, run_date)
    refresh_movers(read_staged_history(history), movers_mart, CRYPTO, run_date)
