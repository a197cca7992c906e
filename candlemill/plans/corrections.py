"""Apply backfilled and late-arriving bars to dates that were already exported."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import date_range, utc_date
from candlemill.markets import Feed
from candlemill.operators.bars import current_bars, union_with_labels
from candlemill.operators.days import aggregate_daily_bars
from candlemill.operators.staging import stage_bars
from candlemill.plans.export import get_unexported_bars
from candlemill.plans.marts import replace_movers
from candlemill.schemas import BAR, BAR_KEY
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import Table


def merge_corrections(backfill: DataFrame, history: Table, feed: Feed) -> list[date]:
    """Upsert a feed's backfilled bars into its history table and return the affected dates.

    The latest correction of a bar replaces all stored versions, or is inserted if there are none.
    """
    valid_bars = backfill.filter(F.col("category").isin(*feed.categories)).dropna(
        subset=list(BAR_KEY)
    )
    return history.create().upsert(current_bars(valid_bars.select(BAR.names)), BAR_KEY)


def restate_movers(
    backfill: DataFrame, history: Table, mart: Table, feed: Feed
) -> None:
    """Merge corrections into the history, then overwrite the affected dates in the movers mart."""
    replace_movers(history, mart, feed, merge_corrections(backfill, history, feed))


def backfill_late_bars(
    hot: DataFrame,
    histories: Mapping[Feed, Table],
    restated_table: Table,
    first_day: date,
    last_day: date,
) -> None:
    """Re-export a range of past dates and upsert the daily bars affected by late-arriving rows.

    The daily bars are written first. Late rows cannot be identified once they are in a history
    table, so in the reverse order a failure between the writes would lose track of which daily
    bars still need restating.
    """
    days = date_range(first_day, last_day)
    late_bars_by_feed = {
        feed: materialize(get_unexported_bars(hot, history.create(), feed, days))
        for feed, history in histories.items()
    }
    restated_by_source = {
        feed.name: _restated_daily_bars(history.read(days), late_bars_by_feed[feed])
        for feed, history in histories.items()
    }
    restated_table.create().upsert(
        union_with_labels(restated_by_source, "source"),
        ("source", "symbol", "trade_date"),
    )
    for feed, history in histories.items():
        history.append(late_bars_by_feed[feed])


def _restated_daily_bars(existing_bars: DataFrame, late_bars: DataFrame) -> DataFrame:
    join_keys = ["symbol", "trade_date"]
    added_counts = late_bars.groupBy(
        "symbol", utc_date("timestamp").alias("trade_date")
    ).agg(F.count("*").alias("added_bars"))
    return aggregate_daily_bars(stage_bars(existing_bars.unionByName(late_bars))).join(
        added_counts, join_keys
    )
