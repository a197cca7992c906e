"""Entry points for running the batch jobs on a folder of input tables.

The input folder is never modified. Jobs that write use a new warehouse in the session's shared
folder, work on copies of the tables they modify, and read their results back from there.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from candlemill.functions.measures import finite_or_null
from candlemill.functions.times import timestamp_literal
from candlemill.markets import CRYPTO, FEEDS, MARKET, Feed
from candlemill.operators.bars import union_with_labels
from candlemill.operators.staging import register_staging_view
from candlemill.plans import chains, corrections, export, marts, publish, releases
from candlemill.plans.replay import replay_repaired
from candlemill.schemas import MEASURE_FIELDS, MEASURES, STRING, schema
from candlemill.sources import layouts
from candlemill.sources.brokers import FolderBroker
from candlemill.sources.database import DatabaseTable, PlainTable
from candlemill.sources.dataset import Dataset
from candlemill.sources.scratch import materialize, new_scratch_path
from candlemill.sources.tables import Layout, Table, Warehouse

# The last three weekday runs up to RUN_DATE, each mapped to the history's cutoff timestamp at the
# time its movers were refreshed. The last run read the full history.
RECENT_RUNS = MappingProxyType(
    {
        date(2025, 3, 7): datetime(2025, 3, 7, 17, tzinfo=UTC),
        date(2025, 3, 10): datetime(2025, 3, 10, 17, tzinfo=UTC),
    }
)


def publish_bar_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the polled quotes to a file-based broker and read the messages back."""
    dataset = Dataset(spark, folder)
    broker = FolderBroker(spark, new_scratch_path(spark, "broker"))
    publish.publish_quotes(
        dataset.read("quote_polls"), dataset.read("watchlist"), broker
    )

    payload_json = F.col("value").cast("string")
    payload = F.from_json(payload_json, schema(timestamp=STRING, **MEASURE_FIELDS))
    return broker.read().select(
        F.col("sent_at").alias("polled_at"),
        "topic",
        F.col("key").cast("string").alias("message_key"),
        payload_json.alias("message_value"),
        F.inline_outer(F.array(payload)).alias("timestamp_text", *MEASURES),
    )


def market_movers_refresh(
    spark: SparkSession, folder: str, runs: Mapping[date, datetime | None] = RECENT_RUNS
) -> DataFrame:
    """Refresh the market movers once per run, using only the bars before that run's cutoff."""
    staged = _stage_history(Dataset(spark, folder), MARKET)
    mart = Warehouse.scratch(spark).table(layouts.top_movers(MARKET))
    for run_date, cutoff in runs.items():
        available_bars = (
            staged.filter(F.col("ts") < timestamp_literal(cutoff)) if cutoff else staged
        )
        marts.refresh_movers(available_bars, mart, MARKET, run_date)
    return mart.read()


def daily_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full daily bar mart from the market history."""
    mart = Warehouse.scratch(spark).table(layouts.DAILY_BARS)
    marts.build_daily_bars(_stage_history(Dataset(spark, folder), MARKET), mart)
    return mart.read()


def market_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of the top five gainers and losers per weekday and market category."""
    return _build_full_movers(Dataset(spark, folder), MARKET)


def crypto_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of the top five crypto gainers and losers per day."""
    return _build_full_movers(Dataset(spark, folder), CRYPTO)


def daily_mart_append_runs(
    spark: SparkSession, folder: str, run_dates: Sequence[date] = tuple(RECENT_RUNS)
) -> DataFrame:
    """Append a snapshot of all daily bars up to each run date."""
    staged = _stage_history(Dataset(spark, folder), MARKET)
    snapshots = Warehouse.scratch(spark).table(layouts.DAILY_BAR_RUNS)
    marts.append_daily_bars(staged, snapshots, *run_dates)
    return snapshots.read()


def staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register ``staged_market_history`` and ``staged_crypto_history`` and return their rows."""
    dataset = Dataset(spark, folder)
    views = {feed.name: _stage_history(dataset, feed) for feed in FEEDS}
    return union_with_labels(views, "source").drop("trade_date")


def quotes_to_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Run polled quotes through the broker, hot table and history into the daily mart."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    chains.run_quotes_to_daily_bars(
        dataset.read("quote_polls"),
        dataset.read("watchlist"),
        FolderBroker(spark, new_scratch_path(spark, "broker")),
        warehouse,
        new_scratch_path(spark, "stream"),
    )
    return warehouse.table(layouts.DAILY_BARS).read()


def scheduled_messages_to_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily schedule over the message log, from ingestion to both movers marts."""
    warehouse = Warehouse.scratch(spark)
    messages = Dataset(spark, folder).stream("bar_messages")
    checkpoint = new_scratch_path(spark, "stream")
    chains.run_daily_schedule(
        messages, warehouse, checkpoint, retry_delay=timedelta(seconds=10)
    )
    market_mart, crypto_mart = (
        warehouse.table(layouts.top_movers(feed)).create() for feed in FEEDS
    )
    return market_mart.read().union(crypto_mart.read())


def history_corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge backfilled bars into the market history and return its rows for the affected dates."""
    dataset = Dataset(spark, folder)
    history = _copy_to_warehouse(dataset, layouts.history(MARKET))
    return history.read(
        corrections.merge_corrections(dataset.read("backfill_bars"), history, MARKET)
    )


def restate_movers_after_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the crypto history, restate the affected dates' movers and return the full mart."""
    dataset = Dataset(spark, folder)
    history = _copy_to_warehouse(dataset, layouts.history(CRYPTO))
    mart = history.warehouse.table(layouts.top_movers(CRYPTO))
    marts.build_movers(_stage_history(dataset, CRYPTO), mart, CRYPTO)
    corrections.restate_movers(dataset.read("backfill_bars"), history, mart, CRYPTO)
    return mart.read()


def late_bar_catch_up(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2025, 3, 5),
    last_day: date = date(2025, 3, 10),
) -> DataFrame:
    """Backfill bars that missed their export and return the restated daily bars."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    histories = {
        feed: _copy_to_warehouse(dataset, layouts.history(feed), warehouse)
        for feed in FEEDS
    }
    restated_table = warehouse.table(layouts.RESTATED_DAILY_BARS)
    corrections.backfill_late_bars(
        dataset.read("hot_bars"), histories, restated_table, first_day, last_day
    )
    return restated_table.read()


def sql_warehouse_publish(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[datetime | None] = (datetime(2025, 3, 7, 17, tzinfo=UTC), None),
) -> DataFrame:
    """Publish one release per cutoff and summarize each using plain SQL from a new session."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    paths = {
        feed: dataset.path(f"{feed.name}_history.parquet").replace("`", "``")
        for feed in FEEDS
    }
    close_columns = {
        **dict.fromkeys(releases.STAGING_VIEWS.values(), "close"),
        **dict.fromkeys(releases.MOVER_VIEWS.values(), "close_price"),
        releases.DAILY_VIEW: "day_close",
    }

    def summarize_view(session: SparkSession, view: str) -> DataFrame:
        close_sum = F.sum(finite_or_null(close_columns[view])).alias("close_sum")
        df = session.sql(f"SELECT * FROM {warehouse.qualified(view)}")
        return df.groupBy("symbol").agg(F.count("*").alias("row_count"), close_sum)

    summaries = {}
    for release_no, cutoff in enumerate(cutoffs, 1):
        releases.publish_release(
            {f: f"parquet.`{paths[f]}`" for f in FEEDS}, warehouse, cutoff
        )
        session, path = spark.newSession(), new_scratch_path(spark, "release")
        summary = union_with_labels(
            {view: summarize_view(session, view) for view in close_columns}, "relation"
        )
        summary.write.parquet(path)
        summaries[release_no] = spark.read.schema(summary.schema).parquet(path)
    return union_with_labels(summaries, "release_no")


def _copy_to_warehouse(
    dataset: Dataset, layout: Layout, warehouse: Warehouse | None = None
) -> Table:
    table = (warehouse or Warehouse.scratch(dataset.spark)).table(layout).create()
    table.append(dataset.read(layout.name))
    return table


def _stage_history(dataset: Dataset, feed: Feed) -> DataFrame:
    return register_staging_view(dataset.history(feed), layouts.history(feed).name)


def _run_export(dataset: Dataset, feed: Feed, run_date: date) -> DataFrame:
    history = _copy_to_warehouse(dataset, layouts.history(feed))
    export.export_day(dataset.read("hot_bars"), history, feed, run_date)
    return history.read([feed.exported_day(run_date)])


def _build_full_movers(dataset: Dataset, feed: Feed) -> DataFrame:
    mart = Warehouse.scratch(dataset.spark).table(layouts.top_movers(feed))
    marts.build_movers(_stage_history(dataset, feed), mart, feed)
    return mart.read()
