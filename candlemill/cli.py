"""Run one job of the market bar warehouse. Any failure ends the process with a non-zero status."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.functions.times import date_range, to_utc
from candlemill.markets import CATEGORIES, CRYPTO, FEEDS, MARKET, Feed
from candlemill.operators.messages import bars_in
from candlemill.plans import chains, corrections, export, maintenance, marts, releases
from candlemill.plans.database_cycle import export_and_expire
from candlemill.plans.publish import publish_quotes
from candlemill.plans.replay import replay_repaired
from candlemill.queries import discover_queries
from candlemill.session import build_session
from candlemill.sources import layouts
from candlemill.sources.brokers import Broker, FolderBroker, KafkaBroker
from candlemill.sources.database import DatabaseTable, PlainTable
from candlemill.sources.dataset import read_input
from candlemill.sources.tables import Warehouse
from candlemill.streaming import live, monitors
from candlemill.streaming.ingest import ingest_bars
from candlemill.streaming.runner import StreamRun

LIVE_JOBS = {
    "current-bars": live.keep_current_bars,
    "candles": live.keep_candles,
    "top-movers": live.keep_top_movers,
    "range-alerts": live.keep_range_alerts,
    "sessions": monitors.track_sessions,
    "out-of-order": monitors.find_out_of_order_bars,
    "throughput": monitors.measure_throughput,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("candlemill").setLevel(logging.INFO)
        # A job's tables must outlive the process, so it needs a metastore. A query's need not.
        catalog = "in-memory" if args.run is _query else "hive"
        spark = build_session(settings={"spark.sql.catalogImplementation": catalog})
    args.run(Warehouse(spark, args.database, args.location), args)


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Send polled quotes to the broker."""
    polls = read_input(warehouse.spark, args.polls, schemas.QUOTE_POLL)
    watchlist = read_input(warehouse.spark, args.watchlist, schemas.WATCHLIST)
    publish_quotes(polls, watchlist, _create_broker(warehouse, args))


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Stream the broker's messages into the hot table."""
    hot = _get_database_table(warehouse, args) or warehouse.table(layouts.HOT_BARS)
    if args.plain_table:
        hot = PlainTable.configured(warehouse.spark, args.plain_table)
    quarantine = warehouse.table(layouts.REJECTED_MESSAGES)
    messages = _create_broker(warehouse, args).subscribe(args.topics)
    run = StreamRun(args.checkpoint, args.every)
    query = ingest_bars(
        messages, hot, quarantine, run, args.topics, args.single_precision
    )
    query.awaitTermination()


def _follow(warehouse: Warehouse, args: Namespace) -> None:
    """Keep one live table current from the broker."""
    job = LIVE_JOBS[args.table]
    messages = _create_broker(warehouse, args).subscribe(args.topics)
    stream = messages if job is monitors.measure_throughput else bars_in(messages)
    job(stream, warehouse, StreamRun(args.checkpoint, args.every)).awaitTermination()


def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Drain the broker and run all the daily exports, movers and expiry that are due."""
    messages = _create_broker(warehouse, args).subscribe(CATEGORIES)
    chains.run_daily_schedule(messages, warehouse, args.checkpoint, args.until)


def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Move the quarantined messages that can be mended to the hot table."""
    hot, quarantine = map(
        warehouse.table, (layouts.HOT_BARS, layouts.REJECTED_MESSAGES)
    )
    watchlist = read_input(warehouse.spark, args.watchlist, schemas.WATCHLIST)
    replay_repaired(quarantine, watchlist, hot)


def _insert(warehouse: Warehouse, args: Namespace) -> None:
    """Append a batch of bar records to the hot table."""
    hot, quarantine = map(warehouse.table, (layouts.HOT_BARS, layouts.REJECTED_RECORDS))
    records = read_input(warehouse.spark, args.records, schemas.BAR)
    maintenance.insert_bars(records, hot, quarantine)


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export today's market bars, or yesterday's crypto bars, to the history."""
    history = warehouse.table(layouts.history(args.feed))
    export.export_day(
        _read_hot_bars(warehouse, args), history, args.feed, args.run_date
    )


def _close_day(warehouse: Warehouse, args: Namespace) -> None:
    """Export, then update the market's daily bars or the crypto movers."""
    hot = _read_hot_bars(warehouse, args)
    history = warehouse.table(layouts.history(args.feed))
    if args.feed == MARKET:
        marts.run_market_end_of_day(
            hot, history, warehouse.table(layouts.DAILY_BARS), args.run_date
        )
    else:
        movers = warehouse.table(layouts.top_movers(CRYPTO))
        marts.run_crypto_end_of_day(hot, history, movers, args.run_date)


def _refresh_movers(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the recent days of a movers mart."""
    staged = marts.read_staged_history(warehouse.table(layouts.history(args.feed)))
    mart = warehouse.table(layouts.top_movers(args.feed))
    marts.refresh_movers(staged, mart, args.feed, args.run_date)


def _rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Build a feed's marts in full from its history."""
    staged = marts.read_staged_history(warehouse.table(layouts.history(args.feed)))
    marts.build_movers(
        staged, warehouse.table(layouts.top_movers(args.feed)), args.feed
    )
    if args.feed == MARKET:
        marts.build_daily_bars(staged, warehouse.table(layouts.DAILY_BARS))


def _correct(warehouse: Warehouse, args: Namespace) -> None:
    """Merge backfilled bars into a history and restate the marts' corrected days."""
    history = warehouse.table(layouts.history(args.feed))
    backfill = read_input(warehouse.spark, args.records, schemas.BAR)
    days = corrections.merge_corrections(backfill, history, args.feed)
    _restate_marts(warehouse, args.feed, days)


def _catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Export past dates again for the bars that missed their export, and restate the marts."""
    histories = {feed: warehouse.table(layouts.history(feed)) for feed in FEEDS}
    hot, restated = map(
        warehouse.table, (layouts.HOT_BARS, layouts.RESTATED_DAILY_BARS)
    )
    days = date_range(args.first_day, args.last_day)
    corrections.backfill_late_bars(
        hot.read(days), histories, restated, args.first_day, args.last_day
    )
    for feed in FEEDS:
        _restate_marts(warehouse, feed, days)


def _expire(warehouse: Warehouse, args: Namespace) -> None:
    """Remove the hot bars that have outlived their time to live."""
    maintenance.expire_bars(
        warehouse.table(layouts.HOT_BARS), args.now, args.time_to_live
    )


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite a history with one row per bar."""
    maintenance.compact_bars(warehouse.table(layouts.history(args.feed)), args.days)


def _cycle_database(warehouse: Warehouse, args: Namespace) -> None:
    """Export both histories from a database table of ordinary bars, then expire its old rows."""
    hot = PlainTable.configured(warehouse.spark, args.plain_table)
    histories = {
        feed: warehouse.table(layouts.plain_history_layout(feed)) for feed in FEEDS
    }
    export_and_expire(hot, histories, args.now)


def _expose(warehouse: Warehouse, args: Namespace) -> None:
    """Create the permanent views through which plain SQL reads the warehouse."""
    releases.expose_warehouse(warehouse)


def _release(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the staging views and freshly built marts in another database."""
    histories = {
        f: warehouse.table(layouts.history(f)).create().expose() for f in FEEDS
    }
    releases.publish_release(
        histories, Warehouse(warehouse.spark, args.into), args.before
    )


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = discover_queries()[args.name](warehouse.spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="candlemill", description=__doc__)
    parser.add_argument(
        "--database", default="candlemill", help="the warehouse's catalog database"
    )
    parser.add_argument(
        "--location", help="where to create that database if it is absent"
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(
        run: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        job = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        job.set_defaults(run=run)
        for add_options in shared:
            add_options(job)
        return job

    job = command(_publish, _broker_options, _watchlist_option)
    job.add_argument("--polls", required=True, help="Parquet files of polled quotes")
    job = command(
        _ingest, _broker_options, _checkpoint_option, _stream_options, _jdbc_option
    )
    job.add_argument(
        "--single-precision", action="store_true", help="narrow measures to 32 bits"
    )
    job.add_argument(
        "--plain-table", help="append to this JDBC table of ordinary bars instead"
    )
    job = command(_follow, _broker_options, _checkpoint_option, _stream_options)
    job.add_argument("table", choices=LIVE_JOBS)
    job = command(_replay, _broker_options, _checkpoint_option)
    job.add_argument(
        "--until", type=instant_with_offset, help="default: the end of the log"
    )
    command(_repair, _watchlist_option)
    command(_insert, _records_option)
    command(_export, _feed_option, _run_date_option, _jdbc_option)
    command(_close_day, _feed_option, _run_date_option, _jdbc_option)
    command(_refresh_movers, _feed_option, _run_date_option)
    command(_rebuild, _feed_option)
    command(_correct, _feed_option, _records_option)
    job = command(_catch_up)
    job.add_argument("--first-day", required=True, type=date.fromisoformat)
    job.add_argument("--last-day", required=True, type=date.fromisoformat)
    job = command(_expire)
    job.add_argument("--now", required=True, type=instant_with_offset)
    job.add_argument("--time-to-live", type=seconds, default=maintenance.TIME_TO_LIVE)
    job = command(_compact, _feed_option)
    job.add_argument("--days", nargs="+", type=date.fromisoformat, help="default: all")
    job = command(_cycle_database)
    job.add_argument(
        "--plain-table", required=True, help="the JDBC table of ordinary bars"
    )
    job.add_argument("--now", required=True, type=instant_with_offset)
    command(_expose)
    job = command(_release)
    job.add_argument("--into", required=True, help="the catalog database to publish in")
    job.add_argument("--before", type=instant_with_offset, help="default: all bars")
    job = command(_query)
    job.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="%(choices)s"
    )
    job.add_argument("--input", required=True, help="the folder of input tables")
    job.add_argument(
        "--output", help="a new folder for the result; default: show its first rows"
    )
    return parser


def feed_name(text: str) -> Feed:
    for feed in FEEDS:
        if feed.name == text:
            return feed
    raise ValueError(text)


def instant_with_offset(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _feed_option(job: ArgumentParser) -> None:
    job.add_argument(
        "feed", type=feed_name, help=" or ".join(feed.name for feed in FEEDS)
    )


def _run_date_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--run-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )


def _records_option(job: ArgumentParser) -> None:
    job.add_argument("--records", required=True, help="Parquet files of bars")


def _watchlist_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--watchlist", required=True, help="Parquet files of symbols and categories"
    )


def _jdbc_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--jdbc-table", help="keep the hot bars in this table of the JDBC database"
    )


def _checkpoint_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--checkpoint", required=True, help="a shared folder to restart from"
    )


def _broker_options(job: ArgumentParser) -> None:
    kind = job.add_mutually_exclusive_group(required=True)
    kind.add_argument("--kafka", metavar="SERVERS", help="Kafka's bootstrap servers")
    kind.add_argument("--folder", help="a folder that stands in for the broker")
    job.add_argument(
        "--broker-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="an option for Spark's Kafka connector or file stream",
    )


def _stream_options(job: ArgumentParser) -> None:
    job.add_argument("--topics", nargs="+", default=CATEGORIES)
    job.add_argument(
        "--every", type=seconds, help="seconds per batch; default: drain and stop"
    )


def _restate_marts(warehouse: Warehouse, feed: Feed, days: list[date]) -> None:
    history = warehouse.table(layouts.history(feed))
    marts.replace_movers(history, warehouse.table(layouts.top_movers(feed)), feed, days)
    if feed == MARKET:
        marts.refresh_daily_bars(history, warehouse.table(layouts.DAILY_BARS), days)


def _create_broker(warehouse: Warehouse, args: Namespace) -> Broker:
    if args.kafka:
        return KafkaBroker(warehouse.spark, args.kafka, dict(args.broker_option))
    return FolderBroker(warehouse.spark, args.folder, dict(args.broker_option))


def _get_database_table(warehouse: Warehouse, args: Namespace) -> DatabaseTable | None:
    return (
        DatabaseTable.configured(warehouse.spark, args.jdbc_table)
        if args.jdbc_table
        else None
    )


def _read_hot_bars(warehouse: Warehouse, args: Namespace) -> DataFrame:
    days = [args.feed.exported_day(args.run_date)]
    in_database = _get_database_table(warehouse, args)
    if in_database:
        return in_database.read(days, args.feed)
    return warehouse.table(layouts.HOT_BARS).read(days)
