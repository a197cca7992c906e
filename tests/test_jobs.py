"""Batch job tests covering initial runs, idempotency, crash recovery and failure handling."""

from datetime import timedelta
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from candlemill.markets import CRYPTO, FEEDS, MARKET
from candlemill.operators.staging import stage_bars
from candlemill.plans import chains, corrections, export, marts, sql
from candlemill.sources import layouts
from candlemill.sources.brokers import FolderBroker
from candlemill.sources.dataset import Dataset
from tests import odd_market
from tests.building import INF, NAN, at, make_bar, day, make_df, make_message
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    list_data_files,
)
from tests.stopping import run_with_crash_retries

FRIDAY = day("2025-03-07")
MONDAY = day("2025-03-10")
TUESDAY = day("2025-03-11")
NO_DELAY = timedelta(0)


def make_crypto_bar(seq, timestamp, symbol="AAA", **measures):
    return make_bar(seq, timestamp, symbol, category="crypto_currency", **measures)


def collect_column(table, column):
    return [value for (value,) in collect_sorted_rows(table.read().select(column))]


@pytest.fixture
def filled(spark, warehouse):
    def create_table(layout, rows):
        table = warehouse.table(layout).create()
        table.append(make_df(spark, rows))
        return table

    return create_table


def test_export_creates_history_and_deduplicates_deliveries(spark, warehouse):
    sent = make_bar(1, "2025-03-11 15:00", open=NAN, high=INF)
    resent = make_bar(2, "2025-03-11 15:00")
    excluded_bars = [
        make_bar(3, "2025-03-10 23:59"),
        make_crypto_bar(4, "2025-03-11 15:00"),
    ]
    history = warehouse.table(layouts.history(MARKET))
    assert (
        export.export_day(
            make_df(spark, [sent, sent, *excluded_bars]), history, MARKET, TUESDAY
        )
        == 1
    )
    assert (
        export.export_day(make_df(spark, [sent, resent]), history, MARKET, TUESDAY) == 1
    )
    assert_same_rows(
        history.read(), [make_bar(1, "2025-03-11 15:00", open=None, high=INF), resent]
    )


def test_empty_export_warns_and_still_builds_mart(spark, warehouse, filled, caplog):
    history = filled(layouts.history(MARKET), [make_bar(1, "2025-03-10 15:00")])
    files_before = list_data_files(history)
    mart = warehouse.table(layouts.DAILY_BARS)
    marts.run_market_end_of_day(make_df(spark, []), history, mart, TUESDAY)
    assert "no market bars of 2025-03-11" in caplog.text
    assert list_data_files(history) == files_before
    assert mart.days() == [MONDAY]


def test_failed_export_raises_without_writing_mart(spark, warehouse):
    hot_df = make_df(spark, [make_bar(1, "2025-03-11 15:00")])
    unreadable_df = hot_df.withColumn(
        "open", F.raise_error("unreadable").cast("double")
    )
    history, mart = map(warehouse.table, (layouts.history(MARKET), layouts.DAILY_BARS))
    with pytest.raises(PySparkException, match="unreadable"):
        marts.run_market_end_of_day(unreadable_df, history, mart, TUESDAY)
    assert not spark.catalog.tableExists(mart.name)


def test_market_end_of_day_is_crash_safe_and_overwrites_only_target_day(
    spark, warehouse, filled
):
    existing_bars = [make_bar(1, "2025-03-10 15:00"), make_bar(2, "2025-03-11 15:00")]
    history = filled(layouts.history(MARKET), existing_bars)
    mart = warehouse.table(layouts.DAILY_BARS)
    marts.build_daily_bars(marts.read_staged_history(history), mart)
    monday_files = list_data_files(mart, MONDAY)
    hot_df = make_df(
        spark, [existing_bars[1], make_bar(3, "2025-03-11 15:01", price=12.0)]
    )
    run_with_crash_retries(
        lambda: marts.run_market_end_of_day(hot_df, history, mart, TUESDAY)
    )
    assert_same_rows(
        mart.read([TUESDAY]), [("AAA", TUESDAY, 10.0, 12.0, 10.0, 12.0, 2.0)]
    )
    assert list_data_files(mart, MONDAY) == monday_files


def test_crypto_end_of_day_builds_missing_mart_from_full_history(
    spark, warehouse, filled
):
    history = filled(layouts.history(CRYPTO), [make_crypto_bar(1, "2025-03-07 15:00")])
    mart = warehouse.table(layouts.top_movers(CRYPTO))
    hot_df = make_df(
        spark,
        [
            make_crypto_bar(2, "2025-03-10 15:00"),
            make_crypto_bar(3, "2025-03-11 00:00"),
        ],
    )
    run_with_crash_retries(
        lambda: marts.run_crypto_end_of_day(hot_df, history, mart, TUESDAY)
    )
    assert collect_column(mart, "trade_day") == [FRIDAY, MONDAY]


def test_refresh_keeps_existing_movers_and_ignores_days_before_lookback(
    spark, warehouse
):
    mart = warehouse.table(layouts.top_movers(MARKET))
    first_batch = [
        make_bar(1, "2025-03-07 15:00", "OLD"),
        make_bar(2, "2025-03-10 15:00", "FORMER"),
    ]
    second_batch = [
        make_bar(3, "2025-03-07 15:00", "LATE"),
        make_bar(4, "2025-03-10 15:00", "NEW"),
    ]
    for rows in (first_batch, second_batch):
        marts.refresh_movers(stage_bars(make_df(spark, rows)), mart, MARKET, TUESDAY)
    assert collect_column(mart, "symbol") == ["FORMER", "NEW", "OLD"]
    marts.build_movers(stage_bars(make_df(spark, second_batch)), mart, MARKET)
    assert collect_column(mart, "symbol") == ["LATE", "NEW"]


def test_each_run_appends_one_snapshot_and_preserves_earlier_snapshots(
    spark, warehouse
):
    snapshots = warehouse.table(layouts.DAILY_BAR_RUNS)
    staged_df = stage_bars(
        make_df(
            spark, [make_bar(1, "2025-03-10 15:00"), make_bar(2, "2025-03-11 15:00")]
        )
    )
    marts.append_daily_bars(staged_df, snapshots, MONDAY)
    first_run_files = list_data_files(snapshots)
    marts.append_daily_bars(staged_df, snapshots, MONDAY, TUESDAY)
    assert collect_column(snapshots, "run_date") == [MONDAY, TUESDAY, TUESDAY]
    assert first_run_files < list_data_files(snapshots)


def test_restatement_clears_partition_with_no_remaining_movers(
    spark, warehouse, filled
):
    history = filled(
        layouts.history(CRYPTO),
        [make_crypto_bar(1, "2025-03-10"), make_crypto_bar(2, "2025-03-11")],
    )
    mart = warehouse.table(layouts.top_movers(CRYPTO))
    marts.build_movers(marts.read_staged_history(history), mart, CRYPTO)
    tuesday_files = list_data_files(mart, TUESDAY)
    backfill_df = make_df(spark, [make_crypto_bar(0, "2025-03-10", open=0.0)])
    run_with_crash_retries(
        lambda: corrections.restate_movers(backfill_df, history, mart, CRYPTO)
    )
    assert collect_column(history, "seq") == [0, 2]
    assert list_data_files(mart) == tuesday_files


def test_backfill_is_crash_safe_and_adds_no_duplicates(spark, warehouse, filled):
    exported_bar = make_bar(1, "2025-03-07 15:00")
    histories = {MARKET: filled(layouts.history(MARKET), [exported_bar])}
    histories[CRYPTO] = warehouse.table(layouts.history(CRYPTO))
    late_bars = [
        make_bar(2, "2025-03-07 15:01"),
        make_crypto_bar(3, "2025-03-10"),
        make_crypto_bar(4, "2025-03-11"),
    ]
    hot_df = make_df(spark, [exported_bar, *late_bars * 2])
    restated = warehouse.table(layouts.RESTATED_DAILY_BARS)
    run_with_crash_retries(
        lambda: corrections.backfill_late_bars(
            hot_df, histories, restated, FRIDAY, MONDAY
        )
    )
    actual = restated.read().select(
        "source", "trade_date", "total_volume", "added_bars"
    )
    assert_same_rows(actual, [("market", FRIDAY, 2.0, 1), ("crypto", MONDAY, 1.0, 1)])
    assert [collect_column(history, "seq") for history in histories.values()] == [
        [1, 2],
        [3],
    ]


def test_quotes_to_daily_bars_pipeline_is_crash_safe(
    spark, warehouse, odd_folder, tmp_path
):
    inputs = [
        Dataset(spark, odd_folder).read(name) for name in ("quote_polls", "watchlist")
    ]
    broker = FolderBroker(spark, str(tmp_path / "broker"))
    checkpoint = str(tmp_path / "stream")
    run_with_crash_retries(
        lambda: chains.run_quotes_to_daily_bars(*inputs, broker, warehouse, checkpoint)
    )
    mart = warehouse.table(layouts.DAILY_BARS)
    assert_matches_sql(mart.read(), sql.QUOTES_TO_DAILY_BARS, odd_folder)
    assert warehouse.table(layouts.HOT_BARS).read().count() == broker.read().count()


@pytest.fixture
def schedule(spark, warehouse, tmp_path):
    crypto = "crypto_currency"
    messages = [
        make_message(1, make_bar(1, "2025-03-07 15:00"), sent_at="2025-03-07 21:04:59"),
        make_message(2, make_bar(2, "2025-03-07 15:01"), sent_at="2025-03-07 21:05:00"),
        make_message(3, make_bar(3, "2025-03-08 15:00"), sent_at="2025-03-08 15:01"),
        make_message(
            4, make_bar(4, "2025-03-10 00:00"), crypto, sent_at="2025-03-11 04:04:59"
        ),
        make_message(
            5, make_bar(5, "2025-03-10 23:00"), crypto, sent_at="2025-03-11 04:05:00"
        ),
        make_message(6, b""),
    ]
    folder = odd_market.write(tmp_path, {"bar_messages": messages})
    stream = Dataset(spark, folder).stream("bar_messages")

    def run(until=None):
        chains.run_daily_schedule(
            stream, warehouse, str(tmp_path / "stream"), until, NO_DELAY
        )

    return run


def get_exported_seqs(warehouse):
    return [
        collect_column(warehouse.table(layouts.history(feed)), "seq") for feed in FEEDS
    ]


def test_schedule_is_crash_safe_and_exports_bars_sent_before_cutoff(
    warehouse, schedule
):
    run_with_crash_retries(schedule)
    assert get_exported_seqs(warehouse) == [[1], [4]]
    days = [
        collect_column(warehouse.table(layouts.top_movers(feed)), "trade_day")
        for feed in FEEDS
    ]
    assert days == [[FRIDAY], [MONDAY]]
    assert collect_column(warehouse.table(layouts.REJECTED_MESSAGES), "seq") == [6]
    assert collect_column(warehouse.table(layouts.TIMED_HOT_BARS), "seq") == [5]


def test_schedule_does_not_expire_bars_before_export(warehouse, schedule):
    schedule(until=at("2025-03-11 04:00"))
    assert get_exported_seqs(warehouse) == [[1], []]
    assert collect_column(warehouse.table(layouts.TIMED_HOT_BARS), "seq") == [4, 5]


def test_schedule_retries_failed_export(warehouse, schedule):
    failures = [OSError("the first attempt fails")]

    def flaky_export(*args):
        if failures:
            raise failures.pop()
        return export.export_days(*args)

    with patch.object(chains, "export_days", flaky_export):
        schedule()
    assert get_exported_seqs(warehouse) == [[1], [4]]


def test_retry_once_raises_on_second_failure():
    step = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        chains.retry_once(step, NO_DELAY)
    assert step.call_count == 2
