"""Test price, volume and mover reports against hand-computed results."""

from itertools import product

import pytest

from candlemill.analytics import indicators, momentum, peers, prices, risk, volume
from candlemill.markets import CRYPTO, MARKET
from candlemill.operators.bars import merge_bar_tables
from candlemill.operators.days import summarize_days
from candlemill.operators.staging import stage_bars
from candlemill.schemas import WATCHLIST
from tests.building import INF, NAN, at, make_bar, day, make_df
from tests.comparing import assert_same_rows

FRIDAY = day("2025-03-07")
MONDAY = day("2025-03-10")
TUESDAY = day("2025-03-11")


def test_daily_summary_orders_by_microsecond_timestamp_then_seq(spark):
    times = ["00:00", "00:00:00.000001", "00:00:01", "23:59:59", "23:59:59.999999"]
    seqs = [-(2**63), -1, 0, 2**26 - 1, 2**26, 2**46, 2**63 - 1]
    rows, expected = [], []
    for date in ("1969-12-31", "2025-03-10"):
        sort_keys = [(at(f"{date} {time}"), seq) for time in times for seq in seqs]
        for symbol, pair in enumerate(product(sort_keys, sort_keys)):
            rows += [make_bar(seq, ts, str(symbol)) for ts, seq in pair]
            expected.append((str(symbol), *min(pair), *max(pair)))
    daily_df = summarize_days(stage_bars(make_df(spark, rows)))
    actual = daily_df.selectExpr(
        "symbol", "first.ts", "first.seq", "last.ts AS t", "last.seq AS s"
    )
    assert_same_rows(actual, expected)


def test_resample_excludes_window_end_and_uses_latest_versions(spark):
    rows = [
        make_bar(1, "2025-03-10 14:00", price=99.0),
        make_bar(2, "2025-03-10 14:00", price=2.0),
    ]
    rows += [
        make_bar(3, "2025-03-10 14:04:59", price=3.0, high=INF),
        make_bar(4, "2025-03-10 14:05"),
    ]
    expected = [
        (5, "AAA", at("2025-03-10 14:00"), 2.0, 2.0, 2.0, 3.0, 2.0, 2),
        (5, "AAA", at("2025-03-10 14:05"), 10.0, 10.0, 10.0, 10.0, 1.0, 1),
        (15, "AAA", at("2025-03-10 14:00"), 2.0, 10.0, 2.0, 10.0, 3.0, 3),
    ]
    assert_same_rows(prices.resample(make_df(spark, rows), (5, 15)), expected)


def test_weekly_bars_start_on_monday_and_can_span_months(spark):
    times = ["2025-02-28 23:59", "2025-03-02 23:59", "2025-03-03 00:00"]
    rows = [make_bar(n, ts, price=float(n)) for n, ts in enumerate(times, 1)]
    actual = prices.build_calendar_bars(make_df(spark, rows)).filter("period <> 'day'")
    expected = [
        ("week", day("2025-02-24"), 1.0, 2.0),
        ("week", day("2025-03-03"), 3.0, 3.0),
        ("month", day("2025-02-01"), 1.0, 1.0),
        ("month", day("2025-03-01"), 2.0, 3.0),
    ]
    assert_same_rows(actual.select("period", "period_start", "open", "close"), expected)


def test_forward_fill_replaces_invalid_closes_within_same_day(spark):
    rows = [
        make_bar(1, "2025-03-10 23:55:30"),
        make_bar(2, "2025-03-10 23:56", price=NAN),
    ]
    rows += [
        make_bar(3, "2025-03-10 23:57", price=3.0),
        make_bar(4, "2025-03-11 00:01", price=4.0),
    ]
    expected = [
        ("AAA", at("2025-03-10 23:55"), 10.0, 0),
        ("AAA", at("2025-03-10 23:56"), 10.0, 1),
        ("AAA", at("2025-03-10 23:57"), 3.0, 0),
        ("AAA", at("2025-03-11 00:01"), 4.0, 0),
    ]
    assert_same_rows(prices.forward_fill_minutes(make_df(spark, rows)), expected)


def test_overnight_gap_spans_dst_transition_weekend(spark):
    rows = [
        make_bar(1, "2025-03-07 20:59", price=8.0),
        make_bar(2, "2025-03-07 21:00", price=1.0),
    ]
    rows += [
        make_bar(3, "2025-03-10 13:29", price=1.0),
        make_bar(4, "2025-03-10 13:30"),
    ]
    expected = [
        ("AAA", FRIDAY, 8.0, 8.0, None, None, None),
        ("AAA", MONDAY, 10.0, 10.0, FRIDAY, 8.0, 0.25),
    ]
    assert_same_rows(prices.compute_overnight_gaps(make_df(spark, rows)), expected)


def test_intraday_volume_buckets_use_exchange_time_zone(spark):
    times = [
        "03-07 14:30",
        "03-10 13:59:59",
        "03-10 14:00",
        "03-10 19:59",
        "03-10 20:00",
    ]
    actual = volume.compute_intraday_profile(
        make_df(spark, [make_bar(1, f"2025-{ts}") for ts in times])
    )
    expected = [(0, 2, 2.0, 0.5), (1, 1, 1.0, 0.25), (12, 1, 1.0, 0.25)]
    assert_same_rows(actual.drop("symbol"), expected)


def test_most_active_symbols_include_ties_at_rank_cutoff(spark):
    volumes = {"A": 3.0, "B": 2.0, "C": 2.0, "D": 1.0, "E": NAN}
    rows = [
        make_bar(1, "2025-03-10", symbol, volume=bar_volume)
        for symbol, bar_volume in volumes.items()
    ]
    actual = volume.rank_most_active_symbols(make_df(spark, rows + rows), k=2).drop(
        "category", "trade_day"
    )
    assert_same_rows(
        actual, [("A", 3.0, 0.375, 1), ("B", 2.0, 0.25, 2), ("C", 2.0, 0.25, 2)]
    )


def test_unusual_volume_must_exceed_three_times_baseline(spark):
    volumes = {
        "AT": [1.0] * 10 + [3.0],
        "OVER": [1.0] * 10 + [3.5],
        "YOUNG": [1.0] * 9 + [9.0],
    }
    rows = [
        make_bar(n, f"2025-03-{n:02}", symbol, volume=bar_volume)
        for symbol, series in volumes.items()
        for n, bar_volume in enumerate(series, 1)
    ]
    actual = volume.find_unusual_volume_days(make_df(spark, rows))
    assert_same_rows(actual, [("OVER", TUESDAY, 3.5, 1.0, 10, 3.5)])


def test_turnover_subtotals_count_distinct_symbols(spark):
    rows = [make_bar(1, "2025-03-10"), make_bar(2, "2025-03-11", volume=0.0)]
    rows.append(make_bar(3, "2025-03-11", "BBB", volume=-1.0))
    expected = [
        ("category_day", "stocks", MONDAY, 1, 1, 10.0),
        ("category_day", "stocks", TUESDAY, 1, 1, 0.0),
        ("category", "stocks", None, 2, 1, 10.0),
        ("day", None, MONDAY, 1, 1, 10.0),
        ("day", None, TUESDAY, 1, 1, 0.0),
        ("total", None, None, 2, 1, 10.0),
    ]
    assert_same_rows(volume.compute_turnover_subtotals(make_df(spark, rows)), expected)


def test_realized_volatility_skips_empty_intervals_and_resets_daily(spark):
    closes = {
        "10 23:00": 7.0,
        "10 23:04": 1.0,
        "10 23:05": 2.0,
        "10 23:55": 1.0,
        "11 00:00": 5.0,
    }
    rows = [make_bar(1, f"2025-03-{ts}", price=close) for ts, close in closes.items()]
    expected = [("AAA", MONDAY, 2, 0.98025814347), ("AAA", TUESDAY, 0, None)]
    assert_same_rows(risk.compute_realized_volatility(make_df(spark, rows)), expected)


def test_moving_average_bands_are_null_until_window_is_full(spark):
    rows = [
        make_bar(1, "2025-03-07", price=6.0),
        make_bar(2, "2025-03-09", price=0.0),
        make_bar(3, "2025-03-10"),
    ]
    expected = [
        ("AAA", FRIDAY, 6.0, 6.0, None, None, None),
        ("AAA", MONDAY, 10.0, 10.0, 8.0, 12.0, 4.0),
    ]
    assert_same_rows(
        indicators.compute_moving_average_bands(make_df(spark, rows), 1, 2), expected
    )


def test_crossover_uses_next_hour_return_and_holds_no_position_on_equal_averages(spark):
    closes = [1.0, 2.0, 6.0, 6.0, 8.0, 4.0, 9.0]
    rows = [
        make_bar(n, f"2025-03-10 {n:02}:00", price=close)
        for n, close in enumerate(closes)
    ]
    actual = indicators.backtest_crossovers(make_df(spark, rows), [1], [2])
    assert_same_rows(actual, [("AAA", 1, 2, 3, 2, 1.5)])


def test_missing_day_ends_mover_streak(spark):
    rows = [
        make_bar(n, f"2025-03-0{n}", category="crypto_currency") for n in (1, 2, 3, 5)
    ]
    streak = (day("2025-03-01"), day("2025-03-03"), 3)
    actual = momentum.find_mover_streaks(make_df(spark, rows), CRYPTO)
    assert_same_rows(actual, [("AAA", "gain", *streak), ("AAA", "loss", *streak)])


def test_next_day_return_for_friday_mover_uses_monday(spark):
    rows = [
        make_bar(1, "2025-03-07"),
        make_bar(2, "2025-03-08", close=1.0),
        make_bar(3, "2025-03-10", close=15.0),
    ]
    actual = momentum.summarize_next_day_returns(make_df(spark, rows), MARKET)
    assert_same_rows(
        actual, [("stocks", side, 1, 2, 1, 1, 0.5) for side in ("gain", "loss")]
    )


def test_weekly_return_includes_overnight_gaps_and_excludes_weekends(spark):
    rows = [
        make_bar(1, "2025-03-10"),
        make_bar(2, "2025-03-14", price=15.0),
        make_bar(3, "2025-03-15", price=1.0),
    ]
    actual = momentum.rank_weekly_movers(make_df(spark, rows), MARKET)
    assert_same_rows(actual, [("AAA", "stocks", MONDAY, 10.0, 15.0, 0.5, 1, 1)])


def test_index_equally_weights_traded_watchlist_symbols(spark):
    rows = [make_bar(1, "2025-03-07", symbol) for symbol in "ABZ"] + [
        make_bar(3, "2025-03-11", "A")
    ]
    rows += [
        make_bar(2, "2025-03-10", *quote)
        for quote in [("A", 20.0), ("B", 5.0), ("Z", 99.0)]
    ]
    watchlist_df = make_df(spark, [("A", "etfs"), ("B", "etfs")], WATCHLIST)
    actual = peers.compute_index_levels(
        peers.compute_watchlist_returns(make_df(spark, rows), watchlist_df)
    )
    assert_same_rows(
        actual, [("etfs", MONDAY, 2, 0.25, 125.0), ("etfs", TUESDAY, 1, -0.5, 62.5)]
    )


def test_merge_keeps_latest_version_and_breaks_ties_by_table_order(spark):
    history_bars = [
        make_bar(1, "2025-03-10", price=NAN),
        make_bar(2, "2025-03-11", price=2.0),
    ]
    hot_bars = [
        make_bar(1, "2025-03-10", price=0.0),
        make_bar(3, "2025-03-11", price=3.0),
    ]
    actual = merge_bar_tables(
        {"history": make_df(spark, history_bars), "hot": make_df(spark, hot_bars)}
    )
    assert_same_rows(
        actual.select("seq", "close", "origin"), [(1, None, "history"), (3, 3, "hot")]
    )


def test_true_range_includes_gaps_and_smoothing_is_seeded_with_simple_average(spark):
    rows = [
        make_bar(n, f"2025-03-0{n}", price=x)
        for n, x in enumerate([10.0, 13.0, 12.0, 14.0], 1)
    ]
    actual = indicators.compute_rsi_and_atr(make_df(spark, rows), period=2).select(
        "rsi_2", "atr_2"
    )
    assert_same_rows(actual, [(None, None), (None, None), (75.0, 2.0), (87.5, 2.0)])


@pytest.mark.parametrize("other_symbols", [0, 5000], ids=["cut", "whole"])
def test_running_vwap_deduplicates_to_latest_version_then_drops_invalid_bars(
    spark, other_symbols
):
    noon = at("2025-03-10 12:00")
    other_rows = [make_bar(100 + n, noon, str(n)) for n in range(other_symbols)]
    rows = [
        make_bar(1, "2025-03-10 14:00", volume=0.0),
        *[make_bar(3, "2025-03-10 14:01", high=13.0, volume=2.0)] * 2,
        make_bar(2, "2025-03-10 14:01", close=NAN),
        make_bar(4, "2025-03-10 14:02"),
        make_bar(5, "2025-03-10 14:02", low=None),
        make_bar(6, "2025-03-10 14:03"),
        make_bar(7, "2025-03-10 14:03", volume=INF),
        make_bar(8, "2025-03-10 14:04", price=21.0, volume=2.0, open=None),
        make_bar(9, "2025-03-11 00:00"),
        make_bar(10, None),
        make_bar(11, noon, None),
        make_bar(None, noon),
    ]
    expected = [
        ("AAA", at("2025-03-10 14:00"), 0.0, None),
        ("AAA", at("2025-03-10 14:01"), 2.0, 11.0),
        ("AAA", at("2025-03-10 14:04"), 4.0, 16.0),
        ("AAA", at("2025-03-11 00:00"), 1.0, 10.0),
        *[(str(n), noon, 1.0, 10.0) for n in range(other_symbols)],
    ]
    assert_same_rows(
        volume.compute_running_vwap(make_df(spark, rows + other_rows)), expected
    )
