"""Test report edge cases against hand-computed results."""

from datetime import timedelta

from candlemill.analytics import currencies, risk
from candlemill.markets import MARKET
from candlemill.operators.movers import (
    compute_open_to_close_returns,
    explode_categories,
)
from candlemill.quality import series
from candlemill.schemas import QUOTE_POLL, WATCHLIST
from tests.building import at, make_bar, day, make_df
from tests.comparing import assert_same_rows


def test_missing_category_or_weekday_is_reported_as_full_session_outage(spark):
    thursday_open = at("2025-03-06 14:30")
    monday_open = at("2025-03-10 13:30")
    rows = [
        make_bar(n, open_ts + timedelta(minutes=n))
        for open_ts in (thursday_open, monday_open)
        for n in range(390)
    ]
    bars_df = make_df(
        spark, [*rows, make_bar(1, "2025-03-10 19:59:59", category="etfs")]
    )
    friday_outage = (
        day("2025-03-07"),
        at("2025-03-07 14:30"),
        at("2025-03-07 21:00"),
        390,
    )
    expected = [
        ("etfs", day("2025-03-06"), thursday_open, at("2025-03-06 21:00"), 390),
        ("etfs", *friday_outage),
        ("stocks", *friday_outage),
        ("etfs", day("2025-03-10"), monday_open, at("2025-03-10 19:59"), 389),
    ]
    assert_same_rows(
        series.find_category_outages(bars_df, ["stocks", "etfs"]), expected
    )


def test_feed_is_live_for_exactly_15_minutes_after_last_bar(spark):
    rows = [
        make_bar(1, "2025-03-10 14:45", "A"),
        make_bar(2, "2025-03-10 14:44:59", "B"),
    ]
    rows += [
        make_bar(3, "2025-03-10 15:00:01", "C"),
        make_bar(4, "2025-03-10 15:00", "D"),
    ]
    bars_df = make_df(spark, rows)
    watchlist_df = make_df(spark, [(symbol, "stocks") for symbol in "ABC"], WATCHLIST)
    status_df = series.get_feed_status(
        bars_df, watchlist_df, at("2025-03-10 15:00")
    ).select("symbol", "status")
    assert_same_rows(status_df, zip("ABCD", ["live", "stale", "silent", "unlisted"]))


def test_daily_return_requires_weekday_and_positive_first_open(spark):
    rows = [
        make_bar(2, "2025-03-10 15:00", price=12.0),
        make_bar(1, "2025-03-10 15:00"),
    ]
    rows += [make_bar(3, "2025-03-09 15:00")]
    rows += [
        make_bar(4, "2025-03-10 14:00", "ZERO", 0.0),
        make_bar(5, "2025-03-10 15:00", "ZERO"),
    ]
    returns_df = explode_categories(
        compute_open_to_close_returns(make_df(spark, rows)), MARKET
    )
    assert_same_rows(
        returns_df, [("AAA", "stocks", day("2025-03-10"), 10.0, 12.0, 0.2)]
    )


def test_max_drawdown_keeps_earliest_tie_and_recovers_when_close_equals_peak(spark):
    rows = [
        make_bar(n, f"2025-03-0{n}", price=x)
        for n, x in enumerate([8.0, 8.0, 6.0, 8.0, 6.0], 1)
    ]
    actual = risk.compute_max_drawdown(
        make_df(spark, [*rows, make_bar(9, "2025-03-01", "FLAT")])
    )
    dates = map(day, ["2025-03-01", "2025-03-03", "2025-03-04"])
    assert_same_rows(actual, [("AAA", 0.25, *dates), ("FLAT", 0.0, None, None, None)])


def test_loss_equal_to_value_at_risk_is_not_a_breach(spark):
    prices = [8.0, *[4.0] * 20, 2.0, 1.5]
    rows = [
        make_bar(n, f"2025-03-10 {n:02}:59", price=price)
        for n, price in enumerate(prices)
    ]
    expected = [
        ("AAA", at("2025-03-10 21:00"), 0.5, 20, 0.5, 0.5, False, 0.0),
        ("AAA", at("2025-03-10 22:00"), 0.25, 21, 0.5, 0.5, False, 0.0),
    ]
    assert_same_rows(risk.backtest_value_at_risk(make_df(spark, rows)), expected)


def test_currency_triangle_expires_with_its_oldest_rate(spark):
    quotes = [
        ("10:00", "EUR=X", 0.5),
        ("10:14", "GBPUSD=X", 4.0),
        ("10:14", "GBPEUR=X", 2.0),
    ]
    quotes.append(("10:15", "EURGBP=X", 0.4))
    rows = [
        make_bar(1, f"2025-03-10 {time}", *quote, "currencies")
        for time, *quote in quotes
    ]
    actual = currencies.compute_triangle_mispricing(make_df(spark, rows))
    assert_same_rows(actual, [(day("2025-03-10"), "EUR", "GBP", "USD", 2, 1, 1.25)])
