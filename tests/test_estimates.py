"""Test that sketch-based reports match exact values within their stated error bounds."""

from math import ceil, floor

from candlemill.analytics import queries as analytics
from candlemill.analytics.sql import SORTED_MINUTE_RETURNS
from candlemill.quality import coverage
from candlemill.quality import queries as quality
from candlemill.quality.sql import EXACT_DISTINCT_COVERAGE, SORTED_FEED_DELAYS
from tests.comparing import collect_sorted_rows, run_sql


def assert_near_quantile(estimate, sorted_values, quantile, rank_error):
    count = len(sorted_values)
    lower_bound = sorted_values[max(floor((quantile - rank_error) * count), 1) - 1]
    upper_bound = sorted_values[
        min(ceil((quantile + rank_error) * count) + 1, count) - 1
    ]
    assert lower_bound <= estimate <= upper_bound


def test_return_quantiles(spark, folder):
    exact = dict(collect_sorted_rows(run_sql(SORTED_MINUTE_RETURNS, folder)))
    actual = collect_sorted_rows(
        analytics.approx_minute_return_quantiles(spark, folder)
    )
    percentiles = (1, 5, 50, 95, 99)
    assert [row[:3] for row in actual] == [
        (s, p, len(exact[s])) for s in exact for p in percentiles
    ]
    for symbol, percentile, _, estimate in actual:
        assert_near_quantile(estimate, exact[symbol], percentile / 100, 0.001)


def test_delay_quantiles(spark, folder):
    exact = collect_sorted_rows(run_sql(SORTED_FEED_DELAYS, folder))
    actual = collect_sorted_rows(quality.approx_feed_delay_quantiles(spark, folder))
    for row, (*group_key, delays) in zip(actual, exact, strict=True):
        assert row[:3] == (*group_key, len(delays))
        for estimate, quantile in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(estimate, delays, quantile, 0.002)


def test_distinct_coverage(spark, folder):
    exact = collect_sorted_rows(run_sql(EXACT_DISTINCT_COVERAGE, folder))
    actual = collect_sorted_rows(quality.approx_distinct_coverage(spark, folder))
    for row, exact_row in zip(actual, exact, strict=True):
        assert row[:4] == exact_row[:4]
        assert all(
            abs(a - b) <= max(2, 0.05 * b) for a, b in zip(row[4:], exact_row[4:])
        )


def test_daily_summary_is_compact_and_overwritten_on_rerun(spark, warehouse):
    summary_table = warehouse.table(coverage.DAILY_COVERAGE)
    for day_offset, num_symbols in [(0, 10), (1, 200_000), (0, 300_000)]:
        bars_df = spark.range(num_symbols).selectExpr(
            "string(id) AS symbol",
            f"timestamp_seconds({day_offset} * 86400) AS timestamp",
            "'stocks' AS category",
        )
        coverage.summarize_coverage(bars_df, summary_table)
    assert all(len(row.bars) < 40_000 for row in summary_table.read().collect())
    monthly_row = (
        coverage.coverage_by_period(summary_table.read())
        .filter("period = 'month'")
        .first()
    )
    assert monthly_row.stored_rows == 500_000
    assert abs(monthly_row.approx_symbols / 300_000 - 1) < 0.03
    assert abs(monthly_row.approx_bars / 500_000 - 1) < 0.03
