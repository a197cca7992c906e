"""Tests for daily bars and top movers, using inputs with easily verified results."""

import random

from candlemill.markets import CRYPTO, MARKET
from candlemill.operators.days import aggregate_daily_bars
from candlemill.operators.movers import get_top_movers
from candlemill.operators.ranking import get_top_and_bottom_k
from candlemill.operators.staging import stage_bars, register_staging_view
from candlemill.sources.dataset import Dataset
from tests.building import INF, NAN, make_bar, day, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows

MONDAY = day("2025-05-05")
SATURDAY = day("2025-05-10")
SUNDAY = day("2025-05-11")
BARS = [
    make_bar(1, "2025-05-05 13:30", "AAA", 100.0, low=99.0, volume=1000.0),
    make_bar(2, "2025-05-05 19:59", "AAA", 110.0, "etfs", volume=250.0),
    make_bar(3, "2025-05-05 13:31", "AAA", 104.0, high=INF, volume=NAN),
    make_bar(4, "2025-05-05 13:30", "BBB", 50.0, volume=100.0),
    make_bar(5, "2025-05-05 13:30", "BBB", 45.0, volume=300.0),
    make_bar(5, "2025-05-05 13:30", "BBB", 45.0, volume=300.0),
    make_bar(6, "2025-05-05 13:30", "CCC", 10.0, open=NAN),
    make_bar(7, "2025-05-05 13:31", "CCC", 12.0, volume=None),
    make_bar(8, "2025-05-05 13:30", "DDD", 1.0, open=0.0),
    make_bar(9, "2025-05-10 23:59", "XXX", 200.0, "crypto_currency", close=210.0),
    make_bar(10, "2025-05-11 00:00", "XXX", 210.0, "crypto_currency", close=168.0),
    make_bar(11, "2025-05-10 15:00", "EEE", 20.0, "indices"),
]


def test_daily_bars_include_duplicates_and_preserve_null_open(spark):
    expected = [
        ("AAA", MONDAY, 99.0, 110.0, 100.0, 110.0, 1250.0),
        ("BBB", MONDAY, 45.0, 50.0, 50.0, 45.0, 700.0),
        ("CCC", MONDAY, 10.0, 12.0, None, 12.0, 1.0),
        ("DDD", MONDAY, 1.0, 1.0, 0.0, 1.0, 1.0),
        ("EEE", SATURDAY, 20.0, 20.0, 20.0, 20.0, 1.0),
        ("XXX", SATURDAY, 200.0, 200.0, 200.0, 210.0, 1.0),
        ("XXX", SUNDAY, 210.0, 210.0, 210.0, 168.0, 1.0),
    ]
    assert_same_rows(aggregate_daily_bars(stage_bars(make_df(spark, BARS))), expected)


def test_open_and_close_order_by_timestamp_then_seq_at_boundary_values(spark):
    rng = random.Random(8)
    seqs = [-(2**63), -(2**46), -1, 0, 2**46 - 1, 2**46, 2**46 + 1, 2**63 - 1]
    times = ["00:00:00", "00:00:00.000001", "00:00:01", "23:59:58.5", "23:59:59"]
    rows, expected = [], []
    for symbol in map(str, range(200)):
        date = rng.choice(["1969-12-31", "2025-05-05"])
        symbol_bars = [
            make_bar(seq, f"{date} {rng.choice(times)}", symbol, rng.random())
            for seq in rng.sample(seqs, 4)
        ]
        sorted_bars = sorted(symbol_bars, key=lambda row: (row[1], row[0]))
        rows += symbol_bars
        expected.append((symbol, sorted_bars[0][3], sorted_bars[-1][3]))
    actual = aggregate_daily_bars(stage_bars(make_df(spark, rows))).select(
        "symbol", "day_open", "day_close"
    )
    assert_same_rows(actual, expected)


def test_history_without_seq_is_ordered_by_timestamp_only(spark, tmp_path):
    make_df(spark, BARS[:3]).drop("seq").write.parquet(
        str(tmp_path / "market_history.parquet")
    )
    history_df = Dataset(spark, str(tmp_path)).history(MARKET)
    expected = [("AAA", MONDAY, 99.0, 110.0, 100.0, 110.0, 1250.0)]
    assert_same_rows(aggregate_daily_bars(stage_bars(history_df)), expected)


def test_market_movers_use_full_day_return_in_each_category(spark):
    expected = [
        ("AAA", "stocks", MONDAY, 100.0, 110.0, 0.1, 1, 2),
        ("AAA", "etfs", MONDAY, 100.0, 110.0, 0.1, 1, 1),
        ("BBB", "stocks", MONDAY, 50.0, 45.0, -0.1, 2, 1),
    ]
    assert_same_rows(get_top_movers(stage_bars(make_df(spark, BARS)), MARKET), expected)


def test_crypto_movers_include_weekends(spark):
    expected = [
        ("XXX", "crypto_currency", SATURDAY, 200.0, 210.0, 0.05, 1, 1),
        ("XXX", "crypto_currency", SUNDAY, 210.0, 168.0, -0.2, 1, 1),
    ]
    assert_same_rows(get_top_movers(stage_bars(make_df(spark, BARS)), CRYPTO), expected)


def test_top_and_bottom_ranks_match_full_group_ranking(spark):
    rng, rows, expected = random.Random(6), [], []
    for group, (size, cardinality) in enumerate(
        [(1, 1), (7, 3), (30, 1), (900, 40), (900, 10**6)]
    ):
        values = [rng.randrange(cardinality) for _ in range(size)]
        for name, value in enumerate(values):
            ranks = 1 + sum(x > value for x in values), 1 + sum(
                x < value for x in values
            )
            rows.append((group, name, value))
            expected += [(group, name, value, *ranks)] if min(ranks) <= 5 else []
    candidates_df = make_df(spark, rows, "field int, name int, value int")
    assert_same_rows(
        get_top_and_bottom_k(candidates_df, ["field"], "value", 5, "name"), expected
    )


def test_staging_view_casts_types_and_is_queryable_with_sql(spark):
    raw_df = make_df(spark, BARS).selectExpr(
        "* EXCEPT (high)", "CAST(high AS STRING) AS high"
    )
    register_staging_view(raw_df, "example")
    highs_df = spark.sql("SELECT high FROM staged_example WHERE symbol = 'AAA'")
    assert collect_sorted_rows(highs_df) == [(None,), (100.0,), (110.0,)]
