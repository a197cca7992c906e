"""Test bar and message audits against hand-computed results."""

import pytest

from candlemill.quality import messages, series, stored_bars
from candlemill.schemas import MESSAGE, WATCHLIST
from tests.building import INF, NAN, at, make_bar, day, make_df, make_message
from tests.comparing import assert_same_rows

NOON = "2025-03-10 16:00"
MONDAY = day("2025-03-10")


def test_missing_measure_does_not_trigger_other_rules(spark):
    cases = [
        (make_bar(1, NOON, volume=0.0), None),
        (make_bar(2, NOON, low=INF, open=None), "missing_measure"),
        (make_bar(3, NOON, low=0.0), "nonpositive_price"),
        (make_bar(4, NOON, volume=-1.0), "negative_volume"),
        (make_bar(5, NOON, high=9.0), "high_below_low outside_range"),
        (make_bar(6, f"{NOON}:00.000001"), "off_minute"),
        (
            make_bar(7, NOON, "aaa", category="Stocks"),
            "unknown_category unlisted_symbol",
        ),
    ]
    watchlist_df = make_df(spark, [("AAA", "stocks")], WATCHLIST)
    failing_df = stored_bars.find_failing_bars(
        make_df(spark, [row for row, _ in cases]), watchlist_df
    )
    expected = [(row[0], rules) for row, rules in cases if rules]
    assert_same_rows(failing_df.selectExpr("seq", "array_join(rules, ' ')"), expected)


def test_reconciliation_deduplicates_and_covers_only_hot_table_dates(spark):
    hot_rows = [
        make_bar(1, NOON, volume=NAN),
        make_bar(2, NOON, volume=0.0),
        make_bar(3, NOON),
        make_bar(3, NOON),
    ]
    history_rows = [
        make_bar(1, NOON, volume=None),
        make_bar(2, NOON, volume=None),
        make_bar(4, NOON),
    ]
    history_rows.append(make_bar(5, "2025-03-09 23:59:59"))
    actual_df = stored_bars.reconcile(
        make_df(spark, hot_rows), [make_df(spark, history_rows)]
    )
    assert_same_rows(actual_df, [(MONDAY, "stocks", 1, 1, 1, 1)])


def test_volume_overcount_distinguishes_duplicate_loads_from_revisions(spark):
    rows = [make_bar(1, NOON, volume=5.0)] * 2 + [
        make_bar(2, NOON, volume=7.0),
        make_bar(3, "2025-03-10"),
    ]
    actual_df = stored_bars.measure_volume_overcount(
        make_df(spark, [*rows, make_bar(4, NOON, "ONCE")])
    )
    assert_same_rows(actual_df, [("AAA", MONDAY, 4, 3, 2, 18.0, 8.0)])


def test_regular_session_includes_open_and_excludes_close(spark):
    times = ["13:29:59", "13:30", "13:30", "19:59:59", "20:00"]
    actual_df = stored_bars.count_by_session(
        make_df(spark, [make_bar(1, f"2025-03-10 {t}") for t in times])
    )
    assert_same_rows(
        actual_df.filter("session = 'regular'"), [("stocks", MONDAY, "regular", 3, 1)]
    )


def test_frequent_key_threshold_is_inclusive_and_ignores_null_keys(spark):
    keys_by_topic = {"stocks": [b"A", None] + [b"B"] * 39, "etfs": [b"A"] + [b"B"] * 40}
    rows = [
        (1, 0, at(NOON), key, b"", topic)
        for topic, keys in keys_by_topic.items()
        for key in keys
    ]
    expected = [
        ("stocks", "41", 1, 40),
        ("stocks", "42", 39, 40),
        ("etfs", "42", 40, 41),
    ]
    assert_same_rows(
        messages.find_frequent_keys(make_df(spark, rows, MESSAGE)), expected
    )


def test_float32_loses_precision_at_first_odd_volume_beyond_24_bits(spark):
    volumes = [0.0, 16_777_216.0, 16_777_217.0, NAN, 1e300, None]
    rows = [
        make_message(n, make_bar(n, NOON, price=None, volume=volume))
        for n, volume in enumerate(volumes)
    ]
    actual_df = messages.measure_precision_loss(make_df(spark, rows, MESSAGE))
    assert_same_rows(actual_df, [("stocks", "volume", 3, 1, 1.0, 1 / 16_777_217)])


def test_any_row_covers_its_minute_and_gaps_extend_to_session_boundaries(spark):
    rows = [
        make_bar(1, "2025-03-10 13:31:59", price=NAN),
        make_bar(2, "2025-03-10 20:00", "LATE"),
    ]
    expected = [
        ("AAA", MONDAY, at("2025-03-10 13:30"), at("2025-03-10 13:31"), 1),
        ("AAA", MONDAY, at("2025-03-10 13:32"), at("2025-03-10 20:00"), 388),
    ]
    assert_same_rows(series.find_session_gaps(make_df(spark, rows)), expected)


@pytest.mark.parametrize(
    ("other_symbols", "loads"),
    [(0, 1), (5000, 1), (0, 3)],
    ids=["cut", "whole", "reloaded"],
)
def test_stale_runs_ignore_duplicates_and_use_null_safe_equality(
    spark, other_symbols, loads
):
    rows = [
        *(make_bar(seq, NOON) for seq in (1, 1, 2, 3, 3, 5, 6, 6, 6)),
        *[make_bar(4, NOON, volume=2.0)] * 2,
        *(
            make_bar(seq, NOON, "B", low=low)
            for seq, low in [(7, NAN), (7, INF), (8, None), (9, -INF)]
        ),
        *(make_bar(seq, None, None) for seq in (10, 11, 11, 12)),
        *(
            make_bar(seq, NOON, "C", volume=zero)
            for seq in (13, 14, 15)
            for zero in (0.0, -0.0)
        ),
        *(make_bar(0, NOON, "unnumbered", price=price) for price in [1.0, 2.0] * 3),
    ]
    other_rows = [make_bar(100 + n, NOON, str(n)) for n in range(other_symbols)]
    noon = at(NOON)
    expected = [
        ("AAA", noon, 1, 3, 3),
        ("AAA", noon, 4, 4, 1),
        ("AAA", noon, 5, 6, 2),
        ("B", noon, 7, 9, 3),
        (None, None, 10, 12, 3),
        ("C", noon, 13, 15, 3),
        *[("unnumbered", noon, 0, 0, 1)] * 2,
        *[(symbol, noon, seq, seq, 1) for seq, _, symbol, *_ in other_rows],
    ]
    actual_df = series.find_stale_runs(
        make_df(spark, (rows + other_rows) * loads), min_deliveries=1
    )
    assert_same_rows(actual_df, expected)
