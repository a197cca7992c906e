from datetime import datetime, time

import pytest
from pyspark.sql import functions as F

from candlemill.functions import times
from candlemill.markets import CRYPTO, MARKET
from tests.building import at, day, make_df
from tests.comparing import collect_sorted_rows


def evaluate(spark, expression, timestamps):
    df = make_df(spark, enumerate(map(at, timestamps)), "n int, moment timestamp")
    return [value for _, value in collect_sorted_rows(df.select("n", expression))]


def test_trading_sessions_use_new_york_time_across_dst(spark):
    expected = {
        "2025-01-06 14:29:59.999999": "before",
        "2025-01-06 14:30:00": "regular",
        "2025-01-06 20:59:59.999999": "regular",
        "2025-01-06 21:00:00": "after",
        "2025-05-05 13:30:00": "regular",
        "2025-05-05 20:00:00": "after",
        "2025-05-10 03:59:00": "after",
        "2025-05-10 15:00:00": "weekend",
        "2025-05-12 03:59:00": "weekend",
        "2025-07-04 15:00:00": "regular",
    }
    assert evaluate(spark, times.session_name("moment"), expected) == [
        *expected.values()
    ]
    is_open = [name == "regular" for name in expected.values()]
    assert evaluate(spark, times.in_session("moment"), expected) == is_open


def test_dates_and_buckets_are_floored_before_and_after_unix_epoch(spark):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "1970-01-01 00:00:00",
        "2025-03-09 23:59:59.5",
    ]
    assert evaluate(spark, times.utc_date("moment"), timestamps) == [
        day(ts[:10]) for ts in timestamps
    ]
    expected_starts = ["1969-12-31 23:55", "1970-01-01 00:00", "2025-03-09 23:55"]
    buckets = evaluate(
        spark, times.bucket_start("moment", 5 * times.MINUTE), timestamps
    )
    assert buckets == [*map(at, expected_starts)]


def test_is_on_dates_matches_full_days_and_excludes_gaps(spark):
    days = [day("2025-03-01"), day("2025-03-02"), day("2025-03-05")]
    expected = {
        "2025-02-28 23:59:59.999999": False,
        "2025-03-01": True,
        "2025-03-02 23:59:59.999999": True,
        "2025-03-03": False,
        "2025-03-05 12:00": True,
    }
    assert evaluate(spark, times.is_on_dates("moment", days), expected) == [
        *expected.values()
    ]
    assert not any(evaluate(spark, times.is_on_dates("moment", []), expected))


def test_export_schedule_uses_exchange_time_zone(spark):
    assert MARKET.export_instant(day("2025-03-07")) == at("2025-03-07 21:05")
    assert MARKET.export_instant(day("2025-03-10")) == at("2025-03-10 20:05")
    assert CRYPTO.export_instant(day("2025-03-09")) == at("2025-03-10 04:05")
    export_time = times.exchange_instant(times.utc_date(F.col("moment")), time(16, 5))
    expected = [at("2025-03-07 21:05"), at("2025-03-10 20:05")]
    assert evaluate(spark, export_time, ["2025-03-07", "2025-03-10"]) == expected


def test_to_utc_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.to_utc(datetime(2025, 3, 11))
