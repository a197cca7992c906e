"""Test the JDBC table using the embedded Derby database bundled with Spark. No server is started."""

import pytest

from candlemill.markets import CRYPTO, MARKET
from candlemill.sources.database import EMBEDDED_URL, SETTINGS_PREFIX, DatabaseTable
from candlemill.sources.layouts import REJECTED_MESSAGES, plain_history_layout
from tests.building import NAN, at, make_bar, day, make_df, setting
from tests.comparing import assert_same_rows, get_query_plan

DAY = [day("2025-11-02")]


def test_round_trip_preserves_timestamps_doubles_and_strings(spark):
    # Both timestamps are 01:30 in New York, on either side of the DST transition.
    rows = [
        make_bar(1, "2025-11-02 05:30:00.000001", "É \U0001d400 ", 0.1 + 0.2),
        make_bar(2, "2025-11-02 06:30:00.000001", "L" * 40_000, 1e-300, volume=None),
    ]
    excluded_rows = [
        make_bar(3, "2025-11-02", category="stocks "),
        make_bar(4, "2025-11-03"),
    ]
    table = DatabaseTable.scratch(spark).create()
    table.append(
        make_df(
            spark,
            [
                *rows,
                *excluded_rows,
                make_bar(5, "2025-11-02", "", NAN, "crypto_currency"),
            ],
        )
    )
    assert_same_rows(table.create().read(DAY, MARKET), rows, rel_tol=0, abs_tol=0)
    assert_same_rows(
        table.read(DAY, CRYPTO),
        [make_bar(5, "2025-11-02", "", None, "crypto_currency")],
    )


def test_feed_and_date_filters_are_pushed_down(spark):
    plan = get_query_plan(
        DatabaseTable.scratch(spark).create().read(DAY, MARKET), "formatted"
    )
    assert "*EqualTo(feed_no,1)" in plan
    assert (
        "*GreaterThanOrEqual(epoch_micros" in plan
        and "*LessThanOrEqual(epoch_micros" in plan
    )


def test_connection_settings_come_from_session_config_and_repr_hides_password(spark):
    with pytest.raises(ValueError, match="url"):
        DatabaseTable.configured(spark, "bars")
    # Dummy password used only in this test.
    with (
        setting(spark, f"{SETTINGS_PREFIX}url", EMBEDDED_URL),
        setting(spark, f"{SETTINGS_PREFIX}password", "not-a-secret"),
    ):
        table = DatabaseTable.configured(spark, "bars")
    assert (table.url, table.options) == (EMBEDDED_URL, {"password": "not-a-secret"})
    assert "not-a-secret" not in repr(table)


@pytest.fixture
def machine_in_new_york(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    yield
    timezone_cls.setDefault(original_timezone)
