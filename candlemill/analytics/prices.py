"""Price series transformations: resampling, forward filling, overnight gaps and as-of joins."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.measures import is_positive
from candlemill.functions.times import (
    DAY,
    MINUTE,
    bucket_start,
    calendar_periods,
    in_session,
    shift_timestamp,
    utc_date,
)
from candlemill.operators.asof import as_of_join
from candlemill.operators.bars import (
    build_symbol_time_slicing,
    resample_bars,
    get_period_closes,
    current_bars,
    with_finite_measures,
)
from candlemill.operators.days import summarize_days
from candlemill.operators.staging import stage_bars


def resample(
    bars: DataFrame, widths_in_minutes: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Resample bars to several bucket widths.

    The input is aggregated once at the widths' greatest common divisor, then rolled up to each.
    """
    base_bucket = bucket_start("timestamp", gcd(*widths_in_minutes) * MINUTE).alias(
        "finest"
    )
    base_bars = resample_bars(with_finite_measures(current_bars(bars)), base_bucket)
    buckets = [
        F.struct(
            F.lit(width).alias("width_minutes"),
            bucket_start("timestamp", width * MINUTE).alias("bucket_start"),
        )
        for width in widths_in_minutes
    ]
    resampled = resample_bars(
        base_bars.select("*", F.inline(F.array(*buckets))),
        "width_minutes",
        "bucket_start",
    )
    return resampled.select(
        "width_minutes", *resampled.drop("width_minutes", "timestamp").columns
    )


def build_calendar_bars(bars: DataFrame) -> DataFrame:
    """Build daily (UTC) bars along with their weekly and monthly rollups."""
    daily_bars = resample_bars(
        with_finite_measures(current_bars(bars)), utc_date("timestamp").alias("day")
    )
    period_bars = resample_bars(
        daily_bars.select("*", calendar_periods("day")), "period", "period_start"
    )
    return period_bars.select(
        "period", *period_bars.drop("period", "timestamp").columns
    )


def forward_fill_minutes(bars: DataFrame) -> DataFrame:
    """Forward-fill missing minutes between each symbol's first and last close of the day.

    ``age_minutes`` is the number of minutes since the close was observed.
    """
    observed = get_period_closes(
        bars, bucket_start("timestamp", MINUTE).alias("minute")
    )
    intraday_window = Window.partitionBy("symbol", utc_date("minute")).orderBy("minute")
    seconds = F.unix_seconds("minute")
    fill_minutes = F.coalesce(
        (F.lead(seconds).over(intraday_window) - seconds) / 60, F.lit(1)
    ).cast("long")
    filled = observed.withColumn("held_for", fill_minutes).withColumn(
        "age_minutes", F.explode(F.sequence(F.lit(0), F.col("held_for") - 1))
    )
    minute_start = F.timestamp_seconds(seconds + F.col("age_minutes") * 60)
    return filled.select(
        "symbol", minute_start.alias("minute_start"), "close", "age_minutes"
    )


def compute_overnight_gaps(bars: DataFrame) -> DataFrame:
    """Compute the return from the previous session's close to each regular session's open.

    The symbol's previous session is used regardless of its age.
    """
    session_bars = bars.filter(is_positive("open", "close") & in_session("timestamp"))
    # A regular session falls within a single UTC date, which matches the exchange's local date.
    sessions = summarize_days(stage_bars(session_bars)).selectExpr(
        "symbol",
        "trade_date AS session_date",
        "first.open AS session_open",
        "last.close AS session_close",
    )
    date_window = Window.partitionBy("symbol").orderBy("session_date")
    with_previous = sessions.withColumns(
        {
            "previous_date": F.lag("session_date").over(date_window),
            "previous_close": F.lag("session_close").over(date_window),
        }
    )
    gap_return = F.col("session_open") / F.col("previous_close") - 1
    return with_previous.withColumn("gap_return", gap_return)


def join_prices_as_of(
    polls: DataFrame, bars: DataFrame, max_age: timedelta = DAY
) -> DataFrame:
    """As-of join each poll to the latest completed bar with a valid close.

    A bar is complete one minute after its start timestamp.
    """
    lookups = polls.select(
        "symbol", "polled_at", shift_timestamp("polled_at", -MINUTE).alias("timestamp")
    )
    slicing = build_symbol_time_slicing(
        lookups.unionByName(bars, allowMissingColumns=True)
    )
    closes = current_bars(bars.filter(is_positive("close"))).select(
        "symbol", "timestamp", "close"
    )
    matched = as_of_join(lookups.distinct(), closes, slicing, max_age - MINUTE)
    return matched.selectExpr(
        "symbol", "polled_at", "event.timestamp AS bar_at", "event.close"
    )
