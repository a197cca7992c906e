"""Dates, time buckets and trading sessions.

All of it is arithmetic on epoch seconds, so no result depends on the time zone of the session or
of the machine. A date is a UTC date unless its name says that it is the exchange's.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName, as_column
from candlemill.markets import EXCHANGE_ZONE, SESSION_CLOSE, SESSION_OPEN, Feed

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The range of the timestamp type. Feeds use both ends to stand for "no time".
EARLIEST = datetime.min.replace(tzinfo=UTC)
LATEST = datetime.max.replace(tzinfo=UTC)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 86_400


def _minutes_since_midnight(clock: time) -> int:
    return clock.hour * 60 + clock.minute


SESSION_MINUTES = _minutes_since_midnight(SESSION_CLOSE) - _minutes_since_midnight(
    SESSION_OPEN
)


def micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def to_utc(moment: datetime) -> datetime:
    """The same instant in UTC. A naive datetime is refused, as it would mean the machine's zone."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return moment.astimezone(UTC)


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal."""
    return F.timestamp_micros(F.lit(micros(to_utc(moment) - _EPOCH)))


def date_range(first: date, last: date) -> list[date]:
    """All dates of a range, both ends included."""
    return [first + offset * DAY for offset in range((last - first).days + 1)]


def date_literal(day: date) -> Column:
    return F.expr(f"DATE'{day.isoformat()}'")


def shift_timestamp(moment: ColumnOrName, span: timedelta) -> Column:
    """The instant ``span`` later, in elapsed time."""
    return F.timestamp_micros(F.unix_micros(moment) + micros(span))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(moment: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def bucket_start(moment: ColumnOrName, width: timedelta) -> Column:
    """The start of the bucket that holds the instant. Buckets are laid out from midnight UTC."""
    seconds = F.unix_seconds(moment)
    return F.timestamp_seconds(
        seconds - F.pmod(seconds, F.lit(int(width.total_seconds())))
    )


def is_on_dates(moment: str, days: Iterable[date]) -> Column:
    """Whether a timestamp column falls on one of the dates, as ranges that a scan can skip by."""
    numbers = sorted({(day - _EPOCH.date()).days for day in days})
    ranges = []
    for _, neighbours in groupby(
        enumerate(numbers), key=lambda pair: pair[1] - pair[0]
    ):
        stretch = [number for _, number in neighbours]
        start = stretch[0] * _SECONDS_PER_DAY
        end = (stretch[-1] + 1) * _SECONDS_PER_DAY
        ranges.append(
            f"(`{moment}` >= timestamp_seconds({start}) AND `{moment}` < timestamp_seconds({end}))"
        )
    return F.expr(" OR ".join(ranges) or "false")


def is_on_or_after(moment: ColumnOrName, day: date) -> Column:
    """Whether an instant falls on the date or later, in a form that a scan can skip by."""
    return as_column(moment) >= timestamp_literal(datetime.combine(day, time(), UTC))


def collect_distinct_dates(rows: DataFrame, day: Column) -> list[date]:
    """The dates that occur in the rows, in order. The calendar bounds how many are fetched."""
    return sorted(found for (found,) in rows.select(day).distinct().collect())


def is_weekday(day: ColumnOrName) -> Column:
    return F.weekday(day) < 5


def is_trading_day(feed: Feed, day: ColumnOrName) -> Column:
    return is_weekday(day) if feed.weekdays_only else F.lit(True)


def calendar_periods(day: ColumnOrName) -> Column:
    """Three rows of ``period`` and ``period_start``: the date's day, week (from Monday), month."""
    starts = {
        "day": as_column(day),
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    periods = [
        F.struct(F.lit(period).alias("period"), start.alias("period_start"))
        for period, start in starts.items()
    ]
    return F.inline(F.array(*periods))


def exchange_date(moment: ColumnOrName) -> Column:
    return utc_date(F.from_utc_timestamp(moment, EXCHANGE_ZONE))


def exchange_minute(moment: ColumnOrName) -> Column:
    """Whole minutes since midnight on the exchange's clock."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(moment, EXCHANGE_ZONE))
    return (F.pmod(local_seconds, F.lit(_SECONDS_PER_DAY)) / 60).cast("int")


def exchange_instant(day: ColumnOrName, clock: time) -> Column:
    """The instant at which the exchange's clock shows ``clock`` on the date."""
    local_seconds = (
        F.unix_date(day).cast("long") * _SECONDS_PER_DAY
        + _minutes_since_midnight(clock) * 60
    )
    return F.to_utc_timestamp(F.timestamp_seconds(local_seconds), EXCHANGE_ZONE)


def session_minute(moment: ColumnOrName) -> Column:
    """Whole minutes since the day's opening time; negative before it."""
    return exchange_minute(moment) - _minutes_since_midnight(SESSION_OPEN)


def in_session(moment: ColumnOrName) -> Column:
    """Whether the market is open: on a weekday, from opening time until just before closing."""
    during_hours = session_minute(moment).between(0, SESSION_MINUTES - 1)
    return during_hours & is_weekday(exchange_date(moment))


def session_name(moment: ColumnOrName) -> Column:
    """``weekend``, or ``before``, ``regular`` or ``after`` the weekday's session."""
    return (
        F.when(~is_weekday(exchange_date(moment)), "weekend")
        .when(session_minute(moment) < 0, "before")
        .when(session_minute(moment) < SESSION_MINUTES, "regular")
        .otherwise("after")
    )
