"""Asset categories and the two feeds that group them."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

# Each category name is also the broker topic for its bars.
MARKET_CATEGORIES = ("stocks", "etfs", "currencies", "indices")
CRYPTO_CATEGORY = "crypto_currency"
CATEGORIES = (*MARKET_CATEGORIES, CRYPTO_CATEGORY)

# The regular trading session, Monday to Friday. Holidays are treated as normal trading days.
EXCHANGE_ZONE = "America/New_York"
SESSION_OPEN = time(9, 30)
SESSION_CLOSE = time(16, 0)


@dataclass(frozen=True)
class Feed:
    """A group of categories that share a history table, a movers mart and a daily export.

    Bars for a UTC date are exported ``export_lag_days`` later, at ``export_time`` in the
    exchange time zone.
    """

    name: str
    categories: tuple[str, ...]
    weekdays_only: bool
    export_lag_days: int
    export_time: time

    def trades_on(self, day: date) -> bool:
        return day.weekday() < 5 or not self.weekdays_only

    def exported_day(self, run_date: date) -> date:
        """Return the UTC date of the bars exported on ``run_date``."""
        return run_date - timedelta(days=self.export_lag_days)

    def export_instant(self, day: date) -> datetime:
        """Return the scheduled export time for the bars of a UTC date."""
        run_date = day + timedelta(days=self.export_lag_days)
        return datetime.combine(run_date, self.export_time, ZoneInfo(EXCHANGE_ZONE))


MARKET = Feed(
    "market",
    MARKET_CATEGORIES,
    weekdays_only=True,
    export_lag_days=0,
    export_time=time(16, 5),
)
CRYPTO = Feed(
    "crypto",
    (CRYPTO_CATEGORY,),
    weekdays_only=False,
    export_lag_days=1,
    export_time=time(0, 5),
)
FEEDS = (MARKET, CRYPTO)
