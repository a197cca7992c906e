"""Publish polled quotes to the broker."""

from pyspark.sql import DataFrame

from candlemill.operators.messages import (
    encode,
    is_tradable,
    latest_of_each_poll,
    route,
)
from candlemill.sources.brokers import Broker


def select_quotes_to_publish(polls: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the latest bar per poll for watchlist symbols whose market was open at poll time.

    Bars are not deduplicated across polls: a bar that is polled again is resent even if unchanged.
    """
    return route(latest_of_each_poll(polls), watchlist).filter(is_tradable("polled_at"))


def publish_quotes(polls: DataFrame, watchlist: DataFrame, broker: Broker) -> None:
    """Publish the polled quotes as JSON messages, keyed by symbol, to one topic per category."""
    broker.publish(encode(select_quotes_to_publish(polls, watchlist)))
