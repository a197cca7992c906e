"""Builders for small test inputs. All symbols, prices and messages are synthetic."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.schemas import BAR, MEASURES

NAN, INF = float("nan"), float("inf")


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_bar(
    seq, event_time, symbol="AAA", price=10.0, category="stocks", **measures
) -> tuple:
    """Build a bar row. Prices default to ``price`` and volume defaults to 1."""
    values = {**dict.fromkeys(MEASURES, price), "volume": 1.0, **measures}
    timestamp = at(event_time) if isinstance(event_time, str) else event_time
    return (seq, timestamp, symbol, *values.values(), category)


def make_message(seq, value, topic="stocks", sent_at="2025-03-12 14:00") -> tuple:
    """Build a message log row. ``value`` is raw bytes, JSON text or a ``make_bar`` row."""
    if isinstance(value, tuple):
        _, timestamp, symbol, *measures, _ = value
        fields = {
            "symbol": symbol,
            "timestamp": str(timestamp),
            **dict(zip(MEASURES, measures)),
        }
        value = json.dumps(fields)
    payload = value.encode() if isinstance(value, str) else value
    return (
        seq,
        0,
        at(sent_at) if isinstance(sent_at, str) else sent_at,
        b"key",
        payload,
        topic,
    )


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str = BAR
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
