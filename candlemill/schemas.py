"""Explicit schemas for all external inputs. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(base: StructType, **fields: DataType) -> StructType:
    """Return a new schema with ``fields`` appended to those of ``base``."""
    return StructType([*base, *schema(**fields)])


PRICES = ("open", "high", "low", "close")
MEASURES = (*PRICES, "volume")
MEASURE_FIELDS = dict.fromkeys(MEASURES, DOUBLE)

# A bar is sent many times before it closes. ``seq`` increases with each delivery for a symbol,
# so rows with the same VERSION_KEY are duplicates.
BAR_KEY = ("timestamp", "symbol")
VERSION_KEY = ("seq", *BAR_KEY)
# Offsets are scoped to a topic, and each category is its own topic.
DELIVERY_KEY = (*VERSION_KEY, "category")

BAR = schema(
    seq=LONG, timestamp=TIMESTAMP, symbol=STRING, **MEASURE_FIELDS, category=STRING
)

PLAIN_BAR = StructType([field for field in BAR if field.name != "seq"])

WATCHLIST = schema(symbol=STRING, category=STRING)

QUOTE_POLL = schema(
    seq=LONG,
    polled_at=TIMESTAMP,
    symbol=STRING,
    timestamp=TIMESTAMP,
    utc_offset_min=INT,
    **MEASURE_FIELDS,
)

# ``topic`` is last because Spark places partition columns at the end of the schema.
MESSAGE = schema(
    seq=LONG,
    partition_no=INT,
    sent_at=TIMESTAMP,
    key=BINARY,
    value=BINARY,
    topic=STRING,
)
MESSAGE_KEY = ("seq", "topic", "partition_no")
