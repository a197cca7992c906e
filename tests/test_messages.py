"""Message encoding and decoding tests. All payloads, including malformed ones, are synthetic."""

import json
import random
import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F
from candlemill.plans import queries, sql
from candlemill.plans.publish import publish_quotes
from candlemill.schemas import MEASURES, MESSAGE, QUOTE_POLL, WATCHLIST
from candlemill.sources.brokers import from_kafka_records, to_kafka_records
from tests.building import INF, at, make_df, make_message
from tests.comparing import assert_matches_sql, collect_sorted_rows

BASE_PAYLOAD = (
    '{"symbol": "AAA", "timestamp": "2025-03-12 09:30:00-04:00", '
    '"open": 187.44, "high": 1e3, "low": -0.5, "close": 0, "volume": 16777217}'
)


def modify_payload(old: str, new: str) -> str:
    assert old in BASE_PAYLOAD
    return BASE_PAYLOAD.replace(old, new)


WELL_FORMED_PAYLOADS = [
    BASE_PAYLOAD,
    f" \n{BASE_PAYLOAD}\t\r\n",
    modify_payload("AAA", ""),
    modify_payload("AAA", "12"),
    modify_payload("AAA", "X-INF +Infinity"),
    modify_payload("AAA", r"\u00c9\"\\ $1 \ud835\udc00"),
    modify_payload(" 09:30:00-04:00", "T13:30:00.123456789Z"),
    modify_payload("2025-03-12", "0001-01-01"),
    modify_payload("187.44", "null"),
    modify_payload("187.44", "NaN"),
    modify_payload("187.44", '"-Infinity"'),
    modify_payload("187.44", "1e999"),
    modify_payload('"open"', '"Open"'),
    modify_payload("}", ', "__frame__": "x"}'),
    modify_payload("AAA", r"\\u002BINF \u002dINF"),
    modify_payload("}", ', "more": {"symbol": 1, "list": ["]}"]}}'),
]

MALFORMED_PAYLOADS = {
    "empty": [None, b""],
    "not_object": [
        " ",
        "null",
        "busy",
        f"[{BASE_PAYLOAD}]",
        BASE_PAYLOAD[:-1],
        BASE_PAYLOAD + "x",
        BASE_PAYLOAD + "]}",
        BASE_PAYLOAD + BASE_PAYLOAD,
        BASE_PAYLOAD + ',{"__frame__":true}',
        BASE_PAYLOAD + ',{"__frame__":true}]}',
        f"{BASE_PAYLOAD},{BASE_PAYLOAD}",
        modify_payload("}", ",}"),
        modify_payload('"', "'"),
        modify_payload("187.44", "01"),
        modify_payload("187.44", "+Infinity"),
        modify_payload("AAA", "A\tA"),
        BASE_PAYLOAD.encode().replace(b"AAA", b"\xff"),
        'AAA"2025-03-12 09:30:00Z"1"1"1"1"1',
    ],
    "bad_symbol": [
        "{}",
        modify_payload('"AAA"', "12"),
        modify_payload('"AAA"', "null"),
        modify_payload('"AAA"', '["AAA"]'),
        modify_payload("symbol", "Symbol"),
        modify_payload('"AAA"', '{"a": 1, "a": 2}'),
    ],
    "bad_timestamp": [
        modify_payload("-04:00", ""),
        modify_payload("-04:00", "-0400"),
        modify_payload("-04:00", "-04:00\\n"),
        modify_payload("03-12", "02-30"),
        modify_payload("09:30", "24:00"),
        modify_payload("2025-03-12 09", "9999-12-31 23"),
        modify_payload('"2025-03-12 09:30:00-04:00"', "1741786200"),
    ],
    "bad_measure": [
        modify_payload("187.44", value)
        for value in (
            '"12.5"',
            '""',
            "true",
            "[1]",
            "{}",
            '"+INF"',
            r'"\u002BINF"',
            '"nan"',
        )
    ],
}


def reference_decode(payload: bytes | None) -> tuple | str:
    """Decode a payload with Python's JSON parser and return bar fields or a rejection reason."""
    if not payload:
        return "empty"
    try:
        fields = json.loads(payload.decode(), parse_int=float)
    except ValueError:
        return "not_object"
    if not isinstance(fields, dict):
        return "not_object"
    if not isinstance(fields.get("symbol"), str):
        return "bad_symbol"
    timestamp = parse_utc_timestamp(str(fields.get("timestamp")))
    if timestamp is None:
        return "bad_timestamp"
    measures = [fields.get(name) for name in MEASURES]
    special_values = (None, "NaN", "Infinity", "-Infinity")
    if not all(
        isinstance(value, float) or value in special_values for value in measures
    ):
        return "bad_measure"
    return (
        timestamp,
        fields["symbol"],
        *(x if x is None else float(x) for x in measures),
    )


def parse_utc_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)", text
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
        return (
            parsed.astimezone(UTC)
            if abs(parsed.utcoffset()) <= timedelta(hours=18)
            else None
        )
    except (ValueError, OverflowError):
        return None


def test_published_messages_contain_exactly_the_bar_fields(spark, folder):
    messages_df = queries.publish_bar_messages(spark, folder)
    assert_matches_sql(
        messages_df.drop("message_value"), sql.PUBLISHED_MESSAGE_FIELDS, folder
    )
    for key, value in messages_df.select("message_key", "message_value").collect():
        fields = json.loads(value)
        assert [*fields] == ["symbol", "timestamp", *MEASURES]
        assert fields["symbol"] == key


def test_kafka_sequence_numbers_are_comparable_across_producers(spark):
    sent_df = make_df(
        spark, [make_message(0, b"{}", "etfs", "1970-01-01 00:00:01")], MESSAGE
    )
    kafka_metadata = [
        "3 AS partition",
        "77L AS offset",
        "timestamp_seconds(2) AS timestamp",
    ]
    internal_df = to_kafka_records(sent_df).selectExpr("*", *kafka_metadata)
    external_df = internal_df.withColumn(
        "headers", F.lit(None).cast(internal_df.schema["headers"].dataType)
    )
    common_fields = (3, at("1970-01-01 00:00:02"), b"key", b"{}", "etfs")
    records_df = internal_df.union(
        external_df.withColumn("offset", F.explode(F.lit([78, 79])))
    )
    expected_by_time = [
        (seq, *common_fields) for seq in (1_000_000, 2_000_078, 2_000_079)
    ]
    assert collect_sorted_rows(from_kafka_records(records_df)) == expected_by_time
    expected_by_offset = [(seq, *common_fields) for seq in (77, 78, 79)]
    assert (
        collect_sorted_rows(from_kafka_records(records_df, by_offset=True))
        == expected_by_offset
    )
