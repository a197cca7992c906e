"""Repair common producer errors in message payloads.

A payload that is a single UTF-8 JSON object gets three repairs, in this order:

1. A missing bar field is filled from a case-insensitive name match, if there is exactly one.
2. A missing or null symbol is filled from the message key, if that is a watchlist symbol.
3. A measure that is a quoted JSON number is cast to a number.

Spark's JSON functions cannot list fields of unknown names together with their types once a payload
contains a bare NaN. So a Python UDF rewrites the payload, and the standard decoder validates it.
"""

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.payloads import JSON_NUMBER, with_decoded_bar
from candlemill.operators.shipping import register_module_by_value
from candlemill.schemas import BAR_KEY, MEASURES, MESSAGE_KEY

register_module_by_value(__name__)


def repair_messages(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Repair and decode each payload, keeping the message's log position and ``sent_at``."""
    symbol_lookup = watchlist.select(
        F.col("symbol").cast("binary").alias("key"), "symbol"
    ).distinct()
    repaired = F.udf(mend_payload, "string", useArrow=True)("value", "symbol").alias(
        "mended"
    )
    payloads = messages.join(symbol_lookup, "key", "left").select(
        *MESSAGE_KEY, "sent_at", repaired
    )
    return with_decoded_bar(payloads, F.col("mended")).drop("mended")


def mend_payload(payload: bytes | None, watched_key: str | None) -> str | None:
    """Return the repaired bar fields as JSON, or None if the payload is not a JSON object."""
    try:
        record = json.loads((payload or b"").decode(), parse_int=float)
        return (
            json.dumps(_repair_bar_fields(record, watched_key))
            if isinstance(record, dict)
            else None
        )
    except (ValueError, RecursionError):
        return None


def _repair_bar_fields(record: dict, watched_key: str | None) -> dict:
    bar = {}
    for field in (*BAR_KEY, *MEASURES):
        matching_keys = [
            name for name in record if name.isascii() and name.lower() == field
        ]
        bar[field] = record.get(matching_keys[0] if len(matching_keys) == 1 else field)
    if bar["symbol"] is None:
        bar["symbol"] = watched_key
    for field in MEASURES:
        if isinstance(bar[field], str) and re.fullmatch(
            JSON_NUMBER, bar[field], re.ASCII
        ):
            bar[field] = float(bar[field])
    return bar
