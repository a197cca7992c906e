"""Quality reports on broker messages: rejects, latency, hot keys and precision loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.measures import is_finite
from candlemill.functions.times import micros_between, utc_date
from candlemill.operators.messages import bars_in, decode, rejected, single_precision
from candlemill.schemas import MEASURES, MESSAGE_KEY
from candlemill.sources.scratch import cached
from candlemill.sources.tables import Table

DELAY_PERCENTILES = (50, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / _DELAY_ACCURACY.
_DELAY_ACCURACY = 2_000


def quarantine_malformed(messages: DataFrame, quarantine: Table) -> None:
    """Idempotently quarantine raw malformed messages from the category topics, with reasons."""
    with cached(rejected(decode(messages))) as malformed:
        quarantine.create().append(quarantine.unstored(malformed, MESSAGE_KEY))


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate quantiles of the bar-to-broker delay in seconds, per topic and day."""
    delay_seconds = micros_between("timestamp", "sent_at") / 1e6
    quantiles = [percent / 100 for percent in DELAY_PERCENTILES]
    daily_delays = (
        bars_in(messages)
        .groupBy(
            F.col("category").alias("topic"), utc_date("sent_at").alias("sent_date")
        )
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx(delay_seconds, quantiles, _DELAY_ACCURACY).alias(
                "delays"
            ),
        )
    )
    percentile_columns = {
        f"delay_p{percent}": F.get("delays", i)
        for i, percent in enumerate(DELAY_PERCENTILES)
    }
    return daily_delays.withColumns(percentile_columns).drop("delays")


def find_frequent_keys(messages: DataFrame, min_share: float = 0.025) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of their topic's keyed messages.

    The counts happen to be exact. Map-side aggregation before the shuffle costs no more than a
    sketch would, and only the key and topic columns are read.
    """
    keyed_messages = messages.filter(F.col("key").isNotNull())
    key_counts = keyed_messages.groupBy("topic", "key").agg(
        F.count("*").alias("approx_messages")
    )
    topic_totals = key_counts.groupBy("topic").agg(
        F.sum("approx_messages").alias("topic_messages")
    )
    return (
        key_counts.join(topic_totals, "topic")
        .filter(F.col("approx_messages") >= min_share * F.col("topic_messages"))
        .select(
            "topic", F.hex("key").alias("key_hex"), "approx_messages", "topic_messages"
        )
    )


def measure_precision_loss(messages: DataFrame) -> DataFrame:
    """Compute the precision loss from decoding as 32-bit floats, per topic and measure."""
    topic = F.col("category").alias("topic")
    unpivoted = bars_in(messages).unpivot(topic, list(MEASURES), "measure", "value")
    value = F.col("value")
    abs_error = F.abs(value - F.col("narrowed"))
    return (
        unpivoted.withColumn("narrowed", single_precision(value))
        .filter(is_finite("narrowed"))
        .groupBy("topic", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.count_if(abs_error > 0).alias("changed_count"),
            F.max(abs_error).alias("max_abs_error"),
            F.max(F.try_divide(abs_error, F.abs(value))).alias("max_rel_error"),
        )
    )
