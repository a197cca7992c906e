"""Message brokers: Kafka and a file-based substitute.

Both accept ``topic``, ``key``, ``value`` and ``sent_at`` and deliver ``schemas.MESSAGE`` rows.

A message's ``seq`` is derived from ``sent_at`` and sent with the message. Any number of tasks can
therefore publish one key's messages in any order, and duplicates from task retries are detectable.
"""

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.schemas import MESSAGE
from candlemill.session import create_empty_df

PARTITIONS_PER_TOPIC = 10
BATCH_MESSAGES_PER_CORE = 2_000_000
SEQ_HEADER = "candlemill.seq"


class Broker(Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Publish the messages, with each key's sequence numbers following ``sent_at`` order."""

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Return a single stream of messages from the given topics."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    ``options`` are passed to the connector, for example credentials or ``maxOffsetsPerTrigger``.
    See ``from_kafka_records`` for ``by_offset``.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    by_offset: bool = False

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._options()
        ).save()

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        max_offsets = (
            self.spark.sparkContext.defaultParallelism * BATCH_MESSAGES_PER_CORE
        )
        options = {
            "maxOffsetsPerTrigger": str(max_offsets),
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self._options(),
        }
        records = self.spark.readStream.format("kafka").options(**options).load()
        return from_kafka_records(records, self.by_offset)

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, with ``seq`` in a header."""
    encoded_seq = _seq_from_sent_at().cast("string").cast("binary")
    header = F.struct(F.lit(SEQ_HEADER).alias("key"), encoded_seq.alias("value"))
    return messages.select("topic", "key", "value", F.array(header).alias("headers"))


def from_kafka_records(records: DataFrame, by_offset: bool = False) -> DataFrame:
    """Convert Kafka source records to messages whose ``seq`` is comparable across producers.

    ``seq`` is the send time. If the header is missing, it falls back to the record timestamp, which
    has only millisecond precision, so the offset's last three digits fill in the microseconds.
    ``by_offset`` uses the exact log order instead, for producers that have clock skew or revise a
    bar within a millisecond.
    """
    header = F.get(F.filter("headers", lambda header: header["key"] == SEQ_HEADER), 0)
    header_seq = header["value"].cast("string").try_cast("long")
    fallback_seq = F.unix_millis("timestamp") * 1000 + F.col("offset") % 1000
    seq = F.col("offset") if by_offset else F.coalesce(header_seq, fallback_seq)
    renames = {"partition": "partition_no", "timestamp": "sent_at"}
    return (
        records.withColumn("seq", seq).withColumnsRenamed(renames).select(MESSAGE.names)
    )


def _seq_from_sent_at() -> Column:
    return F.unix_micros("sent_at")


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files partitioned by topic, for replays and offline runs.

    ``options`` are passed to the file stream source, for example ``maxBytesPerTrigger``.
    """

    spark: SparkSession
    folder: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Append only messages that are not already stored, so publishing is idempotent."""
        self._create()
        metadata_cols = {
            "seq": _seq_from_sent_at(),
            "partition_no": F.pmod(F.hash("key"), F.lit(PARTITIONS_PER_TOPIC)),
        }
        join_keys = ["seq", "topic", "key"]
        new_messages = messages.withColumns(metadata_cols).join(
            self.read(), join_keys, "left_anti"
        )
        self._write(new_messages.select(MESSAGE.names), mode="append")

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        self._create()
        stream = (
            self.spark.readStream.schema(MESSAGE)
            .options(**self.options)
            .parquet(self.folder)
        )
        return stream.filter(F.col("topic").isin(*topics))

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.spark.read.schema(MESSAGE).parquet(self.folder)

    def _create(self) -> None:
        self._write(create_empty_df(self.spark, MESSAGE), mode="ignore")

    def _write(self, messages: DataFrame, mode: str) -> None:
        # A unique attempt ID prevents this job from committing files left by a killed job.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        messages.write.partitionBy("topic").options(**write_options).parquet(
            self.folder, mode
        )
