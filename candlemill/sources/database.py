"""Bar tables in a relational database, accessed over JDBC.

JDBC drivers shift timestamps by the host time zone, and databases differ in how string comparisons
treat case and padding. ``DatabaseTable`` avoids both problems with a custom schema and preserves
sequence numbers. ``PlainTable`` works with a table that has only the standard bar columns.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.measures import finite_or_null
from candlemill.functions.times import (
    DAY,
    collect_distinct_dates,
    to_utc,
    micros,
    is_on_dates,
    utc_date,
)
from candlemill.markets import CRYPTO, MARKET, Feed
from candlemill.schemas import BAR, MEASURES, PLAIN_BAR
from candlemill.session import create_empty_df, is_single_process

SETTINGS_PREFIX = "spark.candlemill.jdbc."
EMBEDDED_URL = "jdbc:derby:memory:candlemill;create=true"

# Stored in ``feed_no``. A bar whose category belongs to no feed gets 0.
FEED_IDS = {MARKET: 1, CRYPTO: 2}


@dataclass(frozen=True)
class JdbcTable:
    """Base class for tables accessed over JDBC.

    ``options`` are passed to Spark's JDBC source, for example ``user``, ``password`` or
    ``createTableOptions``. At most ``connections`` tasks access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, name: str) -> Self:
        """Return a table configured from the session's ``spark.candlemill.jdbc.*`` settings.

        ``url`` is required. Other settings, such as ``user`` and ``password``, become JDBC options.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls(spark, options.pop("url"), name, options)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a uniquely named scratch table in the configured database.

        A single-process session with no database configured falls back to Spark's embedded Derby,
        which is not visible to other processes.
        """
        name = f"bars_{uuid4().hex}"
        if is_single_process(spark) and not spark.conf.get(
            f"{SETTINGS_PREFIX}url", None
        ):
            return cls(spark, EMBEDDED_URL, name)
        return cls.configured(spark, name)

    def _options(self) -> dict[str, str | int]:
        return {
            "url": self.url,
            "dbtable": self.name,
            "numPartitions": self.connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
            **self.options,
        }


class DatabaseTable(JdbcTable):
    """A bar table that stores and filters on epoch microseconds and numeric feed IDs."""

    def create(self) -> Self:
        """Create the table if it does not exist."""
        self._write(create_empty_df(self.spark, BAR), mode="ignore")
        return self

    def append(self, bars: DataFrame) -> None:
        """Insert the bars, writing NaN and infinite measures as null.

        Each task is one transaction. A task lost just after it commits is retried and inserts
        duplicates, which the exports remove.
        """
        self._write(bars, mode="append")

    def read(self, days: Collection[date], feed: Feed | None = None) -> DataFrame:
        """Read bars for the given UTC dates and optional feed, partitioning the read by time."""
        epoch = date(1970, 1, 1)
        start = micros(min(days, default=epoch) - epoch)
        end = micros(max(days, default=epoch) - epoch + DAY)
        partitioning = {
            "partitionColumn": "epoch_micros",
            "lowerBound": start,
            "upperBound": end,
        }
        df = (
            self.spark.read.format("jdbc")
            .options(**self._options(), **partitioning)
            .load()
        )
        df = df.filter(F.col("epoch_micros").between(start, end - 1))
        if feed is not None:
            df = df.filter(F.col("feed_no") == FEED_IDS[feed])
        bars = df.withColumn("timestamp", F.timestamp_micros("epoch_micros")).select(
            BAR.names
        )
        return bars.filter(is_on_dates("timestamp", days))

    def unstored(self, bars: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return bars whose key is not in the table. Only the dates in ``bars`` are read."""
        existing = self.read(collect_distinct_dates(bars, utc_date("timestamp")))
        return bars.join(
            existing.select(*key_cols).distinct(), list(key_cols), "left_anti"
        )

    def _write(self, bars: DataFrame, mode: str) -> None:
        feed_id_cases = [
            F.when(F.col("category").isin(*feed.categories), feed_id)
            for feed, feed_id in FEED_IDS.items()
        ]
        df = bars.select(
            "seq",
            F.unix_micros("timestamp").alias("epoch_micros"),
            "symbol",
            *[finite_or_null(name).alias(name) for name in MEASURES],
            "category",
            F.coalesce(*feed_id_cases, F.lit(0)).alias("feed_no"),
        )
        df.write.format("jdbc").options(**self._options()).mode(mode).save()


class PlainTable(JdbcTable):
    """A table with the ``PLAIN_BAR`` schema. Timestamps are in UTC with second precision.

    Timestamps are written as strings and read as date and time parts, so JDBC drivers cannot shift
    them. The database itself should run in UTC: Derby, for example, shifts a timestamp by an hour
    if it falls in the daylight saving gap of the database's time zone.
    """

    def create(self) -> Self:
        """Create the table if it does not exist."""
        writer = create_empty_df(self.spark, PLAIN_BAR).write.format("jdbc")
        writer = writer.option("createTableColumnTypes", "category VARCHAR(255)")
        writer.options(**self._options()).mode("ignore").save()
        return self

    def append(self, bars: DataFrame) -> None:
        """Insert the bars, writing non-finite measures as null. Task retries may add duplicates."""
        since_epoch = F.make_dt_interval(secs=F.unix_seconds("timestamp"))
        timestamp_str = (
            F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + since_epoch
        ).cast("string")
        measures = {name: finite_or_null(name) for name in MEASURES}
        df = bars.withColumns({"timestamp": timestamp_str, **measures}).select(
            PLAIN_BAR.names
        )
        df.write.format("jdbc").options(**self._options()).mode("append").save()

    def unstored(self, bars: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return all bars: without ``seq``, replayed and re-sent bars are indistinguishable."""
        return bars

    def read(self, feed: Feed, first_day: date, last_day: date) -> DataFrame:
        """Read a feed's bars for an inclusive UTC date range, partitioned by minute of the hour."""
        with self._connection() as connection:
            columns = self._quoted_columns(connection)
        time_col = columns.pop("timestamp")
        categories = "', '".join(feed.categories)
        parts = [
            f"{{fn {unit}({time_col})}} AS bar_{unit}"
            for unit in ("hour", "minute", "second")
        ]
        subquery = (
            f"(SELECT CAST({time_col} AS DATE) AS bar_date, {', '.join([*parts, *columns.values()])}"
            f" FROM {self.name} WHERE {columns['category']} IN ('{categories}')"
            f" AND {time_col} BETWEEN '{first_day} 00:00:00' AND '{last_day} 23:59:59') bars"
        )
        partitioning = {
            "partitionColumn": "bar_minute",
            "lowerBound": 0,
            "upperBound": 60,
        }
        reader = self.spark.read.format("jdbc").options(
            **self._options(), **partitioning
        )
        df = reader.load(dbtable=subquery).toDF(
            "day", "hour", "minute", "second", *columns
        )
        seconds = F.expr(
            "unix_date(day) * 86400L + int(hour * 3600 + minute * 60 + second)"
        )
        bars = df.withColumn("timestamp", F.timestamp_seconds(seconds)).select(
            PLAIN_BAR.names
        )
        return bars.filter(
            F.array_contains(F.lit([*feed.categories]), F.col("category"))
        )

    def delete_through(self, cutoff: datetime) -> int:
        """Delete bars at or before ``cutoff`` in the database and return the deleted row count."""
        cutoff_str = to_utc(cutoff).replace(tzinfo=None).isoformat(" ", "seconds")
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            time_col = self._quoted_columns(connection)["timestamp"]
            return statement.executeUpdate(
                f"DELETE FROM {self.name} WHERE {time_col} <= '{cutoff_str}'"
            )

    def _quoted_columns(self, connection) -> dict[str, str]:
        quote = connection.getMetaData().getIdentifierQuoteString()
        names = self.spark.read.format("jdbc").options(**self._options()).load().columns
        quoted_names = {name.lower(): f"{quote}{name}{quote}" for name in names}
        return {name: quoted_names[name] for name in PLAIN_BAR.names}

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a ``java.sql.Connection`` for operations Spark's JDBC source does not support."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection
