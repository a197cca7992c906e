"""Readers for input tables, each a Parquet file or directory named ``<table>.parquet``."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.markets import Feed

BATCH_BYTES_PER_CORE = 256 * 1024**2

INPUT_SCHEMAS = {
    "watchlist": schemas.WATCHLIST,
    "quote_polls": schemas.QUOTE_POLL,
    "bar_messages": schemas.MESSAGE,
    "hot_bars": schemas.BAR,
    "market_history": schemas.BAR,
    "crypto_history": schemas.BAR,
    "backfill_bars": schemas.BAR,
}


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files with an explicit schema.

    Bars without a sequence number default to ``seq`` 0. If several such rows share a symbol and
    timestamp, any of them may be treated as the latest version.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.fillna({"seq": 0}) if schema == schemas.BAR else df


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return read_input(
            self.spark, self.path(f"{table}.parquet"), INPUT_SCHEMAS[table]
        )

    def history(self, feed: Feed) -> DataFrame:
        return self.read(f"{feed.name}_history")

    def stream(self, table: str, limit_batch_size: bool = True) -> DataFrame:
        """Read the table as a stream. Files added later arrive in subsequent micro-batches.

        ``limit_batch_size`` splits a backlog into batches sized to the cluster, so a stopped job
        loses little work. Files are unordered, so jobs that rely on ``seq`` must disable the limit.
        """
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        if limit_batch_size:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(self.path(f"{{{table}.parquet}}"))

    def path(self, name: str) -> str:
        """Join the directory and ``name``, escaping glob characters in the directory only."""
        escaped_dir = re.sub(r"([{}\[\]*?\\])", r"\\\1", str(self.folder).rstrip("/"))
        return f"{escaped_dir}/{name}"
