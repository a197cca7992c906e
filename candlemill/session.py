"""Helpers for building a Spark session and inspecting its configuration."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# These settings do not affect results, so the library also works with externally created sessions.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs and streams run the same plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "candlemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def local_settings(cores: int | None = None) -> dict[str, str]:
    """Return local-mode settings for small datasets, where per-job overhead dominates."""
    cores = cores or os.cpu_count()
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Listing local directories on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Capturing the Python call site of a column expression costs several extra JVM calls.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so no tasks are run for it."""
    return spark.createDataFrame([], schema).filter("false")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also determines how finely hot keys are split."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_machine(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master").startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master").split("[")[0] == "local"
