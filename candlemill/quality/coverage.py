"""Approximate distinct symbol and bar counts for a history table, from small daily summaries.

Daily distinct counts are not additive, but HyperLogLog sketches can be merged. Each day is scanned
once, and longer periods are computed by merging the daily sketches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import calendar_periods, utc_date
from candlemill.schemas import BINARY, DATE, LONG, STRING, schema
from candlemill.sources.tables import Layout, Table

# 2 ** 15 registers: at most 32 KiB per sketch, for a standard error of about 0.6 percent.
SKETCH_PRECISION = 15

# Unpartitioned: a few rows per day are too few to justify daily partitions.
DAILY_COVERAGE = Layout(
    "daily_coverage",
    schema(day=DATE, category=STRING, stored_rows=LONG, symbols=BINARY, bars=BINARY),
)


def summarize_coverage(bars: DataFrame, summary_table: Table) -> None:
    """Upsert one coverage summary per day and category. ``bars`` must contain complete days."""
    daily_summaries = bars.groupBy(utc_date("timestamp").alias("day"), "category").agg(
        F.count("*").alias("stored_rows"),
        # Hash first, because the sketch would ignore an empty-string symbol.
        F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_PRECISION).alias("symbols"),
        F.hll_sketch_agg(F.xxhash64("symbol", "timestamp"), SKETCH_PRECISION).alias(
            "bars"
        ),
    )
    summary_table.create().upsert(daily_summaries, ["day", "category"])


def coverage_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up exact row counts and approximate distinct counts per category by day, week and month."""
    periods = summaries.select("*", calendar_periods("day"))
    return periods.groupBy("period", "period_start", "category").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
        F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("approx_bars"),
    )
