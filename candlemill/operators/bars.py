"""Clean, deduplicate and resample bars.

First, last and latest rows are selected with aggregates rather than windows. Each task partially
aggregates its rows before the shuffle, so a heavily skewed symbol or bar key costs no more than
any other. Only ``deduplicate_bars_in_slices`` may shuffle first, since the downstream window
needs that shuffle anyway.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName
from candlemill.functions.measures import finite_or_null, is_positive
from candlemill.functions.times import timestamp_literal
from candlemill.operators.series import Slicing
from candlemill.schemas import BAR, BAR_KEY, MEASURES


def union_with_labels(
    tables: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Union the tables, prepending a column with the label of each row's source table."""
    labelled = [
        df.select(F.lit(label).alias(label_col), "*") for label, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def with_finite_measures(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null."""
    return bars.withColumns({name: finite_or_null(name) for name in MEASURES})


def current_bars(bars: DataFrame, key: Sequence[str] = BAR_KEY) -> DataFrame:
    """Deduplicate bars by symbol and timestamp, keeping the row with the highest ``seq``.

    Rows with equal ``seq`` are exact duplicates, so each column can be aggregated independently.
    Spark then prunes unused columns and uses hash aggregation instead of sort aggregation when
    only numeric ones remain. ``key`` may include extra columns determined by symbol and timestamp.
    """
    value_cols = [name for name in bars.columns if name not in key]
    latest_values = [F.max_by(name, "seq").alias(name) for name in value_cols]
    return bars.groupBy(*key).agg(*latest_values).select(bars.columns)


def deduplicate_bars_in_slices(bars: DataFrame, slicing: Slicing) -> DataFrame:
    """Deduplicate bars, sharing the shuffle and sort of a downstream window over time slices."""
    versions = slicing.gather(slicing.thin_out(bars, current_bars))
    key = [
        name for name in (*slicing.slice_keys, "timestamp") if name in versions.columns
    ]
    # Pack each version into a struct so Spark aggregates in the window's order with no hash table.
    version = F.struct(*versions.drop(*key, "seq").columns).alias("version")
    return current_bars(versions.select(*key, "seq", version), key).select(
        *key, "seq", "version.*"
    )


def get_current_closes(bars: DataFrame) -> DataFrame:
    """Return the ``close`` of each bar's latest version, keeping only finite, positive values."""
    return (
        current_bars(bars)
        .filter(is_positive("close"))
        .select("symbol", "timestamp", "close")
    )


def build_symbol_time_slicing(bars: DataFrame) -> Slicing:
    """Build a ``Slicing`` keyed by symbol and ordered by timestamp."""
    return Slicing.of(bars, ["symbol"], "timestamp")


def merge_bar_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Merge the named tables, keeping the latest version of each bar along with its ``origin``.

    If several tables contain that version, the entire row comes from the one listed first.
    """
    by_priority = dict(enumerate(reversed(tables.values())))
    combined = with_finite_measures(union_with_labels(by_priority, "priority"))
    latest_version = F.max(F.struct("seq", "priority", *MEASURES, "category")).alias(
        "best"
    )
    deduplicated = (
        combined.groupBy(*BAR_KEY).agg(latest_version).select(*BAR_KEY, "best.*")
    )
    origin = F.get(F.lit([*reversed(tables)]), "priority")
    return deduplicated.select(*BAR.names, origin.alias("origin"))


def get_latest_bars(bars: DataFrame, as_of: datetime) -> DataFrame:
    """Return each symbol's latest bar at or before ``as_of``, by event time rather than arrival."""
    eligible_bars = bars.filter(F.col("timestamp") <= timestamp_literal(as_of))
    return get_latest_rows(eligible_bars, "symbol")


def get_latest_rows(bars: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest row of each group by timestamp, breaking ties by ``seq``."""
    ordered_cols = dict.fromkeys(["timestamp", "seq", *bars.columns])
    value_cols = [name for name in ordered_cols if name not in group_cols]
    latest = bars.groupBy(*group_cols).agg(F.max(F.struct(*value_cols)).alias("latest"))
    return latest.select(*group_cols, "latest.*").select(bars.columns)


def get_period_closes(bars: DataFrame, period: Column) -> DataFrame:
    """Return each symbol's last finite, positive ``close`` in every period that has one."""
    valid_bars = bars.filter(is_positive("close"))
    last_close = F.max_by("close", F.struct("timestamp", "seq"))
    return valid_bars.groupBy(period, "symbol").agg(last_close.alias("close"))


def resample_bars(bars: DataFrame, *bucket_cols: ColumnOrName) -> DataFrame:
    """Aggregate deduplicated bars into one OHLCV candle per symbol and bucket.

    The ``bars`` column counts the bars in a candle and ``timestamp`` is that of its first bar, so
    the output can be resampled again to a coarser interval.
    """
    bar_count = F.col("bars") if "bars" in bars.columns else F.lit(1)
    return bars.groupBy("symbol", *bucket_cols).agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum(bar_count).alias("bars"),
        F.min("timestamp").alias("timestamp"),
    )
