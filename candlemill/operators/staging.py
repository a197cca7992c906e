"""Staging layer for bar history, read by all marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.measures import finite_or_null
from candlemill.functions.times import utc_date
from candlemill.schemas import MEASURES


def stage_bars(bars: DataFrame) -> DataFrame:
    """Cast raw bars so that ``ts`` is a timestamp and every measure is a finite double or null.

    No rows are dropped and no strings are changed. ``trade_date`` is the UTC date of ``ts``. The
    table's partition column is reused if present, so that filters on it get partition pruning.
    """
    ts = F.col("timestamp").cast("timestamp")
    return bars.select(
        "seq",
        ts.alias("ts"),
        "symbol",
        *[finite_or_null(f"double({name})").alias(name) for name in MEASURES],
        "category",
        (
            "trade_date"
            if "trade_date" in bars.columns
            else utc_date(ts).alias("trade_date")
        ),
    )


def register_staging_view(bars: DataFrame, history_name: str) -> DataFrame:
    """Register the staged bars as the non-materialized temp view ``staged_<history_name>``."""
    staged = stage_bars(bars)
    staged.createOrReplaceTempView(f"staged_{history_name}")
    return staged
