"""Quality checks for stored bar tables: rule violations, duplicates and export reconciliation."""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from candlemill.functions.columns import any_of, true_condition_names
from candlemill.functions.measures import finite_or_null
from candlemill.functions.times import (
    MINUTE,
    bucket_start,
    collect_distinct_dates,
    exchange_date,
    is_on_dates,
    session_name,
    utc_date,
)
from candlemill.markets import CATEGORIES
from candlemill.operators.bars import union_with_labels, with_finite_measures
from candlemill.schemas import (
    BAR,
    BAR_KEY,
    MEASURES,
    PRICES,
    STRING,
    VERSION_KEY,
    extend_schema,
)
from candlemill.sources.tables import Layout, Table

FAILING_BARS = Layout(
    "failing_bars", extend_schema(BAR, table_name=STRING, rules=ArrayType(STRING))
)


def _rule_violation_conditions() -> dict[str, Column]:
    """Map each rule to its violation condition. Comparing a null measure is not a violation."""
    high, low = F.col("high"), F.col("low")
    return {
        "missing_measure": any_of(F.col(name).isNull() for name in MEASURES),
        "nonpositive_price": any_of(F.col(name) <= 0 for name in PRICES),
        "negative_volume": F.col("volume") < 0,
        "high_below_low": high < low,
        "outside_range": any_of(
            ~F.col(name).between(low, high) for name in ("open", "close")
        ),
        "off_minute": F.col("timestamp") != bucket_start("timestamp", MINUTE),
        "unknown_category": ~F.col("category").isin(*CATEGORIES),
        "unlisted_symbol": F.col("listed").isNull(),
    }


def find_failing_bars(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return rows that violate a quality rule, unchanged, with the violations in ``rules``."""
    listed_symbols = watchlist.select("symbol", F.lit(True).alias("listed"))
    joined = bars.join(listed_symbols, "symbol", "left").withColumn(
        "row", F.struct(*bars.columns)
    )
    rules = _rule_violation_conditions()
    failing_rows = with_finite_measures(joined).filter(any_of(rules.values()))
    return failing_rows.select("row.*", true_condition_names(rules).alias("rules"))


def check_bars(
    tables: Mapping[str, DataFrame], watchlist: DataFrame, failures: Table
) -> DataFrame:
    """Overwrite ``failures`` with the tables' failing rows and return counts per table and rule."""
    failures.create().replace(
        find_failing_bars(union_with_labels(tables, "table_name"), watchlist)
    )
    failure_counts = (
        failures.read()
        .select("table_name", F.explode("rules").alias("rule"))
        .groupBy("table_name", "rule")
        .agg(F.count("*").alias("failed_rows"))
    )
    row_counts = {
        name: bars.agg(F.count("*").alias("checked_rows"))
        for name, bars in tables.items()
    }
    checks = union_with_labels(row_counts, "table_name").withColumn(
        "rule", F.explode(F.lit([*_rule_violation_conditions()]))
    )
    return checks.join(failure_counts, ["table_name", "rule"], "left").fillna(
        {"failed_rows": 0}
    )


def reconcile(hot_bars: DataFrame, histories: Sequence[DataFrame]) -> DataFrame:
    """Reconcile deliveries in the hot table against the history tables, per date and category.

    Duplicate rows count once. A delivery on both sides is ``differing`` if its measures in any
    history table differ from the hot table's. History is read only for the hot table's dates.
    """
    days = collect_distinct_dates(hot_bars, utc_date("timestamp"))
    history_bars = reduce(DataFrame.unionByName, histories).filter(
        is_on_dates("timestamp", days)
    )
    combined = union_with_labels({True: hot_bars, False: history_bars}, "is_hot")

    # Cleaned measures are never infinite, so infinity is a safe null sentinel for min and max.
    null_safe_measures = [
        F.coalesce(finite_or_null(name), F.lit(inf)) for name in MEASURES
    ]
    deliveries = combined.groupBy(*VERSION_KEY, "category").agg(
        F.bool_or("is_hot").alias("in_hot"),
        F.bool_or(~F.col("is_hot")).alias("in_history"),
        any_of(F.min(value) != F.max(value) for value in null_safe_measures).alias(
            "differs"
        ),
    )
    in_hot = F.col("in_hot")
    in_history = F.col("in_history")
    differs = F.col("differs")
    return deliveries.groupBy(utc_date("timestamp").alias("bar_date"), "category").agg(
        F.count_if(in_hot & in_history & ~differs).alias("matching"),
        F.count_if(in_hot & in_history & differs).alias("differing"),
        F.count_if(~in_history).alias("hot_only"),
        F.count_if(~in_hot).alias("history_only"),
    )


def measure_volume_overcount(bars: DataFrame) -> DataFrame:
    """Compare stored volume with latest-version volume for each symbol and date with duplicates."""
    deliveries = bars.groupBy(*VERSION_KEY).agg(
        F.count("*").alias("copies"), F.max(finite_or_null("volume")).alias("volume")
    )
    bar_stats = deliveries.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("stored_rows"),
        F.count("*").alias("messages"),
        F.lit(1).alias("bars"),
        F.sum(F.col("volume") * F.col("copies")).alias("stored_volume"),
        F.max_by("volume", "seq").alias("current_volume"),
    )
    sums = [
        F.sum(name).alias(name) for name in bar_stats.columns if name not in BAR_KEY
    ]
    daily_stats = bar_stats.groupBy(
        "symbol", utc_date("timestamp").alias("trade_date")
    ).agg(*sums)
    return daily_stats.filter(F.col("stored_rows") > F.col("bars"))


def count_by_session(bars: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows and distinct symbols per group, category, exchange date and trading session."""
    return bars.groupBy(
        *group_cols,
        "category",
        exchange_date("timestamp").alias("local_date"),
        session_name("timestamp").alias("session"),
    ).agg(
        F.count("*").alias("stored_rows"), F.count_distinct("symbol").alias("symbols")
    )
