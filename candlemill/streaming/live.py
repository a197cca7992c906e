"""Streaming jobs that maintain market tables, handling duplicate, revised and late bars.

Late data is never dropped, and results do not depend on row order or micro-batch boundaries.
Each job returns its active streaming query.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.measures import is_positive
from candlemill.functions.times import EARLIEST, MINUTE, bucket_start, timestamp_literal
from candlemill.markets import FEEDS
from candlemill.operators.bars import resample_bars, current_bars, with_finite_measures
from candlemill.operators.movers import (
    day_ends,
    compute_daily_returns,
    merge_day_ends,
    rank_movers,
)
from candlemill.operators.staging import stage_bars
from candlemill.schemas import (
    BAR,
    BAR_KEY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    MEASURE_FIELDS,
    STRING,
    TIMESTAMP,
    VERSION_KEY,
    schema,
)
from candlemill.sources.layouts import bar_layout, log_layout, mover_layout
from candlemill.sources.tables import Layout, Warehouse
from candlemill.streaming.runner import StreamRun, keep_current, keep_revised

CANDLE_DURATION = 5 * MINUTE
ALERT_RANGE_RATIO = 1.01

_WINDOW_KEY = ("symbol", "window_start")

CURRENT_BARS = replace(bar_layout("current_bars", versions=LONG), revised_by=BAR_KEY)
LIVE_MOVERS = mover_layout("live_top_movers")
LIVE_CANDLES = Layout(
    "live_candles",
    schema(symbol=STRING, window_start=TIMESTAMP, **MEASURE_FIELDS, bars=LONG),
    dated_by="window_start",
    sorted_by=_WINDOW_KEY,
    revised_by=_WINDOW_KEY,
)
_RANGE_FIELDS = {
    "symbol": STRING,
    "window_start": TIMESTAMP,
    "window_high": DOUBLE,
    "window_low": DOUBLE,
}
RANGE_ALERTS = Layout(
    "price_range_alerts",
    schema(**_RANGE_FIELDS, range_ratio=DOUBLE),
    dated_by="window_start",
    sorted_by=_WINDOW_KEY,
    revised_by=_WINDOW_KEY,
)

_CURRENT_BARS_LOG = log_layout("current_bars_log", BAR, "timestamp")
_LIVE_CANDLES_LOG = log_layout(
    "live_candles_log",
    schema(
        seq=LONG,
        timestamp=TIMESTAMP,
        symbol=STRING,
        **MEASURE_FIELDS,
        window_start=TIMESTAMP
    ),
    "window_start",
)
_LIVE_MOVERS_STATE = Layout(
    "live_top_movers_state",
    schema(
        symbol=STRING,
        trade_date=DATE,
        first=schema(ts=TIMESTAMP, seq=LONG, open=DOUBLE),
        last=schema(ts=TIMESTAMP, seq=LONG, close=DOUBLE),
        categories=INT,
    ),
    dated_by="trade_date",
)
_RANGE_ALERTS_LOG = log_layout(
    "price_range_alerts_log", schema(**_RANGE_FIELDS), "window_start"
)


def keep_current_bars(
    bars: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain ``CURRENT_BARS``: the latest version of each bar and its ``versions`` count.

    All versions are logged so that a redelivered one is not counted twice.
    """

    def get_latest_versions(versions_df: DataFrame) -> DataFrame:
        latest_cols = [
            F.max_by(name, "seq").alias(name)
            for name in BAR.names
            if name not in BAR_KEY
        ]
        return versions_df.groupBy(*BAR_KEY).agg(
            *latest_cols, F.count_distinct("seq").alias("versions")
        )

    return keep_revised(
        bars.select(BAR.names),
        run,
        summarize=lambda batch_df: batch_df.dropDuplicates(list(VERSION_KEY)),
        log=warehouse.table(_CURRENT_BARS_LOG),
        present=get_latest_versions,
        result=warehouse.table(CURRENT_BARS),
    )


def keep_candles(
    bars: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain ``LIVE_CANDLES``: five-minute candles built from the latest version of each bar.

    A revision can lower a high or a volume, so bars are retained and candles are recomputed.
    """
    window_start = bucket_start("timestamp", CANDLE_DURATION).alias("window_start")
    return keep_revised(
        with_finite_measures(bars)
        .select("*", window_start)
        .select(_LIVE_CANDLES_LOG.schema.names),
        run,
        summarize=current_bars,
        log=warehouse.table(_LIVE_CANDLES_LOG),
        present=lambda versions_df: resample_bars(
            current_bars(versions_df), "window_start"
        ),
        result=warehouse.table(LIVE_CANDLES),
    )


def keep_top_movers(
    bars: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain ``LIVE_MOVERS``: only the current top gainers and losers per day and category."""
    return keep_current(
        stage_bars(bars),
        run,
        summarize=day_ends,
        merge=merge_day_ends,
        state=warehouse.table(_LIVE_MOVERS_STATE),
        present=lambda state_df: rank_movers(compute_daily_returns(state_df), *FEEDS),
        result=warehouse.table(LIVE_MOVERS),
    )


def keep_range_alerts(
    bars: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    max_ratio: float = ALERT_RANGE_RATIO,
) -> StreamingQuery:
    """Maintain ``RANGE_ALERTS``: 15-minute windows whose high/low ratio exceeds ``max_ratio``.

    Windows slide every five minutes. Every bar version with a valid price range is included.
    """

    def aggregate_ranges(ranges_df: DataFrame) -> DataFrame:
        return ranges_df.groupBy("symbol", "window_start").agg(
            F.max("window_high").alias("window_high"),
            F.min("window_low").alias("window_low"),
        )

    def compute_alerts(ranges_df: DataFrame) -> DataFrame:
        ratio = F.col("window_high") / F.col("window_low")
        return (
            aggregate_ranges(ranges_df)
            .withColumn("range_ratio", ratio)
            .filter(ratio > max_ratio)
        )

    valid_df = bars.filter(is_positive("low", "high") & (F.col("low") <= F.col("high")))
    ranges_df = valid_df.select(
        "symbol",
        F.window("timestamp", "15 minutes", "5 minutes")["start"].alias("window_start"),
        F.col("high").alias("window_high"),
        F.col("low").alias("window_low"),
    )
    return keep_revised(
        ranges_df.filter(F.col("window_start") >= timestamp_literal(EARLIEST)),
        run,
        summarize=aggregate_ranges,
        log=warehouse.table(_RANGE_ALERTS_LOG),
        present=compute_alerts,
        result=warehouse.table(RANGE_ALERTS),
    )
