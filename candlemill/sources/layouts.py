"""Table layouts for each pipeline stage, from broker ingestion to the data marts."""

from pyspark.sql.types import DataType, StructType

from candlemill.markets import Feed
from candlemill.schemas import (
    BAR,
    BINARY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    PLAIN_BAR,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema,
)
from candlemill.sources.tables import Layout

DAILY_BAR_FIELDS = {
    "symbol": STRING,
    "trade_date": DATE,
    "day_low": DOUBLE,
    "day_high": DOUBLE,
    "day_open": DOUBLE,
    "day_close": DOUBLE,
    "total_volume": DOUBLE,
}

MOVER = schema(
    symbol=STRING,
    category=STRING,
    trade_day=DATE,
    open_price=DOUBLE,
    close_price=DOUBLE,
    return_pct=DOUBLE,
    gain_rank=LONG,
    loss_rank=LONG,
)


def bar_layout(name: str, **extra_fields: DataType) -> Layout:
    table_schema = extend_schema(BAR, **extra_fields)
    return Layout(
        name, table_schema, dated_by="timestamp", sorted_by=("symbol", "timestamp")
    )


def log_layout(name: str, table_schema: StructType, time_col: str) -> Layout:
    """Return a time-sorted layout, so a stream can read back only its batch's time range."""
    return Layout(name, table_schema, dated_by=time_col, sorted_by=(time_col, "symbol"))


def mover_layout(name: str) -> Layout:
    sort_cols = ("category", "gain_rank")
    return Layout(
        name, MOVER, dated_by="trade_day", sorted_by=sort_cols, small_days=True
    )


def history(feed: Feed) -> Layout:
    return bar_layout(f"{feed.name}_history")


def plain_history_layout(feed: Feed) -> Layout:
    """Return the history table layout for bars without sequence numbers."""
    return Layout(
        f"plain_{feed.name}_history", PLAIN_BAR, "timestamp", ("symbol", "timestamp")
    )


def top_movers(feed: Feed) -> Layout:
    return mover_layout(f"{feed.name}_top_movers")


HOT_BARS = bar_layout("hot_bars")

# A hot table that also records when each bar reached the broker, used to replay the schedule.
TIMED_HOT_BARS = bar_layout("timed_hot_bars", sent_at=TIMESTAMP)

DAILY_BARS = Layout(
    "daily_bars",
    schema(**DAILY_BAR_FIELDS),
    dated_by="trade_date",
    sorted_by=("symbol",),
)

DAILY_BAR_RUNS = Layout(
    "daily_bar_runs",
    schema(run_date=DATE, **DAILY_BAR_FIELDS),
    dated_by="run_date",
    sorted_by=("trade_date", "symbol"),
)

RESTATED_DAILY_BARS = Layout(
    "restated_daily_bars",
    schema(source=STRING, **DAILY_BAR_FIELDS, added_bars=LONG),
    dated_by="trade_date",
    sorted_by=("source", "symbol"),
)

REJECTED_MESSAGES = Layout(
    "rejected_messages",
    schema(
        seq=LONG,
        topic=STRING,
        partition_no=INT,
        sent_at=TIMESTAMP,
        reason=STRING,
        key=BINARY,
        value=BINARY,
    ),
    dated_by="sent_at",
    sorted_by=("topic", "seq"),
)

# Not partitioned by date because a rejected record may have no timestamp.
REJECTED_RECORDS = Layout("rejected_records", BAR)
