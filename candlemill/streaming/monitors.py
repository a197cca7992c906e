"""Streaming monitors for feed gaps, out-of-order bars, throughput and data loss.

Each job maintains a table and returns its active streaming query.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.measures import is_positive
from candlemill.functions.times import DAY, MINUTE, bucket_start, micros, micros_between
from candlemill.operators.series import Slicing, running_maxima
from candlemill.schemas import (
    BAR_KEY,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    VERSION_KEY,
    schema,
)
from candlemill.sources.layouts import log_layout
from candlemill.sources.scratch import cached
from candlemill.sources.tables import Layout, Warehouse
from candlemill.streaming.runner import StreamRun, fold, keep_revised

SESSION_GAP = 5 * MINUTE
OUT_OF_ORDER_TOLERANCE = 10 * MINUTE
THROUGHPUT_WINDOW = 10 * MINUTE

# Partition by session end so that new bars only touch recent partitions, even for long sessions.
FEED_SESSIONS = Layout(
    "feed_sessions",
    schema(symbol=STRING, first_bar_at=TIMESTAMP, last_bar_at=TIMESTAMP, bars=LONG),
    dated_by="last_bar_at",
    sorted_by=("symbol", "first_bar_at"),
    revised_by=("symbol", "last_bar_at"),
    void="bars = 0",
)
CROSS_CHECK = Layout(
    "feed_cross_check",
    schema(
        symbol=STRING,
        timestamp=TIMESTAMP,
        polled_close=DOUBLE,
        stored_close=DOUBLE,
        status=STRING,
    ),
    dated_by="timestamp",
    sorted_by=("symbol", "timestamp"),
    revised_by=BAR_KEY,
)
OUT_OF_ORDER_BARS = Layout(
    "out_of_order_bars",
    schema(
        seq=LONG,
        symbol=STRING,
        timestamp=TIMESTAMP,
        newest_seen=TIMESTAMP,
        behind_seconds=LONG,
    ),
    dated_by="timestamp",
    sorted_by=("symbol", "seq"),
)
TOPIC_THROUGHPUT = Layout(
    "topic_throughput",
    schema(
        topic=STRING,
        partition_no=INT,
        window_start=TIMESTAMP,
        messages=LONG,
        value_bytes=LONG,
        last_seq=LONG,
    ),
    dated_by="window_start",
    sorted_by=("topic", "partition_no", "window_start"),
)

_FEED_SESSIONS_LOG = log_layout(
    "feed_sessions_log", schema(timestamp=TIMESTAMP, symbol=STRING), "timestamp"
)
_QUOTE_SCHEMA = schema(seq=LONG, close=DOUBLE)
_CROSS_CHECK_LOG = log_layout(
    "feed_cross_check_log",
    schema(
        timestamp=TIMESTAMP, symbol=STRING, polled=_QUOTE_SCHEMA, stored=_QUOTE_SCHEMA
    ),
    "timestamp",
)
_OUT_OF_ORDER_STATE = Layout(
    "out_of_order_bars_state", schema(symbol=STRING, timestamp=TIMESTAMP)
)
_MIN_SEQ = -(2**63)


def track_sessions(
    bars: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    pause: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain ``FEED_SESSIONS`` by sessionizing bars per symbol with a maximum gap of ``pause``.

    A late bar may merge two sessions. Redelivered bars are deduplicated against a log of seen
    keys. The log is written after the sessions, so a replayed batch counts the same bars.
    """
    sessions_table = warehouse.table(FEED_SESSIONS).create()
    sessions_table.expose()
    log_table = warehouse.table(_FEED_SESSIONS_LOG).create()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df.select(*BAR_KEY).distinct()) as keys_df:
            days = _FEED_SESSIONS_LOG.days_of(keys_df)
            if not days:
                return
            new_keys_df = keys_df.join(
                log_table.matching(keys_df, BAR_KEY, days), [*BAR_KEY], "left_anti"
            )
            candidate_days = [
                day for day in sessions_table.days() if days[0] - day < DAY + pause
            ]
            stored_df = sessions_table.matching(keys_df, ["symbol"], candidate_days)
            sessions_table.append_once(
                _compute_session_updates(stored_df, new_keys_df, pause), label
            )
            log_table.append_once(new_keys_df, label)
        log_table.merge_loads(days)
        sessions_table.merge_loads(days)

    return run.start(bars.select(*BAR_KEY), process_batch)


def _compute_session_updates(
    stored_df: DataFrame, bars: DataFrame, pause: timedelta
) -> DataFrame:
    """Return new and updated sessions, plus tombstones (``bars = 0``) for superseded ones."""
    merged_df = _merge_sessions(
        stored_df.unionByName(_build_partial_sessions(bars, pause)), pause
    )
    joined_df = merged_df.alias("new").join(
        stored_df.alias("old"), [*FEED_SESSIONS.revised_by], "full"
    )
    return joined_df.filter(~F.col("new.bars").eqNullSafe(F.col("old.bars"))).select(
        "symbol",
        "new.first_bar_at",
        "last_bar_at",
        F.coalesce("new.bars", F.lit(0)).alias("bars"),
    )


def _build_partial_sessions(bars: DataFrame, pause: timedelta) -> DataFrame:
    """Pre-aggregate bars into one partial session per symbol and time bucket of width ``pause``.

    Bars in the same bucket always share a session, so the time range bounds the rows per symbol.
    """
    partial_sessions_df = bars.groupBy("symbol", bucket_start("timestamp", pause)).agg(
        F.min("timestamp").alias("first_bar_at"),
        F.max("timestamp").alias("last_bar_at"),
        F.count("*").alias("bars"),
    )
    return partial_sessions_df.select(FEED_SESSIONS.schema.names)


def _merge_sessions(sessions_df: DataFrame, pause: timedelta) -> DataFrame:
    window = Window.partitionBy("symbol").orderBy("first_bar_at")
    max_prev_end = F.max("last_bar_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions_df.withColumn(
        "paused", micros_between(max_prev_end, "first_bar_at") > micros(pause)
    )
    sessionized_df = flagged_df.withColumn("session", F.count_if("paused").over(window))
    return sessionized_df.groupBy("symbol", "session").agg(
        F.min("first_bar_at").alias("first_bar_at"),
        F.max("last_bar_at").alias("last_bar_at"),
        F.sum("bars").alias("bars"),
    )


def cross_check_feeds(
    polled_df: DataFrame, stored_df: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain ``CROSS_CHECK`` by reconciling each polled bar's close with the stored close.

    ``status`` is ``same``, ``different`` or ``missing``, based on the bar's latest valid close in
    each stream. Either stream may lag by any amount, so a late match replaces ``missing``.
    """

    def select_valid_quotes(bars: DataFrame, source_name: str) -> DataFrame:
        valid_df = bars.filter(F.col("timestamp").isNotNull() & is_positive("close"))
        return valid_df.select(
            *BAR_KEY, F.struct(*_QUOTE_SCHEMA.names).alias(source_name)
        )

    def get_latest_quotes(quotes_df: DataFrame) -> DataFrame:
        return quotes_df.groupBy(*BAR_KEY).agg(
            F.max("polled").alias("polled"), F.max("stored").alias("stored")
        )

    def compare_closes(quotes_df: DataFrame) -> DataFrame:
        status = (
            F.when(F.col("stored").isNull(), "missing")
            .when(F.col("stored.close") == F.col("polled.close"), "same")
            .otherwise("different")
        )
        return (
            get_latest_quotes(quotes_df)
            .filter(F.col("polled").isNotNull())
            .select(
                *BAR_KEY,
                F.col("polled.close").alias("polled_close"),
                F.col("stored.close").alias("stored_close"),
                status.alias("status"),
            )
        )

    return keep_revised(
        select_valid_quotes(polled_df, "polled").unionByName(
            select_valid_quotes(stored_df, "stored"), allowMissingColumns=True
        ),
        run,
        summarize=get_latest_quotes,
        log=warehouse.table(_CROSS_CHECK_LOG),
        present=compare_closes,
        result=warehouse.table(CROSS_CHECK),
    )


def find_out_of_order_bars(
    bars: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    tolerance: timedelta = OUT_OF_ORDER_TOLERANCE,
) -> StreamingQuery:
    """Append bars that lag an earlier arrival by more than ``tolerance`` to ``OUT_OF_ORDER_BARS``.

    Batches must arrive in ``seq`` order per symbol, as they do from a broker; rows within a batch
    may be in any order. A state table tracks each symbol's latest timestamp and is updated after
    the results are written.
    """
    result_table = warehouse.table(OUT_OF_ORDER_BARS).create()
    state_table = warehouse.table(_OUT_OF_ORDER_STATE).create()

    def get_latest_timestamps(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol").agg(F.max("timestamp").alias("timestamp"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            if state_table.last_rewrite() != label:
                with cached(
                    _find_out_of_order_bars(batch_df, state_table.read(), tolerance)
                ) as late_df:
                    result_table.append(result_table.unstored(late_df, VERSION_KEY))
            fold(
                state_table,
                get_latest_timestamps(batch_df),
                get_latest_timestamps,
                label,
            )
        result_table.merge_loads()

    return run.start(bars.select(*VERSION_KEY), process_batch)


def _find_out_of_order_bars(
    batch_df: DataFrame, state_df: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return bars that lag their symbol's running maximum timestamp by more than ``tolerance``.

    State rows seed the maximum. They get the lowest ``seq``, so they are never flagged themselves.
    """
    seed_df = state_df.withColumn("seq", F.lit(_MIN_SEQ))
    slicing = Slicing.of(batch_df, ["symbol"], "seq")
    running_max_df = running_maxima(
        batch_df.unionByName(seed_df), slicing, newest_seen="timestamp"
    )
    lag_micros = micros_between("timestamp", "newest_seen")
    lag_seconds = F.call_function("div", lag_micros, F.lit(1_000_000))
    return running_max_df.filter(lag_micros > micros(tolerance)).withColumn(
        "behind_seconds", lag_seconds
    )


def measure_throughput(
    messages: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain ``TOPIC_THROUGHPUT``: message and byte counts per topic partition and window.

    All messages, including malformed ones, are counted in ten-minute windows by broker timestamp.
    """
    metrics_table = warehouse.table(TOPIC_THROUGHPUT).create()

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("topic", "partition_no", "window_start").agg(
            F.sum("messages").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
            F.max("last_seq").alias("last_seq"),
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        fold(metrics_table, aggregate_counts(batch_df), aggregate_counts, label)

    counts_df = messages.select(
        "topic",
        "partition_no",
        bucket_start("sent_at", THROUGHPUT_WINDOW).alias("window_start"),
        F.lit(1).alias("messages"),
        F.coalesce(F.length("value"), F.lit(0)).alias("value_bytes"),
        F.col("seq").alias("last_seq"),
    )
    return run.start(counts_df, process_batch)
