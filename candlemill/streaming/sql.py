"""DuckDB reference queries for the streaming jobs' final output. See ``candlemill.sql_terms``."""

from candlemill.sql_terms import (
    BAR_COLUMNS,
    CANDLE_AGGREGATES,
    CATEGORIES,
    MESSAGE_BARS,
    time_bucket_sql,
    latest_bars_sql,
    nullify_non_finite_sql,
    ranked_movers_sql,
    finite_positive_sql,
)

STREAM_INGEST_BARS = f"SELECT {BAR_COLUMNS} FROM {MESSAGE_BARS}"

STREAM_CURRENT_BARS = f"""
    SELECT * FROM {latest_bars_sql("hot_bars")} JOIN (
        SELECT symbol, timestamp, count(DISTINCT seq) AS versions FROM hot_bars GROUP BY ALL
    ) USING (symbol, timestamp)
"""

STREAM_FIVE_MINUTE_BARS = f"""
    SELECT symbol, {time_bucket_sql(5)} AS window_start, {CANDLE_AGGREGATES}
    FROM {nullify_non_finite_sql(latest_bars_sql(MESSAGE_BARS))} GROUP BY ALL
"""

STREAM_LIVE_TOP_MOVERS = f"SELECT * FROM {ranked_movers_sql(MESSAGE_BARS, CATEGORIES)}"

STREAM_PRICE_RANGE_ALERTS = f"""
    SELECT symbol, {time_bucket_sql(5)} - to_minutes(back) AS window_start,
        max(high) AS window_high, min(low) AS window_low, max(high) / min(low) AS range_ratio
    FROM (SELECT *, unnest([0, 5, 10]) AS back FROM hot_bars)
    WHERE {finite_positive_sql("high", "low")} AND low <= high
    GROUP BY ALL HAVING range_ratio > 1.01
"""

STREAM_FEED_SESSIONS = """
    WITH marked AS (
        SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER series) > 300e6 AS paused
        FROM (SELECT DISTINCT symbol, timestamp FROM hot_bars)
        WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
    ), numbered AS (
        SELECT *, count(*) FILTER (paused) OVER (PARTITION BY symbol ORDER BY timestamp) AS pauses
        FROM marked
    )
    SELECT symbol, min(timestamp) AS first_bar_at, max(timestamp) AS last_bar_at, count(*) AS bars
    FROM numbered GROUP BY symbol, pauses
"""

_VALID_BAR_FILTER = f"timestamp IS NOT NULL AND {finite_positive_sql('close')}"

STREAM_FEED_CROSS_CHECK = f"""
    SELECT symbol, timestamp, polled.close AS polled_close, kept.close AS stored_close,
        CASE WHEN kept.close IS NULL THEN 'missing'
            WHEN kept.close = polled.close THEN 'same' ELSE 'different' END AS status
    FROM {latest_bars_sql(f"(FROM quote_polls WHERE {_VALID_BAR_FILTER})")} polled
    LEFT JOIN {latest_bars_sql(f"(FROM hot_bars WHERE {_VALID_BAR_FILTER})")} kept USING (symbol, timestamp)
"""

STREAM_OUT_OF_ORDER_BARS = f"""
    SELECT *, (epoch_us(newest_seen) - epoch_us(timestamp)) // 1000000 AS behind_seconds FROM (
        SELECT seq, symbol, timestamp, max(timestamp) OVER (
            PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_seen
        FROM {MESSAGE_BARS}
    )
    WHERE epoch_us(newest_seen) - epoch_us(timestamp) > 600e6
"""

STREAM_TOPIC_THROUGHPUT = f"""
    SELECT topic, partition_no, {time_bucket_sql(10, "sent_at")} AS window_start, count(*) AS messages,
        CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes, max(seq) AS last_seq
    FROM bar_messages GROUP BY ALL
"""
