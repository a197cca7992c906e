"""Reference DuckDB SQL for the quality reports' expected results. See ``candlemill.sql_terms``."""

from candlemill.plans.sql import MARKET_MOVERS_REFRESH, MARKET_TOP_MOVERS
from candlemill.sql_terms import (
    CATEGORIES,
    CRYPTO,
    DECODED_MESSAGES,
    MARKET,
    MESSAGE_BARS,
    time_bucket_sql,
    latest_bars_sql,
    nullify_non_finite_sql,
    in_trading_session_sql,
    new_york_time_sql,
    finite_positive_sql,
    utc_date_sql,
)

REJECTED_MESSAGES = f"""
    SELECT seq, topic, sent_at, reason, octet_length(value) AS value_bytes
    FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL
"""

SINGLE_PRECISION_LOSS = f"""
    SELECT category AS topic, measure, count(*) AS value_count,
        count(*) FILTER (loss > 0) AS changed_count, max(loss) AS max_abs_error,
        max(loss / nullif(abs(amount), 0)) AS max_rel_error
    FROM (
        SELECT *, abs(amount - CAST(try_cast(amount AS FLOAT) AS DOUBLE)) AS loss
        FROM {MESSAGE_BARS} UNPIVOT (amount FOR measure IN (open, high, low, close, volume))
    )
    WHERE isfinite(loss) GROUP BY ALL
"""

FREQUENT_MESSAGE_KEYS = """
    SELECT topic, hex(key) AS key_hex, count(*) AS approx_messages,
        CAST(sum(count(*)) OVER (PARTITION BY topic) AS BIGINT) AS topic_messages
    FROM bar_messages WHERE key IS NOT NULL
    GROUP BY topic, key QUALIFY approx_messages >= 0.025e0 * topic_messages
"""

HOT_HISTORY_RECONCILIATION = f"""
    WITH hot AS (
        SELECT DISTINCT category, symbol, timestamp, seq, [open, high, low, close, volume] AS live
        FROM {nullify_non_finite_sql("hot_bars")}
    ), history AS (
        SELECT DISTINCT category, symbol, timestamp, seq, [open, high, low, close, volume] AS kept
        FROM {nullify_non_finite_sql("(FROM market_history UNION ALL FROM crypto_history)")}
        WHERE {utc_date_sql()} IN (SELECT {utc_date_sql()} FROM hot_bars)
    ), entries AS (
        SELECT category, symbol, timestamp, seq, CASE
            WHEN count(kept) = 0 THEN 'hot_only'
            WHEN count(live) = 0 THEN 'history_only'
            WHEN bool_or(live IS DISTINCT FROM kept) THEN 'differing'
            ELSE 'matching' END AS outcome
        FROM hot FULL JOIN history USING (category, symbol, timestamp, seq) GROUP BY ALL
    )
    SELECT {utc_date_sql()} AS bar_date, category,
        count(*) FILTER (outcome = 'matching') AS matching,
        count(*) FILTER (outcome = 'differing') AS differing,
        count(*) FILTER (outcome = 'hot_only') AS hot_only,
        count(*) FILTER (outcome = 'history_only') AS history_only
    FROM entries GROUP BY ALL
"""

_RULES = {
    "missing_measure": "open + high + low + close + volume IS NULL",
    "nonpositive_price": "least(open, high, low, close) <= 0",
    "negative_volume": "volume < 0",
    "high_below_low": "high < low",
    "outside_range": "least(open, close) < low OR greatest(open, close) > high",
    "off_minute": "epoch_us(timestamp) % 60000000 <> 0",
    "unknown_category": f"category NOT IN {CATEGORIES}",
    "unlisted_symbol": "symbol NOT IN (SELECT symbol FROM watchlist)",
}

BAR_QUALITY_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked_rows,
        count(*) FILTER ({violation_condition}) AS failed_rows
    FROM {nullify_non_finite_sql(table)}
    """
    for table in ("hot_bars", "market_history", "crypto_history")
    for rule, violation_condition in _RULES.items()
)

DUPLICATE_VOLUME_OVERCOUNT = f"""
    SELECT symbol, {utc_date_sql()} AS trade_date, count(*) AS stored_rows,
        count(DISTINCT seq) AS messages, count(DISTINCT timestamp) AS bars,
        sum(volume) AS stored_volume, sum(volume) FILTER (age = 1) AS current_volume
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC) AS age
        FROM {nullify_non_finite_sql("market_history")}
    )
    GROUP BY ALL HAVING stored_rows > bars
"""

BARS_BY_SESSION = f"""
    SELECT source, category, CAST({new_york_time_sql()} AS DATE) AS local_date,
        CASE WHEN isodow({new_york_time_sql()}) > 5 THEN 'weekend'
            WHEN {in_trading_session_sql()} THEN 'regular'
            WHEN hour({new_york_time_sql()}) < 12 THEN 'before' ELSE 'after' END AS session,
        count(*) AS stored_rows, count(DISTINCT symbol) AS symbols
    FROM (
        SELECT 'market' AS source, * FROM market_history
        UNION ALL SELECT 'crypto', * FROM crypto_history
    )
    GROUP BY ALL
"""


def _session_gaps_sql(
    group_col: str, condition: str = "true", sessions: str = "covered"
) -> str:
    return f"""
    WITH covered AS (
        SELECT DISTINCT {group_col}, CAST({new_york_time_sql()} AS DATE) AS session_date, {time_bucket_sql(1)} AS moment
        FROM market_history WHERE {in_trading_session_sql()} AND {condition}
    ), grid AS (
        SELECT *, timezone('America/New_York', session_date + to_minutes(570 + step)) AS moment
        FROM (
            SELECT *, unnest(range(390)) AS step
            FROM (SELECT DISTINCT {group_col}, session_date FROM {sessions})
        )
    ), uncovered AS (
        SELECT *, step - row_number() OVER (PARTITION BY {group_col}, session_date ORDER BY step) AS gap
        FROM grid ANTI JOIN covered USING ({group_col}, moment)
    )
    SELECT {group_col}, session_date, min(moment) AS gap_start,
        max(moment) + INTERVAL 1 MINUTE AS gap_end, count(*) AS missing_minutes
    FROM uncovered GROUP BY {group_col}, session_date, gap
    """


MISSING_MINUTE_GAPS = _session_gaps_sql("symbol")

_EXPECTED_SESSIONS = f"""(
    SELECT category, CAST(day AS DATE) AS session_date
    FROM (SELECT unnest(list_value{MARKET}) AS category), (
        SELECT unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY)) AS day
        FROM covered
    )
    WHERE isodow(day) <= 5
)"""

CATEGORY_FEED_OUTAGES = _session_gaps_sql(
    "category", f"category IN {MARKET}", _EXPECTED_SESSIONS
)

STALE_FEED_RUNS = f"""
    SELECT symbol, timestamp, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS deliveries
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) - row_number() OVER (
            PARTITION BY symbol, timestamp, open, high, low, close, volume ORDER BY seq
        ) AS others_before
        FROM (SELECT DISTINCT * FROM {nullify_non_finite_sql("market_history")})
    )
    GROUP BY symbol, timestamp, open, high, low, close, volume, others_before HAVING deliveries >= 3
"""

WATCHLIST_FEED_STATUS = """
    SELECT symbol, watchlist.category, max(timestamp) AS last_bar_at,
        count(DISTINCT timestamp) AS bars,
        CASE WHEN watchlist.category IS NULL THEN 'unlisted' WHEN bars = 0 THEN 'silent'
            WHEN last_bar_at >= '2025-03-11 19:50:00+00' THEN 'live' ELSE 'stale' END AS status
    FROM watchlist
    FULL JOIN (FROM hot_bars WHERE timestamp <= '2025-03-11 20:05:00+00') USING (symbol)
    GROUP BY 1, 2
"""

PRICE_SPIKE_DETECTION = f"""
    SELECT symbol, timestamp, close, quantile_disc(close, 0.5) OVER nearby AS median_close,
        close / median_close AS ratio
    FROM {latest_bars_sql("market_history")} WHERE {finite_positive_sql("close")}
    WINDOW nearby AS (
        PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    )
    QUALIFY count(*) OVER nearby >= 3 AND (close > 2 * median_close OR close < median_close / 2)
"""

CATEGORY_MEMBERSHIP_PERIODS = f"""
    SELECT symbol, category, min(timestamp) AS valid_from,
        lead(min(timestamp)) OVER (PARTITION BY symbol ORDER BY min(timestamp)) AS valid_to,
        count(*) AS bars
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp)
            - row_number() OVER (PARTITION BY symbol, category ORDER BY timestamp) AS others_before
        FROM {latest_bars_sql("market_history")}
    )
    GROUP BY symbol, category, others_before
"""

POLL_OUTCOMES = f"""
    SELECT poll_date, category, outcome, count(*) AS polls, count(DISTINCT symbol) AS symbols FROM (
        SELECT symbol, category, {utc_date_sql("polled_at")} AS poll_date, CASE
            WHEN category IS NULL THEN 'unlisted'
            WHEN category NOT IN {CRYPTO} AND NOT {in_trading_session_sql("polled_at")} THEN 'market_closed'
            WHEN max(timestamp) IS NULL THEN 'no_data' ELSE 'sent' END AS outcome
        FROM quote_polls LEFT JOIN watchlist USING (symbol) GROUP BY symbol, category, polled_at
    )
    GROUP BY ALL
"""

EXPORT_DEADLINE_LOSSES = f"""
    SELECT category, trade_date,
        count(*) FILTER (sent_at < due AND epoch_us(due) - epoch_us(timestamp) < 864e8) AS safe,
        count(*) FILTER (sent_at < due AND epoch_us(due) - epoch_us(timestamp) >= 864e8) AS at_risk,
        count(*) FILTER (sent_at >= due) AS late, count(*) FILTER (due IS NULL) AS unscheduled
    FROM (
        SELECT *, {utc_date_sql()} AS trade_date, timezone('America/New_York', CASE
            WHEN category IN {CRYPTO} THEN trade_date + INTERVAL '1 day 5 minutes'
            WHEN isodow(trade_date) <= 5 THEN trade_date + INTERVAL '16 hours 5 minutes'
        END) AS due
        FROM {MESSAGE_BARS}
    )
    GROUP BY ALL
"""

OUTDATED_MOVER_ROWS = f"""
    WITH mart AS ({MARKET_MOVERS_REFRESH}), rebuilt AS ({MARKET_TOP_MOVERS})
    SELECT symbol, trade_day, category,
        CASE WHEN fresh.gain_rank IS NULL THEN 'former'
            WHEN stale.gain_rank IS NULL THEN 'missing' ELSE 'changed' END AS drift,
        stale.return_pct AS stored_return, fresh.return_pct AS rebuilt_return
    FROM (FROM mart EXCEPT FROM rebuilt) stale
    FULL JOIN (FROM rebuilt EXCEPT FROM mart) fresh USING (symbol, trade_day, category)
"""

# Exact reference values for two of the approximate reports.
SORTED_FEED_DELAYS = f"""
    SELECT category AS topic, {utc_date_sql("sent_at")} AS sent_date,
        list_sort(list((epoch_us(sent_at) - epoch_us(timestamp)) / 1e6)) AS delays
    FROM {MESSAGE_BARS} GROUP BY ALL
"""

EXACT_DISTINCT_COVERAGE = f"""
    SELECT period, CAST(date_trunc(period, {utc_date_sql()}) AS DATE) AS period_start, category,
        count(*) AS stored_rows, count(DISTINCT symbol) AS symbols,
        count(DISTINCT (symbol, timestamp)) AS bars
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM market_history) GROUP BY ALL
"""
