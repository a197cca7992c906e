"""DuckDB SQL defining the expected results of the batch jobs. See ``candlemill.sql_terms``."""

from candlemill.sql_terms import (
    BAR_COLUMNS,
    CRYPTO,
    MARKET,
    MEASURES,
    MESSAGE_BARS,
    latest_bars_sql,
    daily_bars_sql,
    nullify_non_finite_sql,
    in_trading_session_sql,
    ranked_movers_sql,
    new_york_time_sql,
    utc_date_sql,
)

_DAY = utc_date_sql()


def _unexported_sql(
    history: str, categories: str, first_day: str, last_day: str
) -> str:
    # Avoid ``isnan``: DuckDB evaluates it from Parquet statistics, which exclude NaN.
    nan_to_null = ", ".join(
        f"if(isfinite({name}) OR isinf({name}), {name}, NULL) AS {name}"
        for name in MEASURES
    )
    return f"""(
        SELECT DISTINCT * REPLACE ({nan_to_null})
        FROM hot_bars ANTI JOIN {history} USING (symbol, timestamp, seq)
        WHERE category IN {categories} AND {_DAY} BETWEEN '{first_day}' AND '{last_day}'
    )"""


def _history_after_export_sql(
    history: str, categories: str, first_day: str, last_day: str
) -> str:
    return f"(FROM {history} UNION ALL {_unexported_sql(history, categories, first_day, last_day)})"


def _upsert_sql(*runs: str) -> str:
    numbered_runs = " UNION ALL ".join(
        f"SELECT *, {n} AS run FROM {run}" for n, run in enumerate(runs)
    )
    return f"""
        SELECT * EXCLUDE (run) FROM ({numbered_runs})
        QUALIFY run = max(run) OVER (PARTITION BY symbol, trade_day, category)
    """


def _corrections_sql(categories: str) -> str:
    return latest_bars_sql(f"""(
        FROM backfill_bars
        WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND category IN {categories}
    )""")


def _corrected_history_sql(history: str, categories: str) -> str:
    return f"""(
        FROM {history} ANTI JOIN {_corrections_sql(categories)} USING (symbol, timestamp)
        UNION ALL {_corrections_sql(categories)}
    )"""


def _restated_daily_bars_sql(source: str, categories: str) -> str:
    export_args = f"{source}_history", categories, "2025-03-05", "2025-03-10"
    return f"""
        SELECT '{source}' AS source, * FROM {daily_bars_sql(_history_after_export_sql(*export_args))} JOIN (
            SELECT symbol, {_DAY} AS trade_date, count(*) AS added_bars
            FROM {_unexported_sql(*export_args)} GROUP BY ALL
        ) USING (symbol, trade_date)
    """


def _market_bars_sql(condition: str) -> str:
    return f"(FROM market_history WHERE {condition})"


def _exported_before_deadline_sql(categories: str, deadline: str) -> str:
    return f"""(
        FROM {MESSAGE_BARS}
        WHERE category IN {categories} AND {new_york_time_sql("sent_at")} < {_DAY} + INTERVAL '{deadline}'
    )"""


_MARKET_AFTER_EXPORT = _history_after_export_sql(
    "market_history", MARKET, "2025-03-11", "2025-03-11"
)
_CRYPTO_AFTER_EXPORT = _history_after_export_sql(
    "crypto_history", CRYPTO, "2025-03-10", "2025-03-10"
)

_SENT_QUOTES = f"""(
    FROM quote_polls JOIN watchlist USING (symbol)
    WHERE timestamp IS NOT NULL AND (category IN {CRYPTO} OR {in_trading_session_sql("polled_at")})
    QUALIFY row_number() OVER (PARTITION BY symbol, polled_at ORDER BY timestamp DESC, seq DESC) = 1
)"""

# All fields except the raw message text, whose whitespace and number formatting are unspecified.
PUBLISHED_MESSAGE_FIELDS = f"""
    SELECT polled_at, category AS topic, symbol AS message_key,
        strftime(timezone('UTC', timestamp) + to_minutes(shift), '%Y-%m-%d %H:%M:%S')
            || printf('%s%02d:%02d', if(shift < 0, '-', '+'), abs(shift) // 60, abs(shift) % 60)
            AS timestamp_text,
        open, high, low, close, volume
    FROM (
        SELECT *, if(utc_offset_min BETWEEN -1080 AND 1080, utc_offset_min, 0) AS shift
        FROM {_SENT_QUOTES}
    )
"""

MARKET_HISTORY_EXPORT = (
    f"SELECT * FROM {_MARKET_AFTER_EXPORT} WHERE {_DAY} = '2025-03-11'"
)

CRYPTO_HISTORY_EXPORT = (
    f"SELECT * FROM {_CRYPTO_AFTER_EXPORT} WHERE {_DAY} = '2025-03-10'"
)

MARKET_END_OF_DAY = f"SELECT * FROM {daily_bars_sql(_MARKET_AFTER_EXPORT)}"

CRYPTO_END_OF_DAY = _upsert_sql(
    ranked_movers_sql("crypto_history", CRYPTO),
    ranked_movers_sql(
        f"(FROM {_CRYPTO_AFTER_EXPORT} WHERE {_DAY} >= '2025-03-10')", CRYPTO
    ),
)

MARKET_MOVERS_REFRESH = _upsert_sql(
    ranked_movers_sql(_market_bars_sql("timestamp < '2025-03-07 17:00:00Z'"), MARKET),
    ranked_movers_sql(
        _market_bars_sql(
            f"{_DAY} >= '2025-03-09' AND timestamp < '2025-03-10 17:00:00Z'"
        ),
        MARKET,
    ),
    ranked_movers_sql(_market_bars_sql(f"{_DAY} >= '2025-03-10'"), MARKET),
)

DAILY_OHLCV = f"SELECT * FROM {daily_bars_sql('market_history')}"

MARKET_TOP_MOVERS = f"SELECT * FROM {ranked_movers_sql('market_history', MARKET)}"

CRYPTO_TOP_MOVERS = f"SELECT * FROM {ranked_movers_sql('crypto_history', CRYPTO)}"

DAILY_MART_APPEND_RUNS = f"""
    SELECT * FROM (VALUES (DATE '2025-03-07'), ('2025-03-10'), ('2025-03-11')) runs(run_date)
    JOIN {daily_bars_sql("market_history")} ON trade_date <= run_date
"""

STAGING_VIEWS = f"""
    SELECT source, seq, timestamp AS ts, symbol, open, high, low, close, volume, category FROM (
        SELECT 'market' AS source, * FROM {nullify_non_finite_sql("market_history")}
        UNION ALL SELECT 'crypto', * FROM {nullify_non_finite_sql("crypto_history")}
    )
"""

_SENT_MARKET_BARS = f"""(
    SELECT * REPLACE (polled_at AS seq, date_trunc('second', timestamp) AS timestamp)
    FROM {_SENT_QUOTES} WHERE category IN {MARKET}
)"""

QUOTES_TO_DAILY_BARS = f"SELECT * FROM {daily_bars_sql(_SENT_MARKET_BARS)}"

SCHEDULED_MESSAGES_TO_MOVERS = f"""
    SELECT * FROM {ranked_movers_sql(_exported_before_deadline_sql(MARKET, "16 hours 5 minutes"), MARKET)}
    UNION ALL SELECT * FROM {ranked_movers_sql(_exported_before_deadline_sql(CRYPTO, "1 day 5 minutes"), CRYPTO)}
"""

BATCH_INSERT_BARS = """
    SELECT * FROM hot_bars
    UNION ALL SELECT * REPLACE (coalesce(category, '') AS category) FROM backfill_bars
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
"""

HOT_TABLE_RETENTION = (
    "SELECT * FROM hot_bars WHERE timestamp > '2025-03-10 20:05:00+00'"
)

COMPACT_HISTORY = f"SELECT * FROM {latest_bars_sql('market_history')}"

HISTORY_CORRECTIONS_MERGE = f"""
    SELECT * FROM {_corrected_history_sql("market_history", MARKET)}
    WHERE {_DAY} IN (SELECT {_DAY} FROM {_corrections_sql(MARKET)})
"""

RESTATE_MOVERS_AFTER_BACKFILL = f"""
    SELECT * FROM {ranked_movers_sql(_corrected_history_sql("crypto_history", CRYPTO), CRYPTO)}
"""

LATE_BAR_CATCH_UP = f"{_restated_daily_bars_sql('market', MARKET)} UNION ALL {_restated_daily_bars_sql('crypto', CRYPTO)}"

DATABASE_SINK_AND_SCAN = f"""
    SELECT if(category IN {MARKET}, 'market', 'crypto') AS slice, {BAR_COLUMNS}
    FROM {nullify_non_finite_sql("hot_bars")}
    WHERE (category IN {MARKET} AND {_DAY} = '2025-03-11')
        OR (category IN {CRYPTO} AND {_DAY} = '2025-03-10')
"""

DATABASE_HOT_TABLE_CYCLE = f"""
    SELECT location, date_trunc('second', timestamp) AS timestamp, symbol, {", ".join(MEASURES)},
        category
    FROM {nullify_non_finite_sql(MESSAGE_BARS)}, (VALUES ('hot'), ('market'), ('crypto')) AS places(location)
    WHERE CASE location
        WHEN 'hot' THEN timestamp >= '2025-03-16 20:05:01+00'
        WHEN 'market' THEN category IN {MARKET} AND {_DAY} <= '2025-03-17'
        ELSE category IN {CRYPTO} AND {_DAY} <= '2025-03-16'
    END
"""


def _release_summary_sql(release_no: int, condition: str) -> str:
    market, crypto = (
        f"(FROM {feed}_history WHERE {condition})" for feed in ("market", "crypto")
    )
    relations = {
        "stg_ohlcv": (nullify_non_finite_sql(market), "close"),
        "crypto_stg_ohlcv": (nullify_non_finite_sql(crypto), "close"),
        "agg_daily_ohlcv": (daily_bars_sql(market), "day_close"),
        "top_movers": (ranked_movers_sql(market, MARKET), "close_price"),
        "crypto_top_movers": (ranked_movers_sql(crypto, CRYPTO), "close_price"),
    }
    return " UNION ALL ".join(
        f"""SELECT {release_no} AS release_no, '{name}' AS relation, symbol, count(*) AS row_count,
            sum({close_column}) AS close_sum FROM {subquery} GROUP BY symbol"""
        for name, (subquery, close_column) in relations.items()
    )


SQL_WAREHOUSE_PUBLISH = f"""
    {_release_summary_sql(1, "timestamp < '2025-03-07 17:00:00+00'")} UNION ALL {_release_summary_sql(2, "true")}
"""
