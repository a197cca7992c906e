"""DuckDB SQL for the models' exact features and labels. See ``candlemill.sql_terms``."""

from candlemill.sql_terms import (
    time_bucket_sql,
    category_returns_sql,
    period_closes_sql,
    latest_bars_sql,
    ranked_movers_sql,
    finite_positive_sql,
    utc_date_sql,
)

_CURRENT_BARS = latest_bars_sql("market_history")
_STOCKS = "market_history", "('stocks')"

VOLATILITY_EXAMPLES = f"""
    SELECT *, lag(actual) OVER series AS last_day,
        avg(actual) OVER (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS last_week
    FROM (
        SELECT symbol, {utc_date_sql()} AS trade_date, avg(ln((high - low) / low)) AS actual
        FROM {_CURRENT_BARS} WHERE {finite_positive_sql("high", "low")} AND low < high GROUP BY ALL
    )
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY row_number() OVER series > 5
"""

LOG_VOLUMES = f"""
    SELECT symbol, timestamp, ln(volume) AS actual FROM {_CURRENT_BARS} WHERE {finite_positive_sql("volume")}
"""

MOVER_LABELS = f"""
    SELECT symbol, trade_day, gain_rank IS NOT NULL AS is_mover
    FROM {category_returns_sql(*_STOCKS)} LEFT JOIN {ranked_movers_sql(*_STOCKS)} USING (symbol, trade_day)
"""

BEHAVIOUR_FEATURES = f"""
    WITH kept AS (
        SELECT *, {utc_date_sql()} AS trade_date FROM {_CURRENT_BARS}
        WHERE {finite_positive_sql("close")} AND isfinite(volume) AND volume >= 0
    ), moves AS (
        SELECT symbol, ln(0.0001 + median(abs(change))) AS movement FROM (
            SELECT symbol,
                close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS change
            FROM {period_closes_sql("kept")}
        )
        GROUP BY symbol HAVING count(change) >= 10
    )
    SELECT symbol, movement, ln(count(*) / count(DISTINCT trade_date)) AS activity,
        ln(1 + avg(volume)) AS trade_size
    FROM kept JOIN moves USING (symbol) GROUP BY ALL
"""

STANDARDIZED_RETURNS = f"""
    SELECT symbol, trade_date,
        (change - avg(change) OVER own) / stddev_pop(change) OVER own AS score
    FROM (
        SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date)) AS change
        FROM {period_closes_sql("market_history")}
    )
    WHERE change IS NOT NULL WINDOW own AS (PARTITION BY symbol)
    QUALIFY count(*) OVER own >= 20 AND min(change) OVER own < max(change) OVER own
"""

# Realized variance of hourly returns, excluding bad ticks, scaled from elapsed time to 24 hours.
WHOLE_DAY_VARIANCES = f"""
    SELECT symbol, trade_date, 86400 * sum(change ^ 2) / sum(elapsed) AS variance FROM (
        SELECT symbol, {utc_date_sql("step")} AS trade_date,
            ln(close / lag(close) OVER series) AS change,
            epoch(step) - epoch(lag(step) OVER series) AS elapsed
        FROM {period_closes_sql("crypto_history", time_bucket_sql(60), "step")}
        WINDOW series AS (PARTITION BY symbol ORDER BY step)
    )
    WHERE abs(change) < 1 GROUP BY ALL HAVING count(*) >= 4
"""
