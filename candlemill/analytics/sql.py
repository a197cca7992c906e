"""DuckDB reference queries for the market reports. See ``candlemill.sql_terms``."""

from candlemill.sql_terms import (
    BAR_COLUMNS,
    CANDLE_AGGREGATES,
    CRYPTO,
    MARKET,
    time_bucket_sql,
    category_returns_sql,
    period_closes_sql,
    latest_bars_sql,
    daily_returns_sql,
    nullify_non_finite_sql,
    in_trading_session_sql,
    ranked_movers_sql,
    new_york_time_sql,
    finite_positive_sql,
    utc_date_sql,
)

_CURRENT_MARKET_BARS = latest_bars_sql("market_history")
_DAILY_CLOSES = period_closes_sql("market_history")
_HAS_VOLUME = "isfinite(volume) AND volume >= 0"

LATEST_BAR_PER_SYMBOL = """
    SELECT * FROM hot_bars WHERE timestamp <= '2025-03-11 20:05:00+00'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, seq DESC) = 1
"""

UNIFIED_BAR_VIEW = f"""
    SELECT {BAR_COLUMNS}, origin FROM (
        SELECT *, 'market_history' AS origin, 1 AS choice FROM {nullify_non_finite_sql("market_history")}
        UNION ALL SELECT *, 'crypto_history', 2 FROM {nullify_non_finite_sql("crypto_history")}
        UNION ALL SELECT *, 'hot_bars', 3 FROM {nullify_non_finite_sql("hot_bars")}
    )
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC, choice) = 1
"""

MINUTE_GRID_FILL = f"""
    WITH observed AS MATERIALIZED {period_closes_sql("market_history", time_bucket_sql(1), "seen_at")}, grid AS (
        SELECT symbol,
            unnest(generate_series(min(seen_at), max(seen_at), INTERVAL 1 MINUTE)) AS minute_start
        FROM observed GROUP BY symbol, {utc_date_sql("seen_at")}
    )
    SELECT grid.symbol, minute_start, close,
        (epoch_us(minute_start) - epoch_us(seen_at)) // 60000000 AS age_minutes
    FROM grid ASOF JOIN observed ON grid.symbol = observed.symbol AND minute_start >= seen_at
"""

POINT_IN_TIME_PRICES = f"""
    SELECT poll.symbol, polled_at,
        if(timestamp >= polled_at - INTERVAL 24 HOURS, timestamp, NULL) AS bar_at,
        if(bar_at IS NULL, NULL, bar.close) AS close
    FROM (SELECT DISTINCT symbol, polled_at FROM quote_polls) poll
    ASOF LEFT JOIN {latest_bars_sql(f"(FROM hot_bars WHERE {finite_positive_sql('close')})")} bar
        ON poll.symbol = bar.symbol AND polled_at - INTERVAL 1 MINUTE >= timestamp
"""

RESAMPLE_BARS = f"""
    SELECT width_minutes, symbol, {time_bucket_sql("width_minutes")} AS bucket_start, {CANDLE_AGGREGATES}
    FROM (SELECT *, unnest([5, 15, 60]) AS width_minutes FROM {nullify_non_finite_sql(_CURRENT_MARKET_BARS)}) GROUP BY ALL
"""

CRYPTO_CALENDAR_BARS = f"""
    SELECT period, symbol, CAST(date_trunc(period, {utc_date_sql()}) AS DATE) AS period_start, {CANDLE_AGGREGATES}
    FROM (
        SELECT *, unnest(['day', 'week', 'month']) AS period
        FROM {nullify_non_finite_sql(latest_bars_sql("crypto_history"))}
    )
    GROUP BY ALL
"""

OVERNIGHT_GAPS = f"""
    SELECT *, lag(session_date) OVER series AS previous_date,
        lag(session_close) OVER series AS previous_close,
        session_open / previous_close - 1 AS gap_return
    FROM (
        SELECT symbol, CAST({new_york_time_sql()} AS DATE) AS session_date,
            first(open ORDER BY timestamp, seq) AS session_open,
            last(close ORDER BY timestamp, seq) AS session_close
        FROM market_history WHERE {in_trading_session_sql()} AND {finite_positive_sql("open", "close")} GROUP BY ALL
    )
    WINDOW series AS (PARTITION BY symbol ORDER BY session_date)
"""

RUNNING_VWAP = f"""
    SELECT symbol, timestamp, sum(volume) OVER so_far AS cum_volume,
        sum((high + low + close) / 3 * volume) OVER so_far / nullif(cum_volume, 0) AS vwap
    FROM {_CURRENT_MARKET_BARS} WHERE {finite_positive_sql("high", "low", "close")} AND {_HAS_VOLUME}
    WINDOW so_far AS (PARTITION BY symbol, {utc_date_sql()} ORDER BY timestamp)
"""

INTRADAY_VOLUME_PROFILE = f"""
    SELECT *, volume / nullif(sum(volume) OVER (PARTITION BY symbol), 0) AS volume_share FROM (
        SELECT symbol,
            CAST((hour({new_york_time_sql()}) * 60 + minute({new_york_time_sql()}) - 570) // 30 AS INTEGER) AS slot,
            count(DISTINCT CAST({new_york_time_sql()} AS DATE)) AS days, sum(volume) AS volume
        FROM {_CURRENT_MARKET_BARS} WHERE {in_trading_session_sql()} AND {_HAS_VOLUME} GROUP BY ALL
    )
"""

MOST_ACTIVE_SYMBOLS = f"""
    SELECT *, total_volume / sum(total_volume) OVER field AS volume_share,
        rank() OVER (field ORDER BY total_volume DESC) AS volume_rank
    FROM (
        SELECT category, {utc_date_sql()} AS trade_day, symbol, sum(volume) AS total_volume
        FROM {_CURRENT_MARKET_BARS} WHERE category IN {MARKET} AND {finite_positive_sql("volume")} GROUP BY ALL
    )
    WINDOW field AS (PARTITION BY category, trade_day) QUALIFY volume_rank <= 5
"""

UNUSUAL_VOLUME_DAYS = f"""
    SELECT *, avg(day_volume) OVER usual AS usual_volume, count(*) OVER usual AS prior_days,
        day_volume / usual_volume AS volume_ratio
    FROM (
        SELECT symbol, {utc_date_sql()} AS trade_date, sum(volume) AS day_volume
        FROM {_CURRENT_MARKET_BARS} WHERE {finite_positive_sql("volume")} GROUP BY ALL
    )
    WINDOW usual AS (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )
    QUALIFY prior_days >= 10 AND volume_ratio > 3
"""

TURNOVER_SUBTOTALS = f"""
    SELECT
        ['category_day', 'category', 'day', 'total'][grouping(category, trade_date) + 1] AS level,
        category, trade_date, count(*) AS bars, count(DISTINCT symbol) AS symbols,
        sum(close * volume) AS turnover
    FROM (SELECT *, {utc_date_sql()} AS trade_date FROM {_CURRENT_MARKET_BARS})
    WHERE {finite_positive_sql("close")} AND {_HAS_VOLUME}
    GROUP BY CUBE (category, trade_date) HAVING bars > 0
"""

REALIZED_VOLATILITY = f"""
    SELECT symbol, trade_date, count(change) AS return_count, sqrt(sum(change ^ 2)) AS realized_vol
    FROM (
        SELECT symbol, {utc_date_sql("step")} AS trade_date,
            ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY step)) AS change
        FROM {period_closes_sql("crypto_history", time_bucket_sql(5), "step")}
    )
    GROUP BY ALL
"""

MAX_DRAWDOWN = f"""
    WITH days AS MATERIALIZED (
        SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak,
            1 - close / peak AS drawdown
        FROM {_DAILY_CLOSES}
    ), worst AS (
        SELECT symbol, drawdown AS max_drawdown, peak AS top,
            CASE WHEN drawdown > 0 THEN trade_date END AS trough_date
        FROM days
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_date) = 1
    )
    SELECT symbol, max_drawdown,
        min(trade_date) FILTER (trade_date <= trough_date AND close = top) AS peak_date,
        trough_date,
        min(trade_date) FILTER (trade_date > trough_date AND close >= top) AS recovery_date
    FROM worst JOIN days USING (symbol) GROUP BY ALL
"""

# Exact returns used to validate the approximate quantiles.
SORTED_MINUTE_RETURNS = f"""
    SELECT symbol, list_sort(list((close - open) / open)) AS changes
    FROM {_CURRENT_MARKET_BARS} WHERE {finite_positive_sql("open", "close")} GROUP BY ALL
"""

MOVING_AVERAGE_BANDS = f"""
    SELECT symbol, trade_date, close AS day_close,
        CASE WHEN count(*) OVER five = 5 THEN avg(close) OVER five END AS sma_5,
        CASE WHEN count(*) OVER twenty = 20 THEN avg(close) OVER twenty END AS sma_20,
        sma_20 + 2 * stddev_pop(close) OVER twenty AS upper_band,
        sma_20 - 2 * stddev_pop(close) OVER twenty AS lower_band
    FROM {_DAILY_CLOSES}
    WINDOW five AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING),
        twenty AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
"""

RSI_AND_TRUE_RANGE = f"""
    WITH RECURSIVE days AS (
        SELECT symbol, {utc_date_sql()} AS trade_date, max(high) AS high, min(low) AS low,
            last(close ORDER BY timestamp, seq) AS close
        FROM market_history WHERE {finite_positive_sql("high", "low", "close")} GROUP BY ALL
    ), changes AS MATERIALIZED (
        SELECT symbol, trade_date, row_number() OVER series AS n, lag(close) OVER series AS was,
            greatest(close - was, 0) AS gain, greatest(was - close, 0) AS loss,
            greatest(high - low, abs(high - was), abs(low - was)) AS span
        FROM days WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
    ), smoothed(symbol, n, gains, losses, spans) AS (
        SELECT symbol, CAST(15 AS BIGINT), avg(gain), avg(loss), avg(span)
        FROM changes WHERE n BETWEEN 2 AND 15 GROUP BY symbol
        UNION ALL
        SELECT c.symbol, c.n, (13 * gains + gain) / 14, (13 * losses + loss) / 14,
            (13 * spans + span) / 14
        FROM smoothed s JOIN changes c ON c.symbol = s.symbol AND c.n = s.n + 1
    )
    SELECT symbol, trade_date,
        if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS rsi_14, spans AS atr_14
    FROM changes LEFT JOIN smoothed USING (symbol, n)
"""

CROSSOVER_BACKTEST_GRID = f"""
    WITH steps AS (
        SELECT *, lead(close) OVER series / close AS step_growth,
            step_growth IS NOT NULL AND row_number() OVER series >= slow_window
            AND avg(close) OVER (series ROWS fast_window - 1 PRECEDING)
                > 1.000000001 * avg(close) OVER (series ROWS slow_window - 1 PRECEDING) AS held
        FROM (
            SELECT *, unnest([24, 48, 96]) AS slow_window FROM (
                SELECT *, unnest([3, 6, 12]) AS fast_window
                FROM {period_closes_sql("crypto_history", time_bucket_sql(60), "step")}
            )
        )
        WINDOW series AS (PARTITION BY symbol, fast_window, slow_window ORDER BY step)
    )
    SELECT symbol, fast_window, slow_window, count(*) FILTER (held) AS held_steps,
        count(*) FILTER (held AND NOT held_before) AS trades,
        product(if(held, step_growth, 1)) AS growth
    FROM (
        SELECT *, lag(held, 1, false) OVER (
            PARTITION BY symbol, fast_window, slow_window ORDER BY step
        ) AS held_before
        FROM steps
    )
    GROUP BY ALL
"""

DAILY_RETURNS = f"""
    SELECT * FROM {category_returns_sql("market_history", MARKET)}
    UNION ALL SELECT * FROM {category_returns_sql("crypto_history", CRYPTO)}
"""

MARKET_BREADTH = f"""
    SELECT *, CAST(
        sum(advancers - decliners) OVER (PARTITION BY category ORDER BY trade_day) AS BIGINT
    ) AS advance_decline_line
    FROM (
        SELECT category, trade_day, count(*) FILTER (return_pct > 0) AS advancers,
            count(*) FILTER (return_pct < 0) AS decliners,
            count(*) FILTER (return_pct = 0) AS unchanged, median(return_pct) AS median_return
        FROM {category_returns_sql("market_history", MARKET)} GROUP BY ALL
    )
"""


def _unpivot_by_side(ranked_sql: str) -> str:
    return f"""(
        FROM (
            SELECT symbol, category, trade_day, unnest(['gain', 'loss']) AS side,
                unnest([gain_rank, loss_rank]) AS mover_rank
            FROM {ranked_sql}
        )
        WHERE mover_rank <= 5
    )"""


def _weekly_movers_sql(history_table: str, categories: str, last_weekday: int) -> str:
    """Rank weekly movers by truncating timestamps to Monday; a new ``seq`` preserves bar order."""
    bars_sql = f"""(
        SELECT * REPLACE (
            row_number() OVER (ORDER BY timestamp, seq) AS seq,
            timezone('UTC', date_trunc('week', timezone('UTC', timestamp))) AS timestamp
        )
        FROM {history_table} WHERE isodow({utc_date_sql()}) <= {last_weekday}
    )"""
    return f"SELECT * RENAME (trade_day AS week_start) FROM {ranked_movers_sql(bars_sql, categories)}"


WEEKLY_TOP_MOVERS = f"""
    {_weekly_movers_sql("market_history", MARKET, 5)}
    UNION ALL {_weekly_movers_sql("crypto_history", CRYPTO, 7)}
"""

MOVER_STREAKS = f"""
    SELECT symbol, side, min(trade_day) AS first_day, max(trade_day) AS last_day, count(*) AS days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, side ORDER BY trade_day) AS n
        FROM {_unpivot_by_side(ranked_movers_sql("crypto_history", CRYPTO))}
    )
    GROUP BY symbol, side, trade_day - CAST(n AS INTEGER) HAVING days >= 2
"""

MOVERS_NEXT_DAY_RETURNS = f"""
    SELECT category, side, mover_rank, count(*) AS events, count(return_pct) AS followed,
        count(*) FILTER (return_pct > 0) AS rose, avg(return_pct) AS mean_next_return
    FROM {_unpivot_by_side(ranked_movers_sql("market_history", MARKET))} mover
    ASOF LEFT JOIN (FROM {daily_returns_sql("market_history")} WHERE isodow(trade_day) <= 5) later
        ON mover.symbol = later.symbol AND mover.trade_day < later.trade_day
    GROUP BY ALL
"""

_WATCHLIST_RETURNS = f"""(
    SELECT symbol, category, trade_date,
        close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS change
    FROM {_DAILY_CLOSES} JOIN watchlist USING (symbol) QUALIFY change IS NOT NULL
)"""

_PAIRED_RETURNS = """(
    SELECT own.symbol, category, trade_date, other.symbol AS peer, own.change,
        other.change AS peer_change
    FROM watched own JOIN watched other USING (category, trade_date)
    WHERE own.symbol <> other.symbol
)"""

_CORRELATIONS = f"""(
    SELECT symbol, category, peer, count(*) AS shared_days,
        round(corr(change, peer_change), 6) AS correlation
    FROM {_PAIRED_RETURNS} GROUP BY ALL
    HAVING shared_days >= 20 AND min(change) < max(change) AND min(peer_change) < max(peer_change)
)"""

CATEGORY_INDEX_LEVELS = f"""
    SELECT category, trade_date, count(*) AS members, avg(change) AS index_return,
        100 * product(1 + avg(change)) OVER (PARTITION BY category ORDER BY trade_date)
            AS index_level
    FROM {_WATCHLIST_RETURNS} GROUP BY category, trade_date
"""

CATEGORY_BETA = f"""
    WITH watched AS MATERIALIZED {_WATCHLIST_RETURNS}
    SELECT symbol, category, count(*) AS days,
        CASE WHEN min(peers) < max(peers) THEN regr_slope(change, peers) END AS beta,
        CASE WHEN min(peers) < max(peers) THEN regr_intercept(change, peers) END AS alpha,
        CASE WHEN min(peers) < max(peers) AND min(change) < max(change)
            THEN corr(change, peers) END AS correlation
    FROM (
        SELECT symbol, category, trade_date, change, avg(peer_change) AS peers
        FROM {_PAIRED_RETURNS} GROUP BY ALL
    )
    GROUP BY symbol, category HAVING days >= 10
"""

RETURN_CORRELATION_PEERS = f"""
    WITH watched AS MATERIALIZED {_WATCHLIST_RETURNS}
    SELECT symbol, category, peer,
        row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS peer_rank,
        shared_days, correlation
    FROM {_CORRELATIONS} QUALIFY peer_rank <= 5
"""

CORRELATION_CLUSTERS = f"""
    WITH RECURSIVE watched AS MATERIALIZED {_WATCHLIST_RETURNS},
    links AS MATERIALIZED (SELECT symbol, peer FROM {_CORRELATIONS} WHERE correlation >= 0.7),
    reach(symbol, category, reached) AS (
        SELECT symbol, category, symbol FROM watched
        UNION
        SELECT reach.symbol, category, peer FROM reach JOIN links ON links.symbol = reached
    )
    SELECT symbol, category, min(reached) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY ALL
"""

USD_RATES_BY_CHAIN = f"""
    WITH RECURSIVE pairs AS (
        SELECT *, if(length(symbol) = 5, 'USD', symbol[1:3]) AS base, symbol[-5:-3] AS priced_in
        FROM {period_closes_sql("(FROM market_history WHERE category = 'currencies')")}
        WHERE regexp_full_match(symbol, '([A-Z]{{3}}){{1,2}}=X')
    ), links AS MATERIALIZED (
        SELECT trade_date, symbol, base AS currency, priced_in AS other, close AS rate FROM pairs
        UNION ALL SELECT trade_date, symbol, priced_in, base, 1 / close FROM pairs
    ), chains(trade_date, currency, visited, path, usd_value) AS (
        SELECT DISTINCT trade_date, 'USD', ['USD'], CAST([] AS VARCHAR[]), 1e0 FROM links
        UNION ALL
        SELECT l.trade_date, l.currency, [l.currency] || visited, [symbol] || path, rate * usd_value
        FROM chains c JOIN links l ON l.trade_date = c.trade_date AND other = c.currency
        WHERE NOT list_contains(visited, l.currency)
        QUALIFY row_number() OVER (PARTITION BY l.trade_date, l.currency ORDER BY symbol) = 1
    )
    SELECT trade_date, currency, len(path) AS hops, path[1] AS via_symbol, usd_value
    FROM (SELECT DISTINCT trade_date, currency FROM links WHERE currency <> 'USD')
    LEFT JOIN chains USING (trade_date, currency)
    QUALIFY row_number() OVER (PARTITION BY trade_date, currency ORDER BY len(path)) = 1
"""

VALUE_AT_RISK_BACKTEST = f"""
    WITH losses AS (
        SELECT symbol, hour_start,
            1 - close / lag(close) OVER (PARTITION BY symbol ORDER BY hour_start) AS loss
        FROM {period_closes_sql("crypto_history", time_bucket_sql(60), "hour_start")} QUALIFY loss IS NOT NULL
    ), windows AS (
        SELECT *, list(loss) OVER (
            PARTITION BY symbol ORDER BY hour_start ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING
        ) AS earlier
        FROM losses
    ), tails AS (
        SELECT *, list_reverse_sort(earlier)[:(len(earlier) + 19) // 20] AS worst
        FROM windows WHERE len(earlier) >= 20
    )
    SELECT symbol, hour_start, loss, len(earlier) AS window_size, worst[-1] AS value_at_risk,
        list_avg(worst) AS expected_shortfall, loss > worst[-1] AS breached,
        avg((loss > worst[-1])::INT) OVER (PARTITION BY symbol ORDER BY hour_start) AS breach_rate
    FROM tails
"""

CURRENCY_TRIANGLE_MISPRICING = f"""
    WITH quotes AS (
        SELECT *, if(length(symbol) = 5, 'USD', symbol[:3]) AS base, symbol[-5:-3] AS quote,
            {time_bucket_sql(1)} + to_minutes(unnest(range(16))) AS moment
        FROM market_history
        WHERE category = 'currencies' AND {finite_positive_sql("close")}
            AND regexp_full_match(symbol, '([A-Z]{{3}}){{1,2}}=X')
    ), rates AS MATERIALIZED (
        SELECT moment, least(base, quote) AS one, greatest(base, quote) AS other,
            last(if(base < quote, close, 1 / close) ORDER BY timestamp, seq) AS rate
        FROM quotes WHERE base <> quote GROUP BY ALL
    ), trips AS (
        SELECT ab.moment, ab.one AS currency_a, bc.one AS currency_b, bc.other AS currency_c,
            greatest(ab.rate * bc.rate / ac.rate, ac.rate / ab.rate / bc.rate) AS round_trip
        FROM rates ab
        JOIN rates bc ON bc.moment = ab.moment AND bc.one = ab.other
        JOIN rates ac ON ac.moment = ab.moment AND ac.one = ab.one AND ac.other = bc.other
    )
    SELECT {utc_date_sql("moment")} AS trade_date, currency_a, currency_b, currency_c,
        count(*) AS minutes, count(*) FILTER (round_trip > 1.0005) AS mispriced_minutes,
        max(round_trip) AS best_round_trip
    FROM trips GROUP BY ALL
"""

STOP_AND_TARGET_OUTCOMES = f"""
    WITH bars AS MATERIALIZED (
        SELECT *, close * 0.99::DOUBLE AS stop, close * 1.02::DOUBLE AS target
        FROM {latest_bars_sql("crypto_history")} WHERE {finite_positive_sql("high", "low", "close")} AND low <= high
    ), trades AS (
        SELECT entry.symbol, entry.timestamp, entry.close AS entry_price, entry.stop, entry.target,
            min(later.timestamp) FILTER (later.low <= entry.stop) AS stopped_at,
            min(later.timestamp) FILTER (later.high >= entry.target) AS rewarded_at,
            max(later.timestamp) AS last_at, arg_max(later.close, later.timestamp) AS last_close
        FROM bars entry
        LEFT JOIN bars later ON later.symbol = entry.symbol AND later.timestamp > entry.timestamp
            AND epoch_us(later.timestamp) <= epoch_us(entry.timestamp) + 86400000000
        GROUP BY ALL
    )
    SELECT symbol, timestamp, entry_price,
        CASE exit_at WHEN stopped_at THEN 'stop' WHEN rewarded_at THEN 'target'
            WHEN last_at THEN 'timeout' ELSE 'no_data' END AS outcome,
        exit_at,
        CASE outcome WHEN 'stop' THEN stop WHEN 'target' THEN target ELSE last_close END
            AS exit_price
    FROM (SELECT *, least(stopped_at, rewarded_at, last_at) AS exit_at FROM trades)
"""
