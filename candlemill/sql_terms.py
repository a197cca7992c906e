"""SQL fragments shared by the reference queries in each package's ``sql`` module.

The reference queries define expected results in DuckDB SQL, over views named after the input
tables. They use naive approaches, such as whole-series windows and all-pairs joins, to stay
independent of the Spark implementation. Tests compare the two; no job runs the reference queries.
"""

MARKET = "('stocks', 'etfs', 'currencies', 'indices')"
CRYPTO = "('crypto_currency')"
CATEGORIES = "('stocks', 'etfs', 'currencies', 'indices', 'crypto_currency')"
MEASURES = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = "seq, timestamp, symbol, open, high, low, close, volume, category"


def utc_date_sql(ts_expr: str = "timestamp") -> str:
    return f"CAST(timezone('UTC', {ts_expr}) AS DATE)"


def new_york_time_sql(ts_expr: str = "timestamp") -> str:
    return f"timezone('America/New_York', {ts_expr})"


def in_trading_session_sql(ts_expr: str = "timestamp") -> str:
    local_time = f"CAST({new_york_time_sql(ts_expr)} AS TIME)"
    return f"(isodow({new_york_time_sql(ts_expr)}) <= 5 AND {local_time} >= '09:30' AND {local_time} < '16:00')"


def time_bucket_sql(minutes: int | str, ts_expr: str = "timestamp") -> str:
    return f"timezone('UTC', time_bucket(to_minutes({minutes}), timezone('UTC', {ts_expr})))"


def finite_positive_sql(*measures: str) -> str:
    return " AND ".join(f"isfinite({name}) AND {name} > 0" for name in measures)


def nullify_non_finite_sql(bars: str) -> str:
    """Build a subquery that replaces NaN and infinite measures with null."""
    replacements = ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in MEASURES
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {bars})"


def latest_bars_sql(bars: str) -> str:
    """Build a subquery for the latest version of each bar."""
    return f"""(
        SELECT * FROM {bars}
        QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC) = 1
    )"""


def period_closes_sql(
    bars: str, period_expr: str = utc_date_sql(), name: str = "trade_date"
) -> str:
    """Build a subquery for the last finite, positive close per symbol and period."""
    return f"""(
        SELECT symbol, {period_expr} AS {name}, last(close ORDER BY timestamp, seq) AS close
        FROM {bars} WHERE {finite_positive_sql("close")} GROUP BY ALL
    )"""


CANDLE_AGGREGATES = """
    first(open ORDER BY timestamp) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY timestamp) AS close, sum(volume) AS volume, count(*) AS bars
"""


def daily_bars_sql(bars: str) -> str:
    return f"""(
        SELECT symbol, {utc_date_sql()} AS trade_date, min(low) AS day_low, max(high) AS day_high,
            first(open ORDER BY timestamp, seq) AS day_open,
            last(close ORDER BY timestamp, seq) AS day_close,
            sum(volume) AS total_volume
        FROM {nullify_non_finite_sql(bars)} GROUP BY ALL
    )"""


def daily_returns_sql(bars: str) -> str:
    """Build a subquery for the open-to-close return and ``categories`` per symbol and day."""
    return f"""(
        SELECT symbol, {utc_date_sql()} AS trade_day, list(DISTINCT category) AS categories,
            first(open ORDER BY timestamp, seq) AS open_price,
            last(close ORDER BY timestamp, seq) AS close_price,
            (close_price - open_price) / open_price AS return_pct
        FROM {nullify_non_finite_sql(bars)} GROUP BY 1, 2 HAVING open_price > 0 AND return_pct IS NOT NULL
    )"""


def category_returns_sql(bars: str, categories: str) -> str:
    """Build a subquery that explodes daily returns by category. Weekends include only crypto."""
    return f"""(
        SELECT symbol, category, trade_day, open_price, close_price, return_pct
        FROM (SELECT *, unnest(categories) AS category FROM {daily_returns_sql(bars)})
        WHERE category IN {categories} AND (category IN {CRYPTO} OR isodow(trade_day) <= 5)
    )"""


def ranked_movers_sql(bars: str, categories: str) -> str:
    return f"""(
        SELECT *, rank() OVER (field ORDER BY return_pct DESC) AS gain_rank,
            rank() OVER (field ORDER BY return_pct) AS loss_rank
        FROM {category_returns_sql(bars, categories)}
        WINDOW field AS (PARTITION BY trade_day, category) QUALIFY least(gain_rank, loss_rank) <= 5
    )"""


def _is_valid_measure_sql(name: str) -> str:
    json_type = f"coalesce(json_type(body, '$.{name}'), 'NULL')"
    return f"""({json_type} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR json_extract_string(body, '$.{name}') IN ('NaN', 'Infinity', '-Infinity'))"""


_MEASURE_COLUMNS = ", ".join(
    f"try_cast(json_extract_string(body, '$.{name}') AS DOUBLE) AS {name}"
    for name in MEASURES
)
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
)

# Parsed messages from the category topics; ``reason`` is null for well-formed messages.
DECODED_MESSAGES = f"""(
    SELECT seq, topic, sent_at, value, topic AS category, {_MEASURE_COLUMNS},
        json_extract_string(body, '$.symbol') AS symbol,
        json_extract_string(body, '$.timestamp') AS timestamp_text,
        CASE WHEN regexp_full_match(timestamp_text, '{_TIMESTAMP_PATTERN}')
            THEN try_cast(timestamp_text AS TIMESTAMPTZ) END AS timestamp,
        CASE
            WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(body, '$.symbol') IS DISTINCT FROM 'VARCHAR' THEN 'bad_symbol'
            WHEN timestamp IS NULL THEN 'bad_timestamp'
            WHEN NOT ({" AND ".join(map(_is_valid_measure_sql, MEASURES))}) THEN 'bad_measure'
        END AS reason
    FROM (
        SELECT *, try_cast(try(decode(value)) AS JSON) AS body
        FROM bar_messages WHERE topic IN {CATEGORIES}
    )
)"""

MESSAGE_BARS = (
    f"(SELECT {BAR_COLUMNS}, sent_at FROM {DECODED_MESSAGES} WHERE reason IS NULL)"
)
