"""Exchange rate graph analytics: USD conversion paths and triangular arbitrage."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.measures import is_positive
from candlemill.operators.days import get_daily_closes
from candlemill.sources.scratch import materialize

DOLLAR = "USD"

# AAABBB=X is the price of one AAA (base) in BBB (quote). BBB=X is shorthand for USDBBB=X.
_CURRENCY_PAIR_PATTERN = r"^([A-Z]{3})?([A-Z]{3})=X\z"


def build_exchange_rate_edges(bars: DataFrame) -> DataFrame:
    """Build edges in both directions from each pair's daily close, except those leaving USD.

    ``rate`` is the price of one unit of ``currency`` in ``other``.
    """
    pairs = bars.filter(
        (F.col("category") == "currencies") & F.col("symbol").endswith("=X")
    )
    closes = get_daily_closes(pairs).filter(
        F.col("symbol").rlike(_CURRENCY_PAIR_PATTERN)
    )
    base, quote = _parse_currency_pair()
    stacked_rates = F.stack(
        F.lit(2), base, quote, F.col("close"), quote, base, 1 / F.col("close")
    )
    edges = closes.select(
        "trade_date", "symbol", stacked_rates.alias("currency", "other", "rate")
    )
    return edges.filter(F.col("currency") != DOLLAR)


def compute_usd_rates(bars: DataFrame) -> DataFrame:
    """Compute each currency's daily USD rate along the shortest path of quoted pairs.

    Returns ``hops``, ``via_symbol`` (the first pair on the path) and ``usd_value``, all null if
    there is no path to USD. Ties between shortest paths go to the smallest symbol. The
    breadth-first search covers all dates at once, with one join per hop, and stops when a hop
    reaches no new currency.
    """
    node_keys = ["trade_date", "currency"]
    edges = materialize(build_exchange_rate_edges(bars))
    candidates = edges.filter(F.col("other") == DOLLAR).withColumn(
        "other_value", F.lit(1.0)
    )
    levels = []
    for hops in count(1):
        level = materialize(
            candidates.groupBy(*node_keys).agg(
                F.lit(hops).cast("long").alias("hops"),
                F.min("symbol").alias("via_symbol"),
                F.min_by(F.col("rate") * F.col("other_value"), "symbol").alias(
                    "usd_value"
                ),
            )
        )
        levels.append(level)
        if level.isEmpty():
            break
        frontier = level.select(
            "trade_date",
            F.col("currency").alias("other"),
            F.col("usd_value").alias("other_value"),
        )
        # Edges are bidirectional, so any visited neighbour is in this level or the previous one.
        visited = reduce(DataFrame.union, levels[-2:]).select(*node_keys)
        candidates = edges.join(frontier, ["trade_date", "other"]).join(
            visited, node_keys, "left_anti"
        )
    return (
        edges.select(*node_keys)
        .distinct()
        .join(reduce(DataFrame.union, levels), node_keys, "left")
    )


def compute_triangle_mispricing(
    bars: DataFrame, tolerance: float = 1.0005, max_age_minutes: int = 15
) -> DataFrame:
    """Count minutes with a round-trip rate above ``tolerance``, per UTC date and currency triangle.

    Rates are forward-filled for up to ``max_age_minutes``. Each triangle is enumerated from its
    lowest-degree currency, which avoids joining the many USD pairs with each other.
    """
    rates = materialize(_forward_fill_minute_rates(bars, max_age_minutes))
    pairs = rates.select("low", "high").distinct()
    degrees = (
        pairs.select(F.explode(F.array("low", "high")).alias("code"))
        .groupBy("code")
        .count()
    )
    degrees = materialize(
        degrees.select("code", F.struct("count", "code").alias("order"))
    )
    for endpoint in ("low", "high"):
        rates = rates.join(degrees.toDF(endpoint, f"{endpoint}_order"), endpoint)
    is_low_to_high = F.col("low_order") < F.col("high_order")
    edges = rates.select(
        "minute",
        F.least("low_order", "high_order").alias("start"),
        F.greatest("low_order", "high_order").alias("end"),
        F.when(is_low_to_high, F.col("rate"))
        .otherwise(1 / F.col("rate"))
        .alias("rate"),
    )
    triangles = (
        edges.toDF("minute", "a", "b", "a_to_b")
        .join(edges.toDF("minute", "a", "c", "a_to_c"), ["minute", "a"])
        .filter(F.col("b") < F.col("c"))
        .join(edges.toDF("minute", "b", "c", "b_to_c"), ["minute", "b", "c"])
    )
    cycle_rate = F.col("a_to_b") * F.col("b_to_c") / F.col("a_to_c")
    round_trip_rate = F.greatest(cycle_rate, F.try_divide(F.lit(1), cycle_rate))
    codes = F.sort_array(F.array("a.code", "b.code", "c.code"))
    return triangles.groupBy(
        F.date_from_unix_date(F.floor(F.col("minute") / 1440).cast("int")).alias(
            "trade_date"
        ),
        *(
            codes[index].alias(f"currency_{suffix}")
            for index, suffix in enumerate("abc")
        ),
    ).agg(
        F.count("*").alias("minutes"),
        F.count_if(round_trip_rate > tolerance).alias("mispriced_minutes"),
        F.max(round_trip_rate).alias("best_round_trip"),
    )


def _forward_fill_minute_rates(bars: DataFrame, max_age_minutes: int) -> DataFrame:
    """Return each pair's rate per epoch ``minute``, forward-filled for up to ``max_age_minutes``.

    ``low`` and ``high`` are the currency codes in alphabetical order, and ``rate`` is the price
    of ``low`` in ``high``.
    """
    base, quote = _parse_currency_pair()
    is_pair = (
        (F.col("category") == "currencies")
        & F.col("symbol").rlike(_CURRENCY_PAIR_PATTERN)
        & (base != quote)
    )
    rate = F.when(base < quote, F.col("close")).otherwise(1 / F.col("close"))
    observed_rates = (
        bars.filter(is_pair & is_positive("close"))
        .groupBy(
            F.least(base, quote).alias("low"),
            F.greatest(base, quote).alias("high"),
            F.floor(F.unix_seconds("timestamp") / 60).alias("minute"),
        )
        .agg(F.max_by(rate, F.struct("timestamp", "seq")).alias("rate"))
    )
    next_minute = F.lead("minute").over(
        Window.partitionBy("low", "high").orderBy("minute")
    )
    intervals = observed_rates.withColumn(
        "last", F.least(F.col("minute") + max_age_minutes, next_minute - 1)
    )
    minutes = F.explode(F.sequence("minute", "last")).alias("minute")
    return intervals.select("low", "high", minutes, "rate")


def _parse_currency_pair() -> tuple[Column, Column]:
    base = F.coalesce(
        F.nullif(F.regexp_extract("symbol", _CURRENCY_PAIR_PATTERN, 1), F.lit("")),
        F.lit(DOLLAR),
    )
    return base, F.regexp_extract("symbol", _CURRENCY_PAIR_PATTERN, 2)
