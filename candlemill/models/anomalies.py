"""Multivariate anomaly detection on bar return, range and volume.

A symbol's profile is the mean and covariance of three bar features, and a bar's score is its
Mahalanobis distance from that profile. This flags combinations such as a wide range on low volume
even when neither is unusual alone. Profiles are computed as sums in a single aggregation and
stored in a table.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.measures import is_nonnegative, is_positive
from candlemill.operators.bars import current_bars
from candlemill.schemas import DOUBLE, LONG, PRICES, STRING, schema
from candlemill.sources.tables import Layout, Table

FEATURES = ("move", "range", "size")

# With normally distributed features, about one bar in 65,000 would exceed this score.
ANOMALY_THRESHOLD = 5.0

# Weight of the market-wide prior blended into every profile, in bars. It widens the profile of a
# symbol with few bars, and is the only baseline for a symbol with no history.
MARKET_WEIGHT = 1.0

# Added to each variance so that a constant feature, such as a currency's volume, can be scored.
VARIANCE_FLOOR = 0.05**2

_FEATURE_PAIRS = tuple(combinations_with_replacement(FEATURES, 2))
_SUM_TERMS = (*FEATURES, *(f"{left}_{right}" for left, right in _FEATURE_PAIRS))

TRADING_PROFILES = Layout(
    "trading_profiles",
    schema(symbol=STRING, bars=LONG, **{f"sum_{name}": DOUBLE for name in _SUM_TERMS}),
)


def fit_profiles(history: DataFrame, profiles: Table) -> None:
    """Overwrite ``profiles`` with per-symbol sums of the features and their pairwise products."""
    products = {
        f"{left}_{right}": F.col(left) * F.col(right) for left, right in _FEATURE_PAIRS
    }
    sums = (
        current_bars(history)
        .filter(_is_scorable())
        .withColumns(_feature_columns())
        .withColumns(products)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            *[F.sum(name).alias(f"sum_{name}") for name in _SUM_TERMS],
        )
    )
    profiles.create().replace(sums)


def score_bars(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score the latest version of each bar and label anomalies with their most extreme feature.

    A bar with invalid prices or volume gets a null score and is flagged as anomalous. All scores
    are null if ``profiles`` is empty.
    """
    market_means = profiles.agg(
        *[
            F.try_divide(F.sum(f"sum_{name}"), F.sum("bars")).alias(name)
            for name in _SUM_TERMS
        ]
    ).first()

    def blended_mean(name: str) -> Column:
        total = F.coalesce(f"sum_{name}", F.lit(0.0)) + MARKET_WEIGHT * F.lit(
            market_means[name]
        )
        return total / (F.coalesce("bars", F.lit(0)) + MARKET_WEIGHT)

    def covariance(left: str, right: str) -> Column:
        return blended_mean(f"{left}_{right}") - blended_mean(left) * blended_mean(
            right
        )

    stddevs = {
        f"spread_{name}": F.sqrt(covariance(name, name) + VARIANCE_FLOOR)
        for name in FEATURES
    }
    z_scores = {
        f"{name}_z": F.when(
            _is_scorable(), (value - blended_mean(name)) / F.col(f"spread_{name}")
        )
        for name, value in _feature_columns().items()
    }
    correlations = {
        f"{left}_with_{right}": covariance(left, right)
        / (F.col(f"spread_{left}") * F.col(f"spread_{right}"))
        for left, right in _FEATURE_PAIRS
        if left != right
    }
    scored = (
        current_bars(bars)
        .join(profiles, "symbol", "left")
        .withColumns(stddevs)
        .withColumns({**z_scores, **correlations})
        .withColumn("score", _mahalanobis(*map(F.col, [*z_scores, *correlations])))
    )
    max_deviation = F.greatest(
        *[
            F.struct(F.abs(f"{name}_z").alias("by"), F.lit(name).alias("trait"))
            for name in FEATURES
        ]
    )
    is_invalid = ~F.coalesce(_is_scorable(), F.lit(False))
    cause = F.when(is_invalid, "unusable").when(
        F.col("score") > ANOMALY_THRESHOLD, max_deviation["trait"]
    )
    return scored.select(
        "symbol",
        "timestamp",
        *z_scores,
        "score",
        cause.isNotNull().alias("is_anomalous"),
        cause.alias("cause"),
    )


def _is_scorable() -> Column:
    return (
        is_positive(*PRICES)
        & is_nonnegative("volume")
        & (F.col("low") <= F.col("high"))
    )


def _feature_columns() -> dict[str, Column]:
    """Return log-scaled feature columns, with price moves in basis points.

    The log scale makes the features roughly normal and limits the effect of bad ticks.
    """
    return {
        "move": F.log1p(1e4 * F.abs(F.ln("close") - F.ln("open"))),
        "range": F.log1p(1e4 * (F.ln("high") - F.ln("low"))),
        "size": F.log1p("volume"),
    }


def _mahalanobis(
    x: Column, y: Column, z: Column, xy: Column, xz: Column, yz: Column
) -> Column:
    """Return the Mahalanobis distance given three z-scores and their pairwise correlations."""
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    square_terms = (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
    cross_terms = (
        (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
    )
    return F.sqrt(F.abs((square_terms + 2 * cross_terms) / determinant))
