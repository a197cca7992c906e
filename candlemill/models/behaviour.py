"""Cluster symbols by volatility, trading frequency and trade size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.measures import is_nonnegative, is_positive, spread_of
from candlemill.functions.times import utc_date
from candlemill.operators.bars import current_bars
from candlemill.operators.days import with_gross_return
from candlemill.sources.scratch import materialize

FEATURES = ("movement", "activity", "trade_size")

# Acceptance criteria for a clustering: the maximum fraction of variance left unexplained, and
# the minimum fraction of symbols that are closest to their own cluster's centroid.
MAX_RESIDUE = 0.5
MIN_STABLE_FRACTION = 0.95


def compute_behaviour_features(bars: DataFrame, min_returns: int = 10) -> DataFrame:
    """Return log-scaled median absolute daily return, bars per day and mean volume per symbol."""
    daily_stats = (
        current_bars(bars)
        .filter(is_positive("close") & is_nonnegative("volume"))
        .groupBy("symbol", utc_date("timestamp").alias("trade_date"))
        .agg(
            F.max_by("close", "timestamp").alias("close"),
            F.count("*").alias("bars"),
            F.sum("volume").alias("volume"),
        )
    )
    features = (
        with_gross_return(daily_stats)
        .groupBy("symbol")
        .agg(
            F.count("growth").alias("returns"),
            F.ln(0.0001 + F.median(F.abs(F.col("growth") - 1))).alias("movement"),
            F.ln(F.avg("bars")).alias("activity"),
            F.log1p(F.sum("volume") / F.sum("bars")).alias("trade_size"),
        )
    )
    return features.filter(F.col("returns") >= min_returns).drop("returns")


def cluster_by_behaviour(
    bars: DataFrame, num_clusters: int = 5, attempts: int = 50
) -> DataFrame:
    """Return the features with a ``cluster_id`` from k-means on their standardized values.

    K-means can converge to a poor local optimum, so it is restarted with a new seed until no
    cluster is empty and the acceptance criteria are met. Raises ``RuntimeError`` if all
    ``attempts`` fail.
    """
    features = materialize(compute_behaviour_features(bars))
    stats = features.agg(
        F.count("*").alias("symbols"),
        F.count_distinct(*FEATURES).alias("points"),
        F.array(*map(F.avg, FEATURES)).alias("means"),
        F.array(*map(spread_of, FEATURES)).alias("spreads"),
    ).first()
    num_clusters = min(num_clusters, stats.points)
    if num_clusters < 2:
        return features.withColumn("cluster_id", F.lit(0))

    standardized = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, stats.means, stats.spreads)
        if stddev > 0
    ]
    points = features.withColumn("point", F.array(*standardized))
    points = points.withColumn("features", array_to_vector("point"))
    for seed in range(attempts):
        k_means = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=100, tol=5e-3
        )
        predictions = (
            k_means.setPredictionCol("cluster_id").fit(points).transform(points)
        )
        if _is_acceptable_clustering(predictions, num_clusters, len(standardized)):
            return predictions.drop("point", "features")
    raise RuntimeError(
        f"k-means found no good {num_clusters} groups in {attempts} attempts"
    )


def _is_acceptable_clustering(
    predictions: DataFrame, num_clusters: int, dimensions: int
) -> bool:
    coords = [F.col("point")[axis] for axis in range(dimensions)]
    centroids = sorted(
        predictions.groupBy("cluster_id").agg(*map(F.avg, coords)).collect()
    )
    if len(centroids) < num_clusters:
        return False
    sq_distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(coords, centroid[1:]))
            for centroid in centroids
        )
    )
    assigned_sq_distance = sq_distances[F.col("cluster_id")]
    is_stable = (assigned_sq_distance == F.array_min(sq_distances)).cast("double")
    residual_variance, stable_fraction = predictions.agg(
        F.avg(assigned_sq_distance) / dimensions, F.avg(is_stable)
    ).first()
    return residual_variance <= MAX_RESIDUE and stable_fraction >= MIN_STABLE_FRACTION
