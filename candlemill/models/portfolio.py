"""Long-only minimum-variance portfolios per category, based on daily returns.

Covariances are shrunk by half, so the covariance matrix is diagonal plus low-rank, with rank at
most the number of dates. It is never materialized. The dual variable ``y`` has one entry per date:

    minimise  |y|^2 + sum over symbols of s^2,  s = max(0, 1 / volatility - direction . y)

where ``direction`` is the symbol's demeaned returns normalized to unit length and ``s`` is its
scaled weight: weights are proportional to ``s / volatility``. Newton's method converges in a few
iterations; in each, Spark aggregates one dates-by-dates matrix per category. Any ``y`` gives a
lower bound on the minimum variance, so the duality gap certifies the result.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.measures import is_positive
from candlemill.operators.shipping import register_module_by_value
from candlemill.sources.scratch import materialize

register_module_by_value(__name__)

MAX_ITERATIONS = 500
# Armijo condition: backtrack unless a step achieves this fraction of its predicted decrease.
MIN_IMPROVEMENT = 1e-4


@dataclass(frozen=True)
class _Estimate:
    """A dual point and the Gram matrix of ``_iter_batch_terms`` for positive-weight symbols."""

    point: np.ndarray
    products: np.ndarray

    @property
    def exposure(self) -> np.ndarray:
        return self.products[:-2, -2]

    @property
    def total_weight(self) -> float:
        return float(self.products[-2, -1])

    @property
    def objective(self) -> float:
        return float(self.point @ self.point + self.products[-2, -2])

    @property
    def volatility(self) -> float:
        unnormalized_vol = np.sqrt(
            (self.exposure @ self.exposure + self.products[-2, -2]) / 2
        )
        return (
            float(unnormalized_vol / self.total_weight) if self.total_weight else np.inf
        )

    def is_within(self, tolerance: float) -> bool:
        return self.volatility * np.sqrt(2 * self.objective) <= 1 + tolerance

    def improves_on(self, other: "_Estimate") -> bool:
        predicted_decrease = (
            2 * (other.exposure - other.point) @ (self.point - other.point)
        )
        return self.objective <= other.objective - MIN_IMPROVEMENT * predicted_decrease

    def newton_point(self) -> np.ndarray:
        hessian = np.eye(len(self.point)) + self.products[:-2, :-2]
        return self.point + np.linalg.solve(hessian, self.exposure - self.point)


def compute_minimum_variance_weights(
    returns: DataFrame, min_days: int = 20, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the ``weight`` of each symbol with at least ``min_days`` returns, not all equal.

    ``returns`` has a ``change`` per ``symbol`` and ``trade_date``, and the symbol's ``category``.
    ``portfolio_vol`` is within a relative ``tolerance`` of the minimum. A symbol whose variance
    overflows has weight 0; if this applies to a whole category, its weights are null.
    """
    symbols = materialize(_compute_deviations(returns, min_days))
    series = symbols.filter(is_positive("variance"))
    dates = series.select("category", F.explode("dates").alias("date")).groupBy(
        "category"
    )
    dates = dates.agg(F.sort_array(F.collect_set("date")))
    calendars = {category: np.array(days) for category, days in dates.collect()}
    solutions = _optimize_weights(series, calendars, tolerance)
    dual_points = {category: best.point for category, best in solutions.items()}

    def compute_raw_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows, terms in _iter_batch_terms(batches, calendars, dual_points):
            yield pa.record_batch(
                {"symbol": rows["symbol"], "share": terms[:, -2] * terms[:, -1]}
            )

    totals = returns.sparkSession.createDataFrame(
        [
            (category, best.total_weight, best.volatility)
            for category, best in solutions.items()
        ],
        "category string, total double, portfolio_vol double",
    )
    weight = (F.coalesce("share", F.lit(0.0)) / F.col("total")).alias("weight")
    return (
        symbols.join(
            series.mapInArrow(compute_raw_weights, "symbol string, share double"),
            "symbol",
            "left",
        )
        .join(totals, "category", "left")
        .select("symbol", "category", "days", "variance", weight, "portfolio_vol")
    )


def _compute_deviations(returns: DataFrame, min_days: int) -> DataFrame:
    """Collect demeaned returns into one row per symbol. Array size is bounded by the date count."""
    demeaned = F.col("change") - F.avg("change").over(Window.partitionBy("symbol"))
    observation = F.struct(F.unix_date("trade_date").alias("date"), "deviation")
    return (
        returns.withColumn("deviation", demeaned)
        .groupBy("symbol", "category")
        .agg(
            F.count("*").alias("days"),
            F.avg(F.col("deviation") * F.col("deviation")).alias("variance"),
            (F.min("change") < F.max("change")).alias("varies"),
            F.collect_list(observation).alias("series"),
        )
        .filter(F.col("varies") & (F.col("days") >= min_days))
        .withColumns(
            {"dates": F.col("series.date"), "deviations": F.col("series.deviation")}
        )
        .drop("varies", "series")
    )


def _optimize_weights(
    series: DataFrame, calendars: Mapping[str, np.ndarray], tolerance: float
) -> dict[str, _Estimate]:
    """Take damped Newton steps for all categories at once, until each is within the tolerance."""
    dual_points = {
        category: np.zeros(len(dates)) for category, dates in calendars.items()
    }
    best: dict[str, _Estimate] = {}
    for _ in range(MAX_ITERATIONS):
        if not dual_points:
            return best
        for category, candidate in _compute_estimates(
            series, calendars, dual_points
        ).items():
            if candidate.is_within(tolerance):
                best[category] = candidate
                del dual_points[category]
            elif category not in best or candidate.improves_on(best[category]):
                best[category], dual_points[category] = (
                    candidate,
                    candidate.newton_point(),
                )
            else:
                dual_points[category] = (best[category].point + candidate.point) / 2
    raise RuntimeError(
        f"no mix within the tolerance was found for {', '.join(sorted(dual_points))}"
    )


def _compute_estimates(
    series: DataFrame,
    calendars: Mapping[str, np.ndarray],
    dual_points: Mapping[str, np.ndarray],
) -> dict[str, _Estimate]:
    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = {}
        for category, _, terms in _iter_batch_terms(batches, calendars, dual_points):
            active_terms = terms[terms[:, -2] > 0]
            partial_sums[category] = (
                partial_sums.get(category, 0) + active_terms.T @ active_terms
            )
        for category, products in partial_sums.items():
            yield pa.record_batch(
                {"category": [category], "products": [products.ravel()]}
            )

    cells = (
        series.mapInArrow(
            compute_gram_matrices, "category string, products array<double>"
        )
        .select("category", F.posexplode("products").alias("cell", "product"))
        .groupBy("category", "cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    estimates = {}
    for category, point in dual_points.items():
        products = cells.filter(pc.equal(cells["category"], category))[
            "product"
        ].to_numpy()
        estimates[category] = _Estimate(point, products.reshape(len(point) + 2, -1))
    return estimates


def _iter_batch_terms(
    batches: Iterator[pa.RecordBatch],
    calendars: Mapping[str, np.ndarray],
    dual_points: Mapping[str, np.ndarray],
) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray]]:
    """Yield ``(category, rows, terms)`` for each batch and category.

    ``terms`` holds each symbol's direction, scaled weight and inverse volatility.
    """
    for batch in batches:
        for category, point in dual_points.items():
            rows = batch.filter(pc.equal(batch["category"], category))
            if not rows.num_rows:
                continue
            day_counts = rows["days"].to_numpy()
            inverse_vol = rows["variance"].to_numpy() ** -0.5
            row_idx = np.repeat(np.arange(rows.num_rows), day_counts)
            date_idx = np.searchsorted(
                calendars[category], rows["dates"].flatten().to_numpy()
            )
            directions = np.zeros((rows.num_rows, len(point)))
            directions[row_idx, date_idx] = rows["deviations"].flatten().to_numpy()
            directions *= (inverse_vol / np.sqrt(day_counts))[:, None]
            scaled_weights = np.maximum(inverse_vol - directions @ point, 0)
            yield category, rows, np.column_stack(
                [directions, scaled_weights, inverse_vol]
            )
