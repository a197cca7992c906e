"""Per-symbol GARCH(1,1) models and next-day risk forecasts.

Spark aggregates the bars to one return per step, so series length is bounded by the time range
regardless of bar density. Symbols are fitted in parallel, all by the same method, with a Student's
t likelihood. Its heavy tails make the parameters robust to bad ticks, while returns enter the
variance unclipped, so a real crash is never understated.
"""

from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial
from math import lgamma
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import (
    DAY,
    HOUR,
    bucket_start,
    micros,
    micros_between,
    utc_date,
)
from candlemill.operators.bars import get_period_closes
from candlemill.operators.shipping import register_module_by_value
from candlemill.operators.smoothing import solve_recurrence

register_module_by_value(__name__)

# Candidate degrees of freedom, from heavy-tailed to nearly Gaussian.
_DEGREES_OF_FREEDOM = (4, 6, 10, 40)
_SCALE_ITERATIONS = 20
_MAX_ALPHA_FRACTION = 0.995
_GRID_POINTS = 9
_GRID_REFINEMENTS = 5
_FIT_SCHEMA = (
    "symbol string, last_date date, returns long,"
    " omega double, alpha double, beta double, usual_volatility double, next_day_volatility double"
)


class Garch(NamedTuple):
    """``variance = omega + alpha * previous return ** 2 + beta * previous variance``."""

    alpha: float
    beta: float
    long_run_variance: float
    next_variance: float

    @property
    def omega(self) -> float:
        return self.long_run_variance * (1 - self.alpha - self.beta)

    def variance_over(self, steps: range) -> float:
        """Forecast the variance of the cumulative return over ``steps``; 0 is the next step."""
        decay = (self.alpha + self.beta) ** np.array(steps)
        excess_variance = self.next_variance - self.long_run_variance
        return float((self.long_run_variance + decay * excess_variance).sum())


def forecast_risk(
    bars: DataFrame, confidence: float = 0.99, step: timedelta = HOUR
) -> DataFrame:
    """Fit each symbol's returns per ``step`` and forecast risk for the day after ``last_date``.

    Volatilities are standard deviations of the daily log return. ``value_at_risk`` is the
    fractional loss that a position is not expected to exceed on that day, at the given confidence.
    ``returns`` is the sample size of the fit. ``status`` is ``fitted``, or ``no_returns`` with
    a null model for a symbol that has a valid close in fewer than two steps.
    """
    if DAY % step:
        raise ValueError("a day must be a whole number of steps")
    step_window = Window.partitionBy("symbol").orderBy("step")
    elapsed_steps = micros_between(F.lag("step").over(step_window), "step") / micros(
        step
    )
    # Rescale returns that span a gap to a one-step horizon.
    log_return = (F.ln("close") - F.ln(F.lag("close").over(step_window))) / F.sqrt(
        elapsed_steps
    )
    last_step_start = F.max("step")
    series = (
        get_period_closes(bars, bucket_start("timestamp", step).alias("step"))
        .withColumn("change", log_return)
        .dropna()
        .groupBy("symbol")
        .agg(
            utc_date(last_step_start).alias("last_date"),
            (
                F.pmod(F.unix_micros(last_step_start), F.lit(micros(DAY)))
                / micros(step)
            ).cast("int"),
            F.sort_array(F.collect_list(F.struct("step", "change")))["change"].alias(
                "changes"
            ),
        )
        .toDF("symbol", "last_date", "last_step", "changes")
    )
    forecasts = series.mapInPandas(
        partial(_fit_symbols, per_day=DAY // step), _FIT_SCHEMA
    )
    return_quantile = -NormalDist().inv_cdf(confidence) * F.col("next_day_volatility")
    result_cols = {
        "value_at_risk": 1 - F.exp(return_quantile),
        "status": F.when(F.isnull("returns"), "no_returns").otherwise("fitted"),
    }
    symbols = bars.select("symbol").distinct()
    return (
        symbols.join(forecasts, "symbol", "left")
        .withColumns(result_cols)
        .fillna({"returns": 0})
    )


def fit_garch(returns: np.ndarray) -> Garch:
    """Fit GARCH(1,1) by a coarse-to-fine grid search over ``beta`` and ``alpha / (1 - beta)``."""
    squared_returns = returns**2
    if not squared_returns.any():
        return Garch(0.0, 0.0, 0.0, 0.0)
    variance = _estimate_long_run_variance(squared_returns)
    normalized = squared_returns / variance
    shocks = np.concatenate([[0.0], normalized - 1])
    best_beta = best_fraction = radius = _MAX_ALPHA_FRACTION / 2
    for _ in range(_GRID_REFINEMENTS):
        betas, alpha_fractions = (
            np.linspace(
                max(centre - radius, 0),
                min(centre + radius, _MAX_ALPHA_FRACTION),
                _GRID_POINTS,
            )
            for centre in (best_beta, best_fraction)
        )
        decayed_shocks = solve_recurrence(
            betas[:, None], np.tile(shocks, (len(betas), 1))
        )
        alphas = np.outer(1 - betas, alpha_fractions)
        variance_paths = 1 + alphas[:, :, None] * decayed_shocks[:, None, :]
        deviance = np.min(
            [
                _student_t_deviance(normalized, variance_paths[..., :-1], dof)
                for dof in _DEGREES_OF_FREEDOM
            ],
            axis=0,
        )
        best_idx = np.unravel_index(deviance.argmin(), deviance.shape)
        best_beta, best_fraction, radius = (
            betas[best_idx[0]],
            alpha_fractions[best_idx[1]],
            radius / 3,
        )
    return Garch(
        float(alphas[best_idx]),
        float(best_beta),
        variance,
        variance * variance_paths[best_idx][-1],
    )


def _student_t_deviance(
    squared_returns: np.ndarray, variances: np.ndarray | float, dof: int
) -> np.ndarray:
    """Return twice the Student's t negative log-likelihood, up to an additive constant."""
    scaled_variances = variances * (dof - 2)
    log_normalizer = 2 * (lgamma(dof / 2) - lgamma((dof + 1) / 2))
    return (
        log_normalizer
        + np.log(scaled_variances)
        + (dof + 1) * np.log1p(squared_returns / scaled_variances)
    ).sum(axis=-1)


def _estimate_long_run_variance(squared_returns: np.ndarray) -> float:
    """Estimate the variance of the best-fitting t distribution by iterative reweighting."""
    fits = []
    for dof in _DEGREES_OF_FREEDOM:
        scale = squared_returns.mean()
        for _ in range(_SCALE_ITERATIONS):
            scale = np.mean(
                squared_returns * (dof + 1) / (dof + squared_returns / scale)
            )
        variance = float(scale * dof / (dof - 2))
        fits.append((_student_t_deviance(squared_returns, variance, dof), variance))
    return min(fits)[1]


def _fit_symbols(
    batches: Iterator[pd.DataFrame], per_day: int
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            [_fit_symbol(*row, per_day) for row in batch.itertuples(index=False)]
        )


def _fit_symbol(
    symbol: str, last_date: date, last_step: int, returns: np.ndarray, per_day: int
) -> dict:
    model = fit_garch(returns)
    remaining_steps = per_day - 1 - last_step
    return {
        "symbol": symbol,
        "last_date": last_date,
        "returns": len(returns),
        "omega": model.omega,
        "alpha": model.alpha,
        "beta": model.beta,
        "usual_volatility": np.sqrt(per_day * model.long_run_variance),
        "next_day_volatility": np.sqrt(
            model.variance_over(range(remaining_steps, remaining_steps + per_day))
        ),
    }
