"""Extract the leading common factors of daily returns with PCA across symbols.

The symbol covariance matrix grows quadratically with the number of symbols. The date-by-date Gram
matrix has the same leading eigenvalues, and its size depends only on the number of dates. That
smaller matrix is summed across partitions and decomposed on the driver, then each partition
projects its symbols onto the eigenvectors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.correlation import build_return_series
from candlemill.operators.days import get_daily_closes, with_gross_return
from candlemill.operators.shipping import register_module_by_value
from candlemill.session import create_empty_df
from candlemill.sources.scratch import materialize

register_module_by_value(__name__)

_LOADING_SCHEMA = "symbol string, factor int, loading double, explained_share double"

# Components with a lower explained variance ratio are treated as floating-point noise.
_MIN_EXPLAINED_VARIANCE_RATIO = 1e-12


def compute_factor_loadings(
    bars: DataFrame, num_factors: int = 3, min_returns: int = 20
) -> DataFrame:
    """Return each symbol's ``loading`` on the leading components of standardized daily log returns.

    Missing returns are imputed with the symbol's mean. Each factor's loadings have unit norm and
    a non-negative sum.
    """
    log_returns = (
        with_gross_return(get_daily_closes(bars))
        .withColumn("change", F.ln("growth"))
        .dropna()
    )
    has_variance = F.array_min("returns") < F.array_max("returns")
    series = materialize(
        build_return_series(log_returns, "change").where(
            (F.size("returns") >= min_returns) & has_variance
        )
    )
    days = np.sort(
        [day for (day,) in series.select(F.explode("days")).distinct().collect()]
    )
    if not len(days):
        return create_empty_df(bars.sparkSession, _LOADING_SCHEMA)

    moments = _compute_moment_matrix(series, days)
    gram_matrix = moments[:-1, :-1]
    day_sums = moments[-1, :-1]
    num_symbols = round(moments[-1, -1])
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(gram_matrix)
    )
    variance_ratios = eigenvalues[: min(num_factors, num_symbols)].clip(
        min=0
    ) / np.trace(gram_matrix)
    rank = int((variance_ratios > _MIN_EXPLAINED_VARIANCE_RATIO).sum())
    weights = eigenvectors[:, :rank] / np.sqrt(eigenvalues[:rank])
    weights *= np.where(day_sums @ weights < 0, -1, 1)

    null_space_loadings = _compute_null_space_loadings(
        series, days, weights, len(variance_ratios)
    )
    project = partial(
        _project_onto_factors,
        days=days,
        weights=weights,
        fillers=null_space_loadings,
        shares=variance_ratios,
    )
    return series.mapInPandas(project, _LOADING_SCHEMA)


def _standardize_returns(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Return a symbol-by-date matrix of standardized returns, with zeros for missing dates."""
    values = np.full((len(series), len(days)), np.nan)
    row_indices = np.repeat(np.arange(len(series)), series["days"].map(len))
    col_indices = np.searchsorted(days, np.concatenate(series["days"].tolist()))
    values[row_indices, col_indices] = np.concatenate(series["returns"].tolist())
    values -= np.nanmean(values, axis=1, keepdims=True)
    return np.nan_to_num(values / np.nanstd(values, axis=1, keepdims=True))


def _compute_moment_matrix(series: DataFrame, days: np.ndarray) -> np.ndarray:
    """Return the date-by-date Gram matrix, augmented with per-date sums and the symbol count."""

    def compute_partial_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(days) + 1, len(days) + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_standardize_returns(batch, days), np.ones(len(batch))]
            )
            total += augmented.T @ augmented
        yield pd.DataFrame({"row_no": range(len(total)), "sums": list(total)})

    rows = (
        series.mapInPandas(compute_partial_moments, "row_no int, sums array<double>")
        .groupBy("row_no")
        .agg(Summarizer.sum(array_to_vector(F.col("sums"))))
    )
    return np.array([sums.toArray() for _, sums in sorted(rows.collect())])


def _compute_null_space_loadings(
    series: DataFrame, days: np.ndarray, weights: np.ndarray, num_factors: int
) -> pd.DataFrame:
    """Return loadings, indexed by symbol, for the factors beyond the rank of the return matrix.

    Any orthonormal null space vectors are valid, so they are built from only the first
    ``num_factors`` symbols.
    """
    rank = weights.shape[1]
    if rank == num_factors:
        return pd.DataFrame()
    sample = pd.DataFrame(
        series.orderBy("symbol").take(num_factors), columns=series.columns
    )
    basis, _ = np.linalg.qr(
        _standardize_returns(sample, days) @ weights, mode="complete"
    )
    null_basis = basis[:, rank:]
    return pd.DataFrame(
        null_basis * np.where(null_basis.sum(axis=0) < 0, -1, 1), index=sample["symbol"]
    )


def _project_onto_factors(
    batches: Iterator[pd.DataFrame],
    days: np.ndarray,
    weights: np.ndarray,
    fillers: pd.DataFrame,
    shares: np.ndarray,
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        null_space_loadings = fillers.reindex(batch["symbol"], fill_value=0.0).to_numpy(
            dtype=float
        )
        loadings = np.hstack(
            [_standardize_returns(batch, days) @ weights, null_space_loadings]
        )
        for index, variance_ratio in enumerate(shares):
            yield batch[["symbol"]].assign(
                factor=index + 1,
                loading=loadings[:, index],
                explained_share=variance_ratio,
            )
