"""Exact Pearson correlations between the return series of a category's symbols.

Any two symbols may be the most correlated, and each pair is compared on its own overlapping dates,
so no pair can be pruned up front. To avoid materializing pairs as rows, each category is hashed
into blocks of bounded size. Each pair of blocks (a tile) is correlated in one task with a few
matrix products, and the task emits only the top candidate peers or one edge per symbol.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.shipping import register_module_by_value
from candlemill.session import get_shuffle_partitions

register_module_by_value(__name__)

BLOCK_SIZE = 1024
DECIMALS = 6

# A variance below this fraction of the sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-5


@dataclass(frozen=True)
class _Tile:
    """A tile of the correlation matrix. ``rows`` and ``columns`` index the sorted ``symbols``."""

    category: str
    symbols: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    correlation: np.ndarray
    shared_days: np.ndarray

    def mirrored(self) -> "_Tile":
        matrices = self.correlation.T, self.shared_days.T
        return _Tile(self.category, self.symbols, self.columns, self.rows, *matrices)


def build_return_series(
    returns: DataFrame, value_col: str, *label_cols: str
) -> DataFrame:
    """Collect one row per symbol, with aligned arrays of epoch ``days`` and ``returns``.

    The input has one row per symbol and ``trade_date``, so the number of dates bounds array size.
    """
    point = F.struct(
        F.unix_date("trade_date").alias("days"), F.col(value_col).alias("returns")
    )
    series = returns.groupBy("symbol", *label_cols).agg(
        F.sort_array(F.collect_list(point)).alias("s")
    )
    return series.select("symbol", *label_cols, "s.days", "s.returns")


def find_top_correlated_peers(
    series: DataFrame, k: int, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each symbol's ``k`` most correlated peers in its category, breaking ties by name."""
    schema = "symbol string, category string, peer string, shared_days long, correlation double"
    candidates = _map_tiles(
        series, min_days, block_size, partial(_get_tile_top_peers, k=k), schema
    )
    window = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    ranked = candidates.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= k
    )
    peer_rank = F.col("place").cast("long").alias("peer_rank")
    return ranked.select(
        "symbol", "category", "peer", peer_rank, "shared_days", "correlation"
    )


def find_spanning_edges(
    series: DataFrame, threshold: float, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges spanning the connected components of pairs with correlation >= ``threshold``."""
    reduce_tile = partial(_get_tile_spanning_edges, threshold=threshold)
    return _map_tiles(
        series, min_days, block_size, reduce_tile, "symbol string, other string"
    )


def _map_tiles(
    series: DataFrame,
    min_days: int,
    block_size: int,
    reduce_tile: Callable[[_Tile], pd.DataFrame],
    schema: str,
) -> DataFrame:
    eligible = series.where(F.size("days") >= min_days)
    block_counts = eligible.groupBy("category").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    replicated = (
        eligible.join(block_counts, "category")
        .withColumn("block", F.pmod(F.xxhash64("symbol"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def process_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        return reduce_tile(_correlate_tile(pdf, min_days))

    # Tiles are small but CPU-heavy, so fix the partition count to stop AQE from coalescing them.
    tile_keys = ["category", "low", "high"]
    partitioned = replicated.repartition(
        get_shuffle_partitions(series.sparkSession), *tile_keys
    )
    return partitioned.groupBy(*tile_keys).applyInPandas(process_tile, schema)


def _correlate_tile(pdf: pd.DataFrame, min_days: int) -> _Tile:
    """Correlate one tile, with NaN for self-pairs, too few shared dates or a constant series."""
    pdf = pdf.sort_values("symbol")
    days, day_indices = np.unique(
        np.concatenate(pdf["days"].tolist()), return_inverse=True
    )
    returns = np.full((len(pdf), len(days)), np.nan)
    symbol_indices = np.repeat(np.arange(len(pdf)), pdf["days"].map(len))
    returns[symbol_indices, day_indices] = np.concatenate(pdf["returns"].tolist())
    rows = np.flatnonzero(pdf["block"] == pdf["low"])
    columns = np.flatnonzero(pdf["block"] == pdf["high"])

    with np.errstate(all="ignore"):
        correlation, shared_days = _pearson(returns[rows], returns[columns], min_days)
    correlation[rows[:, None] == columns] = np.nan
    symbols = pdf["symbol"].to_numpy()
    rounded = np.round(correlation, DECIMALS)
    return _Tile(pdf["category"].iloc[0], symbols, rows, columns, rounded, shared_days)


def _pearson(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Correlate all rows of two matrices over the columns where both are not NaN."""
    has_x, has_y = (1.0 - np.isnan(side) for side in (left, right))
    x, y = (
        np.where(np.isnan(side), 0.0, side - np.nanmedian(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    sq_dev_x = sum_sq_x - sum_x**2 / n
    sq_dev_y = sum_sq_y - sum_y**2 / n
    correlation = (x @ y.T - sum_x * sum_y / n) / (
        np.sqrt(sq_dev_x) * np.sqrt(sq_dev_y)
    )

    has_min_days = n >= min_days
    unstable = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    unstable &= has_min_days
    for row in np.flatnonzero(unstable.any(axis=1)):
        correlation[row, unstable[row]] = _stable_pearson(
            left[row], right[unstable[row]]
        )
    correlation[~(has_min_days & np.isfinite(correlation))] = np.nan
    return correlation, n.astype(np.int64)


def _stable_pearson(series: np.ndarray, peers: np.ndarray) -> np.ndarray:
    """Correlate after centering each pair on its shared dates: slower, but numerically stable.

    A constant series centers to exactly 0.
    """
    overlap = ~np.isnan(series) & ~np.isnan(peers)

    def center(values: np.ndarray) -> np.ndarray:
        values = np.where(overlap, values, np.nan)
        values -= np.nanmin(values, axis=1, keepdims=True)
        return np.where(
            overlap, values - np.nanmean(values, axis=1, keepdims=True), 0.0
        )

    x, y = center(series), center(peers)
    return (x * y).sum(axis=1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))


def _get_tile_top_peers(tile: _Tile, k: int) -> pd.DataFrame:
    views = (
        [tile] if np.array_equal(tile.rows, tile.columns) else [tile, tile.mirrored()]
    )
    return pd.concat([_get_top_k_per_row(view, k) for view in views])


def _get_top_k_per_row(tile: _Tile, k: int) -> pd.DataFrame:
    # The sort is stable and columns are in symbol order, so ties go to the peer that sorts first.
    top_k = np.argsort(-tile.correlation, axis=1, kind="stable")[:, :k]
    row, rank = np.nonzero(
        ~np.isnan(np.take_along_axis(tile.correlation, top_k, axis=1))
    )
    column = top_k[row, rank]
    return pd.DataFrame(
        {
            "symbol": tile.symbols[tile.rows[row]],
            "category": tile.category,
            "peer": tile.symbols[tile.columns[column]],
            "shared_days": tile.shared_days[row, column],
            "correlation": tile.correlation[row, column],
        }
    )


def _get_tile_spanning_edges(tile: _Tile, threshold: float) -> pd.DataFrame:
    """Link each symbol to the smallest one in its component within the tile, using union-find."""
    row, column = np.nonzero(tile.correlation >= threshold)
    src, dst = tile.rows[row], tile.columns[column]
    root = np.arange(len(tile.symbols))
    while (unmerged := root[src] != root[dst]).any():
        edge_roots = root[src[unmerged]], root[dst[unmerged]]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root != root[root]).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame(
        {"symbol": tile.symbols[children], "other": tile.symbols[root[children]]}
    )
