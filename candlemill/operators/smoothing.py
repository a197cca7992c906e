"""Exponential smoothing, where each value depends on the previous result.

Spark window functions cannot reference their own output, so the recurrence is solved with NumPy,
one Arrow batch at a time. Spark handles sorting, slicing and combining the slices.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import all_of
from candlemill.operators.series import SLICE_COLUMN, Slicing
from candlemill.operators.shipping import register_module_by_value
from candlemill.schemas import DOUBLE, extend_schema

register_module_by_value(__name__)


class Recurrence(NamedTuple):
    """``result = decay * previous result + inflow``. Both terms must be finite and not null."""

    decay: Column
    inflow: Column


def solve_recurrence(
    decay: np.ndarray, inflow: np.ndarray, initial: float = 0.0
) -> np.ndarray:
    """Solve a linear recurrence along the last axis with a recursive-doubling prefix scan."""
    weight = np.array(np.broadcast_to(decay, inflow.shape), dtype=float)
    level = np.array(inflow, dtype=float)
    stride = 1
    while stride < level.shape[-1]:
        level[..., stride:] += weight[..., stride:] * level[..., :-stride]
        weight[..., stride:] = weight[..., stride:] * weight[..., :-stride]
        stride *= 2
    return level + weight * initial


def with_recurrences(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    recurrences: Mapping[str, Recurrence],
) -> DataFrame:
    """Add a result column for each recurrence, with an initial state of 0 in every group.

    Each group is streamed through one task in constant memory, so group size should be bounded.
    """
    is_first_row = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(order_col)) == 1
    )
    terms = {}
    for name, (decay, inflow) in recurrences.items():
        terms[f"_decay_{name}"] = F.when(is_first_row, 0.0).otherwise(decay)
        terms[f"_inflow_{name}"] = inflow
    input_cols = df.columns
    result_cols = list(recurrences)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = dict.fromkeys(result_cols, 0.0)
        for batch in filter(len, batches):
            result = batch.select(input_cols)
            for name in result_cols:
                decay = batch[f"_decay_{name}"]
                inflow = batch[f"_inflow_{name}"]
                levels = solve_recurrence(
                    decay.to_numpy(), inflow.to_numpy(), state[name]
                )
                state[name] = levels[-1]
                result = result.append_column(name, pa.array(levels))
            yield result

    result_schema = extend_schema(df.schema, **dict.fromkeys(result_cols, DOUBLE))
    sorted_df = df.withColumns(terms).sortWithinPartitions(*group_cols, order_col)
    return sorted_df.mapInArrow(solve_partition, result_schema)


def with_exponential_averages(
    df: DataFrame, slicing: Slicing, value_col: str, alphas: Mapping[str, float]
) -> DataFrame:
    """Add an exponential moving average per smoothing factor, seeded with the series' first value.

    The series may be of any length. A slice of ``n`` rows maps its initial average to
    ``(1 - alpha) ** n * average + weighted_sum``. Solving that recurrence across slices gives
    the initial average of each slice.
    """
    keys = slicing.keys
    slice_keys = slicing.slice_keys
    # The join below implies this filter on one side. Applying it to both lets them share a shuffle.
    sliced = slicing.apply(df.filter(all_of(F.col(key).isNotNull() for key in keys)))

    rows_from_end = (
        F.row_number().over(
            Window.partitionBy(*slice_keys).orderBy(F.desc(slicing.order))
        )
        - 1
    )
    weighted_sums = [
        F.sum(alpha * F.pow(1 - alpha, "_age") * F.col(value_col)).alias(
            f"_gain_{name}"
        )
        for name, alpha in alphas.items()
    ]
    slice_summaries = (
        sliced.withColumn("_age", rows_from_end)
        .groupBy(*slice_keys)
        .agg(
            F.count("*").alias("_rows"),
            F.max_by(value_col, "_age").alias("_first"),
            *weighted_sums,
        )
    )

    window = slicing.across_slices()
    seed_recurrences = {
        f"_entry_{name}": Recurrence(
            F.pow(1 - alpha, F.lag("_rows", default=0).over(window)),
            F.coalesce(F.lag(f"_gain_{name}").over(window), "_first"),
        )
        for name, alpha in alphas.items()
    }
    seeds = with_recurrences(
        slice_summaries, keys, SLICE_COLUMN, seed_recurrences
    ).select(*slice_keys, *seed_recurrences)

    is_first_row = F.row_number().over(slicing.within_slice()) == 1
    ema_recurrences = {
        name: Recurrence(
            F.lit(1 - alpha),
            alpha * F.col(value_col)
            + F.when(is_first_row, (1 - alpha) * F.col(f"_entry_{name}")).otherwise(
                0.0
            ),
        )
        for name, alpha in alphas.items()
    }
    smoothed = with_recurrences(
        sliced.join(seeds, slice_keys), slice_keys, slicing.order, ema_recurrences
    )
    return smoothed.select(*df.columns, *alphas)
