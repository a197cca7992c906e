"""Window calculations on series that are too long for one task.

A window over a whole series sends all its rows to one task. To avoid that skew, each long series is
range-partitioned into slices at quantiles of the order column, so that no slice holds more than a
small fraction of the table. Windows run within slices, and only a few rows per slice are shuffled
to combine the results. The output matches a window over the whole series for any split points.

Keys and order values must not be null.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName, all_of
from candlemill.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

# A long series gets one slice per shuffle partition, and more if the table is large.
MIN_SLICES = 128
ROWS_PER_SLICE = 10_000_000


@dataclass(frozen=True)
class Slicing:
    """Defines how rows are grouped into series and range-partitioned into slices.

    ``order`` is a numeric or timestamp column and ``cuts`` are its ascending split points. Only
    series whose key hash is in ``long_series`` are split; None splits all of them.
    ``crowded`` lists the skewed order values, which have more rows than a slice should hold.
    ``repetitive`` is true if most rows are duplicates by keys and order value.
    """

    keys: tuple[str, ...]
    order: str
    cuts: tuple[float, ...]
    long_series: tuple[int, ...] | None = None
    crowded: tuple[float, ...] = ()
    repetitive: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_col: str,
        rows_per_slice: int = ROWS_PER_SLICE,
        count_repeats: bool = False,
    ) -> Self:
        """Find long series and balanced split points with a count and one quantile pass.

        The result is also valid for any subset of the rows, so compute it on the unfiltered input.
        With ``count_repeats``, the count also estimates whether the rows are ``repetitive``.
        """
        approx_distinct = F.approx_count_distinct(F.xxhash64(*keys, order_col))
        num_rows, num_distinct = rows.agg(
            F.count("*"), approx_distinct if count_repeats else F.count("*")
        ).first()
        num_slices = max(get_shuffle_partitions(rows.sparkSession), MIN_SLICES)
        num_slices = max(num_slices, num_rows // rows_per_slice)
        probabilities = [i / num_slices for i in range(1, num_slices)]
        projected = rows.select(F.col(order_col).cast("double"), F.hash(*keys)).toDF(
            "order", "hash"
        )
        splits, hashes = projected.approxQuantile(
            projected.columns, probabilities, 0.25 / num_slices
        )
        # A series larger than one or two slices spans several quantiles of the key hashes.
        long_series = tuple(
            int(value) for value, count in Counter(hashes).items() if count > 1
        )
        skewed_values = tuple(
            value for value, count in Counter(splits).items() if count > 1
        )
        distinct_splits = tuple(sorted(set(filter(math.isfinite, splits))))
        return cls(
            tuple(keys),
            order_col,
            distinct_splits,
            long_series,
            skewed_values,
            num_rows > 2 * num_distinct,
        )

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN]

    @property
    def cuts_nothing(self) -> bool:
        return self.long_series == ()

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, which is non-decreasing in the order value within a series.

        An existing column is left unchanged, so that Spark still knows the partitioning.
        """
        if SLICE_COLUMN in rows.columns:
            return rows
        splits = [-math.inf, *(self.cuts or [0.0]), math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_position", outputCol="_bucket"
        )
        bucketed = bucketizer.transform(
            rows.withColumn("_position", F.col(self.order).cast("double"))
        )
        slice_id = F.when(self._is_long(), F.col("_bucket").cast("int"))
        return bucketed.select(
            *rows.columns, F.coalesce(slice_id, F.lit(0)).alias(SLICE_COLUMN)
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice, so that all per-slice aggregations and windows share one shuffle.

        ``SLICE_COLUMN`` is added only if a series is split: grouping by a constant adds a sort.
        """
        if self.cuts_nothing:
            return rows.repartition(*self.keys)
        return self.apply(rows).repartition(*self.slice_keys)

    def thin_out(
        self, rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``deduplicate`` only where it is worth an extra shuffle.

        If most rows are duplicates, it applies to all rows. Otherwise it applies to a long series'
        rows at skewed order values, which cannot be split and would all land in one task.
        """
        if self.repetitive:
            return deduplicate(rows)
        if self.cuts_nothing or not self.crowded:
            return rows
        has_skewed_value = F.col(self.order).cast("double").isin(*self.crowded)
        is_hot_key = (self._is_long() & has_skewed_value).eqNullSafe(True)
        return rows.filter(~is_hot_key).unionByName(
            deduplicate(rows.filter(is_hot_key))
        )

    def within_slice(self) -> WindowSpec:
        """Return the ordered window over one slice of one series."""
        return Window.partitionBy(*self.slice_keys).orderBy(self.order)

    def across_slices(self) -> WindowSpec:
        """Return the ordered window over a series' slices, for a table with one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def earlier_slices(self) -> WindowSpec:
        return self.across_slices().rowsBetween(Window.unboundedPreceding, -1)

    def _is_long(self) -> Column:
        if self.long_series is None:
            return F.lit(True)
        return F.hash(*self.keys).isin(*self.long_series)


def running_sums(
    rows: DataFrame, slicing: Slicing, **values: ColumnOrName
) -> DataFrame:
    """Add each value's running sum over the series, including rows tied with the current one."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left + right, left, right)

    return _with_running_aggregates(rows, slicing, values, F.sum, null_safe_add)


def running_maxima(
    rows: DataFrame, slicing: Slicing, **values: ColumnOrName
) -> DataFrame:
    """Add each value's running max over the series, including rows tied with the current one."""
    return _with_running_aggregates(rows, slicing, values, F.max, F.greatest)


def _with_running_aggregates(
    rows: DataFrame,
    slicing: Slicing,
    values: Mapping[str, ColumnOrName],
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    sliced = slicing.apply(rows)
    local_aggs = sliced.withColumns(
        {
            name: aggregate(value).over(slicing.within_slice())
            for name, value in values.items()
        }
    )
    if slicing.cuts_nothing:
        # There are no preceding slices to combine. Drop null keys, as the join below would.
        keys_not_null = all_of(F.col(key).isNotNull() for key in slicing.slice_keys)
        return local_aggs.filter(keys_not_null).select(*rows.columns, *values)
    prefix_aggs = sliced.groupBy(slicing.slice_keys).agg(
        *[
            aggregate(aggregate(value))
            .over(slicing.earlier_slices())
            .alias(f"_before_{name}")
            for name, value in values.items()
        ]
    )
    totals = [
        combine(F.col(f"_before_{name}"), F.col(name)).alias(name) for name in values
    ]
    return local_aggs.join(prefix_aggs, slicing.slice_keys).select(
        *rows.columns, *totals
    )


def with_neighbours(
    rows: DataFrame, slicing: Slicing, value_col: str, radius: int, predicate: Column
) -> DataFrame:
    """Add ``nearby``: the values within ``radius`` rows either side, null-padded at series ends.

    Rows near a slice boundary have neighbours in other slices. A second window completes them,
    using only the ``2 * radius`` rows at both ends of each slice. Only rows matching ``predicate``
    are returned; most others are filtered out before that second shuffle.
    """
    window = slicing.within_slice()
    neighbours = F.array(
        *[
            F.lead(value_col, offset).over(window)
            for offset in range(-radius, radius + 1)
        ]
    )

    def is_near_boundary(distance: int) -> Column:
        before, after = (
            shift(slicing.order, distance).over(window) for shift in (F.lag, F.lead)
        )
        return before.isNull() | after.isNull()

    window_cols = {
        "nearby": neighbours,
        "_short": is_near_boundary(radius),
        "_edge": is_near_boundary(2 * radius),
    }
    flagged = slicing.apply(rows).withColumns(window_cols)
    regrouped = _regroup_boundary_rows(
        flagged.filter(F.col("_edge") | predicate), F.col("_edge")
    )
    completed = F.when(F.col("_short"), neighbours).otherwise(F.col("nearby"))
    return (
        regrouped.withColumn("nearby", completed)
        .filter(predicate)
        .select(*rows.columns, "nearby")
    )


def _regroup_boundary_rows(rows: DataFrame, is_boundary: Column) -> DataFrame:
    """Reassign each series' slice boundary rows to one dedicated slice."""
    return rows.withColumn(
        SLICE_COLUMN, F.when(is_boundary, -1).otherwise(F.col(SLICE_COLUMN))
    )


def find_runs(
    rows: DataFrame, slicing: Slicing, values: Sequence[str], min_length: int = 1
) -> DataFrame:
    """Find maximal runs of consecutive rows with null-safe equal values (gaps and islands).

    Returns the keys, the values, the order values ``run_first`` and ``run_last``, ``run_length``,
    and ``run_next`` (the start of the next run, null for the last). Order values must be unique
    within a series, except for duplicate rows, which count once.
    """
    partitioned = slicing.gather(rows.select(*slicing.keys, slicing.order, *values))
    single_row_runs = slicing.apply(partitioned).select(
        *slicing.slice_keys,
        *values,
        F.col(slicing.order).alias("run_first"),
        F.col(slicing.order).alias("run_last"),
        F.lit(1).alias("run_length"),
        F.lit(None).cast(rows.schema[slicing.order].dataType).alias("run_next"),
    )
    slice_runs = _merge_partial_runs(single_row_runs, slicing, values, min_length)
    merged = _merge_partial_runs(
        _regroup_boundary_rows(slice_runs, _is_boundary_run()),
        slicing,
        values,
        min_length,
    )
    return merged.filter(F.col("run_length") >= min_length).drop(SLICE_COLUMN, "_run")


def _is_boundary_run() -> Column:
    """Match a slice's first and last runs, the only ones that can extend into another slice."""
    return (F.col("_run") == 1) | F.col("run_next").isNull()


def _merge_partial_runs(
    partial_runs: DataFrame, slicing: Slicing, values: Sequence[str], min_length: int
) -> DataFrame:
    """Within a slice, merge each partial run into the previous one if equal and still open-ended.

    Partial runs with the same start and values are deduplicated. The values are part of the sort
    key so that duplicates are adjacent.
    """
    window = Window.partitionBy(*slicing.slice_keys).orderBy("run_first", *values)
    prev_is_open = F.lag(F.col("run_next").isNull(), default=False).over(window)
    equals_prev = all_of(
        F.col(name).eqNullSafe(F.lag(name).over(window)) for name in values
    )
    flag_cols = {
        "_starts": ~(prev_is_open & equals_prev),
        "_tied": F.col("run_first").eqNullSafe(F.lag("run_first").over(window)),
    }
    run_cols = {
        "run_next": F.coalesce("run_next", F.lead("run_first").over(window)),
        "_run": F.count_if("_starts").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "_alone": F.col("_starts") & F.lead("_starts", default=True).over(window),
    }
    is_candidate = _is_boundary_run() | (F.col("run_length") >= min_length)
    return (
        partial_runs.withColumns(flag_cols)
        .filter(F.col("_starts") | ~F.col("_tied"))
        .withColumns(run_cols)
        .filter(is_candidate | ~F.col("_alone"))
        .groupBy(*slicing.slice_keys, "_run", *values)
        .agg(
            F.min("run_first").alias("run_first"),
            F.max("run_last").alias("run_last"),
            F.sum("run_length").alias("run_length"),
            F.max_by("run_next", "run_first").alias("run_next"),
        )
        .filter(is_candidate)
    )


def compute_exact_medians(rows: DataFrame, slicing: Slicing) -> DataFrame:
    """Compute each series' ``median`` order value, averaging the middle two for an even count.

    Unlike the built-in ``median``, this never buffers all values of a long series in one task.
    """
    keys = list(slicing.keys)
    value_col = slicing.order
    value_counts = rows.groupBy(*keys, value_col).agg(F.count("*").alias("_ties"))
    series_sizes = rows.groupBy(keys).agg(F.count("*").alias("_size"))
    cumulative = running_sums(value_counts, slicing, _through="_ties").join(
        series_sizes, keys
    )
    num_below = F.col("_through") - F.col("_ties")
    num_above = F.col("_size") - F.col("_through")
    middle_values = cumulative.filter(
        2 * F.greatest(num_below, num_above) <= F.col("_size")
    )
    return middle_values.groupBy(keys).agg(F.avg(value_col).alias("median"))
