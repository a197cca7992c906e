"""Validation predicates and numeric helpers for prices and volumes.

Spark orders NaN above infinity, so ``price > 0`` alone accepts both. Every predicate here also
checks an upper bound. A measure is a column name or SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName, as_column

_INFINITY = "double('Infinity')"


def is_finite(measure: str) -> Column:
    return F.expr(f"abs({measure}) < {_INFINITY}")


def is_positive(*measures: str) -> Column:
    """Check whether all measures are finite and positive."""
    return F.expr(
        " AND ".join(f"{name} > 0 AND {name} < {_INFINITY}" for name in measures)
    )


def is_nonnegative(measure: str) -> Column:
    """Check whether the measure is finite and non-negative."""
    return F.expr(f"{measure} >= 0 AND {measure} < {_INFINITY}")


def finite_or_null(measure: str) -> Column:
    return F.expr(f"CASE WHEN abs({measure}) < {_INFINITY} THEN {measure} END")


def simple_return(start_price: ColumnOrName, end_price: ColumnOrName) -> Column:
    """Return the fractional price change, or null if ``start_price`` is zero."""
    return F.try_divide(as_column(end_price) - as_column(start_price), start_price)


def spread_of(value: ColumnOrName) -> Column:
    """Return the group's population standard deviation, exactly 0 for constant values.

    Merging partial aggregates across tasks can otherwise give a tiny nonzero result for constant
    input due to floating-point error.
    """
    return F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)
