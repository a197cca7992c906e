"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true for the row, or null if none is.

    Names must not contain spaces. They are concatenated and split because Spark's array filter
    functions do not support codegen.
    """
    joined_names = F.concat_ws(
        " ", *[F.when(cond, name) for name, cond in conditions.items()]
    )
    return F.split(F.nullif(joined_names, F.lit("")), " ")
