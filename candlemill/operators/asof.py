"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import micros, micros_between
from candlemill.operators.series import Slicing, running_maxima


def as_of_join(
    probes: DataFrame, events: DataFrame, slicing: Slicing, tolerance: timedelta
) -> DataFrame:
    """Add an ``event`` struct to each probe row: its key's latest event at or before its time.

    Both sides use the slicing's order column as their timestamp, and events must be unique by key
    and time. ``event`` is null if there is no match within ``tolerance``. The sides are unioned
    into one series, so no probe row is ever paired with more than one event.
    """
    join_keys, time_col = slicing.keys, slicing.order
    event = F.struct(time_col, *events.drop(*join_keys, time_col).columns)
    packed_events = events.select(*join_keys, time_col, event.alias("_own"))
    combined = probes.unionByName(packed_events, allowMissingColumns=True)
    matched = running_maxima(combined, slicing, _latest="_own").filter(
        F.col("_own").isNull()
    )
    latest_event = F.col("_latest")
    within_tolerance = micros_between(latest_event[time_col], time_col) <= micros(
        tolerance
    )
    return matched.select(
        *probes.columns, F.when(within_tolerance, latest_event).alias("event")
    )
