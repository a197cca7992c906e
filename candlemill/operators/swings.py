"""Zigzag indicator: peaks and troughs of a price series, confirmed by a reversal of a given size.

The scan starts in an uptrend, with the first bar as its extreme. In an uptrend, a higher close
becomes the extreme, and a close below ``extreme * fall`` confirms it as a peak and starts a
downtrend. A downtrend is symmetric, using ``rise``.

The scan is sequential, but its state resets at known points. A slice's *anchor* is its first bar
that is a full reversal above the slice's running minimum close. Regardless of earlier state, the
scan is then in an uptrend with that bar as its extreme, as if the series began there. The segments
between anchors can therefore be scanned independently. Before its anchor, a slice keeps only the
bars that could change the scan state.

A slice is *quiet* if no close confirms an earlier low of that slice, as in a steadily falling
series. Four bars determine which extremes it confirms and its final scan state: the first, the
lowest, and the highest before and after the lowest. Only those are scanned. The exact bar that
confirms an extreme is looked up afterwards, independently per slice.

This assumes that the fall is the larger of the two thresholds. Otherwise the logic is inverted: an
anchor is a full reversal below the running maximum close, and leaves the scan in a downtrend.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import any_of
from candlemill.operators.series import SLICE_COLUMN, Slicing, running_sums
from candlemill.operators.shipping import register_module_by_value
from candlemill.sources.scratch import materialize

register_module_by_value(__name__)

_FIRST_SEGMENT = -1
_INITIAL_SEARCH_WINDOW = 64
_SWING_SCHEMA = "symbol string, kind string, at long, close double, confirmed_at long, quiet_slice int"


def find_swing_points(
    closes: DataFrame, slicing: Slicing, fall: float, rise: float
) -> DataFrame:
    """Find confirmed peaks and troughs.

    Closes must be positive, unique per symbol and timestamp, and sliced on those columns.
    """
    if not 0 < fall < 1 < rise:
        raise ValueError("expected 0 < fall < 1 < rise")
    bars = _filter_candidate_bars(closes, slicing, fall, rise)
    segments = _stretches(bars.filter("is_walked"), slicing)
    raw_swings = (
        segments.repartition("symbol", "stretch")
        .sortWithinPartitions("symbol", "stretch", "at")
        .mapInArrow(partial(_scan_swings, fall=fall, rise=rise), _SWING_SCHEMA)
    )
    swings = materialize(
        _with_first_confirmations(raw_swings, bars, fall, rise).select(
            "symbol",
            "kind",
            F.timestamp_micros("at").alias("timestamp"),
            "close",
            F.timestamp_micros("confirmed_at").alias("confirmed_at"),
        )
    )
    numbered = running_sums(swings, slicing, swing_no=F.lit(1))
    return numbered.select(
        "symbol", "swing_no", "kind", "timestamp", "close", "confirmed_at"
    )


def _anchors_rise(fall: float, rise: float) -> bool:
    return fall * rise <= 1


def _filter_candidate_bars(
    closes: DataFrame, slicing: Slicing, fall: float, rise: float
) -> DataFrame:
    """Keep the bars the scan needs, setting the ``anchor`` timestamp from each slice's anchor on.

    Until a bar is high enough for a return to the low to confirm it, a bar is a candidate only if
    it is a new low or the highest since the last low.
    """
    price, running_low = F.col("close"), F.col("low")
    if not _anchors_rise(fall, rise):
        price, fall, rise = -price, rise, fall
    running_window = slicing.within_slice()
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    # A bar that high also confirms the low, except for rounding when the two thresholds are equal.
    breakout = F.struct("timestamp", (price > running_low * rise).alias("confirms_low"))
    extreme_key = F.struct((-running_low).alias("depth"), price.alias("height"))
    window_cols = {
        "lift": F.min(F.when(running_low < price * fall, breakout)).over(
            running_window
        ),
        "is_record": F.coalesce(
            extreme_key > F.max(extreme_key).over(preceding_window), F.lit(True)
        ),
    }
    slice_window = Window.partitionBy(*slicing.slice_keys)
    ts_micros = F.unix_micros("timestamp")
    is_quiet = ~F.bool_or(
        F.col("lift").isNotNull() | (price > running_low * rise)
    ).over(slice_window)
    reached_min = running_low == F.col("bottom")

    def is_top_ranked(condition: Column, score: Column) -> Column:
        sort_key = F.struct(score.alias("rank"), (-ts_micros).alias("earliness"))
        return sort_key.eqNullSafe(
            F.max(F.when(condition, sort_key)).over(slice_window)
        )

    sides = (reached_min, ~reached_min)
    scores = (price, F.lit(0))
    is_key_bar = any_of(
        is_top_ranked(side, score) for side in sides for score in scores
    )
    return (
        slicing.apply(closes)
        .withColumn("low", F.min(price).over(running_window))
        .withColumns(window_cols)
        .filter(F.col("lift").isNotNull() | F.col("is_record"))
        .withColumn(
            "anchor", F.when(F.col("lift.confirms_low"), F.col("lift.timestamp"))
        )
        .withColumn("bottom", F.min(price).over(slice_window))
        .withColumn("quiet_slice", F.when(is_quiet, F.col(SLICE_COLUMN)))
        .withColumn("is_walked", F.isnull("quiet_slice") | is_key_bar)
    )


def _stretches(bars: DataFrame, slicing: Slicing) -> DataFrame:
    """Assign each bar to a segment, identified by the slice of the most recent anchor.

    An anchor is also emitted as the last bar of the previous segment.
    """
    anchored_slice = F.when(F.max("anchor").isNotNull(), F.col(SLICE_COLUMN))
    last_anchored = F.max(anchored_slice).over(slicing.earlier_slices())
    initial_segment = F.coalesce(last_anchored, F.lit(_FIRST_SEGMENT))
    slice_segments = bars.groupBy("symbol", SLICE_COLUMN).agg(
        initial_segment.alias("entering")
    )
    segment_ids = (
        F.when(F.col("anchor").isNull(), F.array("entering"))
        .when(F.col("anchor") == F.col("timestamp"), F.array("entering", SLICE_COLUMN))
        .otherwise(F.array(SLICE_COLUMN))
    )
    return bars.join(slice_segments, ["symbol", SLICE_COLUMN]).select(
        "symbol",
        F.explode(segment_ids).alias("stretch"),
        F.unix_micros("timestamp").alias("at"),
        "close",
        "quiet_slice",
    )


def _with_first_confirmations(
    swings: DataFrame, bars: DataFrame, fall: float, rise: float
) -> DataFrame:
    """Set ``confirmed_at`` in quiet slices to the first bar that crosses the reversal threshold."""
    swings = materialize(swings)
    price, close = F.col("price"), F.col("close")
    is_reversal = F.when(F.col("kind") == "peak", price < close * fall).otherwise(
        price > close * rise
    )
    candidates = bars.select(
        "symbol",
        "quiet_slice",
        F.unix_micros("timestamp").alias("then"),
        close.alias("price"),
    )
    first_confirmations = (
        candidates.join(swings, ["symbol", "quiet_slice"])
        .filter(is_reversal & (F.col("then") > F.col("at")))
        .groupBy("symbol", "at")
        .agg(F.min("then").alias("first"))
    )
    joined = swings.join(first_confirmations, ["symbol", "at"], "left")
    return joined.withColumn("confirmed_at", F.coalesce("first", "confirmed_at"))


def _scan_swings(
    batches: Iterator[pa.RecordBatch], fall: float, rise: float
) -> Iterator[pa.RecordBatch]:
    """Scan sorted segments for swings, keeping only the current trend and extreme as state."""
    current_segment = None
    rising = True
    extreme = 0.0
    extreme_at = 0
    for batch in batches:
        symbols = batch["symbol"]
        segment_ids, timestamps, closes = (
            batch[name].to_numpy() for name in ("stretch", "at", "close")
        )
        is_boundary = np.asarray(pc.not_equal(symbols[1:], symbols[:-1])) | (
            np.diff(segment_ids) != 0
        )
        bounds = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        swings = []
        for row, end in zip(bounds, bounds[1:]):
            if (segment := (symbols[row].as_py(), segment_ids[row])) != current_segment:
                current_segment = segment
                extreme = closes[row]
                extreme_at = timestamps[row]
                rising = segment_ids[row] == _FIRST_SEGMENT or _anchors_rise(fall, rise)
            while row < end:
                extreme_offset, reversal_offset = _find_next_reversal(
                    closes[row:end], extreme, fall if rising else rise
                )
                if extreme_offset is not None:
                    extreme = closes[row + extreme_offset]
                    extreme_at = timestamps[row + extreme_offset]
                row += reversal_offset
                if row < end:
                    swings.append(
                        (row, "peak" if rising else "trough", extreme_at, extreme)
                    )
                    rising = not rising
                    extreme = closes[row]
                    extreme_at = timestamps[row]
        if swings:
            row_indices, *swing_arrays = map(pa.array, zip(*swings))
            reversals = batch.take(row_indices)
            names = ["symbol", "kind", "at", "close", "confirmed_at", "quiet_slice"]
            columns = [
                reversals["symbol"],
                *swing_arrays,
                reversals["at"],
                reversals["quiet_slice"],
            ]
            yield pa.record_batch(columns, names=names)


def _find_next_reversal(
    closes: np.ndarray, extreme: float, move: float
) -> tuple[int | None, int]:
    """Return the offsets of the last new extreme (or None) and the reversal (or ``len(closes)``)."""
    sign = 1 if move < 1 else -1
    lookahead = _INITIAL_SEARCH_WINDOW
    while True:
        signed_closes = sign * closes[:lookahead]
        running_max = np.maximum(np.maximum.accumulate(signed_closes), sign * extreme)
        reversal_offset = int(
            np.append(signed_closes < running_max * move, True).argmax()
        )
        if reversal_offset < lookahead:
            has_new_extreme = (
                reversal_offset and running_max[reversal_offset - 1] > sign * extreme
            )
            return (
                int(signed_closes[:reversal_offset].argmax())
                if has_new_extreme
                else None
            ), reversal_offset
        lookahead *= 4
