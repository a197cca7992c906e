"""Helpers for running NumPy code over a DataFrame's texts in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.llm.arrays import find_runs, sum_by_key
from candlemill.llm.corpus import columns_except, quoted

CHUNK_BYTES = 2 * 1024**2
ROW_OVERHEAD_BYTES = 64
MAX_COUNT_ENTRIES = 1_500_000


class CachedBroadcast[T]:
    """A broadcast variable that is unpickled once per Python worker and cached across tasks.

    Unlike a plain broadcast, it serialises the value's class too, so executors do not need this
    package installed.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._holder = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._holder.value
        if "pickled" in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row_slice, texts)`` chunks of about ``chunk_bytes``, without splitting any text."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    offsets = find_runs(np.cumsum(row_sizes) // chunk_bytes)[1].tolist()
    for row_slice in map(slice, offsets, offsets[1:]):
        yield row_slice, to_utf8_bytes(texts[row_slice])


def annotate(
    documents: DataFrame, func: Callable[..., Mapping], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``text`` and ``extra_cols``.

    Only those inputs are sent to Python. There is no shuffle, and column pruning still applies.
    """
    result_schema = StructType.fromDDL(schema)
    names = result_schema.names

    @F.arrow_udf(result_schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text_array, *extra_arrays = batch.flatten()
            for row_slice, texts in iter_text_chunks(text_array):
                results = func(texts, *(array[row_slice] for array in extra_arrays))
                yield pa.StructArray.from_arrays(
                    [results[name] for name in names], names
                )

    passthrough_cols = map(quoted, columns_except(documents, names))
    # The inline generator makes the UDF run once per row, however many fields are used downstream.
    return documents.select(
        *passthrough_cols,
        F.inline(F.array(annotate_udf(F.struct("text", *extra_cols)))),
    )


def deterministic_partition_id(num_partitions: int, *columns: str) -> Column:
    """Return an evenly distributed id in ``[0, num_partitions)`` that is stable across task retries.

    The hash is salted with the input partition id, so rows with equal ``columns`` are only
    guaranteed to be co-located if they come from the same input partition.
    """
    return F.pmod(
        F.xxhash64(*columns, F.spark_partition_id()), F.lit(num_partitions).cast("long")
    )


def iter_partial_counts(
    chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial key counts using bounded memory. A key may appear in more than one result."""
    partial_counts = []
    for keys in chunks:
        partial_counts.append(np.unique(keys, return_counts=True))
        if sum(len(keys) for keys, _ in partial_counts) >= MAX_COUNT_ENTRIES:
            yield sum_by_key(*map(np.concatenate, zip(*partial_counts)))
            partial_counts = []
    if partial_counts:
        yield sum_by_key(*map(np.concatenate, zip(*partial_counts)))
