"""Sharded count-min sketch over a whole corpus (Cormode and Muthukrishnan, 2005).

A fixed-size sketch saturates as the corpus grows, and one that grows with it cannot be broadcast.
Instead, documents are split into batches and the sketch into hash shards, both of bounded size:

1. Each batch sketches its own keys. The result is sparse, so the batch sends each shard only the
   addresses and values of non-zero counters.
2. Each shard sums the incoming counts and returns to each batch the estimates for its addresses.
3. Each batch is read again, cogrouped with its estimates.

Keys are pre-aggregated within each batch, and a ``Relay`` merges sketches at intermediate hops,
so hot keys do not cause shard skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_blocks,
    mix64,
    find_runs,
    sum_by_key,
    to_binary_blocks,
)
from candlemill.llm.corpus import (
    pack_row,
    columns_except,
    num_partitions_for,
    count_rows_and_bytes,
)
from candlemill.llm.relay import Relay
from candlemill.llm.tasks import (
    ROW_OVERHEAD_BYTES,
    deterministic_partition_id,
    to_utf8_bytes,
)

BATCH_BYTES = 3 * 1024**2
DEPTH = 3
COUNTERS_PER_KEY = 4
MAX_ESTIMATE = 2**24
# Counts are rounded up to one of these levels (about 9% apart) and shuffled as a one-byte index.
LEVELS = np.unique(np.ceil(np.geomspace(1, MAX_ESTIMATE, 193))).astype(np.float32)


@dataclass(frozen=True)
class Batches:
    """Documents split into ``count`` batches of bounded size.

    ``rows`` has the columns ``batch``, ``text`` and ``row``, which packs the remaining columns.
    All passes of a query reuse the same shuffle, so the texts are shuffled only once.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents: DataFrame, batch_bytes: int = BATCH_BYTES) -> "Batches":
        num_rows, num_bytes = count_rows_and_bytes(documents)
        num_batches = num_partitions_for(
            num_bytes + num_rows * ROW_OVERHEAD_BYTES, batch_bytes
        )
        batch_id = deterministic_partition_id(num_batches, "doc_id", "text").alias(
            "batch"
        )
        packed_row = pack_row(columns_except(documents, ["text"]))
        return cls(documents.select(batch_id, "text", packed_row), num_batches)

    def beside(self, answers: DataFrame, func: Callable, schema) -> DataFrame:
        """Cogroup the rows with ``answers`` by batch and apply ``func`` to the two Arrow tables."""
        cogrouped = self.rows.groupBy("batch").cogroup(answers.groupBy("batch"))
        return cogrouped.applyInArrow(func, schema)


@dataclass(frozen=True)
class CountMin:
    """Count-min sketch of 64-bit hashes. Estimates are upper bounds, capped at ``MAX_ESTIMATE``."""

    relay: Relay

    def answers(
        self, batches: Batches, extract_keys: Callable[[list[bytes]], np.ndarray]
    ) -> DataFrame:
        """Build and merge all batch sketches. Decode a batch's result rows with ``estimates``."""

        def sketch_batch(rows: pa.Table) -> pa.Table:
            keys = extract_keys(to_utf8_bytes(rows["text"]))
            addresses, counts = np.unique(self._addresses(keys), return_counts=True)
            return self._addressed(addresses, counts, rows["batch"][0].as_py(), 0)

        def merge_and_forward(sketches: pa.Table, hop: int) -> pa.Table:
            counts = LEVELS[from_binary_blocks(sketches["counts"], np.uint8)[0]].astype(
                np.int64
            )
            merged = sum_by_key(
                from_binary_blocks(sketches["codes"], np.uint64)[0], counts
            )
            return self._addressed(*merged, sketches["shard"][0].as_py(), hop)

        sketches = batches.rows.groupBy("batch").applyInArrow(
            sketch_batch, "shard long, batch long, codes binary, counts binary"
        )
        schema = "shard long, batch long, estimates binary"
        return self.relay.replies(
            sketches,
            schema,
            merge_and_forward,
            _merge_and_estimate,
            _propagate_estimates,
        )

    def estimates(self, keys: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Return the estimated corpus-wide count of each key in a batch."""
        return LEVELS[_lookup_levels(self._addresses(keys), answers)]

    def _addresses(self, keys: np.ndarray) -> np.ndarray:
        """Pack each key's shard id (high 32 bits) with the code selecting its counters (low 32)."""
        return ((keys >> 32) * self.relay.shards >> 32 << 32) | (keys & 0xFFFFFFFF)

    def _addressed(self, addresses, counts, sender: int, hop: int) -> pa.Table:
        """Group sorted addresses into blocks by receiver. The last hop needs only the 32-bit codes."""
        receivers, offsets = find_runs(
            self.relay.receivers(addresses >> 32, sender, hop)
        )
        codes = addresses.astype(np.uint32) if hop == self.relay.hops - 1 else addresses
        return pa.table(
            {
                "shard": receivers,
                "batch": np.full(len(receivers), sender),
                "codes": to_binary_blocks(codes, offsets),
                "counts": to_binary_blocks(_quantize_counts(counts), offsets),
            }
        )


def _lookup_levels(addresses: np.ndarray, answers: pa.Table) -> np.ndarray:
    unique_addresses, inverse = np.unique(addresses, return_inverse=True)
    levels, _ = from_binary_blocks(answers.sort_by("shard")["estimates"], np.uint8)
    if len(levels) != len(unique_addresses):
        raise RuntimeError("the documents changed between two passes over them")
    return levels[inverse]


def _propagate_estimates(sketches: pa.Table, answers: pa.Table) -> pa.Table:
    addresses, offsets = from_binary_blocks(sketches["codes"], np.uint64)
    levels = to_binary_blocks(_lookup_levels(addresses, answers), offsets)
    return sketches.select(["shard", "batch"]).append_column("estimates", levels)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    levels = np.zeros(len(counts), np.uint8)
    is_repeated = counts > 1
    levels[is_repeated] = np.searchsorted(LEVELS[:-1], counts[is_repeated])
    return levels


def _merge_and_estimate(sketches: pa.Table) -> pa.Table:
    codes, offsets = from_binary_blocks(sketches["codes"], np.uint32)
    # Use a view because ``add.at`` is many times slower on an unpickled dtype.
    counts = LEVELS.view(np.float32)[
        from_binary_blocks(sketches["counts"], np.uint8)[0]
    ]
    width = COUNTERS_PER_KEY * len(codes)
    estimates = np.full(len(codes), MAX_ESTIMATE, np.float32)
    hashes = codes.astype(np.uint64)
    for _ in range(DEPTH):
        hashes = mix64(hashes + GOLDEN_RATIO_64)
        buckets = ((hashes >> 32) * width >> 32).view(np.int64)
        # float32 counters are exact up to MAX_ESTIMATE and never wrap around.
        counters = np.zeros(width, np.float32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    levels = to_binary_blocks(_quantize_counts(estimates), offsets)
    return sketches.select(["shard", "batch"]).append_column("estimates", levels)
