"""Substring deduplication: remove passages that occur more than once in a corpus.

A count-min sketch over all word windows filters out the vast majority, which occur only once. It
never underestimates, so there are no false negatives. Only the remaining candidates are then
grouped exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    span_coverage_mask,
    from_binary_blocks,
    reduce_runs,
    find_runs,
    to_binary_blocks,
)
from candlemill.llm.corpus import unpack_row
from candlemill.llm.relay import Relay
from candlemill.llm.sketch import BATCH_BYTES, Batches, CountMin
from candlemill.llm.tasks import to_utf8_bytes
from candlemill.llm.words import TokenizedTexts

# A 96-bit fingerprint, plus the position the sender uses to look up the window.
WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("check", "<u4"), ("place", "<u4")])
RESULT_SCHEMA = "text string, n_words long, n_removed long"


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove from ``text`` every word covered by a duplicated span of ``window`` words.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates within a
    document count too. All occurrences are removed, so no tie-breaking is needed. The remaining
    text keeps its formatting. Adds ``n_words`` and ``n_removed``.

    Null texts are treated and returned as empty, texts shorter than a window are unchanged, and
    long texts are not truncated. Ids do not affect the result and may be null or non-unique;
    duplicate rows are handled like any other duplicate text. Empty input yields empty output.
    Other columns are preserved unless they share a name with an output column.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    batches = Batches.of(documents, batch_bytes)
    relay = Relay.of(batches.count)
    sketch = CountMin(relay)

    def hash_windows(texts: list[bytes]) -> np.ndarray:
        words = TokenizedTexts.split(texts)
        return words.span_hashes(words.windows(window), window)

    def emit_candidates(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        rows, words = _sort_and_split_words(rows)
        starts = words.windows(window)
        hashes = words.span_hashes(starts, window)
        is_candidate = sketch.estimates(hashes, estimates) > 1
        check_hashes = words.span_hashes(starts[is_candidate], window, lane=1)
        candidates = np.rec.fromarrays(
            [hashes[is_candidate], check_hashes, starts[is_candidate]],
            dtype=WINDOW_DTYPE,
        )
        return _addressed(candidates, relay, rows["batch"][0].as_py(), 0)

    def forward_candidates(blocks: pa.Table, hop: int) -> pa.Table:
        windows = from_binary_blocks(blocks["windows"], WINDOW_DTYPE)[0].copy()
        windows["place"] = np.arange(len(windows))
        return _addressed(windows, relay, blocks["shard"][0].as_py(), hop)

    def remove_duplicates(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        rows, words = _sort_and_split_words(rows)
        starts = from_binary_blocks(duplicates["places"], np.uint32)[0].astype(np.int64)
        removal_mask = span_coverage_mask(starts, starts + window, len(words))
        return pa.table(
            {
                "text": words.without(removal_mask),
                "n_words": words.counts,
                "n_removed": reduce_runs(removal_mask, words.bounds),
                "row": rows["row"],
            }
        )

    estimates = sketch.answers(batches, hash_windows)
    candidates = batches.beside(
        estimates, emit_candidates, "shard long, batch long, windows binary"
    )
    duplicates = relay.replies(
        candidates,
        "batch long, places binary",
        forward_candidates,
        _confirm_duplicates,
        _propagate_duplicates,
    )
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    cleaned = batches.beside(
        duplicates,
        remove_duplicates,
        StructType([*result_schema, batches.rows.schema["row"]]),
    )
    return unpack_row(
        cleaned, documents.columns, {name: F.col(name) for name in result_schema.names}
    )


def _sort_and_split_words(rows: pa.Table) -> tuple[pa.Table, TokenizedTexts]:
    """Sort a batch by text and tokenize it, so word positions are deterministic across passes.

    Row order can differ each time a shuffle is read. Rows with identical text can still swap after
    sorting, but that does not affect word positions.
    """
    rows = rows.sort_by("text")
    return rows, TokenizedTexts.split(to_utf8_bytes(rows["text"]))


def _group_by_fingerprint(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one window index per distinct fingerprint, and a mask of all duplicated windows."""
    order = np.lexsort((windows["check"], windows["hash"]))
    is_first = run_start_mask(windows["hash"][order]) | run_start_mask(
        windows["check"][order]
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~(is_first & np.roll(is_first, -1))
    return order[is_first], is_duplicate


def _addressed(windows: np.ndarray, relay: Relay, sender: int, hop: int) -> pa.Table:
    """Group a sender's windows into blocks by receiver.

    Each fingerprint is forwarded once, so very frequent passages do not cause task skew. Windows
    duplicated within a batch are also sent to a dedicated per-batch receiver, which confirms them.
    """
    distinct_indices, is_duplicate = _group_by_fingerprint(windows)
    shard_ids = (
        windows["check"][distinct_indices].astype(np.uint64) * relay.shards >> 32
    )
    local_duplicates = windows[is_duplicate & (hop == 0)]
    windows = np.concatenate([windows[distinct_indices], local_duplicates])
    receivers = np.append(
        relay.receivers(shard_ids, sender, hop),
        np.full(len(local_duplicates), -1 - sender),
    )
    order = np.argsort(receivers, kind="stable")
    receivers, offsets = find_runs(receivers[order])
    senders = np.full(len(receivers), sender)
    blocks = to_binary_blocks(windows[order], offsets)
    return pa.table({"shard": receivers, "batch": senders, "windows": blocks})


def _confirm_duplicates(blocks: pa.Table) -> pa.Table:
    return _find_duplicate_windows(blocks, np.empty(0, np.uint32))


def _propagate_duplicates(blocks: pa.Table, replies: pa.Table) -> pa.Table:
    return _find_duplicate_windows(
        blocks, from_binary_blocks(replies["places"], np.uint32)[0]
    )


def _find_duplicate_windows(
    blocks: pa.Table, downstream_duplicates: np.ndarray
) -> pa.Table:
    """Return, per sender, the positions of windows found to be duplicates at this or a later hop."""
    windows, offsets = from_binary_blocks(blocks["windows"], WINDOW_DTYPE)
    _, is_duplicate = _group_by_fingerprint(windows)
    is_duplicate[downstream_duplicates] = True
    counts = reduce_runs(is_duplicate, offsets)
    positions = to_binary_blocks(
        windows["place"][is_duplicate], counts_to_offsets(counts)
    )
    return pa.table({"batch": blocks["batch"], "places": positions}).filter(counts > 0)
