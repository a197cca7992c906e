"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each sequence starts with the longest remaining piece, as in Fleszar and Hindi (2002). A subset-sum
table, stored as an integer bitset, then finds the pieces that best fill the remaining capacity.

Pieces are partitioned into large groups with the same length distribution, and each group is packed
independently. When most pieces are well below the capacity, as is typical for documents, this costs
about one partially filled sequence in a group of thousands.
"""

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.llm.corpus import num_partitions_for, count_rows_and_bytes
from candlemill.llm.tasks import deterministic_partition_id
from candlemill.llm.tokens import tokenize_into_pieces

GROUP_TEXT_BYTES = 32 * 1024**2
GROUP_DOCUMENTS = 50_000


def find_best_fit_subset(
    lengths: list[int], items_by_length: dict[int, list], capacity: int
) -> list[int]:
    """Return the lengths with the largest sum not exceeding ``capacity``, preferring longer ones.

    ``lengths`` must be distinct and ascending. Each can be used once per item listed for it in
    ``items_by_length``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for index in range(bisect_right(lengths, capacity) - 1, -1, -1):
        length = lengths[index]
        for _ in items_by_length[length]:
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def pack_bins(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Equal-length items are placed in input order."""
    if lengths and not 0 < min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"lengths must be between 1 and {capacity}")
    items_by_length: dict[int, list[int]] = {}
    for item in reversed(range(len(lengths))):
        items_by_length.setdefault(lengths[item], []).append(item)
    available_lengths = sorted(items_by_length)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)

    def place_item(length: int, bin_id: int, offset: int) -> int:
        item = items_by_length[length].pop()
        if not items_by_length[length]:
            del available_lengths[bisect_right(available_lengths, length) - 1]
        bins[item], offsets[item] = bin_id, offset
        return offset + length

    bin_id = 0
    while available_lengths:
        used = place_item(available_lengths[-1], bin_id, 0)
        for length in find_best_fit_subset(
            available_lengths, items_by_length, capacity - used
        ):
            used = place_item(length, bin_id, used)
        bin_id += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int, num_groups: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_into_pieces``.

    The pieces are packed in ``num_groups`` independent groups.
    """

    def pack_group(rows: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in ("doc_id", "piece", "ids")]
        order = pc.sort_indices(rows, sort_keys).to_numpy()
        bins, offsets = pack_bins(rows["length"].to_numpy()[order].tolist(), capacity)
        inverse_order = np.argsort(order)
        sequence_ids = bins[inverse_order] * num_groups + rows["group"][0].as_py()
        rows = rows.drop_columns("group").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return rows.append_column("offset", pa.array(offsets[inverse_order]))

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    partitioned = pieces.withColumn(
        "group", deterministic_partition_id(num_groups, "doc_id", "piece", "ids")
    )
    return partitioned.groupBy("group").applyInArrow(pack_group, schema)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize texts and pack them into sequences of ``capacity`` tokens, aiming for the fewest.

    Returns the output of ``tokenize_into_pieces`` with a ``sequence_id`` and an ``offset`` in that
    sequence; pieces are contiguous from offset 0. Only documents longer than a sequence are split,
    and no tokens are dropped.

    A null or empty text becomes the single token ``eos_id``. Ids may be null or duplicated, and
    duplicate rows are each packed. Among equal-length pieces, the smaller id is placed first.
    Empty input gives empty output. Other columns are ignored.
    """
    num_rows, num_bytes = count_rows_and_bytes(documents)
    num_groups = max(
        num_partitions_for(num_rows, GROUP_DOCUMENTS),
        num_partitions_for(num_bytes, GROUP_TEXT_BYTES),
    )
    pieces = tokenize_into_pieces(documents, tokenizer_path, eos_id, capacity, by_word)
    return pack_pieces(pieces, capacity, num_groups)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with the piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
