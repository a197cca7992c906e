"""Approximate maximum inner product search over learned partitions.

Each vector is assigned to its most probable partition. A query probes several partitions and is
scored exactly against all their vectors. The probe count is calibrated against brute-force search.

Input DataFrames have ``vec_id`` and ``embedding``; other columns are ignored. Rows are dropped if
the id or vector is null, or the vector is empty, all zeros, or contains a null or non-finite value.
Short vectors are zero-padded. Rows are deduplicated by id and vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    from_binary_blocks,
    mix64,
    concat_ranges,
    find_runs,
    to_binary_blocks,
    to_list_array,
)
from candlemill.llm.corpus import num_partitions_for, settle
from candlemill.llm.router import Router, fit_router

SAMPLE_ROWS_PER_PARTITION = 32
CELL_VECTORS = 2048
CELL_QUERIES = 1024
MERGED_QUERIES = 256
NEIGHBOUR_DTYPE = np.dtype(
    [("query_id", "<i8"), ("vec_id", "<i8"), ("score", "<f8"), ("partition", "<i4")]
)


@dataclass(frozen=True)
class PartitionIndex:
    """A router, the valid ``vectors`` with their ``partition``, and the partition ``sizes``."""

    router: Router
    vectors: DataFrame
    sizes: list[int]


def build_index(vectors: DataFrame, sample_rows: int = 16_384) -> PartitionIndex:
    """Index all vectors using a router trained on a hash-based sample of ``sample_rows`` rows.

    The partition count is roughly the square root of the vector count, but is limited by the
    sample size, so use a larger sample for large tables.
    """
    vectors = _filter_valid_vectors(vectors)
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = _sample_by_hash(vectors, sample_rows).toArrow()["embedding"]
    sample = (
        np.unique(_to_matrix(sample, dimensions), axis=0) if count else np.ones((1, 1))
    )
    num_partitions = max(1, min(count**0.5, len(sample) / SAMPLE_ROWS_PER_PARTITION))
    router = fit_router(sample, int(np.log2(num_partitions)))
    indexed = _deduplicate_and_materialize(
        vectors.withColumn("partition", _select_probe_partitions(router, 1)[0])
    )
    return PartitionIndex(router, indexed, _count_partition_sizes(indexed, router))


def estimate_probes_for_recall(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_queries: int = 256,
) -> int:
    """Estimate the minimum number of partitions to probe to reach ``recall``.

    Ground truth comes from a brute-force search for ``sample_queries`` queries, sampled by hash.
    """
    router = index.router
    sample = settle(_sample_by_hash(_filter_valid_vectors(queries), sample_queries))
    ground_truth = search(index, sample, k, router.partitions).toArrow()
    if not ground_truth.num_rows:
        return router.partitions
    sample = sample.toArrow().sort_by("vec_id")
    ranks = np.argsort(
        router.ranking(_to_matrix(sample["embedding"], router.dimensions)), axis=1
    )
    query_rows = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    required_probes = ranks[query_rows, ground_truth["partition"].to_numpy()] + 1
    return int(np.quantile(required_probes, recall, method="higher"))


def search(index: PartitionIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """Find each query's top ``k`` vectors in its ``probes`` most probable partitions.

    Returns ``query_id``, one-based ``rank``, ``vec_id``, the inner product ``score`` and the
    vector's ``partition``. Ties go to the smaller id. A query excludes vectors with its own id,
    and probes additional partitions until it has covered more than ``k`` vectors. Queries with
    the same id share one result list. The result is empty if there are no queries or no vectors.

    Each partition's vectors and queries are split into blocks, and each task compares one pair of
    blocks, so a skewed partition is spread over many tasks.
    """
    if k < 1 or probes < 1:
        raise ValueError("k and probes must be positive")
    router = index.router
    probe_partitions = _select_probe_partitions(
        router, probes, np.array(index.sizes), k
    )
    routed = _deduplicate_and_materialize(
        _filter_valid_vectors(queries).withColumn("partitions", probe_partitions)
    )
    query_probes = routed.select(
        "vec_id", "embedding", F.explode("partitions").alias("partition")
    )
    num_groups = num_partitions_for(routed.count(), MERGED_QUERIES)

    def count_blocks(sizes: list[int], block_size: int) -> Column:
        counts = np.array(
            [num_partitions_for(size, block_size) for size in sizes], np.int32
        )
        return F.lit(counts)[F.col("partition")]

    def group_by_block_pair(
        df: DataFrame, side: tuple[str, Column], other_side: tuple[str, Column]
    ):
        df = df.withColumn(side[0], F.pmod(F.hash("vec_id", "embedding"), side[1]))
        df = df.withColumn(
            other_side[0], F.explode(F.sequence(F.lit(0), other_side[1] - 1))
        )
        return df.groupBy("partition", "query_block", "vector_block")

    def score_block_pair(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        top_k = _top_k_per_query(
            _rerank(query_block, vector_block, router.dimensions, k), k
        )[0]
        group_ids = mix64(top_k["query_id"].astype(np.uint64)) % num_groups
        order = np.argsort(group_ids)
        group_ids, offsets = find_runs(group_ids[order])
        return pa.table(
            {"group": group_ids, "found": to_binary_blocks(top_k[order], offsets)}
        )

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k, ranks = _top_k_per_query(np.empty(0, NEIGHBOUR_DTYPE), k)
        for batch in batches:
            top_k, ranks = _top_k_per_query(
                np.concatenate(
                    [top_k, from_binary_blocks(batch["found"], NEIGHBOUR_DTYPE)[0]]
                ),
                k,
            )
        columns = {
            name: np.ascontiguousarray(top_k[name]) for name in NEIGHBOUR_DTYPE.names
        }
        yield pa.record_batch({**columns, "rank": ranks.astype(np.int32)})

    query_blocks = "query_block", count_blocks(
        _count_partition_sizes(query_probes, router), CELL_QUERIES
    )
    vector_blocks = "vector_block", count_blocks(index.sizes, CELL_VECTORS)
    block_pairs = group_by_block_pair(
        query_probes, query_blocks, vector_blocks
    ).cogroup(group_by_block_pair(index.vectors, vector_blocks, query_blocks))
    candidates = block_pairs.applyInArrow(score_block_pair, "group long, found binary")
    return candidates.groupBy("group").applyInArrow(
        merge_top_k, "query_id long, rank int, vec_id long, score double, partition int"
    )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Build an index, estimate the probe count needed for ``recall``, and run ``search``."""
    index = build_index(vectors)
    return search(
        index, queries, k, estimate_probes_for_recall(index, queries, k, recall)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _deduplicate_and_materialize(vectors: DataFrame) -> DataFrame:
    return settle(vectors.dropDuplicates(["vec_id", "embedding"]))


def _sample_by_hash(vectors: DataFrame, num_rows: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id"), "embedding").limit(num_rows)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to ``dimensions`` columns.

    Truncation is safe because the extra values would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _select_probe_partitions(
    router: Router, probes: int, sizes: np.ndarray | None = None, k: int = 0
) -> Column:
    """Select each row's ``probes`` most probable partitions.

    If ``sizes`` is given, add partitions until they contain more than ``k`` vectors in total.
    """

    @F.arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(vectors, router.dimensions)).astype(
            np.int32
        )
        is_probed = np.broadcast_to(
            np.arange(router.partitions) < probes, ranking.shape
        )
        if sizes is not None:
            is_probed = is_probed | (
                np.cumsum(sizes[ranking], axis=1) - sizes[ranking] <= k
            )
        return to_list_array(
            ranking[is_probed], np.append(0, np.cumsum(is_probed.sum(axis=1)))
        )

    return route("embedding")


def _count_partition_sizes(df: DataFrame, router: Router) -> list[int]:
    sizes = dict(df.groupBy("partition").count().collect())
    return [sizes.get(partition, 0) for partition in range(router.partitions)]


def _rerank(
    query_block: pa.Table, vector_block: pa.Table, dimensions: int, k: int
) -> np.ndarray:
    """Return each query's top-``k`` candidates in this block pair, with their exact scores.

    Rounding in a matrix product varies by position, so it is only used to select candidates. Their
    scores are then summed in a fixed order so that identical vectors tie exactly.
    """
    if not query_block.num_rows or not vector_block.num_rows:
        return np.empty(0, NEIGHBOUR_DTYPE)
    vector_block = vector_block.sort_by("vec_id")
    queries, vectors = (
        _to_matrix(block["embedding"], dimensions)
        for block in (query_block, vector_block)
    )
    query_ids = query_block["vec_id"].to_numpy()
    vec_ids = vector_block["vec_id"].to_numpy()
    # Only the first k duplicates can rank in the top k. Keep one extra in case of a self-match.
    _, inverse, counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    keep_indices = np.argsort(inverse, kind="stable")[
        concat_ranges(np.zeros_like(counts), counts) <= k
    ]
    vectors = vectors[keep_indices]
    vec_ids = vec_ids[keep_indices]

    is_not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
    kth_index = max(len(vec_ids) - k, 0)
    tolerance = (
        4
        * dimensions
        * np.finfo(float).eps
        * np.abs(queries)
        @ np.abs(vectors).max(axis=0)
    )
    threshold = np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - tolerance
    rows, columns = np.nonzero(is_not_self & (approx_scores >= threshold[:, None]))
    scores = np.zeros(len(rows))
    for query_values, vector_values in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_values[rows] * vector_values[columns]
    partition = np.full(len(rows), vector_block["partition"][0].as_py())
    return np.rec.fromarrays(
        [query_ids[rows], vec_ids[columns], scores, partition], dtype=NEIGHBOUR_DTYPE
    )


def _top_k_per_query(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` pairs for each query, and their ranks."""
    order = np.lexsort((found["vec_id"], -found["score"], found["query_id"]))
    counts = np.diff(find_runs(found["query_id"][order])[1])
    ranks = concat_ranges(np.ones_like(counts), counts)
    return found[order[ranks <= k]], ranks[ranks <= k]
