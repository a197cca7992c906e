"""Near-duplicate grouping using an exact Jaccard join of word shingles on PartEnum signatures.

Every pair of similar sets shares a signature. Only the connected components are needed, so the
sets with a given signature are first compared with the most representative one, the pivot. This
links a large cluster of near-duplicates with one comparison per set. The sets assigned to a pivot
form its neighbourhood; those outside its largest group are then compared with the other members.
No stage materializes one row per pair.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    counts_to_offsets,
    count_distinct_per_run,
    offsets_to_run_ids,
    concat_ranges,
    reduce_runs,
    to_list_array,
)
from candlemill.llm.corpus import pack_row, settle, join_aggregate
from candlemill.llm.relay import Relay
from candlemill.llm.signatures import PartEnum
from candlemill.llm.sketch import BATCH_BYTES, Batches, CountMin
from candlemill.llm.tasks import to_utf8_bytes
from candlemill.llm.words import TokenizedTexts
from candlemill.operators.components import connected_components

BLOCK_SHINGLES = 250_000
SIGNATURE_SCHEMA = (
    "doc_id long, size long, reach long, fingerprint binary,"
    " shingles array<long>, signatures array<long>"
)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    batch_bytes: int = BATCH_BYTES,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Texts are split on ASCII whitespace, with A to Z lowercased. A document's shingle set contains
    the 64-bit hashes of its distinct ``shingle_words``-word n-grams; a shorter text is a single
    shingle. Two documents are linked if their Jaccard similarity is at least ``percent`` percent.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row. Identical
    sets are counted together, but all distinct sets in a group are compared block by block, so
    the added runtime is quadratic in their number.

    Null texts and texts without words have no shingles or links. Long texts are not truncated.
    Rows with the same id form one node with the links of all their texts. Rows with a null id
    have no links and a null group. Empty input gives empty output. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    batches = Batches.of(
        documents.select(F.col("doc_id").cast("long"), "text"), batch_bytes
    )
    signatures = settle(
        _compute_set_signatures(batches, shingle_words, PartEnum(percent))
    )

    is_candidate = F.col("fingerprint").isNotNull() & F.col("doc_id").isNotNull()
    sets = signatures.where(is_candidate)
    set_aggs = [
        F.first(name).alias(name)
        for name in ("size", "reach", "shingles", "signatures")
    ]
    doc_aggs = F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    distinct_sets = sets.groupBy("fingerprint").agg(*doc_aggs, *set_aggs)
    distinct_sets = settle(distinct_sets.withColumn("tag", F.xxhash64("fingerprint")))
    canonical_ids = distinct_sets.select("fingerprint", F.col("doc_id").alias("root"))
    duplicate_edges = sets.join(canonical_ids, "fingerprint").select("doc_id", "root")

    neighbourhoods = _assign_pivots(distinct_sets)
    pivot_edges = _find_pivot_edges(neighbourhoods, distinct_sets, percent)
    groups = connected_components(pivot_edges.union(duplicate_edges))
    cross_edges = settle(
        _find_cross_group_edges(neighbourhoods, distinct_sets, groups, percent)
    )
    if not cross_edges.isEmpty():
        groups = connected_components(groups.union(cross_edges))
    rows = signatures.join(groups, F.col("doc_id") == F.col("node"), "left")
    results = F.col("size").alias("n_shingles"), F.coalesce("root", "doc_id").alias(
        "component_id"
    )
    if not count_links:
        return rows.select("doc_id", *results)
    link_counts = _count_links(distinct_sets, groups, percent)
    with_counts = join_aggregate(rows.where(is_candidate), link_counts, "fingerprint")
    unlinked = rows.where(~is_candidate).withColumn("n_links", F.lit(0))
    return with_counts.unionByName(unlinked).select("doc_id", *results, "n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows whose id is null or the minimum of its group, preserving all columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, percent)
    drop_ids = (
        groups.where(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    rows = documents.select("doc_id", pack_row(documents.columns))
    return rows.join(settle(drop_ids), "doc_id", "left_anti").select("row.*")


def _build_shingle_sets(
    texts: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.split(texts, lower=True)
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = words.span_hashes(
        concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
    )
    shingles, _, offsets = count_distinct_per_run(hashes, counts_to_offsets(counts))
    return shingles, offsets


def _compute_set_signatures(
    batches: Batches, width: int, scheme: PartEnum
) -> DataFrame:
    """Compute each document's signatures, set ``size`` and ``reach`` (maximum matching set size).

    Sets with too many unshared shingles to match any other get no content or signatures.
    """
    sketch = CountMin(Relay.of(batches.count))

    def compute_signatures(rows: pa.Table, sketch_counts: pa.Table) -> pa.Table:
        shingles, offsets = _build_shingle_sets(to_utf8_bytes(rows["text"]), width)
        frequencies = sketch.estimates(shingles, sketch_counts)
        sizes = np.diff(offsets)
        max_match_sizes = scheme.largest_partner(
            sizes, reduce_runs(frequencies > 1, offsets)
        )
        is_candidate = (sizes > 0) & (max_match_sizes >= scheme.smallest_partner(sizes))
        fingerprints = [None] * len(sizes)
        signatures = [None] * len(sizes)
        for row in np.flatnonzero(is_candidate):
            span = slice(offsets[row], offsets[row + 1])
            fingerprints[row] = blake2b(
                shingles[span].tobytes(), digest_size=16
            ).digest()
            signatures[row] = scheme.sign(shingles[span], frequencies[span]).view(
                np.int64
            )
        valid_shingles = shingles[np.repeat(is_candidate, sizes)].view(np.int64)
        return pa.table(
            {
                "doc_id": rows["row"].combine_chunks().field("doc_id"),
                "size": sizes,
                "reach": max_match_sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shingles": to_list_array(
                    valid_shingles, counts_to_offsets(sizes * is_candidate)
                ),
                "signatures": pa.array(signatures, pa.list_(pa.int64())),
            }
        )

    sketch_counts = sketch.answers(
        batches, lambda texts: _build_shingle_sets(texts, width)[0]
    )
    return batches.beside(sketch_counts, compute_signatures, SIGNATURE_SCHEMA)


def _assign_pivots(sets: DataFrame) -> DataFrame:
    """Pair each set's ``tag`` with the ``pivot`` of each of its signatures.

    A signature's pivot is its set with the lowest fraction of unshared shingles. Ties go to the
    smallest tag.
    """
    uniqueness = (F.col("size") / F.col("reach") * 2**16).cast("long")
    order = F.shiftleft(uniqueness, 40) + F.shiftrightunsigned("tag", 24)
    entries = sets.select(
        F.explode("signatures").alias("signature"), "tag", order.alias("order")
    )
    pivots = (
        entries.groupBy("signature")
        .agg(F.min_by("tag", "order").alias("pivot"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    members = join_aggregate(entries, pivots, "signature").where(
        F.col("tag") != F.col("pivot")
    )
    return settle(members.select("pivot", "tag").distinct())


def _find_pivot_edges(
    neighbourhoods: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    shingle_sets = sets.select("tag", "doc_id", "size", "shingles")
    pivots = shingle_sets.toDF("pivot", "root", "pivot_size", "pivot_shingles")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    return (
        neighbourhoods.join(shingle_sets, "tag")
        .join(pivots, "pivot")
        .where(_is_similar(overlap, F.col("size") + F.col("pivot_size"), percent))
        .select(F.col("doc_id").alias("node"), "root")
    )


def _find_cross_group_edges(
    neighbourhoods: DataFrame, sets: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Find edges between different groups within each neighbourhood.

    Only members outside the largest group probe for matches, against all members. Both sides are
    split into blocks of bounded size, and each task compares one pair of blocks.
    """
    set_groups = _with_group(sets, groups).select("tag", "size", "group")
    members = settle(neighbourhoods.join(set_groups, "tag"))
    mixed_pivots = (
        members.groupBy("pivot", "group")
        .agg(F.sum("size").alias("size"))
        .groupBy("pivot")
        .agg(
            F.sum("size").alias("total"), F.max(F.struct("size", "group")).alias("main")
        )
        .where(F.col("total") > F.col("main.size"))
    )
    members = join_aggregate(members, mixed_pivots, "pivot").join(
        sets.select("tag", "shingles"), "tag"
    )
    members = settle(
        members.select("pivot", "total", "main", "tag", "group", "shingles")
    )
    probe_sets = members.where(F.col("group") != F.col("main.group"))
    probe_total = F.col("total") - F.col("main.size")
    return _cogroup_block_pairs(
        probe_sets, members, "pivot", probe_total, "group"
    ).applyInArrow(
        lambda seeking, sought: _search_block(seeking, sought, percent),
        "node long, root long",
    )


def _count_links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Return ``n_links`` per ``fingerprint``: the number of other rows with a similar set."""

    def count_matches(seeking: pa.Table, sought: pa.Table) -> pa.Table:
        copies = sought["copies"].to_numpy()
        match_counts = np.zeros(seeking.num_rows, np.int64)
        for row, is_similar in _find_similar_sets(seeking, sought, percent):
            match_counts[row] = copies[is_similar].sum()
        result = pa.table(
            {"fingerprint": seeking["fingerprint"], "partners": match_counts}
        )
        return result.filter(match_counts > 0)

    members = _with_group(sets, groups)
    totals = members.groupBy("group").agg(F.sum("size").alias("total"))
    members = settle(join_aggregate(members, totals, "group").drop("signatures"))
    is_singleton = F.col("total") == F.col("size")
    linked = members.where(~is_singleton)
    pairs = _cogroup_block_pairs(
        linked, linked, "group", F.col("total"), "fingerprint", "copies"
    )
    return (
        pairs.applyInArrow(count_matches, "fingerprint binary, partners long")
        .union(members.where(is_singleton).select("fingerprint", "copies"))
        .groupBy("fingerprint")
        .agg((F.sum("partners") - 1).alias("n_links"))
    )


def _with_group(sets: DataFrame, groups: DataFrame) -> DataFrame:
    joined = sets.join(groups, F.col("doc_id") == F.col("node"), "left")
    return joined.withColumn("group", F.coalesce("root", "doc_id"))


def _cogroup_block_pairs(
    seeking: DataFrame,
    sought: DataFrame,
    key: str,
    probe_total: Column,
    *extra_cols: str,
) -> PandasCogroupedOps:
    """Cogroup every block of ``seeking`` with every block of ``sought`` within each ``key``.

    Per key, the build side (``sought``) has ``total`` shingles and the probe side (``seeking``)
    has ``probe_total``.
    """
    sizes = {"seeking": probe_total, "sought": F.col("total")}
    num_blocks = {side: F.ceil(size / BLOCK_SHINGLES) for side, size in sizes.items()}

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        other_blocks = F.explode(
            F.sequence(F.lit(0).cast("long"), num_blocks[other_side] - 1)
        )
        block_ids = F.pmod("tag", num_blocks[side]).alias(side), other_blocks.alias(
            other_side
        )
        return df.select(key, *block_ids, *extra_cols, "shingles").groupBy(key, *sizes)

    return group_by_block_pair(seeking, "seeking", "sought").cogroup(
        group_by_block_pair(sought, "sought", "seeking")
    )


def _search_block(seeking: pa.Table, sought: pa.Table, percent: int) -> pa.Table:
    """Return the pairs of different groups where a ``seeking`` set matches a ``sought`` set."""
    probe_groups = seeking["group"].to_pylist()
    groups = sought["group"].to_numpy()
    edges = set()
    for row, is_similar in _find_similar_sets(seeking, sought, percent):
        matched_groups = np.unique(groups[is_similar & (groups != probe_groups[row])])
        edges.update((probe_groups[row], group) for group in matched_groups.tolist())
    nodes, roots = np.array(sorted(edges), np.int64).reshape(-1, 2).T.copy()
    return pa.table({"node": nodes, "root": roots})


def _find_similar_sets(
    seeking: pa.Table, sought: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each candidate row index of ``seeking`` with a mask of the similar ``sought`` sets.

    The inverted index stores only how each ``sought`` set differs from the core, the shingles
    present in most of them. Near-duplicates differ little, so a lookup reads only a few postings.
    """
    sizes = pc.list_value_length(sought["shingles"]).to_numpy().astype(np.int64)
    shingles = pc.list_flatten(sought["shingles"]).to_numpy()
    vocabulary, codes, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    set_ids = offsets_to_run_ids(counts_to_offsets(sizes))
    in_core = 2 * frequencies > len(sizes)
    core = np.flatnonzero(in_core)
    is_core_entry = in_core[codes]
    is_missing = np.ones((len(core), len(sizes)), bool)
    is_missing[np.searchsorted(core, codes[is_core_entry]), set_ids[is_core_entry]] = (
        False
    )
    missing_core_idx, missing_set_ids = np.nonzero(is_missing)
    # Postings list the sets missing a core shingle, or the sets containing a non-core shingle.
    order = np.argsort(
        np.append(core[missing_core_idx], codes[~is_core_entry]), kind="stable"
    )
    postings = np.append(missing_set_ids, set_ids[~is_core_entry])[order]
    lengths = np.where(in_core, len(sizes) - frequencies, frequencies)
    offsets = counts_to_offsets(lengths)

    def count_postings(indices: np.ndarray) -> np.ndarray:
        return np.bincount(
            postings[concat_ranges(offsets[indices], lengths[indices])],
            minlength=len(sizes),
        )

    for row, probe_set in enumerate(seeking["shingles"].to_numpy()):
        indices = np.searchsorted(vocabulary, probe_set)
        indices = indices[indices < np.searchsorted(vocabulary, probe_set, "right")]
        # Checking overlap with the union of all indexed sets prunes most non-matching sets.
        if 100 * len(indices) >= percent * len(probe_set):
            is_core = in_core[indices]
            overlap = (
                is_core.sum()
                - count_postings(indices[is_core])
                + count_postings(indices[~is_core])
            )
            yield row, _is_similar(overlap, sizes + len(probe_set), percent)


def _is_similar(overlap, total_size, percent: int):
    return (100 + percent) * overlap >= percent * total_size
