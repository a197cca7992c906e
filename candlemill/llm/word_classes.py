"""Distributed exchange clustering of words (Kneser and Ney, 1993).

Each word is reassigned to the class that maximises the corpus likelihood under a class bigram
model. As in Uszkoreit and Brants (2008), each iteration updates one subset of the words: every
task processes its partition against a local copy of the class counts, updating it as it goes, and
the reassignments are then merged.

Words are integer ids. ``BOUNDARY`` and ``RARE`` are reserved words whose class is fixed to their id.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    from_binary_blocks,
    mix64,
    offsets_to_run_ids,
    find_runs,
    sum_by_key,
    to_binary_blocks,
)
from candlemill.llm.corpus import num_partitions_for, settle
from candlemill.llm.tasks import iter_partial_counts, iter_text_chunks

BOUNDARY, RARE, FIRST_FREE = 0, 1, 2
SHARES = 2
TOKENS_PER_SHARD = 1_500_000
PAIR_DTYPE = np.dtype([("pair", "<u8"), ("count", "<i8")])
NEIGHBOUR_DTYPE = np.dtype([("word", "<u4"), ("count", "<i8")])


def count_contexts(
    texts: DataFrame, tokenize: Callable[[list[bytes]], np.ndarray], num_tokens: int
) -> DataFrame:
    """Count the neighbours ``before`` and ``after`` each ``word`` across all texts.

    ``tokenize`` maps a batch of texts to word ids, with a boundary token around each text. Bigrams
    are first aggregated by bigram hash to avoid skew, so even the most frequent word receives only
    one record per neighbour.
    """
    num_shards = num_partitions_for(num_tokens, TOKENS_PER_SHARD)

    def pack_by_shard(
        pairs: np.ndarray, counts: np.ndarray, keys: np.ndarray
    ) -> pa.RecordBatch:
        shard_ids = mix64(keys) % num_shards
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
        )
        shard_ids, offsets = find_runs(shard_ids[order])
        records = np.rec.fromarrays([pairs[order], counts[order]], dtype=PAIR_DTYPE)
        return pa.record_batch(
            {"shard": shard_ids, "pairs": to_binary_blocks(records, offsets)}
        )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for _, chunk in iter_text_chunks(batch["text"])
        )
        tokenized = (tokenize(chunk).astype(np.uint64) for chunk in chunks)
        for pairs, counts in iter_partial_counts(
            words[:-1] << 32 | words[1:] for words in tokenized
        ):
            yield pack_by_shard(pairs, counts, pairs)

    def reshard_by_word(blocks: pa.Table) -> pa.Table:
        records, _ = from_binary_blocks(blocks["pairs"], PAIR_DTYPE)
        pairs, counts = sum_by_key(records["pair"], records["count"])
        first, second = pairs >> 32, pairs & 0xFFFFFFFF
        context_keys = np.concatenate(
            [second << 33 | first, first << 33 | 1 << 32 | second]
        )
        return pa.table(
            pack_by_shard(context_keys, np.tile(counts, 2), context_keys >> 33)
        )

    def aggregate_contexts(blocks: pa.Table) -> pa.Table:
        records, _ = from_binary_blocks(blocks["pairs"], PAIR_DTYPE)
        context_keys, counts = sum_by_key(records["pair"], records["count"])
        # Every word has neighbours on both sides, so the runs alternate between before and after.
        run_keys, offsets = find_runs(context_keys >> 32)
        runs = to_binary_blocks(
            np.rec.fromarrays([context_keys, counts], dtype=NEIGHBOUR_DTYPE), offsets
        )
        return pa.table(
            {"word": run_keys[0::2] // 2, "before": runs[0::2], "after": runs[1::2]}
        )

    blocks = texts.select("text").mapInArrow(count_bigrams, "shard long, pairs binary")
    blocks = blocks.groupBy("shard").applyInArrow(reshard_by_word, blocks.schema)
    return settle(
        blocks.groupBy("shard").applyInArrow(
            aggregate_contexts, "word long, before binary, after binary"
        )
    )


def cluster_words(
    contexts: DataFrame, vocab_size: int, num_classes: int, num_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class assignment of each word and the matrix of class transition counts.

    Word ids must be in descending order of frequency. The most frequent words are initialised to
    one class each, and all remaining words to the last class.
    """
    total_classes = FIRST_FREE + num_classes
    assignments = np.minimum(np.arange(vocab_size), total_classes - 1)
    transitions = _count_class_transitions(contexts, assignments, total_classes)
    reassignable = contexts.filter(F.col("word") >= FIRST_FREE)
    for iteration in range(num_sweeps * SHARES):
        subset = reassignable.filter(F.col("word") % SHARES == iteration % SHARES)
        reassignments = _compute_class_reassignments(subset, assignments, transitions)
        if reassignments.num_rows:
            assignments[reassignments["word"].to_numpy()] = reassignments[
                "target"
            ].to_numpy()
            transitions = _count_class_transitions(contexts, assignments, total_classes)
    return assignments, transitions


def reassign_word(
    word: int, before, after, assignments: np.ndarray, transitions: np.ndarray
) -> bool:
    """Assign a word to its best class and return whether the class changed.

    Updates ``assignments`` and ``transitions`` in place. To avoid fitting noise, the
    log-likelihood gain must outweigh the description length of a class id.
    """
    total_classes = len(transitions)
    current_class = assignments[word]
    incoming = np.bincount(assignments[before["word"]], before["count"], total_classes)
    outgoing = np.bincount(assignments[after["word"]], after["count"], total_classes)
    frequency = outgoing.sum()
    self_loops = after["count"][after["word"] == word].sum()
    incoming[current_class] -= self_loops
    outgoing[current_class] -= self_loops

    def update_transitions(class_id: int, sign: int) -> None:
        transitions[class_id, :] += sign * outgoing
        transitions[:, class_id] += sign * incoming
        transitions[class_id, class_id] += sign * self_loops

    update_transitions(current_class, -1)
    following = np.flatnonzero(outgoing)
    preceding = np.flatnonzero(incoming)
    diagonal = transitions.diagonal()
    gains = (
        _n_log_n_delta(transitions[:, following], outgoing[following]).sum(axis=1)
        + _n_log_n_delta(transitions[preceding].T, incoming[preceding]).sum(axis=1)
        + _n_log_n_delta(diagonal + outgoing, incoming + self_loops)
        - _n_log_n_delta(diagonal, incoming)
        - 2 * _n_log_n_delta(transitions.sum(axis=1) + incoming, frequency)
    )
    gains[current_class] += np.log(total_classes)
    assignments[word] = FIRST_FREE + np.argmax(gains[FIRST_FREE:])
    update_transitions(assignments[word], 1)
    return assignments[word] != current_class


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in ``n log n`` from adding ``increments`` to ``counts``."""
    new_counts = counts + increments
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )


def _count_class_transitions(
    contexts: DataFrame, assignments: np.ndarray, total_classes: int
) -> np.ndarray:
    def count_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(total_classes * total_classes)
        for batch in batches:
            after, offsets = from_binary_blocks(batch["after"], NEIGHBOUR_DTYPE)
            source_classes = assignments[batch["word"].to_numpy()][
                offsets_to_run_ids(offsets)
            ]
            totals += np.bincount(
                source_classes * total_classes + assignments[after["word"]],
                after["count"],
                total_classes**2,
            )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals[cells]})

    partial_counts = contexts.select("word", "after").mapInArrow(
        count_transitions, "cell long, count double"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    transitions = np.zeros((total_classes, total_classes))
    transitions.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return transitions


def _compute_class_reassignments(
    contexts: DataFrame, assignments: np.ndarray, transitions: np.ndarray
) -> pa.Table:
    def reassign_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        classes = assignments.copy()
        counts = transitions.copy()
        for batch in batches:
            for word, *context_blocks in zip(*batch.to_pydict().values()):
                reassign_word(
                    word,
                    *(
                        np.frombuffer(block, NEIGHBOUR_DTYPE)
                        for block in context_blocks
                    ),
                    classes,
                    counts,
                )
        changed_words = np.flatnonzero(classes != assignments)
        yield pa.record_batch({"word": changed_words, "target": classes[changed_words]})

    return contexts.mapInArrow(
        reassign_partition_words, "word long, target long"
    ).toArrow()
