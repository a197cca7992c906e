"""Detect and remove passages in training texts that overlap with benchmark items.

The items are indexed in a suffix automaton, and each text is streamed through it within its own
partition. A match cannot span a bigram that appears in no item, so texts are split at those bigrams
and only segments long enough to contain a match are scanned.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    span_coverage_mask,
    reduce_runs,
    to_list_array,
)
from candlemill.llm.automaton import ROOT, SuffixAutomaton
from candlemill.llm.corpus import (
    pack_row,
    document_key,
    num_partitions_for,
    settle,
    count_rows_and_bytes,
    unpack_row,
)
from candlemill.llm.tasks import (
    ROW_OVERHEAD_BYTES,
    CachedBroadcast,
    annotate,
    to_utf8_bytes,
)
from candlemill.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

AUTOMATON_BYTES = 1024**2
FILTER_BITS = 22
MATCHES_SCHEMA = "array<struct<start: long, end: long, longest: long, item_id: string>>"
MATCH_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "longest": pa.int64(), "item_id": "str"}
)
RESULT_SCHEMA = (
    "n_words long, n_hit long, longest_match long, item_ids array<string>,"
    " spans array<struct<start: long, end: long>>, clean_text string"
)


class ItemMatcher:
    """Finds word sequences that match a benchmark item and meet its length threshold."""

    def __init__(
        self, ids: list[str | None], texts: list[bytes], max_words: int, coverage: float
    ):
        words = _split_normalised_words(texts)
        items = [
            words.hashes[a:b].tolist() for a, b in zip(words.bounds, words.bounds[1:])
        ]
        thresholds = [
            min(max_words, math.ceil(round(coverage * len(item), 9))) for item in items
        ]
        self.automaton = automaton = SuffixAutomaton(items)

        self.items_at: dict[int, dict[int, set]] = {}
        for item_id, item, threshold in zip(ids, items, thresholds):
            for state in automaton.window_states(item, threshold):
                self.items_at.setdefault(state, {}).setdefault(threshold, set()).add(
                    item_id
                )
        # Output links: for each state, the first state in its suffix link chain that has items.
        self.marked = [ROOT] * len(automaton.links)
        for state in np.argsort(automaton.lengths)[1:].tolist():
            output_link = self.marked[automaton.links[state]]
            self.marked[state] = state if state in self.items_at else output_link

        self.neighbours = np.zeros(2**FILTER_BITS, bool)
        self.neighbours[_bigram_filter_slots(words)] = True
        self.least_limits = np.full(2**FILTER_BITS, 255, np.uint8)
        word_thresholds = np.repeat(
            np.minimum(thresholds, 255).astype(np.uint8), words.counts
        )
        np.minimum.at(self.least_limits, _filter_slots(words.hashes), word_thresholds)

    def matches(self, words: TokenizedTexts) -> list[list[dict]]:
        """Return each text's matching spans per item, as word offsets within that text."""
        results: list[list[dict]] = [[] for _ in words.texts]
        for text_index, start, end in self._stretches(words):
            last_span_by_item: dict[str | None, dict] = {}
            states = self.automaton.stream(words.hashes[start:end].tolist())
            for stop, (state, length) in enumerate(
                states, start - int(words.bounds[text_index]) + 1
            ):
                for threshold, item_id in self._reached(state, length):
                    span = last_span_by_item.get(item_id)
                    if span is None or span["end"] < stop - threshold:
                        span = {
                            "start": stop - threshold,
                            "longest": 0,
                            "item_id": item_id,
                        }
                        last_span_by_item[item_id] = span
                        results[text_index].append(span)
                    span.update(end=stop, longest=max(span["longest"], length))
        return results

    def _reached(self, state: int, length: int) -> Iterator[tuple[int, str | None]]:
        """Yield ``(threshold, item_id)`` for each item whose length threshold this match meets."""
        state = self.marked[state]
        while state != ROOT:
            for threshold, ids in self.items_at[state].items():
                if threshold <= length:
                    yield from ((threshold, item_id) for item_id in ids)
            state = self.marked[self.automaton.links[state]]

    def _stretches(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Return ``(text_index, start, end)`` for each segment that could contain a match."""
        is_boundary = np.ones(len(words) + 1, bool)
        is_boundary[1:-1] = ~self.neighbours[_bigram_filter_slots(words)]
        is_boundary[words.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        min_lengths = reduce_runs(
            self.least_limits[_filter_slots(words.hashes)], offsets, np.minimum
        )
        candidates = np.flatnonzero(np.diff(offsets) >= min_lengths)
        text_indices = np.searchsorted(words.bounds, offsets[candidates], "right") - 1
        return zip(
            text_indices.tolist(),
            offsets[candidates].tolist(),
            offsets[candidates + 1].tolist(),
        )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    max_words: int = 10,
    coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag each word sequence shared with a ``benchmark`` item (``item_id``, ``text``) that is at
    least ``max_words`` long or covers at least the fraction ``coverage`` of that item.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Adds
    ``n_words``, ``n_hit``, ``spans`` (flagged word spans), ``clean_text`` (the text without them),
    ``item_ids`` (sorted strings), and ``longest_match`` (length of the longest flagged match).

    Each automaton indexes about ``automaton_bytes`` of item text and needs on the order of a
    hundred times that in memory. Larger benchmarks are sharded across several automata, and each
    shard costs one more scan of the texts.

    Texts and items that are null or have no words match nothing, and ``clean_text`` is still
    non-null. Long texts are not truncated. Items with identical text are all reported, and each id
    is listed once. An item with a null id flags words but is omitted from ``item_ids``. Document
    ids may be null or duplicated, and duplicate rows get the same result. Either input may be
    empty. Other columns are preserved unless their names collide with an output column.
    """
    if max_words < 1 or not 0 < coverage <= 1:
        raise ValueError(
            "max_words must be positive, and coverage above 0 and at most 1"
        )
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_items, n_bytes = count_rows_and_bytes(items)
    n_shards = num_partitions_for(
        n_bytes + n_items * ROW_OVERHEAD_BYTES, automaton_bytes
    )

    def build_matcher(shard: int) -> CachedBroadcast[ItemMatcher]:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        ids = shard_items["item_id"].to_pylist()
        texts = to_utf8_bytes(shard_items["text"])
        return CachedBroadcast(
            documents.sparkSession, ItemMatcher(ids, texts, max_words, coverage)
        )

    df = documents.select(document_key(), "text", pack_row(documents.columns))
    if n_shards == 1:
        df = df.withColumn("matches", F.array().cast(MATCHES_SCHEMA))
    else:
        matched = _find_matching_documents(df, build_matcher(1))
        for shard in range(2, n_shards):
            matched = matched.union(_find_matching_documents(df, build_matcher(shard)))
        matched = matched.groupBy("document").agg(
            F.flatten(F.collect_list("matches")).alias("matches")
        )
        df = df.join(matched, "document", "left")
    final_matcher = build_matcher(0)

    def match_and_summarize(texts: list[bytes], prior_matches: pa.Array) -> dict:
        words = _split_normalised_words(texts)
        match_pairs = zip(final_matcher.value.matches(words), prior_matches.to_pylist())
        return _summarize_matches(
            words, [current + (prior or []) for current, prior in match_pairs]
        )

    annotated = annotate(df, match_and_summarize, RESULT_SCHEMA, F.col("matches"))
    output_cols = {name: F.col(name) for name in annotated.columns[len(df.columns) :]}
    return unpack_row(annotated, documents.columns, output_cols)


def _split_normalised_words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts.split(texts, NOT_ALPHANUMERIC, lower=True)


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FILTER_BITS)).view(np.int64)


def _bigram_filter_slots(words: TokenizedTexts) -> np.ndarray:
    return _filter_slots(words.hashes[:-1] * GOLDEN_RATIO_64 + words.hashes[1:])


def _find_matching_documents(
    df: DataFrame, matcher: CachedBroadcast[ItemMatcher]
) -> DataFrame:
    def match(texts: list[bytes]) -> dict:
        return {
            "matches": pa.array(
                matcher.value.matches(_split_normalised_words(texts)),
                pa.list_(MATCH_ARROW_TYPE),
            )
        }

    matched = annotate(df, match, f"matches {MATCHES_SCHEMA}").filter(
        F.size("matches") > 0
    )
    return settle(matched.select("document", "matches").distinct())


def _summarize_matches(words: TokenizedTexts, matches: list[list[dict]]) -> dict:
    offsets = counts_to_offsets([len(text_matches) for text_matches in matches])
    flat = pa.array(
        [match for text_matches in matches for match in text_matches], MATCH_ARROW_TYPE
    )
    starts, ends, longest = (
        flat.field(name).to_numpy() for name in ("start", "end", "longest")
    )
    text_offsets = np.repeat(words.bounds[:-1], np.diff(offsets))
    hit_mask = span_coverage_mask(
        text_offsets + starts, text_offsets + ends, len(words)
    )

    text_indices, *endpoints = words.marked_spans(hit_mask)
    endpoints = [endpoint - words.bounds[text_indices] for endpoint in endpoints]
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    ids = [
        sorted({match["item_id"] for match in text_matches} - {None})
        for text_matches in matches
    ]
    return {
        "n_words": words.counts,
        "n_hit": reduce_runs(hit_mask, words.bounds),
        "longest_match": reduce_runs(longest, offsets, np.maximum),
        "item_ids": pa.array(ids, pa.list_(pa.string())),
        "spans": to_list_array(
            spans, np.searchsorted(text_indices, np.arange(len(words.bounds)))
        ),
        "clean_text": words.without(hit_mask),
    }
