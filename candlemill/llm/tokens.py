"""Encode texts to token ids with a ``tokenizers`` file and split them into bounded-length pieces."""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlemill.llm.arrays import (
    counts_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    reduce_runs,
    to_binary_blocks,
)
from candlemill.llm.tasks import CachedBroadcast, iter_text_chunks
from candlemill.llm.words import TokenizedTexts

TOKEN_DTYPE = np.dtype("<u4")
CACHE_SLOT_DTYPE = np.dtype([("hash", "<u8"), ("start", "<i4"), ("count", "<i4")])
CACHE_SLOTS = 2**22
CACHE_TOKENS = 2**23
WORDS_PER_CALL = 512


class TextEncoder:
    """Encodes each text in a single tokenizer call. Works with any tokenizer."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        decoded = (text.decode(errors="replace") for text in texts)
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        flat_ids = np.fromiter(
            (token for text_ids in ids for token in text_ids), TOKEN_DTYPE
        )
        return flat_ids, counts_to_offsets([len(text_ids) for text_ids in ids])


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its token ids in a fixed-size hash table.

    Only valid for tokenizers that split on whitespace and discard it.
    """

    used = 0

    @cached_property
    def cache(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(CACHE_SLOTS, CACHE_SLOT_DTYPE), np.zeros(
            CACHE_TOKENS, TOKEN_DTYPE
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        table, pool = self.cache
        words = TokenizedTexts.split(texts)
        vocab_indices, codes = words.vocabulary()
        hashes = words.hashes[vocab_indices]
        entries = table[hashes % CACHE_SLOTS]
        is_cached = (entries["hash"] == hashes) & (entries["count"] > 0)
        entries = entries[is_cached]
        new_ids, new_counts = self._encode_words(words.spell(vocab_indices[~is_cached]))
        self._remember(hashes[~is_cached], new_ids, new_counts)

        ids = np.concatenate(
            [pool[concat_ranges(entries["start"], entries["count"])], new_ids]
        )
        counts = np.concatenate([entries["count"], new_counts])
        positions = (
            np.where(
                is_cached, np.cumsum(is_cached), len(entries) + np.cumsum(~is_cached)
            )[codes]
            - 1
        )
        starts = counts_to_offsets(counts)[positions]
        counts = counts[positions]
        return ids[concat_ranges(starts, counts)], counts_to_offsets(
            reduce_runs(counts, words.bounds)
        )

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = b" ".join(words[start : start + WORDS_PER_CALL]).decode(
                errors="replace"
            )
            chunk = chunk.split(" ")
            encoded = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            word_indices = np.array(encoded.word_ids, np.int64)
            counts[start : start + len(chunk)] = np.bincount(
                word_indices, minlength=len(chunk)
            )
        return np.array(ids, TOKEN_DTYPE), counts

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        """Cache words in free slots until full. Frequent words appear early, so none is evicted."""
        table, pool = self.cache
        if self.used + len(ids) > len(pool):
            return
        pool[self.used : self.used + len(ids)] = ids
        starts = self.used + counts_to_offsets(counts)[:-1]
        self.used += len(ids)
        slots = hashes % CACHE_SLOTS
        is_free = table["count"][slots] == 0
        table[slots[is_free]] = np.rec.fromarrays(
            [hashes, starts, counts], dtype=CACHE_SLOT_DTYPE
        )[is_free]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_length`` tokens.

    The last piece may be shorter. Returns ``doc_id``, a zero-based ``piece``, ``start``,
    ``length``, and ``ids`` as little-endian uint32 values. The tokenizer file is read on the
    driver and broadcast to the executors. ``by_word`` is many times faster, but only valid for
    tokenizers that split on whitespace and discard it.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for a token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = CachedBroadcast(
        documents.sparkSession, (WordEncoder if by_word else TextEncoder)(definition)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                ids, offsets = encoder.value.encode(texts)
                doc_lengths = np.diff(offsets) + 1
                counts = -(-doc_lengths // max_length)
                doc_indices = offsets_to_run_ids(counts_to_offsets(counts))
                piece_indices = concat_ranges(0 * counts, counts)
                lengths = np.minimum(
                    doc_lengths[doc_indices] - piece_indices * max_length, max_length
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * max_length,
                        "length": lengths,
                        "ids": to_binary_blocks(
                            np.insert(ids, offsets[1:], end_id),
                            counts_to_offsets(lengths),
                        ),
                    }
                )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
