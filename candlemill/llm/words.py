"""Vectorized word splitting and hashing for batches of texts, without per-word Python objects."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    counts_to_offsets,
    mix64,
    concat_ranges,
    reduce_runs,
)

# Word separator bytes. All are ASCII, so multi-byte UTF-8 characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    ``data`` holds the concatenated texts, padded with spaces and with every separator replaced by
    a space. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words
    ``bounds[t]:bounds[t + 1]``.
    """

    texts: list[bytes]
    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: list[bytes], separators: bytes = WHITESPACE, lower: bool = False
    ):
        """Split UTF-8 texts on the separators. ``lower`` lowercases ASCII letters only."""
        table = bytes.maketrans(separators, b" " * len(separators))
        data = b" ".join([b"", *texts, b" " * 8]).translate(
            table.lower() if lower else table
        )
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            texts, data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def load(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read ``lengths`` bytes of ``data``, capped at eight, at each offset as a uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self.load(self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
        blocks = self.load(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += reduce_runs(
            mix64(mix64(blocks) + offsets.view(np.uint64)),
            counts_to_offsets(extra_blocks),
        )
        return hashes

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one occurrence index per distinct word and the dictionary code of every word."""
        encoded = pa.array(self.hashes).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        vocab_indices = np.empty(len(encoded.dictionary), np.int64)
        vocab_indices[codes] = np.arange(len(codes))
        return vocab_indices, codes

    def spell(self, word_indices: np.ndarray) -> list[bytes]:
        byte_ranges = zip(
            self.starts[word_indices].tolist(), self.ends[word_indices].tolist()
        )
        return [self.data[start:end] for start, end in byte_ranges]

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def span_hashes(
        self, span_starts: np.ndarray, widths: np.ndarray | int, lane: int = 0
    ):
        """Return rolling 64-bit hashes of word spans. Lanes 0 and 1 give independent hashes."""
        base = int(MIX_MULTIPLIERS[lane])
        powers = np.cumprod(np.full(len(self), base, np.uint64))
        inverse_powers = np.cumprod(np.full(len(self), pow(base, -1, 2**64), np.uint64))
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            (mix64(self.hashes) if lane else self.hashes) * powers, out=prefix_sums[1:]
        )
        return mix64(
            (prefix_sums[span_starts + widths] - prefix_sums[span_starts])
            * inverse_powers[span_starts]
        )

    def marked_spans(
        self, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each maximal span of masked words in a text."""
        before = np.append(False, mask)
        after = np.append(mask, False)
        is_boundary = before != after
        is_boundary[self.bounds] = True
        span_starts = np.flatnonzero(is_boundary & after)
        span_ends = np.flatnonzero(is_boundary & before)
        return (
            np.searchsorted(self.bounds, span_starts, "right") - 1,
            span_starts,
            span_ends,
        )

    def without(self, mask: np.ndarray) -> pa.StringArray:
        """Return the original texts with the masked words and their trailing separators removed."""
        text_indices, span_starts, span_ends = self.marked_spans(mask)
        byte_starts = self.starts[span_starts] - self.origins[text_indices]
        byte_ends = (
            np.append(self.starts, len(self.data))[span_ends]
            - self.origins[text_indices]
        )
        offsets_by_text: dict[int, list[int]] = {}
        for text_index, byte_start, byte_end in zip(
            text_indices.tolist(), byte_starts.tolist(), byte_ends.tolist()
        ):
            offsets_by_text.setdefault(text_index, [0]).extend((byte_start, byte_end))
        texts = list(self.texts)
        for text_index, offsets in offsets_by_text.items():
            retained_ranges = zip(offsets[0::2], [*offsets[1::2], None])
            texts[text_index] = b"".join(
                self.texts[text_index][start:end] for start, end in retained_ranges
            )
        return pa.array(texts, pa.binary()).view(pa.string())
