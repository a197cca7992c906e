import os
import random
from collections import defaultdict
from itertools import accumulate, batched, combinations
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlemill.llm import packing, tokens
from tests.comparing import assert_same_rows
from tests.llm.texts import corpus, make_edge_case_rows, generate_text

EDGE_CASE_TEXT = "It's é ́x ΟΔΟΣ 12<|endoftext|>3 <|startoftext|>   \u0085a ​"


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))


def test_best_fit_subset_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        lengths, capacity = [rng.randint(5, 40) for _ in range(8)], rng.randint(0, 100)
        items_by_length = {length: [None] * lengths.count(length) for length in lengths}
        selected = packing.find_best_fit_subset(
            sorted(items_by_length), items_by_length, capacity
        )
        subset_sums = (
            sum(subset) for size in range(9) for subset in combinations(lengths, size)
        )
        assert sum(selected) == max(total for total in subset_sums if total <= capacity)
        assert all(
            selected.count(length) <= lengths.count(length) for length in selected
        )


def test_packing_uses_fewer_bins_than_first_fit_decreasing():
    bins, offsets = packing.pack_bins([5, 4, 4, 3, 2, 2], capacity=10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 0, 1], [0, 0, 4, 5, 8, 8])


def test_realistic_document_lengths_use_minimum_bin_count():
    lengths = np.random.default_rng(0).lognormal(6.2, 1.1, 5000).astype(int) % 4096 + 1
    bins, _ = packing.pack_bins(lengths.tolist(), capacity=4096)
    assert bins.max() + 1 == np.ceil(lengths.sum() / 4096)


def test_word_encoder_matches_text_encoder_even_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "CACHE_TOKENS", 3000)
    tokenizer_json = Path(tokenizer_path("word_bpe_49k")).read_text("utf-8")
    rng = random.Random(0)
    word_encoder = tokens.WordEncoder(tokenizer_json)
    text_encoder = tokens.TextEncoder(tokenizer_json)
    for texts in [
        [b""],
        *(
            [EDGE_CASE_TEXT.encode(), b"", generate_text(rng, 200).encode()]
            for _ in range(9)
        ),
    ]:
        np.testing.assert_equal(word_encoder.encode(texts), text_encoder.encode(texts))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_every_token_is_packed_once_into_nearly_full_sequences(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(packing, "GROUP_DOCUMENTS", 200)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(400)]
    rows = [
        *enumerate([*texts, EDGE_CASE_TEXT, " a" * 255, " a" * 256]),
        *make_edge_case_rows(),
    ]
    packed_df = packing.pack_documents(
        corpus(spark, rows), tokenizer_path(name), 1, 256, by_word
    )
    chunks = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, chunk in enumerate(batched(token_ids, 256)):
            token_bytes = np.array(chunk, "<u4").tobytes()
            expected.append(
                (doc_id, chunk_index, 256 * chunk_index, len(chunk), token_bytes)
            )
    assert_same_rows([chunk[:5] for chunk in chunks], expected)

    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    assert len(chunks_by_sequence) <= 1.02 * sum(chunk.length for chunk in chunks) / 256
    for sequence in packing.assemble_sequences(packed_df).collect():
        sequence_chunks = chunks_by_sequence.pop(sequence.sequence_id)
        *offsets, total = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert sequence.offsets == offsets and total <= 256
        assert sequence.ids == b"".join(chunk.ids for chunk in sequence_chunks)
    assert not chunks_by_sequence
