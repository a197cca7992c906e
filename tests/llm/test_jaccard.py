import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from candlemill.llm import jaccard, relay
from candlemill.llm.arrays import mix64
from candlemill.llm.signatures import PartEnum
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    corpus,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    apply_word_edits,
    ngrams,
    split_on_whitespace,
)


def is_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_jaccard_groups(rows):
    tokenized_texts = [split_on_whitespace(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        set(ngrams(words, min(len(words), 5))) if words else set()
        for words in tokenized_texts
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    indices_with_id = [i for i, (doc_id, _) in enumerate(rows) if doc_id is not None]
    link_counts = Counter()
    for i, j in combinations(indices_with_id, 2):
        left, right = shingle_sets[i], shingle_sets[j]
        if len(left) < 2 * len(right) < 4 * len(left) and is_similar(left, right, 75):
            merged = groups[rows[i][0]] | groups[rows[j][0]]
            groups.update(dict.fromkeys(merged, merged))
            link_counts.update([i, j])
    return [
        (doc_id, len(shingle_sets[i]), min(groups[doc_id]), link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize("percent", [50, 75, 95, 100])
def test_similar_sets_always_share_a_signature(percent):
    rng = random.Random(percent)
    scheme = PartEnum(percent)
    n_similar_pairs = 0
    for size in [*range(1, 40), 100, 400] * 3:
        pool = [rng.getrandbits(63) for _ in range(size + size // 3 + 1)]
        sets = [set(rng.sample(pool, rng.randint(size, len(pool)))) for _ in range(8)]
        sets += [
            elements | {rng.getrandbits(63) for _ in range(size // 8)}
            for elements in sets[:3]
        ]
        counts = Counter(element for elements in sets for element in elements)
        signatures = [
            set(
                scheme.sign(
                    mix64(np.array([*elements], np.uint64)),
                    np.array([counts[e] for e in elements]),
                )
            )
            for elements in sets
        ]
        for i, j in combinations(range(len(sets)), 2):
            if is_similar(sets[i], sets[j], percent):
                n_similar_pairs += 1
                assert signatures[i] & signatures[j]
    assert n_similar_pairs > 100


def test_unrelated_sets_share_no_signature_even_if_all_elements_are_frequent():
    rng = np.random.default_rng(1)
    scheme = PartEnum(75)
    sets = rng.integers(2**64, size=(200, 300), dtype=np.uint64)
    signatures = np.concatenate(
        [scheme.sign(elements, np.full(300, 9)) for elements in sets]
    )
    assert len(np.unique(signatures)) == len(signatures)


def test_groups_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(relay, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 300)
    rng = random.Random(3)
    base_texts = [generate_text(rng, length) for length in (3, 9, 30, 60, 120, 120)]
    texts = [
        apply_word_edits(rng, text, rng.randint(0, 6))
        for text in base_texts
        for _ in range(30)
    ]
    passage = generate_text(rng, 60)
    words = generate_text(rng, 300).split()
    texts += [f"{passage} {generate_text(rng, length)}" for length in range(5, 30)]
    texts += [" ".join(words[start : start + 74]) for start in range(0, 200, 10)]
    texts += [
        "a b c d e f g",
        "A B\nC d e f g h",
        "a b c d e f g h i j",
        *[base_texts[2]] * 40,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, texts[0]),
        (9006, texts[1]),
    ]
    documents_df = corpus(spark, rows)
    groups_df = jaccard.find_near_duplicate_groups(
        documents_df, batch_bytes=60_000, count_links=True
    )
    assert_same_rows(groups_df, brute_force_jaccard_groups(rows))


def test_empty_corpus_returns_empty_result_with_link_count_column(spark):
    groups_df = jaccard.find_near_duplicate_groups(corpus(spark, []), count_links=True)
    assert groups_df.dtypes[-1] == ("n_links", "bigint") and groups_df.isEmpty()
