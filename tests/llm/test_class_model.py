import math
import random
from collections import Counter

import numpy as np
import pytest

from candlemill.llm.class_model import fit_class_model, score_texts
from candlemill.llm.word_classes import FIRST_FREE, NEIGHBOUR_DTYPE, reassign_word
from candlemill.llm.words import TokenizedTexts
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    corpus,
    lower_ascii,
    make_edge_case_rows,
    split_on_whitespace,
    vocabulary,
)

WORDS = vocabulary(45, seed=7)
WORD_CLASSES = [WORDS[0::3], WORDS[1::3], WORDS[2::3]]


def generate_sentences(rng: random.Random, count: int) -> str:
    return " ".join(
        rng.choice(word_class) for _ in range(count) for word_class in WORD_CLASSES
    )


def tokenize(text: str | None) -> list:
    return [*split_on_whitespace(lower_ascii(text)), None]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        *((n, f"{generate_sentences(rng, 20)} rare{n % 40}") for n in range(100)),
        (None, None),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_class_model(corpus(spark, training), classes=6)


def test_learned_classes_do_not_mix_true_word_classes(model):
    classes = []
    for word_class in WORD_CLASSES:
        hashes = TokenizedTexts.split([" ".join(word_class).encode()]).hashes.view(
            np.int64
        )
        classes.append(
            set(model.classes[model.frequent.value.get_indexer(hashes) + FIRST_FREE])
        )
    assert len(set.union(*classes)) == sum(map(len, classes))


def test_probabilities_sum_to_one(model):
    assert (10 ** model.transition_scores()).sum(axis=1) == pytest.approx(1)
    emission_totals = np.bincount(model.classes, 10 ** model.emission_scores())
    assert emission_totals[np.unique(model.classes)] == pytest.approx(1)
    assert model.transitions.sum() == model.counts.sum()


def test_scores_match_sum_of_token_log_probabilities(spark, model, training):
    counts = Counter(token for _, text in training for token in tokenize(text))
    frequent = model.frequent.value
    transitions = model.transition_scores()
    word_ids = {None: 0} | {
        word: frequent.get_loc(
            TokenizedTexts.split([word.encode()]).hashes.view(np.int64)[0]
        )
        + FIRST_FREE
        for word in WORDS
    }
    emissions = {
        word: model.emission_scores()[word_id] for word, word_id in word_ids.items()
    }

    def build_expected_row(doc_id, text):
        tokens = tokenize(text)
        class_ids = model.classes[[0, *(word_ids.get(token, 1) for token in tokens)]]
        token_emissions = (
            emissions.get(t, math.log10((counts[t] + 0.5) / (100 + 20.5)))
            for t in tokens
        )
        total = counts.total() + 0.5 * (len(counts) + 1)
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / total) for token in tokens
        )
        n_known = sum(counts[token] > 0 for token in tokens)
        score = transitions[class_ids[:-1], class_ids[1:]].sum() + math.fsum(
            token_emissions
        )
        return (
            doc_id,
            len(tokens),
            n_known,
            counts.total(),
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )

    rows = [*training[:5], *make_edge_case_rows(), (7, training[0][1].upper())]
    assert_same_rows(
        score_texts(corpus(spark, rows), model),
        [build_expected_row(*row) for row in rows],
    )


def test_unseen_text_scores_above_unigram_baseline_and_reversed_text(spark, model):
    text = generate_sentences(random.Random(2), 50)
    rows = [(0, text), (1, " ".join(text.split()[::-1]))]
    original_row, reversed_row = sorted(
        score_texts(corpus(spark, rows), model).collect()
    )
    assert original_row.score > original_row.base_score + 50
    assert reversed_row.perplexity > 10 * original_row.perplexity


def test_model_fit_on_empty_corpus_returns_finite_scores(spark):
    (row,) = score_texts(
        corpus(spark, [(1, "a b")]), fit_class_model(corpus(spark, []))
    ).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and math.isfinite(row.score)


def test_reassign_word_matches_brute_force_likelihood_search():
    rng = np.random.default_rng(0)
    word_ids = np.cumsum(rng.integers(0, 3, 3000)) % 12
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (word_ids, np.roll(word_ids, -1)), 1)

    def count_class_bigrams(assignments):
        return np.eye(6)[assignments].T @ bigrams @ np.eye(6)[assignments]

    def log_likelihood(assignments):
        counts = count_class_bigrams(assignments)
        counts, totals = counts[counts > 0], counts.sum(axis=1)[counts.any(axis=1)]
        return (counts * np.log(counts)).sum() - 2 * (totals * np.log(totals)).sum()

    assignments = np.append([0, 1], rng.integers(FIRST_FREE, 6, 10))
    transitions = count_class_bigrams(assignments)
    for word in range(FIRST_FREE, 12):
        candidates = [
            np.where(np.arange(12) == word, class_id, assignments)
            for class_id in range(2, 6)
        ]
        best = max(
            candidates,
            key=lambda c: log_likelihood(c)
            + (c[word] == assignments[word]) * np.log(6),
        )
        neighbours = [
            np.array([*enumerate(counts)], NEIGHBOUR_DTYPE)
            for counts in (bigrams[:, word], bigrams[word])
        ]
        reassign_word(word, *neighbours, assignments, transitions)
        assert (assignments == best).all() and (
            transitions == count_class_bigrams(assignments)
        ).all()
