import random

import numpy as np
import pytest

from candlemill.llm.boosting import fit_forest
from candlemill.llm.corpus import sample_labelled_documents
from candlemill.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from candlemill.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.texts import corpus, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, label int"
# Synthetic insults and their misspellings.
INSULTS = ["squawkwit", "blorthead", "crumbjaw"]
MISSPELT_INSULTS = ["squawkwitt", "BLORTHEADS!", "ccrumbjaw"]


def fit_and_score(spark, fit, score, examples, test_texts):
    """Fit a model on ``examples`` and return the scores of ``test_texts`` in order.

    Edge-case rows are included in both training and scoring.
    """
    rows = [(n, text) for n, (text, _) in enumerate(examples)] + make_edge_case_rows()
    labels = [(n, label) for n, (_, label) in enumerate(examples)] + [
        (9000, 0),
        (9001, None),
    ]
    model = fit(corpus(spark, rows), make_df(spark, labels, LABEL_SCHEMA))
    scored_rows = score(
        corpus(spark, [*enumerate(test_texts), *make_edge_case_rows()]), model
    ).collect()
    score_by_text = {text: value for _, text, value in scored_rows}
    assert len(scored_rows) == len(test_texts) + len(make_edge_case_rows())
    assert all(
        0 <= value <= 1 and value == score_by_text[text]
        for _, text, value in scored_rows
    )
    assert score_by_text[None] == score_by_text[""]
    return np.array([score_by_text[text] for text in test_texts])


def test_toxicity_model_flags_unseen_misspellings_but_not_clean_text(spark):
    rng = random.Random(0)

    def make_text(words):
        return (
            f"{generate_text(rng, rng.randint(20, 60))} {generate_text(rng, 2, words)}"
        )

    examples = [(make_text(INSULTS), 1) for _ in range(60)] + [
        (make_text(["so"]), 0) for _ in range(300)
    ]
    test_texts = [
        *(make_text(MISSPELT_INSULTS) for _ in range(30)),
        *(make_text(["so"]) for _ in range(60)),
        "",
    ]
    scores = fit_and_score(
        spark, fit_toxicity_model, score_toxicity, examples, test_texts
    )
    assert (scores[:30] >= 0.7).mean() >= 0.9
    assert scores[30:].max() < 0.5


def test_quality_model_separates_unseen_corrupted_text_from_prose(spark):
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:20] * 30,
    ]

    def make_example(n):
        text = generate_text(rng, rng.randint(20, 200)) + "."
        return (text, 1) if n % 2 else (corruptions[n % 3](text), 0)

    examples = [*map(make_example, range(300))]
    test_texts = [make_example(n)[0] for n in range(60)]
    scores = fit_and_score(
        spark, fit_quality_model, score_quality, examples, test_texts
    )
    assert ((scores >= 0.7) == np.arange(60) % 2).all()


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_toxicity_model, score_toxicity), (fit_quality_model, score_quality)],
)
def test_single_class_training_data_gives_constant_score(spark, fit, score):
    documents_df = corpus(spark, [(1, "a b"), (2, "c"), (3, None)])
    scored_df = score(
        documents_df, fit(documents_df, make_df(spark, [(1, 0), (2, 0)], LABEL_SCHEMA))
    )
    (value,) = {row[-1] for row in scored_df.collect()}
    assert 0 < value < 0.5


def test_labelled_sample_respects_limit_and_has_unique_valid_ids(spark):
    documents_df = corpus(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = make_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)],
        LABEL_SCHEMA,
    )
    assert_same_rows(
        sample_labelled_documents(documents_df, labels_df, 9),
        [(1, 1, "b"), (2, 0, None)],
    )
    assert sample_labelled_documents(documents_df, labels_df, 1).count() == 1


def test_computes_statistics_for_short_and_empty_texts():
    statistics = compute_text_statistics([b"Go go GO.\n\nGo go GO.\n12", b""])
    expected = {
        "bytes": 23,
        "words": 7,
        "upper_case": 6 / 23,
        "digits": 2 / 23,
        "longest_word": 3,
        "distinct_lines": 2 / 3,
        "ended_lines": 2 / 3,
        "top_1_gram": 4 / 7,
        "repeated_3_grams": 1 / 5,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in statistics.values())


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    rows = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (rows[:, 0] > 0.2) ^ (rows[:, 2] > -0.3)
    forest = fit_forest(rows[:2000], labels[:2000], trees=20, depth=3, rate=0.3)
    probabilities = forest.probabilities(rows[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.97

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + 1 + goes_right)

    margins = np.array(
        [sum(get_leaf_value(tree, row) for tree in range(20)) for row in rows[2000:]]
    )
    assert probabilities == pytest.approx(1 / (1 + np.exp(-forest.bias - margins)))
