import math
import random

import pytest

from candlemill.llm.licenses import MENTION_TEMPLATES, Template, scan_licenses
from candlemill.sources.scratch import materialize
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.texts import (
    corpus,
    make_edge_case_rows,
    extract_normalized_words,
    generate_text,
    ngrams,
)


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrames materialized to the shared directory, in call order."""
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr("candlemill.llm.corpus.materialize", materialize_spy)
    return materialized_dfs


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(0)
    fragments = [
        "GNU general",
        "public-License",
        "license",
        "Apache",
        "MIT",
        "MİT",
        "cc",
        "BY",
        "byé",
    ]
    rows = [
        *enumerate(
            generate_text(rng, rng.randint(1, 60), fragments) for _ in range(150)
        ),
        *make_edge_case_rows(),
    ]
    rows += [rows[0], (9200, "x " * 40_000 + "cc by")]

    def build_expected_row(doc_id, text):
        words = extract_normalized_words(text)
        matches = []
        for template in MENTION_TEMPLATES:
            phrase = tuple(extract_normalized_words(template.text))
            positions = (
                pos
                for pos, ngram in enumerate(ngrams(words, len(phrase)))
                if ngram == phrase
            )
            matches += [(pos, template.label, 1.0) for pos in positions]
        return doc_id, text, len(words), sorted(matches)

    actual = scan_licenses(corpus(spark, rows), MENTION_TEMPLATES).collect()
    assert_same_rows(actual, [build_expected_row(*row) for row in rows])


def test_notice_matching_allows_rewording_but_requires_aligned_key_phrases(spark):
    prefix = "Redistribution and use in source and binary forms"
    suffix = "the following conditions are met"
    labels_by_text = {
        f"{prefix}, with or without modification, are permitted provided that {suffix}": [
            "bsd"
        ],
        f"# {prefix},\n# with or without any changes, are permitted provided that {suffix}": [
            "bsd"
        ],
        f"{prefix}, with or without modification, are not permitted provided that {suffix}": [],
        f"{prefix} {'ba ' * 30} with or without modification, are permitted provided that {suffix}": [],
        "source and binary forms ba de fi go are permitted": [],
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
        "Licensed under the Apache License, Version 1.1.": ["apache"],
        "It is under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "See the GNU Lesser General Public License. CC BY-NC 4.0": [
            "lgpl",
            "cc-by",
            "cc-by-nc",
        ],
    }
    actual = scan_licenses(corpus(spark, enumerate(labels_by_text))).collect()
    assert {
        row.text: [match.label for match in row.matches] for row in actual
    } == labels_by_text
    exact_score, reworded_score = (row.matches[0].score for row in sorted(actual)[:2])
    assert exact_score == 1 > reworded_score


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            corpus(spark, []), [Template("odd", "some words", ("other words",))]
        )


def test_tokenizes_on_non_alphanumeric_ascii_characters(spark, stored):
    chars = [*map(chr, range(256)), "\u212a", "\u2028", "😀"]
    rows = [
        *enumerate(f"{char}MIT{char * 2}License{char}" for char in chars),
        *make_edge_case_rows(),
    ]

    def build_expected_row(doc_id, text):
        words = extract_normalized_words(text)
        return (
            doc_id,
            text,
            len(words),
            [(0, "mit", 1.0)] if words == ["mit", "license"] else [],
        )

    actual = scan_licenses(materialize(corpus(spark, rows))).collect()
    assert_same_rows(actual, [build_expected_row(*row) for row in rows])
    assert "split(" in get_query_plan(
        stored[0]
    ) and "regexp_extract_all" not in get_query_plan(stored[0])


def test_tokenizes_once_and_retains_words_only_for_candidate_notices(spark, stored):
    texts = ["ba MIT de", "license ba MIT", "ba MIT License", None]
    scan_licenses(materialize(corpus(spark, enumerate(texts))))
    tokenized_df, matches_df = stored
    assert get_query_plan(tokenized_df).count(
        "split("
    ) == 1 and "split(" not in get_query_plan(matches_df)
    expected = [
        (0, 3, None),
        (1, 3, ["license", None, "mit"]),
        (2, 3, [None, "mit", "license"]),
        (3, 0, None),
    ]
    assert_same_rows(
        tokenized_df.select("document.doc_id", "n_words", "words"), expected
    )


def test_idf_weights_include_non_candidate_rows(spark):
    template = Template("made-up", "ba de fi go", ("ba",))
    rows = [
        (1, "ba"),
        (1, "ba"),
        (1, None),
        (2, ""),
        (None, "de fi go"),
        *[(None, "fi go")] * 3,
    ]
    ba_idf, de_idf = (
        1 + math.log((len(rows) + 1) / (doc_freq + 1)) for doc_freq in (2, 1)
    )
    match = (0, "made-up", round(ba_idf / (ba_idf + de_idf), 9))
    actual = scan_licenses(corpus(spark, rows), [template], min_score=0.1).collect()
    expected = [
        (*row, len(extract_normalized_words(row[1])), [match] * (row[1] == "ba"))
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_counts_words_with_no_templates(spark):
    actual_df = scan_licenses(corpus(spark, [(1, "MIT License"), (2, None)]), [])
    assert_same_rows(actual_df, [(1, "MIT License", 2, []), (2, None, 0, [])])
