import math
import random

import pytest

from candlemill.llm.automaton import SuffixAutomaton
from candlemill.llm.decontamination import AUTOMATON_BYTES, decontaminate
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    corpus,
    make_edge_case_rows,
    extract_normalized_words,
    generate_text,
    ngrams,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items, max_words, coverage):
    ngram_index = {}
    for item_id, text in items:
        words = extract_normalized_words(text)
        ngram_size = min(max_words, math.ceil(coverage * len(words)))
        for ngram in ngrams(words, ngram_size) if words else []:
            ngram_index.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words, hit_positions, item_ids = extract_normalized_words(text), set(), set()
        for ngram_size in set(map(len, ngram_index)):
            for pos, ngram in enumerate(ngrams(words, ngram_size)):
                if ngram in ngram_index:
                    hit_positions.update(range(pos, pos + ngram_size))
                    item_ids.update(ngram_index[ngram])
        clean_words = [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, item_ids - {None})
        ), clean_words


def test_automaton_tracks_longest_match_in_any_sequence():
    rng = random.Random(0)
    for _ in range(200):
        *items, text = [
            "".join(rng.choices("abc", k=rng.randint(0, 25))) for _ in range(5)
        ]
        expected_lengths = [
            max(
                n
                for n in range(end + 1)
                if any(text[end - n : end] in item for item in items)
            )
            for end in range(1, len(text) + 1)
        ]
        assert [
            length for _, length in SuffixAutomaton(items).stream(text)
        ] == expected_lengths


@pytest.mark.parametrize(
    ("max_words", "coverage", "automaton_bytes"),
    [(10, 1.0, AUTOMATON_BYTES), (7, 0.75, 1500)],
)
def test_hits_match_brute_force_ngram_lookup(
    spark, max_words, coverage, automaton_bytes
):
    rng = random.Random(1)
    small_vocab = ["Ba,", "dé", "fi-2"]
    items = [
        (n, generate_text(rng, rng.randint(4, 25), small_vocab)) for n in range(25)
    ]
    items += [
        (100, items[0][1]),
        (3, "one"),
        (None, "世界"),
        (101, None),
        (102, "?!"),
        items[1],
    ]
    texts = [
        f"{generate_text(rng, 30, small_vocab)} {generate_text(rng, 9)} {items[n][1].upper()}"
        for n in range(25)
    ]
    rows = [
        *enumerate([*texts, *(generate_text(rng, 40) for _ in range(20))]),
        *make_edge_case_rows(),
    ]
    benchmark_df = make_df(spark, items, BENCHMARK_SCHEMA)
    report_df = decontaminate(
        corpus(spark, rows), benchmark_df, max_words, coverage, automaton_bytes
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            row.item_ids,
            extract_normalized_words(row.clean_text),
        )
        for row in report_df.collect()
    ]
    assert_same_rows(
        actual, brute_force_contamination(rows, items, max_words, coverage)
    )


def test_spans_are_removed_from_original_text_and_do_not_cross_documents(spark):
    rows = [(1, "Say: ONE, two; three four! Done. One two"), (2, "three")]
    report_df = decontaminate(
        corpus(spark, rows),
        make_df(spark, [(7, "one two three four")], BENCHMARK_SCHEMA),
        3,
    )
    expected = [
        (8, 4, 4, ["7"], [(1, 5)], "Say: Done. One two"),
        (1, 0, 0, [], [], "three"),
    ]
    assert [row[2:] for row in sorted(report_df.collect())] == expected


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = decontaminate(
        corpus(spark, [(1, "a b")]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert report_df.collect() == [(1, "a b", 2, 0, 0, [], [], "a b")]
