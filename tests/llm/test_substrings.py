import random
from collections import Counter
from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import relay
from candlemill.llm.relay import Relay
from candlemill.llm.sketch import MAX_ESTIMATE, Batches, CountMin
from candlemill.llm.substrings import remove_repeated_passages
from candlemill.llm.tasks import to_utf8_bytes
from candlemill.llm.words import TokenizedTexts
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.texts import (
    corpus,
    make_edge_case_rows,
    generate_text,
    apply_word_edits,
    ngrams,
    split_on_whitespace,
)


def brute_force_substring_dedup(rows, window):
    counts = Counter(
        ngram for _, text in rows for ngram in ngrams(split_on_whitespace(text), window)
    )
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams(words, window))
            if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, retained_words, len(words), len(removed_indices)


@pytest.mark.parametrize(
    ("window", "fan_out", "hops"), [(3, 99, 1), (35, 99, 1), (35, 4, 2)]
)
def test_removes_exactly_the_words_in_duplicate_ngrams(
    spark, monkeypatch, window, fan_out, hops
):
    monkeypatch.setattr(relay, "MAX_FAN_OUT", fan_out)
    rng = random.Random(window)
    passage = generate_text(rng, 80)
    variants = [apply_word_edits(rng, passage, n % 4) for n in range(60)]
    texts = [
        f"{generate_text(rng, 30)}\n{variant}\t{generate_text(rng, n)}"
        for n, variant in enumerate(variants)
    ]
    rows = [
        *enumerate([*texts, "la " * 36, "lu " * 35, passage.upper()]),
        *make_edge_case_rows(),
    ]
    cleaned_df = remove_repeated_passages(
        corpus(spark, rows), window, batch_bytes=40_000
    )
    actual = [
        (doc_id, split_on_whitespace(text), *counts)
        for doc_id, text, *counts in cleaned_df.collect()
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, window))
    assert (
        get_query_plan(cleaned_df)
        .split("== Initial Plan ==")[0]
        .count("ReusedExchange")
        == 2 * hops
    )


@pytest.mark.parametrize("fan_out", [99, 2])
def test_dedup_is_independent_of_row_order_within_batch(spark, monkeypatch, fan_out):
    original_beside, seeds = Batches.beside, count()

    def beside_with_random_order(batches, answers, func, schema):
        order_rng = np.random.default_rng(next(seeds))

        def apply_to_permuted_rows(rows, answers):
            return func(
                *(
                    table.take(order_rng.permutation(len(table)))
                    for table in (rows, answers)
                )
            )

        return original_beside(batches, answers, apply_to_permuted_rows, schema)

    monkeypatch.setattr(Batches, "beside", beside_with_random_order)
    monkeypatch.setattr(relay, "MAX_FAN_OUT", fan_out)
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    texts = [
        f"{generate_text(rng, 20 + n)} {passage * (n % 3 == 0)} {generate_text(rng, n)}"
        for n in range(60)
    ]
    rows = [*enumerate([*texts, *texts[:10]]), *make_edge_case_rows()]
    cleaned_df = remove_repeated_passages(corpus(spark, rows), batch_bytes=100_000)
    actual = [
        (doc_id, split_on_whitespace(text), *counts)
        for doc_id, text, *counts in cleaned_df.collect()
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, 35))


def test_preserves_whitespace_and_windows_do_not_span_documents(spark):
    rows = [(1, " a\tb c  d\n\ne f"), (2, "b\nc"), (3, "g f"), (4, "b x"), (5, None)]
    cleaned_df = remove_repeated_passages(corpus(spark, rows), window=2).select(
        "doc_id", "text"
    )
    assert_same_rows(
        cleaned_df, [(1, " a\td\n\ne f"), (2, ""), (3, "g f"), (4, "b x"), (5, "")]
    )


def test_relay_routes_every_key_to_its_shard_with_bounded_fan_in():
    route, links = Relay(fan_out=3, hops=3), set()
    for sender, shard in np.ndindex(27, 27):
        for hop in range(route.hops):
            (receiver,) = route.receivers(np.array([shard]), sender, hop).tolist()
            links.add((hop, receiver, sender))
            sender = receiver
        assert sender == shard
    assert set(Counter(link[:2] for link in links).values()) == {3}
    expected_shapes = {
        1: (1, 1),
        2**16: (2**16, 1),
        2**16 + 1: (257, 2),
        36_000_000: (6000, 2),
    }
    assert all(
        Relay.of(num_batches) == Relay(*shape)
        for num_batches, shape in expected_shapes.items()
    )


@pytest.mark.parametrize("route", [Relay(3, 1), Relay(2, 3)])
def test_count_min_never_underestimates_and_is_exact_for_most_unique_keys(spark, route):
    texts = [
        " ".join(f"{n}x{m} {m}y{n // 3} hot" for m in range(100)) for n in range(90)
    ]
    batches = Batches.of(corpus(spark, enumerate(texts)), batch_bytes=20_000)
    sketch = CountMin(route)

    def estimate_word_counts(rows: pa.Table, answers: pa.Table) -> pa.Table:
        words = TokenizedTexts.split(to_utf8_bytes(rows["text"]))
        estimates = sketch.estimates(words.hashes, answers).astype(np.int64)
        return pa.table(
            {"word": words.spell(np.arange(len(words))), "estimate": estimates}
        )

    answers = sketch.answers(batches, lambda chunk: TokenizedTexts.split(chunk).hashes)
    estimates = dict(
        batches.beside(
            answers, estimate_word_counts, "word binary, estimate long"
        ).collect()
    )
    counts = Counter(" ".join(texts).encode().split())
    assert all(
        estimates[word] >= min(count, MAX_ESTIMATE) for word, count in counts.items()
    )
    assert (
        np.mean([estimates[word] == 1 for word, count in counts.items() if count == 1])
        > 0.97
    )
