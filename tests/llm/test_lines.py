import random

import pytest
from pyspark.sql import functions as F

from candlemill.llm import corpus as corpus_module
from candlemill.llm.edit_join import within_edits
from candlemill.llm.lines import remove_duplicate_lines
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    corpus,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)

LETTERS = "ab é😀\r"


def add_typos(rng: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(LETTERS)])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    first_mismatch = next(
        (pos for pos, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def brute_force_line_dedup(rows, max_edits, min_length):
    seen_lines, results = [], {}
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        lines, removed_indices = row[1].split("\n") if row[1] else [], []
        for i, line in enumerate(lines):
            candidates = (
                seen for seen in seen_lines if min(len(seen), len(line)) >= min_length
            )
            if split_on_whitespace(line):
                if line in seen_lines or any(
                    is_within_edit_distance(line, seen, max_edits)
                    for seen in candidates
                ):
                    removed_indices.append(i)
                seen_lines.append(line)
        clean_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[row] = (
            row[0],
            row[1] and clean_text,
            len(lines),
            len(removed_indices),
            removed_indices,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("edits", [0, 1, 3])
def test_bit_parallel_check_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    lines = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 3, 8, 150])))
        for _ in range(1500)
    ]
    pairs = [(line, add_typos(rng, line, rng.randint(0, 7))) for line in lines]
    left, right = F.col("one"), F.col("other")
    comparison_df = make_df(spark, pairs, "one string, other string").select(
        within_edits(left, right, edits), F.levenshtein(left, right) <= edits
    )
    assert set(map(tuple, comparison_df.collect())) == {(True, True), (False, False)}


@pytest.mark.parametrize(("edits", "min_length"), [(2, 30), (3, 1)])
def test_fuzzy_line_deduplication_matches_brute_force(
    spark, monkeypatch, edits, min_length
):
    monkeypatch.setattr(corpus_module, "TILE_MEMBERS", 4)
    rng = random.Random(edits)
    base_lines = [
        generate_text(rng, 60)[:length]
        for length in (2, 7, 29, 31, 32, 47, 64, 128, 200)
    ]
    lines = [
        add_typos(rng, line, rng.randint(0, 5))
        for line in base_lines
        for _ in range(25)
    ]
    lines += [
        f"page {rng.randrange(10**5)} of a made-up list of pages" for _ in range(60)
    ]
    lines += ["", " ", "x" * 40, "x" * 42] * 5 + [
        generate_text(rng, 8) for _ in range(30)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    edge_cases = make_edge_case_rows()
    rows = [
        *enumerate(texts),
        *edge_cases,
        (9100, "?" + edge_cases[4][1] + "!"),
        (None, base_lines[-1]),
    ]
    deduplicated_df = remove_duplicate_lines(corpus(spark, rows), edits, min_length)
    assert_same_rows(deduplicated_df, brute_force_line_dedup(rows, edits, min_length))
