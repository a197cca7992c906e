"""Small test corpora and reference tokenizers. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo é".split()


def vocabulary(size: int, seed: int = 0) -> list[str]:
    rng, words = random.Random(seed), {}
    while len(words) < size:
        words["".join(rng.choices(SYLLABLES, k=rng.randint(1, 6)))] = None
    return list(words)


def generate_text(
    rng: random.Random, num_words: int, words: list[str] = vocabulary(3000)
) -> str:
    return " ".join(rng.choices(words, k=num_words))


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return null, blank, non-ASCII and very long texts, null and duplicate IDs, and a duplicate row."""
    rng = random.Random(99)
    duplicate_row = (9005, generate_text(rng, 50))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "İ K ẞ É a b c \x00 😀 MiXed\x1cwords, 世界"),
        (9004, generate_text(rng, 30_000) + " " + "long" * 5000),
        duplicate_row,
        duplicate_row,
        (9006, generate_text(rng, 20)),
        (9006, generate_text(rng, 21)),
        (None, generate_text(rng, 22)),
        (None, None),
        (-(2**63), "one"),
    ]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
