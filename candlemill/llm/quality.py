"""Text quality classifier using gradient-boosted trees over language-agnostic features."""

import string

import numpy as np
from pyspark.sql import DataFrame

from candlemill.llm.arrays import (
    counts_to_offsets,
    count_distinct_per_run,
    from_binary_blocks,
    reduce_runs,
    to_binary_blocks,
)
from candlemill.llm.boosting import Forest, fit_forest
from candlemill.llm.corpus import sample_labelled_documents
from candlemill.llm.tasks import annotate
from candlemill.llm.words import TokenizedTexts

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes": b"\"'`",
    "brackets": b"()<>[]{}",
    "dividers": b"-/=\\_|~",
    "symbols": b"#$%&*+@^",
    "non_ascii": bytes(range(128, 256)),
}
SENTENCE_ENDS = (b".", b"!", b"?", b'"')


def compute_text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute character, word, repetition and line features over each full text. All are finite."""
    sizes = np.array([len(text) for text in texts])
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_probs = _safe_ratio(byte_counts, sizes[:, None])
    words = TokenizedTexts.split(texts, lower=True)
    word_lengths = words.ends - words.starts
    lines, distinct_lines, terminated_lines, longest_line = np.array(
        [_compute_line_statistics(t) for t in texts]
    ).T

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(reduce_runs(values, words.bounds), words.counts)

    statistics = {
        "bytes": sizes,
        "byte_entropy": -(
            byte_probs * np.log2(np.where(byte_counts > 0, byte_probs, 1))
        ).sum(axis=1),
        **{
            name: _safe_ratio(byte_counts[:, [*chars]].sum(axis=1), sizes)
            for name, chars in BYTE_CLASSES.items()
        },
        "words": words.counts,
        "mean_word_length": mean_per_word(word_lengths),
        "word_length_variance": mean_per_word(word_lengths**2)
        - mean_per_word(word_lengths) ** 2,
        "longest_word": reduce_runs(word_lengths, words.bounds, np.maximum),
        "short_words": mean_per_word(word_lengths <= 3),
        "lines": lines,
        "words_per_line": _safe_ratio(words.counts, lines),
        "distinct_lines": _safe_ratio(distinct_lines, lines),
        "ended_lines": _safe_ratio(terminated_lines, lines),
        "longest_line": _safe_ratio(longest_line, sizes),
    }
    for n in (1, 3):
        totals = np.maximum(words.counts - n + 1, 0)
        hashes = words.span_hashes(words.windows(n), n) if n > 1 else words.hashes
        _, ngram_counts, offsets = count_distinct_per_run(
            hashes, counts_to_offsets(totals)
        )
        statistics[f"repeated_{n}_grams"] = _safe_ratio(
            totals - np.diff(offsets), totals
        )
        statistics[f"top_{n}_gram"] = _safe_ratio(
            reduce_runs(ngram_counts, offsets, np.maximum), totals
        )
    return statistics


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
) -> Forest:
    """Train the classifier on at most ``max_rows`` documents; see ``sample_labelled_documents``.

    Features are collected to the driver, but the texts are not. Unless the sample contains both
    classes, the model predicts a constant score.
    """

    def extract_features(texts: list[bytes]) -> dict:
        features = _build_feature_matrix(texts)
        return {
            "features": to_binary_blocks(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            )
        }

    sample = annotate(
        sample_labelled_documents(documents, labels, max_rows),
        extract_features,
        "features binary",
    )
    sample = sample.drop("text").toArrow().sort_by("doc_id")
    features = from_binary_blocks(sample["features"], float)[0].reshape(
        -1, len(compute_text_statistics([b""]))
    )
    return fit_forest(features, sample["label"].to_numpy(), trees, depth, rate)


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Add a ``quality`` column with the probability that the text is high quality.

    The score depends only on the text, so identical texts score the same regardless of id. Null
    or empty texts are scored with all-zero features, and long texts are not truncated. Empty
    input yields empty output. Other columns are preserved; an existing ``quality`` is replaced.
    """

    def predict(texts: list[bytes]) -> dict:
        return {"quality": model.probabilities(_build_feature_matrix(texts))}

    return annotate(documents, predict, "quality double")


def _build_feature_matrix(texts: list[bytes]) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_line_statistics(text: bytes) -> tuple[int, int, int, int]:
    """Return the non-blank, distinct and sentence-ending line counts, and the max line length."""
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    num_terminated = sum(line.endswith(SENTENCE_ENDS) for line in lines)
    return len(lines), len(set(lines)), num_terminated, max(map(len, lines), default=0)
