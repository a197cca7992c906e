"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented by the mean embedding of its words' character n-grams, which is fed to a
linear softmax layer. The embeddings and the softmax are trained jointly. An unseen misspelling
shares most of its n-grams, and therefore its embeddings, with the word seen in training.

N-grams are hashed into buckets. Only buckets that are predictive of toxicity get a non-zero
embedding, which prevents the model from overfitting the training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    count_distinct_per_run,
    from_binary_blocks,
    offsets_to_run_ids,
    concat_ranges,
    reduce_runs,
    to_binary_blocks,
)
from candlemill.llm.corpus import sample_labelled_documents, settle
from candlemill.llm.learning import Adam, softmax
from candlemill.llm.tasks import (
    CachedBroadcast,
    annotate,
    iter_partial_counts,
    iter_text_chunks,
)
from candlemill.llm.words import TokenizedTexts

# Measured in UTF-8 bytes, including the padding space on each side of the word.
NGRAM_LENGTHS = (3, 4, 5, 6, 7)
BUCKET_BITS = 22
TRAINING_CHUNK_BYTES = 512 * 1024
# Critical value of the G statistic for a p-value of about 1e-4.
MIN_EVIDENCE = 15.0
MIN_ODDS_RATIO = 2.0
SPARSITY_PENALTY = 1.0
LABEL_NOISE = 0.01
BAG_ENTRY_DTYPE = np.dtype([("row", "<u4"), ("share", "<f4")])


@dataclass(frozen=True)
class SubwordModel:
    """A two-class softmax classifier with one row of ``embeddings`` per entry in ``buckets``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def margins(self) -> np.ndarray:
        """Logit margin per bucket. By linearity, these can be averaged instead of embeddings."""
        margins = np.zeros(2**BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        words = TokenizedTexts.split(texts, lower=True)
        vocab_indices, codes = words.vocabulary()
        buckets, offsets = hash_subwords(words, vocab_indices)
        margin_sums = reduce_runs(self.margins[buckets].astype(float), offsets)
        ngram_counts = np.maximum(reduce_runs(np.diff(offsets)[codes], words.bounds), 1)
        logits = (
            reduce_runs(margin_sums[codes], words.bounds) / ngram_counts
            + self.bias[1]
            - self.bias[0]
        )
        return (1 + np.tanh(logits / 2)) / 2


def hash_subwords(
    words: TokenizedTexts, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all n-grams of the given words and the per-word offsets."""
    starts = words.starts[word_indices] - 1
    padded_lengths = words.ends[word_indices] - words.starts[word_indices] + 2
    counts = np.maximum(padded_lengths[:, None] - NGRAM_LENGTHS + 1, 0)
    positions = concat_ranges(np.repeat(starts, len(NGRAM_LENGTHS)), counts.ravel())
    ngrams = words.load(
        positions, np.repeat(np.tile(NGRAM_LENGTHS, len(word_indices)), counts.ravel())
    )
    return (ngrams * GOLDEN_RATIO_64 >> (64 - BUCKET_BITS)).view(
        np.int64
    ), counts_to_offsets(counts.sum(axis=1))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_subwords: int = 2048,
    dimensions: int = 16,
    steps: int = 400,
) -> SubwordModel:
    """Train on the full text of up to ``max_rows`` documents; see ``sample_labelled_documents``.

    Only their bags of subwords are collected to the driver, each with at most ``max_subwords``
    entries. Unless both labels are present, the model gives every text the same score.
    """
    sample = settle(sample_labelled_documents(documents, labels, max_rows))
    buckets = _select_predictive_buckets(sample, max_subwords)

    def build_subword_bags(texts: list[bytes]) -> dict:
        bucket_to_row = np.full(2**BUCKET_BITS, -1, np.int32)
        bucket_to_row[buckets] = np.arange(len(buckets))
        words = TokenizedTexts.split(texts, lower=True)
        vocab_indices, codes = words.vocabulary()
        feature_ids, offsets = hash_subwords(words, vocab_indices)
        ngram_counts = reduce_runs(np.diff(offsets)[codes], words.bounds)
        feature_ids = bucket_to_row[feature_ids]
        offsets = counts_to_offsets(reduce_runs(feature_ids >= 0, offsets))
        feature_ids, counts, offsets = _count_values_per_text(
            feature_ids[feature_ids >= 0], offsets, codes, words.bounds
        )
        entries = np.rec.fromarrays(
            [feature_ids, counts / ngram_counts[offsets_to_run_ids(offsets)]],
            dtype=BAG_ENTRY_DTYPE,
        )
        return {"bag": to_binary_blocks(entries, offsets)}

    bags = (
        annotate(sample, build_subword_bags, "bag binary")
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    entries, offsets = from_binary_blocks(bags["bag"], BAG_ENTRY_DTYPE)
    return _train(
        buckets, entries, offsets, bags["label"].to_numpy(), dimensions, steps
    )


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that the text is toxic.

    The score depends only on the text, so identical texts score the same regardless of id. A null
    or wordless text has a zero embedding and is scored by the bias alone. Long texts are not
    truncated. Empty input gives empty output. An existing ``toxicity`` column is replaced and all
    other columns are preserved.
    """
    broadcast_model = CachedBroadcast(documents.sparkSession, model)
    return annotate(
        documents,
        lambda texts: {"toxicity": broadcast_model.value.scores(texts)},
        "toxicity double",
    )


def _count_values_per_text(
    values, offsets, codes, text_offsets
) -> tuple[np.ndarray, ...]:
    """Gather the values of each text's words and count them with ``count_distinct_per_run``."""
    counts = np.diff(offsets)[codes]
    gathered = values[concat_ranges(offsets[codes], counts)]
    return count_distinct_per_run(
        gathered, counts_to_offsets(reduce_runs(counts, text_offsets))
    )


def _select_predictive_buckets(sample: DataFrame, max_buckets: int) -> np.ndarray:
    """Return the buckets most significantly overrepresented in toxic texts, ranked by G-test."""

    def iter_bucket_label_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], TRAINING_CHUNK_BYTES):
                words = TokenizedTexts.split(texts, lower=True)
                vocab_indices, codes = words.vocabulary()
                codes, _, text_offsets = count_distinct_per_run(codes, words.bounds)
                buckets, offsets = hash_subwords(words, vocab_indices)
                buckets, _, offsets = _count_values_per_text(
                    buckets.astype(np.int32), offsets, codes, text_offsets
                )
                yield 2 * buckets + np.repeat(
                    batch["label"][rows].to_numpy(), np.diff(offsets)
                )

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in iter_partial_counts(iter_bucket_label_keys(batches)):
            toxic = keys % 2 * counts
            yield pa.record_batch(
                {"bucket": keys // 2, "toxic": toxic, "clean": counts - toxic}
            )

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        """Return the log-likelihood of the label counts under a single toxicity rate."""
        terms = [
            n * F.ln(F.greatest(n, F.lit(1))) for n in (toxic, clean, toxic + clean)
        ]
        return terms[0] + terms[1] - terms[2]

    totals = sample.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()
    present = F.sum("toxic"), F.sum("clean")
    absent = totals[0] - present[0], totals[1] - present[1]
    gain = (
        log_likelihood(*present)
        + log_likelihood(*absent)
        - log_likelihood(*map(F.lit, totals))
    )
    is_overrepresented = (
        present[0] * absent[1] > MIN_ODDS_RATIO * present[1] * absent[0]
    )
    partial_counts = sample.mapInArrow(
        count_buckets, "bucket int, toxic long, clean long"
    )
    scored = partial_counts.groupBy("bucket").agg(
        F.when(is_overrepresented, 2 * gain).alias("evidence")
    )
    ranked = scored.filter(F.col("evidence") >= MIN_EVIDENCE).orderBy(
        F.desc("evidence"), "bucket"
    )
    return ranked.limit(max_buckets).toArrow()["bucket"].to_numpy()


def _train(
    buckets, entries, offsets, labels, dimensions: int, steps: int
) -> SubwordModel:
    """Minimise cross-entropy with a group lasso penalty that drives unneeded embeddings to zero."""
    rows, frequencies = entries["row"].astype(np.int64), entries["share"].astype(float)
    bag_sizes = np.diff(offsets)
    # Relative subword frequencies are tiny, so rescale them to a median of 1 for training.
    scale = 1 / np.median(frequencies) if len(frequencies) else 1.0
    frequencies = frequencies * scale
    rng = np.random.default_rng(0)
    embeddings = 0.01 * rng.standard_normal((len(buckets), dimensions))
    weights = rng.standard_normal((dimensions, 2)) / np.sqrt(2 * dimensions)
    bias = np.log(np.bincount(labels, minlength=2) + 1.0)
    optimizer = Adam(embeddings, weights, bias)
    targets = np.eye(2)[labels]
    for step in range(steps if len(buckets) else 0):
        projected = embeddings @ weights
        logits = [
            reduce_runs(column[rows] * frequencies, offsets) for column in projected.T
        ]
        probs = softmax(np.column_stack(logits) + bias)
        # Down-weight labels whose predicted probability is below the label noise rate.
        label_probs = (probs * targets).sum(axis=1, keepdims=True)
        errors = (probs - targets) * label_probs / (label_probs + LABEL_NOISE)
        # The two classes have opposite errors, so one backward pass gives both gradients.
        projected_grad = np.bincount(
            rows, np.repeat(errors[:, 1], bag_sizes) * frequencies, len(buckets)
        )
        projected_grad = np.outer(projected_grad, [-1, 1])
        norms = np.sqrt((embeddings**2).sum(axis=1, keepdims=True) + 1e-4)
        optimizer.step(
            0.03 * (1 - step / steps),
            projected_grad @ weights.T + SPARSITY_PENALTY * embeddings / norms,
            embeddings.T @ projected_grad + weights,
            errors.sum(axis=0),
        )
    return SubwordModel(buckets, embeddings * scale, weights, bias)
