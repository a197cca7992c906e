"""Text scoring with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(word | class). Frequent words are assigned
to classes by exchange clustering. All other words share one class but keep individual counts in a
table that is joined rather than broadcast, so the vocabulary size is unbounded. Words are
identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import counts_to_offsets, reduce_runs, to_list_array
from candlemill.llm.corpus import (
    pack_row,
    columns_except,
    settle,
    unpack_row,
    join_aggregate,
)
from candlemill.llm.tasks import (
    CachedBroadcast,
    annotate,
    iter_partial_counts,
    iter_text_chunks,
)
from candlemill.llm.word_classes import (
    BOUNDARY,
    FIRST_FREE,
    RARE,
    cluster_words,
    count_contexts,
)
from candlemill.llm.words import TokenizedTexts


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``vocabulary`` holds the count of every word. Token ids cover the end-of-text token, one token
    shared by all rare words, and then the ``frequent`` words.
    """

    vocabulary: DataFrame
    distinct_words: int
    frequent: CachedBroadcast[pd.Index]
    counts: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray

    def transition_scores(self) -> np.ndarray:
        """Return log10 class transition probabilities, smoothed toward the class frequencies."""
        totals = self.transitions.sum(axis=0)
        prior = totals + np.isin(np.arange(len(totals)), (BOUNDARY, RARE))
        smoothed = self.transitions + len(totals) * prior / prior.sum()
        probs = smoothed / smoothed.sum(axis=1, keepdims=True)
        return np.log10(probs, out=np.full_like(probs, -np.inf), where=probs > 0)

    def emission_scores(self) -> np.ndarray:
        """Return log10 P(word | class) for frequent words, and 0 for the other tokens."""
        totals = np.bincount(self.classes, self.counts)[self.classes]
        return np.pad(
            np.log10(self.counts[FIRST_FREE:] / totals[FIRST_FREE:]), (FIRST_FREE, 0)
        )


def fit_class_model(
    documents: DataFrame,
    classes: int = 64,
    max_clustered_words: int = 100_000,
    min_count: int = 10,
    sweeps: int = 2,
) -> ClassModel:
    """Fit the model on all texts, tokenized on ASCII whitespace with A to Z lowercased.

    Only the ``max_clustered_words`` most frequent words that occur at least ``min_count`` times
    are collected to the driver and clustered; ties are broken by hash. Null texts are treated as
    empty, and rows are not deduplicated.
    """
    if classes < 1:
        raise ValueError("there must be a class")
    texts = documents.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    vocabulary = settle(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocab_size, total = vocabulary.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()

    top_words = vocabulary.where(F.col("count") >= min_count).orderBy(
        F.desc("count"), "word"
    )
    top_words = top_words.limit(max_clustered_words).toArrow()
    frequent = CachedBroadcast(
        documents.sparkSession, pd.Index(top_words["word"].to_numpy())
    )
    counts = top_words["count"].to_numpy()
    counts = np.concatenate([[texts.count(), total - counts.sum()], counts])

    def encode_chunk(chunk: list[bytes]) -> np.ndarray:
        return _encode_words(TokenizedTexts.split(chunk, lower=True), frequent.value)

    contexts = count_contexts(texts, encode_chunk, int(counts.sum()))
    assignments, transitions = cluster_words(contexts, len(counts), classes, sweeps)
    return ClassModel(
        vocabulary, vocab_size, frequent, counts, assignments, transitions
    )


def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Replace ``text`` with its log10 probability (``score``) and its ``perplexity``.

    A text's tokens are its words plus one end-of-text token. Also adds ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, and ``base_score`` from a unigram model with
    add-0.5 smoothing.

    A null or empty text is scored as a single end-of-text token. Long texts are not truncated. Rows
    are scored independently, so null ids and duplicate rows are allowed. A model fitted on an empty
    corpus still gives finite scores, and empty input gives empty output. Other columns are
    preserved unless their names collide with an output column.
    """
    frequent = model.frequent
    total = int(model.counts.sum())
    base_total = total + 0.5 * (model.distinct_words + (total > 0) + 1)
    base_scores = np.log10((model.counts + 0.5) / base_total)
    base_scores[RARE] = 0
    tables = (
        model.classes,
        model.transition_scores(),
        model.emission_scores(),
        base_scores,
    )
    broadcast_tables = CachedBroadcast(documents.sparkSession, tables)

    def score_frequent_words(texts: list[bytes]) -> dict:
        classes, transitions, emissions, base = broadcast_tables.value
        words = TokenizedTexts.split(texts, lower=True)
        encoded = _encode_words(words, frequent.value)
        tokens = encoded[1:]
        class_ids = classes[encoded]
        offsets = counts_to_offsets(words.counts + 1)
        is_rare = tokens[tokens != BOUNDARY] == RARE
        rare_offsets = counts_to_offsets(reduce_runs(is_rare, words.bounds))
        return {
            "n_tokens": words.counts + 1,
            "base": reduce_runs(base[tokens], offsets),
            "score": reduce_runs(
                transitions[class_ids[:-1], class_ids[1:]] + emissions[tokens], offsets
            ),
            "rare": to_list_array(words.hashes[is_rare].view(np.int64), rare_offsets),
        }

    passthrough_cols = columns_except(documents, ["text"])
    schema = "n_tokens long, base double, score double, rare array<long>"
    partial_scores = annotate(
        documents.select("text", pack_row(passthrough_cols)),
        score_frequent_words,
        schema,
    )
    # The rest of the score depends only on the rare words, so compute it once per distinct list.
    key = F.struct(F.xxhash64("rare").alias("hash"), F.hash("rare").alias("check"))
    partial_scores = settle(partial_scores.drop("text").withColumn("key", key))

    joined = join_aggregate(
        partial_scores,
        _score_rare_words(partial_scores, model, base_total),
        "key",
        "left",
    )
    score = F.col("score") + F.coalesce("rare_score", F.lit(0))
    n_known = F.col("n_tokens") - F.coalesce("unknown", F.lit(0))
    output_cols = {
        "n_tokens": F.col("n_tokens"),
        "n_known": n_known if total else F.lit(0).cast("long"),
        "train_tokens": F.lit(total).cast("long"),
        "base_score": F.col("base") + F.coalesce("rare_base", F.lit(0)),
        "score": score,
        "perplexity": F.pow(10, -score / F.col("n_tokens")),
    }
    return unpack_row(joined, passthrough_cols, output_cols)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for batch in batches for _, chunk in iter_text_chunks(batch["text"])
    )
    for words, counts in iter_partial_counts(
        TokenizedTexts.split(chunk, lower=True).hashes for chunk in chunks
    ):
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _encode_words(words: TokenizedTexts, frequent: pd.Index) -> np.ndarray:
    """Map words to token ids, with a boundary token before the first text and after every text."""
    indices = frequent.get_indexer(words.hashes.view(np.int64))
    return np.insert(
        np.where(indices < 0, RARE, indices + FIRST_FREE), words.bounds, BOUNDARY
    )


def _score_rare_words(
    partial_scores: DataFrame, model: ClassModel, base_total: float
) -> DataFrame:
    """Compute the contribution of rare and out-of-vocabulary words to both scores, per ``key``.

    Counts within the rare class use add-0.5 smoothing, so unseen words have the lowest probability.
    """
    n_rare_words = model.distinct_words - (len(model.counts) - FIRST_FREE)
    class_total = int(model.counts[RARE]) + 0.5 * (n_rare_words + 1)
    smoothed_count = F.coalesce("count", F.lit(0)) + 0.5
    word_lists = partial_scores.select("key", "rare").dropDuplicates(["key"])
    occurrences = word_lists.select("key", F.explode("rare").alias("word"))
    return (
        occurrences.join(model.vocabulary, "word", "left")
        .groupBy("key")
        .agg(
            F.count_if(F.isnull("count")).alias("unknown"),
            F.sum(F.log10(smoothed_count / base_total)).alias("rare_base"),
            F.sum(F.log10(smoothed_count / class_total)).alias("rare_score"),
        )
    )
