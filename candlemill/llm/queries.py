"""Predefined queries that run each text operator over a full table in a dataset folder.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.class_model import fit_class_model, score_texts
from candlemill.llm.decontamination import decontaminate
from candlemill.llm.jaccard import find_near_duplicate_groups
from candlemill.llm.licenses import MENTION_TEMPLATES, scan_licenses
from candlemill.llm.lines import remove_duplicate_lines
from candlemill.llm.neighbours import find_nearest_neighbours
from candlemill.llm.packing import pack_documents
from candlemill.llm.quality import fit_quality_model, score_quality
from candlemill.llm.substrings import remove_repeated_passages
from candlemill.llm.toxicity import fit_toxicity_model, score_toxicity
from candlemill.sources.dataset import Dataset

DECISION_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, folder).path(f"{table_name}.parquet"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity`` using a model trained with the second of three label folds held out."""
    train_labels = labels.filter(~in_fold(3, 1)).select(
        "doc_id", F.col("toxic").alias("label")
    )
    return score_toxicity(documents, fit_toxicity_model(documents, train_labels))


def pack_with_default_tokenizer(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack texts into 4,096-token sequences. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(documents, path, END_ID, SEQUENCE_TOKENS, by_word=True)


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's likelihood under a class bigram model trained on four of five folds."""
    documents = _read_texts(spark, folder).withColumn("held_out", in_fold(5, 1))
    return score_texts(documents, fit_class_model(documents.filter(~F.col("held_out"))))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each text's words covered by duplicate 35-word windows and hash the remaining words."""
    cleaned = remove_repeated_passages(_read_texts(spark, folder), window=35)
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the approximate top 20 by inner product, querying every 20th id."""
    vectors = read_table(spark, folder, "embeddings")
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line in the corpus."""
    return remove_duplicate_lines(_read_texts(spark, folder))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Count each text's words covered by a benchmark 10-gram or by an entire shorter item."""
    report = decontaminate(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text piece's position in the training sequences and its token id checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    packed = pack_with_default_tokenizer(_read_texts(spark, folder))
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's probability of being toxic, holding out a third of the labels."""
    scored = with_toxicity(
        _read_texts(spark, folder), read_table(spark, folder, "labels")
    )
    return _to_predictions(scored, "toxicity", in_fold(3, 1))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group texts connected by a Jaccard similarity of at least 75% over five-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, folder), shingle_words=5, percent=75
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect licences in each text. The base columns cover plain mentions of four families."""
    families = [template.label for template in MENTION_TEMPLATES]
    mentions = F.filter("matches", lambda match: match["label"].isin(families))
    scanned = scan_licenses(_read_texts(spark, folder)).withColumn("mentions", mentions)

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_labels("mentions.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's probability of being high quality, holding out a quarter of the labels."""
    documents = _read_texts(spark, folder)
    held_out = in_fold(4, 2)
    train_labels = read_table(spark, folder, "labels").filter(~held_out)
    model = fit_quality_model(
        documents, train_labels.select("doc_id", F.col("quality").alias("label"))
    )
    return _to_predictions(score_quality(documents, model), "quality", held_out)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _to_predictions(scored: DataFrame, score_col: str, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= DECISION_THRESHOLD).cast("int").alias("predicted"),
    )
