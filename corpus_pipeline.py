"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless
of their names. Null and empty texts are filtered only by score, rows with a null ID are retained,
rows with the same ID and text are kept or dropped together, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.corpus import pack_row, settle, unpack_row
from candlemill.llm.decontamination import decontaminate
from candlemill.llm.jaccard import drop_near_duplicates
from candlemill.llm.lines import NON_WHITESPACE_PATTERN, remove_duplicate_lines
from candlemill.llm.queries import (
    DECISION_THRESHOLD,
    pack_with_default_tokenizer,
    read_table,
    with_toxicity,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on their labels."""
    scored_df = with_toxicity(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "labels")
    )
    return _unpack_passthrough_columns(
        scored_df.filter(F.col("toxicity") < DECISION_THRESHOLD), docs
    )


def cut_duplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars``, and drop documents left blank as a result."""
    deduped_df = remove_duplicate_lines(_pack_passthrough_columns(docs))
    is_modified = F.col("n_removed") > 0
    filtered_df = deduped_df.filter(
        ~is_modified | F.col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_modified, n_chars).otherwise(F.col("row.n_chars"))
        filtered_df = filtered_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_passthrough_columns(filtered_df, docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, percent=75)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, as surrounding text often leaks the answer."""
    report_df = decontaminate(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(report_df.filter(F.col("n_hit") == 0), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs and position in a sequence."""
    return pack_with_default_tokenizer(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_duplicate_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, with non-text columns in a struct that operators cannot overwrite."""
    return docs.select(
        "doc_id", "text", pack_row(name for name in docs.columns if name != "text")
    )


def _unpack_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return unpack_row(packed_df, docs.columns, {"text": F.col("text")})
