"""DataFrame helpers shared by the text operators. They use only built-in Spark functions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.sources.scratch import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TILE_MEMBERS = 512


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that are not in ``names``, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def pack_row(names: Iterable[str]) -> Column:
    """Pack columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, names)).alias("row")


def unpack_row(
    df: DataFrame, names: Iterable[str], output_cols: Mapping[str, Column]
) -> DataFrame:
    """Select ``names`` from ``row``, then add ``output_cols``, replacing same-named columns."""
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {
        name.lower(): column.alias(name) for name, column in output_cols.items()
    }
    return df.select(*columns.values())


def document_key() -> Column:
    """Build an id and text hash key that distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("document")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. ASCII text uses ``lower``, which is equivalent there and faster."""
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def count_rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the total size of ``text`` in bytes."""
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return n_rows, n_bytes or 0


def num_partitions_for(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        # If another thread enabled the setting, that thread is responsible for restoring it.
        if previous_value != "true":
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key`` while allowing Spark to split skewed partitions.

    Skew join optimisation does not apply when the aggregate is computed in the same stage as the
    join, so the aggregate is materialized first.
    """
    return df.join(settle(agg_df), key, how)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` documents, sampled by hash.

    ``labels`` has columns ``doc_id`` and ``label``. Null ids and labels other than 0 and 1 are
    ignored. An id with both labels is labelled 1, and an id with several texts keeps the
    lexicographically greatest.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def salted_bucket_join(
    probe_df: DataFrame, index_df: DataFrame, id_col: str
) -> DataFrame:
    """Join on ``bucket``, salting the key to spread skewed buckets across tasks.

    Both sides need ``crowd``, the number of index rows in the bucket. Each index row gets one salt
    (``tile``) from a hash of ``id_col``, and each probe row is replicated for every salt.
    """
    n_salts = F.ceil(F.col("crowd") / TILE_MEMBERS)
    replicated = probe_df.withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    salted = index_df.withColumn("tile", F.pmod(F.xxhash64(id_col), n_salts))
    return replicated.drop("crowd").join(salted.drop("crowd"), ["bucket", "tile"])
