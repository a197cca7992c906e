"""Removing lines that repeat, exactly or nearly, an earlier line. Built-in functions only.

The first pass shuffles only hashes of segments. It finds the few lines that share one with another
line, and only their text enters the edit join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import (
    pack_row,
    document_key,
    settle,
    unpack_row,
    join_aggregate,
)
from candlemill.llm.edit_join import (
    MAX_EDITS,
    find_near_duplicate_lines,
    build_segment_entries,
    join_bucket_aggregate,
)

WHITESPACE = " \t\n\v\f\r"
NON_WHITESPACE_PATTERN = f"[^{WHITESPACE}]"


def remove_duplicate_lines(
    documents: DataFrame, max_edits: int = 2, min_fuzzy_length: int = 30
) -> DataFrame:
    """Cut from ``text`` every line that equals an earlier one or is within ``max_edits`` of it.

    Lines end at a line feed, and are ordered by ``doc_id`` and then by their place in the text.
    They are judged against the input, not against what is left. Edits count only between lines
    of ``min_fuzzy_length`` characters or more, since two edits turn one short line into quite
    another. Blank lines stay. Adds ``n_lines``, ``n_removed`` and ``removed_lines``, from 0.

    A null text stays null and, like an empty one, has no lines. Long texts and lines are read
    whole. Null ids come first, and texts with the same id are ordered by a hash. Rows equal in id
    and text are one document and get the same result. No rows give no rows. Other columns stay
    unless named like a result.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")
    texts = documents.select(document_key(), "text")
    suspects = settle(_find_candidate_lines(texts, max_edits, min_fuzzy_length))

    firsts = suspects.groupBy("line", "has_rival").agg(F.min("place").alias("place"))
    rivals = firsts.filter(F.col("has_rival") & (F.length("line") >= min_fuzzy_length))
    near = find_near_duplicate_lines(rivals, max_edits)
    digests = suspects.select("place", F.unhex(F.sha2("line", 256)).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("place").alias("original"))
    exact = join_aggregate(digests, originals, "digest").filter(
        F.col("place") != F.col("original")
    )
    removed = (
        near.union(exact.select("place"))
        .groupBy("place.document")
        .agg(F.sort_array(F.collect_list("place.number")).alias("numbers"))
    )

    rows = documents.select(document_key(), pack_row(documents.columns))
    rows = rows.join(settle(removed).hint("shuffle_hash"), "document", "left")
    text = F.col("row.text")
    numbers = F.coalesce("numbers", F.array().cast("array<int>"))
    lines = F.split(text, "\n")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(places, lambda place: lines[place]), "\n")

    results = {
        "text": F.when(
            F.size(numbers) > 0, F.transform(F.array(lines), kept)[0]
        ).otherwise(text),
        "n_lines": F.when(text != "", F.size(lines)).otherwise(0).cast("long"),
        "n_removed": F.size(numbers).cast("long"),
        "removed_lines": numbers,
    }
    return unpack_row(rows, documents.columns, results)


def _find_candidate_lines(
    texts: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """The ``line`` and ``place`` of each line that may repeat another.

    ``has_rival`` says that a different line is among those; equal lines agree in it.
    """
    numbered = F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    lines = texts.select("document", numbered).filter(
        F.ltrim("line", F.lit(WHITESPACE)) != ""
    )
    is_long = F.length("line") >= min_length
    # A short line is stood in for by its digest, which is near only to that of an equal line.
    lines = lines.select(
        F.xxhash64("document").alias("owner"),
        "line_number",
        F.when(is_long, F.col("line")).otherwise(F.sha2("line", 256)).alias("line"),
        F.when(is_long, F.xxhash64("line")).alias("tag"),
    )
    entries = build_segment_entries(lines, max_edits)
    shared = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("uses"), (F.min("tag") < F.max("tag")).alias("has_rival")
        )
        .filter(F.col("uses") > 1)
    )
    wanted = (
        join_bucket_aggregate(entries, shared)
        .groupBy("owner")
        .agg(
            F.collect_set("line_number").alias("numbers"),
            F.collect_set(F.when(F.col("has_rival"), F.col("line_number"))).alias(
                "contested"
            ),
        )
    )
    owners = texts.withColumn("owner", F.xxhash64("document"))
    owners = owners.join(settle(wanted).hint("shuffle_hash"), "owner")
    kinds = F.create_map(
        F.lit(True),
        F.col("contested"),
        F.lit(False),
        F.array_except("numbers", "contested"),
    )
    return (
        owners.withColumn("lines", F.split("text", "\n"))
        .select("document", "lines", F.explode(kinds).alias("has_rival", "numbers"))
        .withColumn("number", F.explode("numbers"))
        .select(
            F.get("lines", "number").alias("line"),
            F.struct("document", "number").alias("place"),
            "has_rival",
        )
    )
