"""An edit-distance self-join of lines, in built-in functions only.

It follows Pass-Join (Li, Deng, Wang and Feng, 2011). Of ``k + 1`` disjoint segments of a line,
``k`` edits leave one intact, and there is always an intact one with at most ``i`` edits before it
and ``k - i`` after it, ``i`` being its number. So each line is indexed under its segments and
probes the index with the few substrings that could be a segment of a line of a nearby length.

Lines of one band of lengths share a layout: the first segments are placed from the start of the
line and the others from its end. One probe then serves all lengths of the band.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import salted_bucket_join, settle, join_aggregate

# The number of leading bits in which the lengths of one band agree.
BAND_BITS = 4
MAX_EDITS = 8


def explode_segments(rows: DataFrame, max_edits: int) -> DataFrame:
    """One row for each substring with which ``rest`` probes the index.

    The substring is hashed into ``bucket`` and cut out of ``rest``. ``indexed`` stays true only
    where it is one of the string's own segments. What is left of two close strings is as close,
    so the step can be applied again to tell more strings apart.
    """
    rest = F.col("rest")
    size = F.col("size")
    width = F.col("width")
    nearby = [F.greatest(size + step, F.lit(0)) for step in _shift_range(max_edits)]
    probes = []
    for number in range(max_edits + 1):
        after = max_edits - number
        start = number * width if number <= after else size - (after + 1) * width
        for shift in _shift_range(min(number, after)):
            fields = {
                "number": F.lit(number),
                "start": start + shift,
                "aligned": F.lit(not shift),
            }
            probes.append(
                F.struct(*(value.alias(name) for name, value in fields.items()))
            )
    start = F.col("start")
    segment = _segment_bytes(rest, size, start, width)
    return (
        rows.withColumn("size", F.length(rest))
        .withColumn(
            "band", F.explode(F.array_distinct(F.array(*map(_length_band, nearby))))
        )
        .withColumn("width", (F.col("band") / (max_edits + 1)).cast("int"))
        .select("*", F.inline(F.array(*probes)))
        .filter((start >= 0) & (start + width <= size))
        .withColumns(
            {
                "bucket": F.xxhash64("bucket", "band", "number", segment),
                "indexed": F.col("indexed")
                & F.col("aligned")
                & (F.col("band") == _length_band(size)),
                "rest": F.overlay(rest, F.lit(""), start + 1, width),
            }
        )
        .select(rows.columns)
    )


def build_segment_entries(lines: DataFrame, max_edits: int) -> DataFrame:
    """The rows of ``with_segments`` for the column ``line``."""
    start = {
        "bucket": F.lit(0).cast("long"),
        "indexed": F.lit(True),
        "rest": F.col("line"),
    }
    return explode_segments(lines.withColumns(start), max_edits)


def join_bucket_aggregate(entries: DataFrame, summary: DataFrame) -> DataFrame:
    """``with_summary`` by hashing: few buckets have one, so sorting all entries is wasteful."""
    return entries.join(settle(summary).hint("shuffle_hash"), "bucket")


def find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """The ``place`` of each ``line`` within ``max_edits`` edits of a line with a smaller place.

    Lines and places must be unique. A line first tries the earliest line of each of its buckets,
    which settles a crowd of near copies at one comparison each. Only the lines that are still
    unmatched meet the other members, tile by tile, and only pairs that pass the filters on length
    and letter pairs become rows.
    """
    summary = F.struct(
        "place",
        F.length("line").alias("length"),
        _bigram_parity_mask(F.col("line")).alias("parities"),
    )
    lines = settle(lines.select("line", summary.alias("own")))
    tagged = lines.withColumn("tag", F.xxhash64("own"))
    entries = explode_segments(build_segment_entries(tagged, max_edits), max_edits)
    entries = settle(entries.select("bucket", "indexed", "tag"))
    shared = (
        entries.groupBy("bucket")
        .agg(
            F.count_if("indexed").alias("crowd"),
            (F.min("tag") < F.max("tag")).alias("mixed"),
        )
        .filter(F.col("mixed") & (F.col("crowd") > 0))
    )
    entries = join_bucket_aggregate(entries, shared).join(
        tagged.select("tag", "own"), "tag"
    )
    entries = settle(entries.select("bucket", "crowd", "indexed", "own"))

    members = entries.filter("indexed").select(
        "bucket", "crowd", F.col("own").alias("other")
    )
    earliest = members.groupBy("bucket").agg(F.min("other").alias("other"))
    matched = settle(
        _verify_candidate_pairs(
            join_aggregate(entries, earliest, "bucket"), lines, max_edits
        )
    )

    seekers = entries.filter(F.col("crowd") > 1 + F.col("indexed").cast("int"))
    seekers = seekers.join(matched, F.col("own.place") == F.col("place"), "left_anti")
    return matched.union(
        _verify_candidate_pairs(
            salted_bucket_join(seekers, members, "other"), lines, max_edits
        )
    )


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Whether ``max_edits`` insertions, deletions and substitutions turn one text into the other.

    This is the bit-parallel automaton of Wu and Manber (1992), confined to the diagonal band. It
    keeps a word for each number of edits. Bit ``max_edits + d`` says that so many edits suffice
    for the characters read from ``right`` and ``d`` more than that from ``left``.
    """
    surplus = F.length(left) - F.length(right)

    def run(cores: Column) -> Column:
        def matches(letter: Column, at: Column) -> Column:
            bits = [
                F.when(F.get(cores["left"], at + shift) == letter, 1 << bit).otherwise(
                    0
                )
                for bit, shift in enumerate(_shift_range(max_edits))
            ]
            return sum(bits)

        def step(words: Column, matching: Column) -> Column:
            stepped = [words[0].bitwiseAND(matching)]
            for edits in range(1, max_edits + 1):
                fewer = words[edits - 1]
                edited = fewer.bitwiseOR(F.shiftright(fewer, 1))
                edited = edited.bitwiseOR(F.shiftleft(stepped[-1], 1))
                stepped.append(words[edits].bitwiseAND(matching).bitwiseOR(edited))
            return F.array(*stepped)

        start = F.lit(
            [((2 << edits) - 1) << max_edits for edits in range(max_edits + 1)]
        )
        end = F.aggregate(F.transform(cores["right"], matches), start, step)
        return F.getbit(end[max_edits], surplus + max_edits) == 1

    close = F.exists(F.array(_strip_common_affixes(left, right)), run)
    return F.when(F.abs(surplus) <= max_edits, close).otherwise(False)


def _shift_range(most: int) -> range:
    return range(-most, most + 1)


def _length_band(length: Column) -> Column:
    """The least length that agrees with this one in its leading bits."""
    bits = (F.ln(length + 0.5) / math.log(2)).cast("int") + 1
    leading = F.call_function(
        "shiftleft", F.lit(-1), F.greatest(bits - BAND_BITS, F.lit(0))
    )
    return length.bitwiseAND(leading)


def _segment_bytes(text: Column, size: Column, start: Column, width: Column) -> Column:
    """A substring in UTF-8. In ASCII text it is found without a walk from the first character."""
    by_byte = text.cast("binary").substr(start + 1, width)
    by_character = text.substr(start + 1, width).cast("binary")
    return F.when(F.octet_length(text) == size, by_byte).otherwise(by_character)


def _bigram_parity_mask(line: Column) -> Column:
    """One of 64 bits flipped for each pair of adjacent characters. An edit flips four at most."""
    pairs = F.regexp_extract_all(line, F.lit("(?s)(?=(..))."), 1)
    one = F.lit(1).cast("long")

    def flip(bits: Column, pair: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", one, F.hash(pair)))

    return F.aggregate(pairs, one, flip)


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Both texts as arrays of characters, without the beginning and the end that they share."""

    def shared(cut, most: Column) -> Column:
        def extend(known: Column, step: Column) -> Column:
            longer = known + step
            agrees = (longer <= most) & (cut(left, longer) == cut(right, longer))
            return F.when(agrees, longer).otherwise(known)

        return F.aggregate(
            F.lit([1 << bit for bit in range(30, -1, -1)]), F.lit(0), extend
        )

    def cores(head: Column, tail: Column) -> Column:
        def letters(text: Column) -> Column:
            core = text.substr(head + 1, F.length(text) - head - tail)
            return F.regexp_extract_all(core, F.lit("(?s)."), 0)

        return F.struct(letters(left).alias("left"), letters(right).alias("right"))

    def trimmed(shorter: Column) -> Column:
        return _let(
            shared(F.left, shorter),
            lambda head: _let(
                shared(F.right, shorter - head), lambda tail: cores(head, tail)
            ),
        )

    return _let(F.least(F.length(left), F.length(right)), trimmed)


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """The places of the lines, ``own``, that are close to an earlier line, ``other``."""
    own, other = F.col("own"), F.col("other")
    candidates = pairs.filter(
        (F.bit_count(own["parities"].bitwiseXOR(other["parities"])) <= 4 * max_edits)
        & (F.abs(own["length"] - other["length"]) <= max_edits)
        & (other["place"] < own["place"])
    )
    candidates = candidates.select(
        "own.place", other["place"].alias("earlier_place")
    ).distinct()
    texts = lines.select("own.place", "line")
    earlier = texts.toDF("earlier_place", "earlier_line")
    compared = candidates.join(texts, "place").join(earlier, "earlier_place")
    close = within_edits(F.col("line"), F.col("earlier_line"), max_edits)
    return compared.filter(close).select("place").distinct()
