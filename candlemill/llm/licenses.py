"""Licence notice detection using a positional index of each template's rarest words.

Uses only built-in Spark functions. One pass tokenizes the texts and stores a short summary of
each, from which the document frequencies of the template words are computed. Only each template's
words with the highest inverse document frequency (IDF) are indexed, with their positions, and
looked up in the summaries. Hits that imply about the same template start position are scored
together, and the template's key phrases must match there word for word.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.corpus import (
    pack_row,
    document_key,
    lower_ascii,
    settle,
    unpack_row,
    join_aggregate,
)

# List characters individually: Java regex uses a lookup table for those, but tests ranges
# sequentially for every input character.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_SEPARATOR_PATTERN = f"[{SEPARATORS}]+"
POSTINGS_SCHEMA = (
    "array<struct<word: string, template: int, label: string, offset: int, weight: double,"
    " phrases: int, phrase: int, phrase_offset: int, phrase_words: array<string>>>"
)


@dataclass(frozen=True)
class Template:
    """A licence notice and the key phrases required for a match.

    If no key phrases are given, the full text is the only key phrase.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Common names of licence families.
MENTION_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Standard notice text of common licences.
NOTICE_TEMPLATES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *(
        Template(
            f"gpl-{version}.0",
            text,
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
        for text in (
            f"under the GNU General Public License, version {version}",
            "under the terms of the GNU General Public License as published by the Free Software"
            f" Foundation, either version {version} of the License",
        )
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit-grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction",
        ("hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = MENTION_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.6,
    max_rare_words: int = 12,
    slop: int = 3,
) -> DataFrame:
    """Add ``n_words`` and ``matches``: the ``word``, ``label`` and ``score`` of each notice found.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Matches
    are sorted by ``word``, the zero-based position of the notice's first key phrase. The rarer
    half of a template's words is indexed, up to ``max_rare_words``. ``score`` is the fraction of
    their weight found within ``slop`` words of the expected position, and must be at least
    ``min_score``.

    Null or empty texts have no words or matches. Long texts are not truncated, and overlapping or
    tied matches are all returned. Ids may be null or duplicated, and duplicate rows get the same
    result. Empty input gives empty output. Other columns are preserved unless they share a name
    with an output column.
    """
    vocabulary = {
        word for template in templates for word in _split_words(template.text)
    }
    summaries = settle(_summarize_documents(documents, templates, vocabulary))
    idf = _compute_idf(summaries, vocabulary)
    postings = [
        {"template": template_id, "label": template.label, **posting}
        for template_id, template in enumerate(templates)
        for posting in _build_postings(template, idf, max_rare_words)
    ]
    index = documents.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(postings)), POSTINGS_SCHEMA))
    )

    is_indexed = F.col("word").isin(sorted({posting["word"] for posting in postings}))
    tokens = summaries.select("*", F.posexplode("words").alias("place", "word")).filter(
        is_indexed
    )
    start = F.col("place") - F.col("offset")
    phrase_start = start + F.col("phrase_offset")
    phrase = F.col("phrase_words")
    is_phrase_match = F.slice("words", phrase_start + 1, F.array_size(phrase)) == phrase
    hits = tokens.join(F.broadcast(index), "word").select(
        "document",
        "n_words",
        "template",
        "label",
        "phrases",
        start.alias("start"),
        F.struct("offset", "weight").alias("posting"),
        F.when(phrase_start >= 0, F.when(is_phrase_match, F.col("phrase"))).alias(
            "phrase"
        ),
        phrase_start.cast("long").alias("word"),
    )

    window = (
        Window.partitionBy("document", "template")
        .orderBy("start")
        .rangeBetween(-slop, slop)
    )
    aligned_hits = hits.distinct().withColumns(
        {
            "postings": F.sort_array(F.collect_set("posting").over(window)),
            "verified": F.size(F.collect_set("phrase").over(window))
            == F.col("phrases"),
        }
    )
    weight = F.aggregate(
        "postings", F.lit(0.0), lambda acc, posting: acc + posting["weight"]
    )
    score = F.round(weight, 9)
    is_match = (F.col("phrase") == 0) & F.col("verified") & (score >= min_score)
    match = F.struct("word", "label", score.alias("score")).alias("match")
    matches = (
        aligned_hits.filter(is_match)
        .select("document", "n_words", match)
        .unionByName(summaries.select("document", "n_words"), allowMissingColumns=True)
        .groupBy("document", "n_words")
        .agg(F.collect_set("match").alias("matches"))
    )

    rows = documents.select(document_key(), pack_row(documents.columns))
    results = {
        "n_words": F.coalesce("n_words", F.lit(0)).cast("long"),
        "matches": F.sort_array(F.coalesce("matches", F.array())),
    }
    return unpack_row(
        join_aggregate(rows, matches, "document", "left"), documents.columns, results
    )


def _split_words(text: str) -> list[str]:
    return [
        word
        for word in re.split(WORD_SEPARATOR_PATTERN, text.encode().lower().decode())
        if word
    ]


def _split_text_column() -> Column:
    return F.array_remove(
        F.split(lower_ascii(F.coalesce("text", F.lit(""))), WORD_SEPARATOR_PATTERN), ""
    )


def _split_key_phrases(template: Template) -> list[list[str]]:
    return [_split_words(phrase) for phrase in template.key_phrases or [template.text]]


def _summarize_documents(
    documents: DataFrame, templates: Sequence[Template], vocabulary: set[str]
) -> DataFrame:
    """Return each text's ``document`` key, ``n_words`` and vocabulary words present (``held``).

    A text can only match if it contains every key phrase word of some template, so ``words`` is
    kept only for those texts. Out-of-vocabulary words are replaced with null to preserve positions.
    """

    def contains_word(word: Column) -> Column:
        return F.array_contains("held", word)

    present_words = F.array_intersect(
        "words", F.split(F.lit(" ".join(sorted(vocabulary))), " ")
    )
    texts = documents.select(
        document_key(), _split_text_column().alias("words")
    ).withColumn("held", present_words)
    keywords = [
        [word for phrase in _split_key_phrases(t) for word in phrase] for t in templates
    ]
    template_keywords = F.from_json(F.lit(json.dumps(keywords)), "array<array<string>>")
    is_candidate = F.exists(
        template_keywords, lambda required: F.forall(required, contains_word)
    )
    masked_words = F.transform(
        "words", lambda word: F.when(word.isin(sorted(vocabulary)), word)
    )
    words = F.when(is_candidate, masked_words).alias("words")
    return texts.select("document", F.size("words").alias("n_words"), "held", words)


def _compute_idf(summaries: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF, using an empty-string sentinel to count the documents."""
    words = summaries.select(F.explode(F.array_append("held", "")).alias("word"))
    counts = dict(words.groupBy("word").count().collect())
    num_docs = counts.get("", 0)
    return {
        word: 1 + math.log((num_docs + 1) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_postings(
    template: Template, idf: Mapping[str, float], max_words: int
) -> Iterator[dict]:
    """Yield one posting per rare word and one per key phrase, anchored on its rarest word."""
    words = _split_words(template.text)

    def sort_by_idf(offsets: range) -> list[int]:
        return sorted(
            offsets, key=lambda offset: (-idf[words[offset]], -len(words[offset]))
        )

    anchors = []
    for phrase_id, phrase in enumerate(_split_key_phrases(template)):
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not phrase or not starts:
            raise ValueError(
                f"a key phrase of {template.label!r} is empty or not in its text"
            )
        anchor = sort_by_idf(range(starts[0], starts[0] + len(phrase)))[0]
        anchors.append(
            {
                "offset": anchor,
                "phrase": phrase_id,
                "phrase_offset": starts[0],
                "phrase_words": phrase,
            }
        )
    anchor_offsets = {anchor["offset"] for anchor in anchors}
    rare_offsets = (
        set(sort_by_idf(range(len(words)))[: min(max_words, len(words) // 2)])
        - anchor_offsets
    )
    total_idf = sum(idf[words[offset]] for offset in rare_offsets | anchor_offsets)
    for posting in [*anchors, *({"offset": offset} for offset in sorted(rare_offsets))]:
        word = words[posting["offset"]]
        yield {
            **posting,
            "word": word,
            "weight": idf[word] / total_idf,
            "phrases": len(anchors),
        }
