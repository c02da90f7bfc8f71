"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a given fraction of the template's distinct words. The join
follows Xiao et al. (2008), adapted to containment. Words are ordered by corpus frequency, rarest first, and a
candidate pair is verified only if it passes three filters, none of which causes false negatives:

- prefix: two sets that share n words must still overlap after dropping the last n - 1 words of each;
- length: the block has at least n template words;
- position: both sets have at least n words remaining, counting from their first shared word.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from vitalstrata.llm.columns import ascii_lower, text_or_empty
from vitalstrata.operators.frames import literal_table
from vitalstrata.sources.scratch import materialized

CONTAINMENT_THRESHOLD = 0.9

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIN_STRIDE = 32
_INDEX_SCHEMA = "rank int, remaining int, needed int, ranks array<int>, phrase array<string>, label string, template string"


@dataclass(frozen=True)
class Template:
    """A licence notice and the label for its matches. If ``verbatim``, its words must match as an exact phrase."""

    label: str
    text: str
    verbatim: bool = False

    @property
    def words(self) -> list[str]:
        """The template's words, tokenised the same way as documents."""
        return re.findall(_WORD_PATTERN, self.text.encode().lower().decode())


# The names of the three most common software licences.
LICENSE_NAMES = (
    Template("mit", "MIT License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("gpl", "General Public License", verbatim=True),
)

# Short licence markers and the standard notice text recommended by each licence.
NOTICES = (
    Template("all-rights-reserved", "All rights reserved", verbatim=True),
    Template("cc-non-commercial", "CC BY-NC", verbatim=True),
    Template("cc-no-derivatives", "CC BY-ND", verbatim=True),
    Template("cc-share-alike", "CC BY-SA", verbatim=True),
    Template("cc", "Licensed under CC BY"),
    Template(
        "cc",
        "This work is licensed under a Creative Commons Attribution International License",
    ),
    Template("cc-non-commercial", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    Template(
        "gpl",
        "free software: you can redistribute it and/or modify it under the terms of the GNU General",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template(
        "gfdl",
        "copy, distribute and/or modify this document under the terms of the GNU Free Documentation",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = LICENSE_NAMES + NOTICES,
    containment: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``matches``, sorted by position, for each ``(doc_id, text)`` row.

    Words are ASCII-lowercased runs of letters, digits and non-ASCII characters. The block stride is 32 words or the
    longest template's length, whichever is greater. Blocks span two strides, so notices that cross a block boundary
    are not missed. A match is ``(start, label, template, containment)``. ``start`` is the zero-based word offset of
    the block or, for a verbatim template, of the phrase itself, which is reported once per occurrence.

    Null or empty text has no words and no matches, and long text is not truncated. Rows are scanned independently,
    even with null or duplicate ids. Other columns are ignored, and empty input returns an empty result. Only the
    templates are broadcast, and no document text is shuffled.
    """
    if (
        not 0 < containment <= 1
        or not templates
        or not all(template.words for template in templates)
    ):
        raise ValueError(
            "a scan needs templates with words in them, and a containment above 0 and up to 1"
        )
    vocabulary = sorted({word for template in templates for word in template.words})
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    # Out-of-vocabulary words cannot add to any overlap. Nulling them preserves positions and uses almost no space.
    masked_words = transform(words, lambda word: when(word.isin(vocabulary), word))
    with_row_ids = documents.select(
        "doc_id",
        masked_words.alias("words"),
        monotonically_increasing_id().alias("row"),
    )
    texts = materialized(
        with_row_ids.withColumn("n_words", F.size("words").cast("bigint"))
    )

    word_counts = dict(
        texts.select(explode("words").alias("word"))
        .dropna()
        .groupBy("word")
        .count()
        .collect()
    )
    words_by_frequency = sorted(vocabulary, key=lambda word: -word_counts.get(word, 0))
    stride = max(_MIN_STRIDE, *(len(template.words) for template in templates))
    min_overlaps = {
        template: _min_word_overlap(template, containment) for template in templates
    }
    index = _build_prefix_index(
        documents.sparkSession, min_overlaps, words_by_frequency
    )
    matches = _find_matches(
        _split_into_blocks(texts, words_by_frequency, stride),
        index,
        min(min_overlaps.values()),
        stride,
    )
    matches_by_row = matches.groupBy("row").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    scanned = texts.select("row", "doc_id", "n_words").join(
        matches_by_row, "row", "left"
    )
    return scanned.select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _min_word_overlap(template: Template, containment: float) -> int:
    size = len(set(template.words))
    return (
        size if template.verbatim else max(math.ceil(round(containment * size, 9)), 1)
    )


def _build_prefix_index(
    spark: SparkSession,
    min_overlaps: dict[Template, int],
    words_by_frequency: list[str],
) -> DataFrame:
    """Build an inverted index with one row per prefix word of each template. Rank 1 is the most frequent word."""
    rank_by_word = {word: rank for rank, word in enumerate(words_by_frequency, 1)}
    entries = []
    for template, overlap in min_overlaps.items():
        ranks = sorted({rank_by_word[word] for word in template.words}, reverse=True)
        phrase = template.words if template.verbatim else None
        for position, rank in enumerate(ranks[: len(ranks) - overlap + 1]):
            entries.append(
                (
                    rank,
                    len(ranks) - position,
                    overlap,
                    ranks,
                    phrase,
                    template.label,
                    template.text,
                )
            )
    return literal_table(spark, entries, _INDEX_SCHEMA)


def _split_into_blocks(
    texts: DataFrame, words_by_frequency: list[str], stride: int
) -> DataFrame:
    """Return ``row, block_start, block_words, block_ranks`` per block, with distinct word ranks sorted rarest first."""
    vocabulary = split(lit(" ".join(words_by_frequency)), " ")

    def build_block(start: Column) -> Column:
        words = F.slice("words", start + 1, 2 * stride)
        ranks = transform(
            array_compact(array_distinct(words)),
            lambda word: array_position(vocabulary, word),
        )
        sorted_ranks = sort_array(ranks.cast("array<int>"), asc=False)
        return struct(
            start.alias("block_start"),
            words.alias("block_words"),
            sorted_ranks.alias("block_ranks"),
        )

    starts = sequence(lit(0), greatest(F.size("words") - 1, lit(0)), lit(stride))
    return texts.select("row", inline(transform(starts, build_block)))


def _find_matches(
    blocks: DataFrame, index: DataFrame, global_min_overlap: int, stride: int
) -> DataFrame:
    size = F.size("block_ranks")
    min_overlap = col("needed")
    phrase = col("phrase")
    prefix = F.slice("block_ranks", 1, greatest(size - global_min_overlap + 1, lit(0)))
    candidates = blocks.select("*", posexplode(prefix).alias("place", "rank")).join(
        broadcast(index), "rank"
    )
    length_filter = size >= min_overlap
    position_filter = least(size - col("place"), col("remaining")) >= min_overlap

    # A pair can join on several words. Keep only the first (rarest) shared word to deduplicate without a shuffle.
    shared_ranks = array_intersect("ranks", "block_ranks")
    is_match = (F.size(shared_ranks) >= min_overlap) & (
        col("rank") == array_max(shared_ranks)
    )
    verified = candidates.filter(length_filter & position_filter & is_match)

    def phrase_matches_at(position: Column) -> Column:
        return F.slice("block_words", position + 1, F.size(phrase)) == phrase

    positions = F.filter(sequence(lit(0), lit(stride - 1)), phrase_matches_at)
    with_offsets = verified.withColumn(
        "shift", explode(when(phrase.isNull(), array(lit(0))).otherwise(positions))
    )
    start = (col("block_start") + col("shift")).cast("bigint")
    containment = F.size(shared_ranks) / F.size("ranks")
    match = struct(
        start.alias("start"), "label", "template", containment.alias("containment")
    )
    return with_offsets.select("row", match.alias("match"))
