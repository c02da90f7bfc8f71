"""Exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of the hashes that occur more than once. In the second pass, rows not in the
filter are unique and skip the shuffle. The rest are grouped by SHA-256, which eliminates false positives.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is treated as the
empty string, and texts are hashed in full regardless of length. Empty input gives an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from vitalstrata.llm.bloom import MAX_WORDS, BloomFilter
from vitalstrata.llm.columns import (
    first_document_per_group,
    skew_safe_left_join,
    text_or_empty,
)
from vitalstrata.sources.scratch import materialized

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_exact_duplicate_groups(
    documents: DataFrame, bloom_size: int = MAX_WORDS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each ``(doc_id, text)`` row.

    ``keep_id`` is the smallest id among equal texts, and is null only if all their ids are null. Every row counts
    towards ``group_size``, and every row whose id equals ``keep_id`` is marked ``kept``, so identical rows get the
    same result. Other columns are ignored. ``bloom_size`` limits the number of 64-bit words in the broadcast Bloom
    filter and does not affect the result.
    """
    digest, doc_id = col("digest"), col("doc_id")
    digests = materialized(documents.select("doc_id", _text_digest().alias("digest")))
    unique, candidates = BloomFilter.of_repeats(digests, digest, bloom_size).split(
        digests, digest
    )
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": doc_id, "group_size": lit(1).cast("bigint")}
    )
    return singletons.unionByName(
        skew_safe_left_join(candidates, materialized(groups), "digest")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        doc_id.eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex(digest)).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, bloom_size: int = MAX_WORDS
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all input columns regardless of their names.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and identical rows are kept only once.
    """
    bloom_filter = BloomFilter.of_repeats(documents, _normalised_text(), bloom_size)
    unique, candidates = bloom_filter.split(documents, _normalised_text())
    return unique.union(
        first_document_per_group(
            candidates.select(
                _text_digest().alias("group"), struct("*").alias("document")
            )
        )
    )


def _normalised_text() -> Column:
    return regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ")


def _text_digest() -> Column:
    return unhex(sha2(_normalised_text(), 256))
