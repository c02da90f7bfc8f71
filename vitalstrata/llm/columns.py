"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    pmod,
    struct,
    translate,
    xxhash64,
)

from vitalstrata.operators.lookup import join_lookup

_BROADCAST_BYTES = 4 * 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, folds: int = 5) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def skew_safe_left_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to a lookup table that has one row per ``key`` and grows with the corpus, handling skewed keys.

    Both sides are read more than once, so they should be materialized or cheap to recompute.
    """
    return join_lookup(rows, lookup_df, key, broadcast_bytes=_BROADCAST_BYTES)


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows by hashing ``key``. Smaller inputs are returned in full."""
    bucket = pmod(xxhash64(key), lit(max(rows.count(), 1)))
    return rows.filter(bucket < 2 * limit).orderBy(bucket, key).limit(limit)


def first_document_per_group(df: DataFrame) -> DataFrame:
    """Return the document with the smallest ``doc_id`` in each group, given ``(group, document)`` rows.

    Null ids sort last, and ties are broken by a hash of the whole row. With map-side partial aggregation, each
    task shuffles one row per group regardless of group size.
    """
    doc_id = col("document.doc_id")
    sort_key = struct(doc_id.isNull(), doc_id, xxhash64(col("document").cast("string")))
    return (
        df.groupBy("group")
        .agg(min_by("document", sort_key).alias("document"))
        .select("document.*")
    )
