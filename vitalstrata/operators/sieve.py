"""Bloom filters that avoid shuffling wide rows whose key has no duplicate or join match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from vitalstrata.functions.quoting import sql_name

# The filter has at most 2**WORD_BITS 64-bit words, regardless of input size.
WORD_BITS = 20

_BITS_PER_KEY = 3
_MASK_BITS = 6 * _BITS_PER_KEY


def build_duplicate_key_filter(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys that occur more than once, shuffling only short fingerprints."""
    duplicates = (
        rows.selectExpr(f"{_fingerprint_sql(key)} AS _print")
        .groupBy("_print")
        .count()
        .filter("count > 1")
    )
    by_word = duplicates.groupBy(expr(f"{_word_sql('_print')} AS _word"))
    return by_word.agg(expr(f"bit_or({_mask_sql('_print')}) AS _bits"))


def split_by_bloom_filter(
    rows: DataFrame, key: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is definitely not in ``bloom_filter`` and those whose key may be.

    The filter comes from :func:`build_duplicate_key_filter` and saturates at roughly ten million duplicate keys.
    Beyond that, false positives increase, but there are never false negatives.
    """
    fingerprint = _fingerprint_sql(key)
    joined = rows.join(
        broadcast(bloom_filter), expr(f"{_word_sql(fingerprint)} = _word"), "left"
    )
    might_contain = expr(f"(({_mask_sql(fingerprint)}) & ~coalesce(_bits, 0L)) = 0")
    return joined.filter(~might_contain).drop("_word", "_bits"), joined.filter(
        might_contain
    ).drop("_word", "_bits")


def bloom_filter_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform an exact ``left`` or ``left_anti`` join, shuffling only the rows that may have a match.

    The other rows keep their partitioning and order. Both inputs are read several times and should be materialized.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"a sieved join is left or left_anti, not {how}")
    left_keys = left.select(*key)
    right_keys = right.select(*key)
    if left_keys.dtypes != right_keys.dtypes:
        # Fall back to a regular join: equal values of different types have different fingerprints.
        return left.join(right, list(key), how)
    bloom_filter = build_duplicate_key_filter(left_keys.union(right_keys), key)
    unmatched, left_candidates = split_by_bloom_filter(left, key, bloom_filter)
    _, right_candidates = split_by_bloom_filter(right, key, bloom_filter)
    return left_candidates.join(right_candidates, list(key), how).unionByName(
        unmatched, allowMissingColumns=True
    )


def _fingerprint_sql(key: Sequence[str]) -> str:
    return f"shiftrightunsigned(xxhash64({', '.join(map(sql_name, key))}), {64 - WORD_BITS - _MASK_BITS})"


def _word_sql(fingerprint: str) -> str:
    return f"shiftright({fingerprint}, {_MASK_BITS})"


def _mask_sql(fingerprint: str) -> str:
    bit_positions = (
        f"int(shiftright({fingerprint}, {shift}) & 63)"
        for shift in range(0, _MASK_BITS, 6)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
