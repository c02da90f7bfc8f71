"""Skew-aware left join of a large fact table to a lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, desc, octet_length

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
MAX_HOT_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 32


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join ``facts`` to ``lookup``, which must have one row per ``key``.

    The lookup is scanned to estimate its size and is broadcast if it fits in ``broadcast_bytes``. Otherwise,
    only its rows for the ``hot_keys`` most frequent keys are broadcast. The remaining facts use a shuffle join,
    in which no key can account for more than ``1 / hot_keys`` of all fact rows.
    """
    if _estimate_size_bytes(lookup) <= broadcast_bytes:
        return facts.join(broadcast(lookup), key, "left")

    key_counts = facts.groupBy(col(key).alias("_hot")).count()
    hot_keys_df = broadcast(
        key_counts.orderBy(desc("count"), "_hot").limit(hot_keys).select("_hot")
    )
    is_hot = col(key).eqNullSafe(col("_hot"))
    hot_lookup = broadcast(lookup.join(hot_keys_df, is_hot, "left_semi"))
    broadcast_joined = facts.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup, key, "left"
    )
    shuffle_joined = facts.join(hot_keys_df, is_hot, "left_anti").join(
        lookup, key, "left"
    )
    return broadcast_joined.unionByName(shuffle_joined)


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = octet_length(
        concat_ws("", *(col(name).cast("string") for name in df.columns))
    )
    return df.agg(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 0
