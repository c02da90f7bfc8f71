"""Bloom filters stored as DataFrames of 64-bit words, built and probed using only column expressions.

These are blocked Bloom filters (Putze, Sanders and Singler 2007): a key's hash selects one word and sets one bit
in each half of it, so a probe is a single join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from vitalstrata.sources.scratch import materialized

MAX_WORDS = 2**22


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` words that stores only the non-zero words.

    The table is broadcast, and has at most ``size`` rows of two numbers regardless of the key count. At eight keys
    per word, the false positive rate is about 5%. The rate rises with load, but there are never false negatives.
    """

    words: DataFrame
    size: int

    @classmethod
    def of_keys(
        cls, df: DataFrame, key: Column, size: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing the key of every row."""
        key_hash = xxhash64(key)
        return cls._folded(
            df.select(
                _word_index(key_hash, size).alias("word"), _mask(key_hash).alias("bits")
            ),
            size,
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, size: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every key that occurs more than once.

        Keys are added to a counting filter with about one word per row, which stays distributed across the
        cluster. Only cells with a count of at least two are kept.
        """
        counting_words = max(df.count(), 1)
        size = min(size, counting_words)
        counting_words -= counting_words % size
        key_hash, cell = col("hashed"), col("cell")
        cells = array(
            *(
                _word_index(key_hash, counting_words) * 64 + pos
                for pos in _bit_positions(key_hash)
            )
        )
        cells_df = df.select(xxhash64(key).alias("hashed")).select(
            explode(cells).alias("cell")
        )
        repeated_df = cells_df.groupBy("cell").count().filter(col("count") > 1)
        words_df = repeated_df.groupBy(shiftright(cell, 6).alias("word")).agg(
            bit_or(_bit(cell % 64)).alias("bits")
        )
        return cls._folded(words_df.filter(bit_count("bits") > 1), size)

    @classmethod
    def _folded(cls, words_df: DataFrame, size: int) -> "BloomFilter":
        folded_df = words_df.groupBy((col("word") % size).alias("word")).agg(
            bit_or("bits").alias("bits")
        )
        return cls(materialized(folded_df), size)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and possible matches on ``key``, without a shuffle."""
        key_hash = col("hashed")
        hashed_df = df.select(struct("*").alias("row"), xxhash64(key).alias("hashed"))
        probed_df = hashed_df.join(
            broadcast(self.words),
            _word_index(key_hash, self.size) == col("word"),
            "left",
        )
        might_contain = (
            col("bits").bitwiseAND(_mask(key_hash)).eqNullSafe(_mask(key_hash))
        )
        return probed_df.filter(~might_contain).select("row.*"), probed_df.filter(
            might_contain
        ).select("row.*")


def _word_index(key_hash: Column, num_words: int) -> Column:
    return shiftrightunsigned(key_hash, 10) % num_words


def _bit_positions(key_hash: Column) -> tuple[Column, Column]:
    return key_hash.bitwiseAND(31), shiftright(key_hash, 5).bitwiseAND(31) + 32


def _mask(key_hash: Column) -> Column:
    low, high = _bit_positions(key_hash)
    return _bit(low).bitwiseOR(_bit(high))


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
