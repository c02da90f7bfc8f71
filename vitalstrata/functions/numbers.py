"""Numeric expression helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64

from vitalstrata.functions.quoting import sql_name

_MANTISSA_BITS = 53


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0).cast("bigint")


def bigint_literal(value: int) -> Column:
    """Create a 64-bit integer literal, since plain literals default to 32 bits."""
    return F.expr(f"{value:d}L")


def bits_to_integer(bit_cols: Sequence[str]) -> Column:
    """Pack the given 0/1 columns into an integer, least significant bit first."""
    return F.expr(
        " + ".join(
            f"{sql_name(name)} * {2**position}"
            for position, name in enumerate(bit_cols)
        )
    )


def finite_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to double, replacing NaN and infinite values with null."""
    return f"if(abs(double({expr})) < double('inf'), double({expr}), NULL)"


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def keyed_uniform(seed: int, *key_cols: Column) -> Column:
    """Return a deterministic uniform value in [0, 1) by hashing the seed and key columns.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    hash_bits = shiftrightunsigned(
        xxhash64(bigint_literal(seed), *key_cols), 64 - _MANTISSA_BITS
    )
    return hash_bits / float(2**_MANTISSA_BITS)
