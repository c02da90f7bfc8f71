"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, inline, lit, struct
from pyspark.sql.types import StructType

from vitalstrata.functions.json_values import json_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(name_column), "*") for name, df in dfs.items()
    )


def move_column_first(df: DataFrame, name: str) -> DataFrame:
    """Move the named column to the first position."""
    return df.select(name, *(other for other in df.columns if other != name))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, reading it starts no Python workers."""
    names = StructType.fromDDL(schema).names
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(json_literal(records, f"array<struct<{schema}>>"))
    )


def row_counts(
    dfs: Mapping[str, DataFrame], name_column: str, count_column: str
) -> DataFrame:
    """Count each DataFrame's rows in a single aggregation, largest first. Empty DataFrames report 0."""
    spark = next(iter(dfs.values())).sparkSession
    ones = union_with_source(
        {name: df.select(lit(1).alias("n")) for name, df in dfs.items()}, name_column
    )
    zeros = literal_table(
        spark, [(name, 0) for name in dfs], f"{name_column} string, n int"
    )
    counts = (
        ones.unionByName(zeros).groupBy(name_column).agg(F.sum("n").alias(count_column))
    )
    return counts.orderBy(desc(count_column), name_column)


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator for ``select`` that explodes each input row into one row per record of named columns."""
    structs = (
        struct(*(column.alias(name) for name, column in record.items()))
        for record in records
    )
    return inline(array(*structs))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated once per row.

    Catalyst inlines a column's expression into every downstream filter on it, but not across a generator.
    """
    return rows.select("*", explode_records([columns]))
