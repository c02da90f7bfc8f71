"""Partition points into task-sized shards for searches that must also cross shard boundaries.

Rows must have ``shard``, ``node`` and ``role`` columns and may have others. Each point has exactly one primary
shard (``HOME``). In other shards it may be an indexed replica (``GUEST``) or a query-only row (``VISITOR``). A task
holds one shard's bounded set of indexed rows in memory and streams its query-only rows.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from vitalstrata.llm.batches import equal_value_slices
from vitalstrata.llm.columns import skew_safe_left_join
from vitalstrata.operators.frames import union_all
from vitalstrata.sources.scratch import materialized

HOME, GUEST, VISITOR = range(3)

SAMPLE_ROWS = 4096
_BLOCK_ROWS = 16_384


class ShardSplitter(Protocol):
    """Strategy for splitting an oversized shard into child shards."""

    def route(self, rows: pa.Table) -> Iterable[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each child shard's number, the indices of the rows routed to it, and their roles in it."""


def split_shards(
    rows: DataFrame,
    fit_splitter: Callable[[pa.Table, int], ShardSplitter],
    max_rows: int,
) -> DataFrame:
    """Split shards level by level until each has at most ``max_rows`` indexed rows.

    ``fit_splitter`` receives a sample of about ``SAMPLE_ROWS`` indexed rows from an oversized shard, and that
    shard's total indexed row count. The sample only determines the boundaries; every row is routed. Fitting and
    routing both run on executors.
    """
    completed, size = [], col("size")
    while True:
        shard_sizes = (
            rows.filter(col("role") != VISITOR)
            .groupBy("shard")
            .agg(count("*").alias("size"))
        )
        oversized = materialized(shard_sizes.filter(size > max_rows))
        if oversized.isEmpty():
            return union_all([*completed, rows])
        with_sizes = skew_safe_left_join(rows, oversized, "shard")
        completed.append(with_sizes.filter(size.isNull()).drop("size"))
        rows = materialized(
            _split_once(with_sizes.filter(size.isNotNull()), fit_splitter)
        )


def search_shards(
    rows: DataFrame,
    search: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``search`` on each shard with its indexed rows, sorted by role and node, and its query-only batches."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_batches = _split_batches_by_key(
            _split_batches_by_key(batches, "shard"), "role"
        )
        for _, shard_batches in groupby(
            keyed_batches, lambda batch: batch["shard"][0].as_py()
        ):
            indexed_batches, query_batches = [], iter(())
            for batch in shard_batches:
                if batch["role"][0].as_py() == VISITOR:
                    query_batches = chain([batch], shard_batches)
                    break
                indexed_batches.append(batch)
            if indexed_batches:
                yield from search(pa.Table.from_batches(indexed_batches), query_batches)

    return (
        rows.repartition("shard")
        .sortWithinPartitions("shard", "role", "node")
        .mapInArrow(search_partition, schema)
    )


class ShardUnionFind:
    """Union-find over a shard's indexed rows, so a task emits a dense component as a star graph instead of all pairs."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of the given row pairs."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents

    def reached(
        self, queries: np.ndarray, matches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reduce (query, matched row) pairs to distinct (query, component root) pairs."""
        return np.divmod(
            np.unique(queries * len(self.roots) + self.roots[matches]), len(self.roots)
        )


def _split_once(
    rows: DataFrame, fit_splitter: Callable[[pa.Table, int], ShardSplitter]
) -> DataFrame:
    def fit_shard(sample: pa.Table) -> pa.Table:
        splitter = fit_splitter(sample.sort_by("node"), sample["size"][0].as_py())
        return sample.select(["shard", "size"])[:1].append_column(
            "splitter", pa.array([pickle.dumps(splitter)])
        )

    def route_block(block: pa.Table, splitter_table: pa.Table) -> pa.Table:
        parts = [block[:0].append_column("part", pa.array([], pa.int64()))]
        if block.num_rows:
            for child_id, row_indices, roles in pickle.loads(
                splitter_table["splitter"][0].as_py()
            ).route(block):
                child_rows = block.take(row_indices).set_column(
                    role_index, "role", pa.array(roles, pa.int32())
                )
                parts.append(
                    child_rows.append_column(
                        "part", pa.array(np.full(len(row_indices), child_id, np.int64))
                    )
                )
        return pa.concat_tables(parts)

    role_index = rows.columns.index("role")
    row_hash = xxhash64("shard", "node")
    num_blocks = ceil(col("size") / _BLOCK_ROWS)
    sample = rows.filter(
        (col("role") != VISITOR) & (pmod(row_hash, col("size")) < SAMPLE_ROWS)
    )
    splitters = materialized(
        sample.groupBy("shard").applyInArrow(
            fit_shard, "shard bigint, size bigint, splitter binary"
        )
    )
    replicated_splitters = splitters.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    salted = rows.withColumn("block", pmod(row_hash, num_blocks))
    cogrouped = salted.groupBy("shard", "block").cogroup(
        replicated_splitters.groupBy("shard", "block")
    )
    routed = cogrouped.applyInArrow(
        route_block, StructType([*salted.schema, StructField("part", LongType())])
    )
    return routed.withColumn("shard", xxhash64("shard", "part")).drop(
        "size", "block", "part"
    )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in equal_value_slices(batch[column].to_numpy())
    )
