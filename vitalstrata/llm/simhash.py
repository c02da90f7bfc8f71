"""Near-duplicate detection with SimHash (Charikar 2002), using vantage-point trees for exact range search.

Identical fingerprints are deduplicated first. The upper levels of a tree then partition the distinct fingerprints
into shards, and each fingerprint also queries any shard whose boundary is within its search radius. The lower
levels are built inside each shard. Matching pairs are merged into components locally and never materialized.

Fingerprints at Hamming distance d differ by at most d // 2 bits in one of their halves, so one tree is built per
half. Its shards overlap far less than those of a tree over all 64 bits, and no pair is missed.

Null or blank text has fingerprint zero and is matched like any other. Texts are not truncated, and empty input
produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
)

from vitalstrata.llm.batches import ship_library, iter_utf8_bytes
from vitalstrata.llm.bloom import BloomFilter
from vitalstrata.llm.columns import (
    first_document_per_group,
    skew_safe_left_join,
    text_or_empty,
)
from vitalstrata.llm.components import merge_groups
from vitalstrata.llm.shards import (
    HOME,
    VISITOR,
    ShardUnionFind,
    search_shards,
    split_shards,
)
from vitalstrata.llm.vantage_tree import ALL_BITS, HammingMetric, VantageTree
from vitalstrata.sources.scratch import materialized

_HASH_SEED = 42
_HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
_LEAF_SIZE = 128
_QUERY_BLOCK = 16_384
_MIN_SAMPLES_PER_PARTITION = 16


@dataclass(frozen=True)
class SimHash:
    """Match documents whose fingerprints are within Hamming distance ``max_distance``.

    ``shingle_words`` is the shingle size in words. ``shard_rows`` limits the number of fingerprints indexed per
    task and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_rows: int = 65_536

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, a signed 64-bit ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

        ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
        Rows are matched on text alone, even if they share an id. Other columns are ignored.
        """
        fingerprints = self._fingerprints(documents)
        return skew_safe_left_join(
            fingerprints, self._merged(fingerprints), "node"
        ).select(
            "doc_id",
            col("node").alias("fingerprint"),
            coalesce("component_id", "doc_id").alias("component_id"),
        )

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per near-duplicate group, preserving all columns regardless of their names.

        The row with the smallest ``doc_id`` is kept, with null ids sorting last. Identical rows are deduplicated.
        Documents with no near-duplicates are not shuffled.
        """
        fingerprints = self._fingerprints(documents)
        doc_id = col("doc_id")
        components = self._merged(fingerprints).select("node", "component")
        duplicates = skew_safe_left_join(fingerprints, components, "node").filter(
            col("component").isNotNull()
        )
        singletons, candidates = BloomFilter.of_keys(duplicates, doc_id).split(
            documents, doc_id
        )
        keyed_candidates = materialized(
            candidates.select(
                self._fingerprint().alias("node"), struct("*").alias("document")
            )
        )
        candidate_groups = skew_safe_left_join(
            keyed_candidates, components, "node"
        ).select(coalesce("component", "node").alias("group"), "document")
        return singletons.union(first_document_per_group(candidate_groups))

    def links(self, nodes: DataFrame) -> DataFrame:
        """Return ``(left, right)`` edges between the distinct fingerprints in ``node``.

        The edges produce the same connected components as the full set of matching pairs.
        """
        ship_library(nodes.sparkSession)
        halves = nodes.select("node", explode(array(lit(0), lit(1))).alias("half"))
        rows = halves.withColumns(
            {"shard": col("half").cast("bigint"), "role": lit(HOME)}
        )
        shards = split_shards(rows, self._upper_levels, self.shard_rows)
        return search_shards(shards, self._search, "left bigint, right bigint")

    def _fingerprints(self, documents: DataFrame) -> DataFrame:
        ship_library(documents.sparkSession)
        return materialized(
            documents.select("doc_id", self._fingerprint().alias("node"))
        )

    def _fingerprint(self) -> Column:
        @arrow_udf("bigint")
        def simhash(texts: pa.Array) -> pa.Array:
            fingerprints = (
                compute_fingerprint(text, self.shingle_words)
                for text in iter_utf8_bytes(texts)
            )
            return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

        return simhash(text_or_empty())

    def _merged(self, fingerprints: DataFrame) -> DataFrame:
        fingerprint_counts = fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
        nodes = materialized(fingerprint_counts)
        return merge_groups(nodes, self.links(nodes))

    def _tree(self, rows: pa.Table, leaf_size: int) -> VantageTree:
        half_metric = HammingMetric(
            _HALF_MASKS[rows["half"][0].as_py()], self.max_distance // 2
        )
        return VantageTree(
            _extract_fingerprints(rows),
            (half_metric, HammingMetric(ALL_BITS, self.max_distance)),
            leaf_size,
        )

    def _upper_levels(self, sample: pa.Table, shard_size: int) -> "_TreeSplitter":
        samples_per_leaf = max(
            int(0.8 * self.shard_rows / shard_size * len(sample)),
            _MIN_SAMPLES_PER_PARTITION,
        )
        return _TreeSplitter(self._tree(sample, min(samples_per_leaf, len(sample) - 1)))

    def _search(
        self, indexed: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        points = _extract_fingerprints(indexed)
        tree = self._tree(indexed, _LEAF_SIZE)
        union_find = ShardUnionFind(len(indexed))

        def find_matching_pairs(
            queries: np.ndarray, is_primary: bool
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for start in range(0, len(queries), _QUERY_BLOCK):
                block = queries[start : start + _QUERY_BLOCK]
                for leaf, row_indices, _ in tree.descend(
                    block, np.full(len(block), is_primary)
                ):
                    members = tree.leaves[leaf]
                    query_indices, member_indices = np.nonzero(
                        np.bitwise_count(block[row_indices, None] ^ points[members])
                        <= self.max_distance
                    )
                    if len(query_indices):
                        yield start + row_indices[query_indices], members[
                            member_indices
                        ]

        for left, right in find_matching_pairs(points, is_primary=True):
            union_find.link(left, right)
        non_roots = np.flatnonzero(union_find.roots != np.arange(len(points)))
        yield _build_edge_batch(points[non_roots], points[union_find.roots[non_roots]])
        for queries in map(_extract_fingerprints, query_batches):
            if root_matches := [
                union_find.reached(*pairs)
                for pairs in find_matching_pairs(queries, is_primary=False)
            ]:
                row_indices, roots = np.concatenate(root_matches, axis=1)
                yield _build_edge_batch(queries[row_indices], points[roots])


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a SimHash by strict per-bit majority over the XXH64 hashes of all word shingles, including repeats.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), "little")


@dataclass(frozen=True)
class _TreeSplitter:
    tree: VantageTree

    def route(self, rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for leaf, row_indices, is_primary in self.tree.descend(
            _extract_fingerprints(rows), rows["role"].to_numpy() == HOME
        ):
            yield leaf, row_indices, np.where(is_primary, HOME, VISITOR)


def _extract_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["node"].to_numpy().view(np.uint64)


def _build_edge_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"left": left.view(np.int64), "right": right.view(np.int64)})
