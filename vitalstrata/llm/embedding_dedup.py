"""Near-duplicate detection for embeddings, using range search over a sharded proximity graph.

1. Identical vectors are collapsed into one node, weighted by its number of copies.
2. Each label's nodes are clustered until every cluster fits in a task. A node is indexed in its two nearest
   clusters, and also queries any other cluster whose boundary is nearby.
3. Each shard builds a robust-pruned graph, and each node's adjacency lists are merged across its shards.
4. Every node searches the merged graph of each of its shards, starting from the medoids and expanding while it
   keeps finding nearby points. Each match is verified in double precision.
5. Tasks emit links as counts, bitsets and star edges, never as the full list of pairs. The bitsets identify mutual
   matches to avoid double counting, and the stars are merged into connected components.
6. To measure recall, the query for every id divisible by 20 is rerun by brute force against all rows.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    flatten,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from vitalstrata.llm.batches import lengths_to_offsets, equal_value_slices, ship_library
from vitalstrata.llm.columns import skew_safe_left_join
from vitalstrata.llm.components import merge_groups
from vitalstrata.llm.proximity_graph import (
    ProximityGraph,
    iter_blocks,
    cluster_centres,
    pair_cosines,
)
from vitalstrata.llm.shards import (
    GUEST,
    HOME,
    VISITOR,
    ShardUnionFind,
    search_shards,
    split_shards,
)
from vitalstrata.sources.scratch import materialized

_AUDIT_INTERVAL = 20
_PARTS = (4, 64)
_RANGE_SLACK = 2.0
_ROUNDING_TOLERANCE = 1e-5
_TIE_BREAK = 1e-9
_ADJACENCY_SCHEMA = (
    "node bigint, neighbours array<bigint>, place struct<shard: bigint, role: int>"
)
_SEARCH_RESULTS_SCHEMA = "node bigint, found bigint, found_by bigint, partner bigint, shard bigint, slot bigint, hits binary"


@dataclass(frozen=True)
class EmbeddingDedup:
    """Approximate deduplication that links vectors with the same label and cosine similarity >= ``threshold``.

    ``degree``, ``beam`` and ``alpha`` configure the graph, and ``shard_rows`` limits the nodes indexed per task.
    A node searches a neighbouring cluster if a match at the threshold would cross the boundary by moving
    ``border_deviations`` standard deviations. The recall audit queries the distinct vectors of all rows whose id is
    divisible by 20, in batches of ``audit_queries``. A pooled or mean recall below ``min_recall`` emits a warning.
    """

    threshold: float = 0.98
    degree: int = 24
    beam: int = 32
    alpha: float = 1.2
    shard_rows: int = 4096
    border_deviations: float = 2.0
    audit_queries: int = 4096
    min_recall: float = 0.9

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Assign each ``(vec_id, embedding, label)`` row to a near-duplicate group.

        Returns ``vec_id, n_links, component_id, kept, audit_recall, audit_mean_recall``. ``n_links`` counts the other
        directly linked rows, including exact duplicates, and never overcounts. ``component_id`` is the smallest
        reachable id (nulls last), and rows with that id are marked ``kept``.

        A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite
        element. Vectors of different lengths are not compared. Other columns are ignored, and empty input gives an
        empty result.

        ``audit_recall`` is the recall pooled over all audit queries. ``audit_mean_recall`` is the mean recall of the
        queries that have a true match, so a dense group's many links don't hide missed pairs. Both are the same on
        every row, and are 1 if the audited rows have no true matches.
        """
        ship_library(embeddings.sparkSession)
        digest = when(
            _is_valid_embedding(),
            unhex(sha2(to_json(struct("label", "embedding")), 256)),
        )
        hashed = embeddings.select(
            "vec_id", "embedding", "label", digest.alias("digest")
        )
        distinct_vectors = (
            hashed.filter(_is_valid_embedding())
            .groupBy("digest", "label", "embedding")
            .agg(
                F.min("vec_id").alias("first_id"),
                count("*").alias("copies"),
                bool_or(col("vec_id") % _AUDIT_INTERVAL == 0).alias("audited"),
            )
        )
        id_columns = {
            "node": monotonically_increasing_id(),
            "shard": xxhash64("label", size("embedding")),
        }
        nodes = materialized(distinct_vectors.withColumns(id_columns))

        matches = materialized(self._search_all(nodes))
        match_counts = _count_partners(nodes, matches)
        components = merge_groups(
            nodes, matches.select("node", "partner").toDF("left", "right")
        )
        linked = (
            nodes.select("node", "digest", "copies")
            .join(components, "node")
            .join(match_counts, "node", "left")
        )
        node_results = materialized(linked.fillna({"partners": 0}))
        pooled_recall, mean_recall = self._audit(nodes, node_results)
        component_id = coalesce("component_id", "vec_id")
        return skew_safe_left_join(
            materialized(hashed.select("vec_id", "digest")), node_results, "digest"
        ).select(
            "vec_id",
            coalesce(col("partners") + col("copies") - 1, lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
            lit(pooled_recall).alias("audit_recall"),
            lit(mean_recall).alias("audit_mean_recall"),
        )

    def _search_all(self, nodes: DataFrame) -> DataFrame:
        points = nodes.select(
            "shard", "node", lit(HOME).alias("role"), "embedding", "copies"
        )
        shards = split_shards(points, self._fit_clusters, self.shard_rows)
        adjacency = search_shards(
            shards.filter(col("role") != VISITOR), self._build, _ADJACENCY_SCHEMA
        )
        neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
        merged = adjacency.groupBy("node").agg(
            neighbours.alias("neighbours"), collect_list("place").alias("places")
        )
        # Send the merged adjacency lists to their shards as separate rows to avoid a join with the vectors.
        combined = shards.unionByName(
            merged.select("node", "neighbours", inline("places")),
            allowMissingColumns=True,
        )
        return search_shards(combined, self._search, _SEARCH_RESULTS_SCHEMA)

    def _fit_clusters(self, sample: pa.Table, shard_size: int) -> "_ClusterSplitter":
        vectors = _unit_vectors(sample)
        num_clusters = int(
            np.clip(math.ceil(3 * shard_size / self.shard_rows), *_PARTS)
        )
        std_dev = math.sqrt(2 * (1 - self.threshold) / vectors.shape[1])
        return _ClusterSplitter(
            cluster_centres(vectors, num_clusters), self.border_deviations * std_dev
        )

    def _build(
        self, indexed: pa.Table, _: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        nodes = indexed["node"].to_numpy()
        neighbours = ProximityGraph.build(
            _unit_vectors(indexed), self.degree, self.beam, self.alpha
        ).neighbours
        is_edge = neighbours != np.arange(len(nodes))[:, None]
        adjacency = pa.ListArray.from_arrays(
            lengths_to_offsets(is_edge.sum(axis=1)), nodes[neighbours[is_edge]]
        )
        assignments = (
            indexed.select(["shard", "role"]).to_struct_array().combine_chunks()
        )
        yield pa.record_batch(
            {"node": nodes, "neighbours": adjacency, "place": assignments}
        )

    def _search(
        self, table: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Search one shard, counting only matches with ``HOME`` nodes to avoid double counting across shards.

        Each matched node emits its ``slot`` in the shard. Each query emits its matched slots as the ``hits`` bitset.
        """
        indexed = table.filter(table["neighbours"].is_null())
        adjacency = table["neighbours"].drop_null().combine_chunks()
        vectors = _unit_vectors(indexed)
        nodes = indexed["node"].to_numpy()
        copies = indexed["copies"].to_numpy()
        is_home = indexed["role"].to_numpy() == HOME
        targets = pc.index_in(adjacency.flatten(), indexed["node"])
        sources = pc.list_parent_indices(adjacency).filter(targets.is_valid())
        graph = ProximityGraph.of_edges(
            vectors, sources.to_numpy(), targets.drop_null().to_numpy()
        )
        min_similarity = 1 - _RANGE_SLACK * (1 - self.threshold) - _ROUNDING_TOLERANCE
        union_find = ShardUnionFind(len(nodes))
        in_counts = np.zeros(len(nodes), np.int64)
        shard = indexed["shard"][0].as_py()

        for batch in chain([indexed], query_batches):
            queries = _unit_vectors(batch)
            query_ids = batch["node"].to_numpy()
            weights = batch["copies"].to_numpy()
            for query_idx, hit_idx in graph.range_search(
                queries, min_similarity, self.beam
            ):
                is_verified = (
                    pair_cosines(queries, query_idx, vectors, hit_idx) >= self.threshold
                )
                is_match = (
                    is_verified
                    & is_home[hit_idx]
                    & (query_ids[query_idx] != nodes[hit_idx])
                )
                query_idx = query_idx[is_match]
                hit_idx = hit_idx[is_match]
                if len(query_idx):
                    np.add.at(in_counts, hit_idx, weights[query_idx])
                    unique_idx, starts, inverse = np.unique(
                        query_idx, return_index=True, return_inverse=True
                    )
                    union_find.link(hit_idx, hit_idx[starts][inverse])
                    out_counts = np.add.reduceat(copies[hit_idx], starts)
                    hits = _build_bitsets(inverse, hit_idx, len(nodes))
                    yield _build_search_results(
                        query_ids[unique_idx],
                        out_counts,
                        0,
                        nodes[hit_idx[starts]],
                        shard,
                        hits=hits,
                    )
        slots = np.flatnonzero(in_counts)
        yield _build_search_results(
            nodes[slots],
            0,
            in_counts[slots],
            nodes[union_find.roots[slots]],
            shard,
            slots=slots,
        )

    def _audit(self, nodes: DataFrame, node_results: DataFrame) -> tuple[float, float]:
        """Return the pooled and mean recall for the audited nodes, using brute-force search as ground truth."""
        points = nodes.select("shard", "node", "embedding", "copies")
        match_count = coalesce("partners", lit(0))
        aggs = (
            F.sum(match_count),
            F.sum("exact"),
            F.sum(match_count / col("exact")),
            count("*"),
        )
        totals = np.zeros(4)
        for batch in _iter_batches_by_node(
            nodes.filter("audited").select(points.columns), self.audit_queries
        ):
            queries = nodes.sparkSession.sparkContext.broadcast(_group_by_shard(batch))
            comparison = _count_exact_partners(points, queries, self.threshold).join(
                node_results, "node", "left"
            )
            totals += [total or 0 for total in comparison.agg(*aggs).first()]
            queries.destroy()
        num_found, num_expected, recall_sum, num_queries = totals.tolist()
        pooled, mean = (
            (num_found / num_expected, recall_sum / num_queries)
            if num_expected
            else (1.0, 1.0)
        )
        if min(pooled, mean) < self.min_recall:
            warnings.warn(
                f"only {pooled:.1%} of the audited links were found, and {mean:.1%} for the average query; "
                "raise beam or border_deviations"
            )
        return pooled, mean


@dataclass(frozen=True)
class _ClusterSplitter:
    centres: np.ndarray
    margin: float

    def route(self, table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Assign rows to clusters, yielding ``(cluster, row indices, roles)`` for each cluster.

        A row keeps its role in the nearest cluster, and a ``HOME`` row is replicated as a ``GUEST`` in the second
        nearest. Ties are broken by a hash, so even vectors with the same direction are spread across clusters.
        """
        input_roles = table["role"].to_numpy()
        row_idx = np.arange(len(table))
        seeds = (table["node"].to_numpy() ^ table["shard"].to_numpy()) % 1_000_003
        noise = np.sin(np.outer(seeds, 1 + np.arange(len(self.centres))))
        cosines = _unit_vectors(table) @ self.centres.T + _TIE_BREAK * noise
        nearest, second_nearest = np.argsort(-cosines, axis=1)[:, :2].T
        distances = np.sqrt(np.maximum(2 - 2 * self.centres @ self.centres.T, 0))
        is_routed = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= self.margin * distances[nearest] + 3 * _TIE_BREAK
        )
        roles = np.full(cosines.shape, VISITOR)
        is_home = input_roles == HOME
        roles[row_idx, nearest] = input_roles
        (
            roles[is_home, second_nearest[is_home]],
            is_routed[is_home, second_nearest[is_home]],
        ) = (GUEST, True)
        for cluster in range(len(self.centres)):
            yield cluster, np.flatnonzero(is_routed[:, cluster]), roles[
                is_routed[:, cluster], cluster
            ]


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    ).eqNullSafe(True)


def _unit_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_shard(
    table: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    sorted_table = table.sort_by("shard")
    shards = (
        sorted_table[row_slice]
        for row_slice in equal_value_slices(sorted_table["shard"].to_numpy())
    )
    return {
        shard["shard"][0].as_py(): (
            shard["node"].to_numpy(),
            _unit_vectors(shard),
            shard["copies"].to_numpy(),
        )
        for shard in shards
    }


def _iter_batches_by_node(df: DataFrame, batch_size: int) -> Iterator[pa.Table]:
    """Collect all rows to the driver in batches of ``batch_size``, using keyset pagination on ``node``."""
    remaining = df
    while (batch := remaining.orderBy("node").limit(batch_size).toArrow()).num_rows:
        yield batch
        remaining = df.filter(col("node") > pc.max(batch["node"]).as_py())


def _count_exact_partners(
    points: DataFrame, queries: Broadcast, threshold: float
) -> DataFrame:
    """Count matches by brute force against all points, returning ``(node, exact)`` for each query with a match."""

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, (nodes, vectors, copies) in _group_by_shard(
                pa.table(batch)
            ).items():
                query_ids, query_vectors, _ = queries.value.get(shard, ([], [], []))
                for block, block_ids in zip(
                    iter_blocks(query_vectors), iter_blocks(query_ids), strict=True
                ):
                    counts = (
                        (block @ vectors.T >= threshold) & (block_ids[:, None] != nodes)
                    ) @ copies
                    yield pa.record_batch(
                        {"node": block_ids[counts > 0], "exact": counts[counts > 0]}
                    )

    return (
        points.mapInArrow(count_matches, "node bigint, exact bigint")
        .groupBy("node")
        .agg(F.sum("exact").alias("exact"))
    )


def _count_partners(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``(node, partners)``, counting each node's linked rows as outgoing plus incoming minus mutual matches."""
    home_slots = matches.filter(col("slot").isNotNull()).select(
        "node", col("shard").alias("home"), "slot"
    )
    searches = matches.filter(col("hits").isNotNull()).select("node", "shard", "hits")
    joined = searches.join(
        home_slots.join(nodes.select("node", "copies"), "node"), "node"
    )
    shard_pairs = joined.withColumns(
        {"low": least("home", "shard"), "high": greatest("home", "shard")}
    )
    mutual_counts = shard_pairs.groupBy("low", "high").applyInArrow(
        _count_mutual_matches, "node bigint, mutual bigint"
    )
    directed_counts = matches.select(
        "node", (col("found") + col("found_by")).alias("partners")
    )
    signed_counts = directed_counts.union(mutual_counts.select("node", -col("mutual")))
    return signed_counts.groupBy("node").agg(F.sum("partners").alias("partners"))


def _count_mutual_matches(searches: pa.Table) -> pa.Table:
    """Count the rows that each node matched in both directions, for searches between two shards or within one.

    Each node has at most one search in the group, so the input size is bounded by the node count of two shards.
    """
    counts = [
        pa.table({"node": np.zeros(0, np.int64), "mutual": np.zeros(0, np.int64)})
    ]
    for home_shard in searches["home"].unique():
        outgoing, incoming = (
            searches.filter(pc.equal(searches[column], home_shard))
            for column in ("home", "shard")
        )
        if incoming.num_rows:
            out_hits = _packed_hits(outgoing)
            in_hits = _packed_hits(incoming)
            copies = incoming["copies"].to_numpy()
            out_slots = outgoing["slot"].to_numpy()
            in_slots = incoming["slot"].to_numpy()
            for row_idx in iter_blocks(np.arange(outgoing.num_rows)):
                is_mutual = (
                    _bits_at(out_hits[row_idx], in_slots)
                    & _bits_at(in_hits, out_slots[row_idx]).T
                )
                counts.append(
                    pa.table(
                        {
                            "node": outgoing["node"].take(row_idx),
                            "mutual": is_mutual @ copies,
                        }
                    )
                )
    return pa.concat_tables(counts)


def _build_bitsets(
    row_idx: np.ndarray, slots: np.ndarray, num_slots: int
) -> list[bytes]:
    bit_matrix = np.zeros((row_idx.max() + 1, num_slots), bool)
    bit_matrix[row_idx, slots] = True
    return [row.tobytes() for row in np.packbits(bit_matrix, axis=1)]


def _packed_hits(searches: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(searches["hits"].to_pylist()), np.uint8).reshape(
        searches.num_rows, -1
    )


def _bits_at(bitsets: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return bitsets[:, slots // 8] & (128 >> slots % 8).astype(np.uint8) > 0


def _build_search_results(
    *columns: np.ndarray | int,
    slots: np.ndarray | None = None,
    hits: list[bytes] | None = None,
) -> pa.RecordBatch:
    arrays = [
        pa.array(np.ascontiguousarray(column))
        for column in np.broadcast_arrays(*columns)
    ]
    for values, arrow_type in ((slots, pa.int64()), (hits, pa.binary())):
        arrays.append(
            pa.nulls(len(arrays[0]), arrow_type)
            if values is None
            else pa.array(values, arrow_type)
        )
    return pa.record_batch(
        arrays, names=["node", "found", "found_by", "partner", "shard", "slot", "hits"]
    )
