import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_sorted_rows,
    reference_connected_components,
    with_conflicting_columns,
)
from vitalstrata.llm import queries
from vitalstrata.llm.embedding_dedup import EmbeddingDedup
from vitalstrata.llm.proximity_graph import ProximityGraph

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark.createDataFrame(table))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_test_vectors() -> np.ndarray:
    """Generate random vectors, pairs above and below the threshold, a dense cluster, a chain, and exact and scaled copies."""
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(900, 32)))
    near_duplicates = base_vectors[:300] + rng.normal(size=(300, 32)) * rng.uniform(
        0.01, 0.045, (300, 1)
    )
    cluster = base_vectors[300] + rng.normal(size=(500, 32)) * 0.02
    chain = base_vectors[301] + np.cumsum(rng.normal(size=(40, 32)) * 0.025, axis=0)
    scaled_copies = base_vectors[302] * np.arange(2, 402)[:, None]
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                cluster,
                chain,
                scaled_copies,
                near_duplicates[:20],
                near_duplicates[:5],
            ]
        )
    )


@pytest.mark.parametrize("shard_rows", [350, 4096])
def test_finds_near_duplicates_without_false_positives(spark, shard_rows):
    vectors = generate_test_vectors()
    labels = (np.arange(len(vectors)) % 9 == 0).astype(int)
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    expected = np.array(
        list(
            reference_connected_components(
                range(len(vectors)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )

    embeddings_df = make_embeddings_df(spark, zip(range(len(vectors)), vectors, labels))
    actual = collect_sorted_rows(
        EmbeddingDedup(shard_rows=shard_rows).groups(embeddings_df)
    )
    ids, degrees, components, is_kept, recall, _ = map(np.array, zip(*actual))
    true_degrees = adjacency.sum(axis=1)
    assert (
        (degrees <= true_degrees).all()
        and (expected[components] == expected).all()
        and (is_kept == (ids == components)).all()
    )
    assert (
        degrees.sum() > 0.99 * true_degrees.sum()
        and np.mean(components == expected) > 0.99
    )
    assert degrees[true_degrees < 5].sum() > 0.97 * true_degrees[true_degrees < 5].sum()
    assert recall[0] == pytest.approx(
        degrees[::20].sum() / true_degrees[::20].sum(), abs=1e-3
    )


def test_edge_counts_once_per_endpoint_regardless_of_search_direction(spark):
    """In a three-node chain, adjacent nodes share a component only if the edge between them was found."""
    midpoints, offsets = map(unit, np.random.default_rng(5).normal(size=(2, 300, 32)))
    offsets = 0.15 * unit(offsets - midpoints * np.vecdot(midpoints, offsets)[:, None])
    vectors = np.vstack(
        [
            midpoints - offsets,
            midpoints,
            midpoints + offsets,
            midpoints[:40],
            (midpoints + offsets)[20:80],
        ]
    )
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    low_recall_dedup = EmbeddingDedup(
        degree=3, beam=2, shard_rows=500, border_deviations=0, min_recall=0
    )
    _, degrees, components, *_ = map(
        np.array, zip(*collect_sorted_rows(low_recall_dedup.groups(embeddings_df)))
    )
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & ~np.eye(
        len(vectors), dtype=bool
    )
    np.testing.assert_array_equal(
        degrees, (adjacency & (components[:, None] == components)).sum(axis=1)
    )
    assert adjacency.sum() / 2 < degrees.sum() < adjacency.sum()


def test_audit_warns_on_low_recall(spark):
    vectors = unit(np.random.default_rng(0).normal(size=(1000, 32)))
    embeddings_df = make_embeddings_df(
        spark,
        [
            (n, vector, 0)
            for n, vector in enumerate(np.vstack([vectors, vectors + 0.01]))
        ],
    )
    with pytest.warns(UserWarning, match="audited links"):
        assert (
            EmbeddingDedup(degree=1, beam=1).groups(embeddings_df).first().audit_recall
            < 0.9
        )


def test_audit_covers_all_blocks_and_detects_missed_pairs_despite_dense_cluster(spark):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(600, 32)))
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors + 0.01,
            base_vectors[1] + rng.normal(size=(200, 32)) * 0.005,
        ]
    )
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    with pytest.warns(UserWarning, match="audited links"):
        actual = collect_sorted_rows(
            EmbeddingDedup(degree=4, beam=2, audit_queries=32).groups(embeddings_df)
        )
    _, degrees, _, _, micro_recall, macro_recall = map(np.array, zip(*actual))
    true_degrees = (unit(vectors)[::20] @ unit(vectors).T >= 0.98).sum(axis=1) - 1
    assert micro_recall[0] == pytest.approx(degrees[::20].sum() / true_degrees.sum())
    assert macro_recall[0] == pytest.approx(np.mean(degrees[::20] / true_degrees))
    assert macro_recall[0] < 0.9 < micro_recall[0]


def test_handles_edge_case_rows(spark):
    def vector_with_cosine(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [1e300, 0.0], 1),
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, vector_with_cosine(0.98 - 1e-10), 1),
        (8, vector_with_cosine(0.98 + 1e-10), 2),
    ]
    rows += [
        (9, [1.0] * 5000, 1),
        (9, [1.0] * 5000, 1),
        (None, [2.0] * 5000, 1),
        (None, [-1.0, 0.0], 1),
    ]
    assert collect_sorted_rows(
        EmbeddingDedup()
        .groups(make_embeddings_df(spark, rows))
        .drop("audit_recall", "audit_mean_recall")
    ) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        *((vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, 7)),
        (8, 1, 3, False),
        (9, 2, 9, True),
        (9, 2, 9, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 112)),
        (None, 0, None, True),
        (None, 2, 9, False),
    ]


def test_returns_one_row_per_vector_for_empty_and_sample_inputs(spark, corpus_dir):
    assert EmbeddingDedup().groups(make_embeddings_df(spark, [])).count() == 0
    sample_df = spark.read.parquet(f"{corpus_dir}/embeddings.parquet")
    assert collect_sorted_rows(
        queries.embedding_dedup(spark, corpus_dir), "vec_id"
    ) == collect_sorted_rows(sample_df, "vec_id")


def test_pruning_drops_redundant_neighbours_in_same_direction():
    angles = np.linspace(0, 1, 400)
    graph = ProximityGraph.build(
        np.column_stack([np.cos(angles), np.sin(angles)]), degree=24, beam=32, alpha=1.2
    )
    degrees = (graph.neighbours != np.arange(400)[:, None]).sum(axis=1)
    assert degrees.min() >= 1 and degrees.max() <= 8
