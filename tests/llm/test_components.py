import random

import numpy as np

from tests.llm.support import collect_sorted_rows, reference_connected_components
from vitalstrata.llm.components import connected_components
from vitalstrata.llm.shards import ShardUnionFind
from vitalstrata.operators.frames import literal_table


def test_matches_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1060), 60)
    edges = [*zip(chain, chain[1:]), *((2999, leaf) for leaf in range(2000, 2300))]
    edges += [tuple(rng.sample(range(300), 2)) for _ in range(170)]
    components_df = connected_components(
        literal_table(spark, edges, "left bigint, right bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_ignores_self_loops_duplicate_edges_and_null_endpoints(spark):
    edges = [("b", "a"), ("a", "b"), ("a", "b"), ("c", "c"), ("d", None), (None, None)]
    assert collect_sorted_rows(
        connected_components(literal_table(spark, edges, "left string, right string"))
    ) == [
        ("a", "a"),
        ("b", "a"),
    ]


def test_union_find_uses_smallest_row_index_as_root():
    left, right = np.random.default_rng(1).integers(500, size=(2, 400))
    union_find = ShardUnionFind(500)
    union_find.link(left[:150], right[:150])
    union_find.link(left[150:], right[150:])
    assert dict(enumerate(union_find.roots)) == reference_connected_components(
        range(500), zip(left, right)
    )
