"""Connected components of an edge list, computed using only joins and aggregations.

Implements the alternating large-star/small-star algorithm (Kiveris et al. 2014). The edge count never grows, a
chain of n nodes converges in about log n iterations, and no node's adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from vitalstrata.llm.columns import skew_safe_left_join
from vitalstrata.operators.frames import explode_records
from vitalstrata.sources.scratch import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by ``(left, right)`` edges.

    ``component`` is the smallest reachable node. Nodes may be of any orderable type. Edge direction, duplicate
    edges, self-loops and edges with a null endpoint are ignored.
    """
    endpoints = greatest("left", "right").alias("high"), least("left", "right").alias(
        "low"
    )
    current_edges = materialized(
        edges.filter(col("left") != col("right")).select(*endpoints).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialized(
            _small_star(materialized(_large_star(current_edges)))
        )
    roots = current_edges.select(col("low").alias("high"), "low").distinct()
    return current_edges.union(roots).toDF("node", "component")


def merge_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge duplicate groups, given as ``(node, first_id, copies)``, that are connected by ``(left, right)`` edges.

    Returns ``(node, component, component_id)``, with the smallest reachable node and the smallest reachable
    ``first_id``. Singletons (one copy and no edges), which make up most nodes, are omitted.
    """
    joined = nodes.select("node", "first_id", "copies").join(
        connected_components(edges), "node", "left"
    )
    duplicates = joined.filter(col("component").isNotNull() | (col("copies") > 1))
    members = materialized(
        duplicates.select(
            "node", "first_id", coalesce("component", "node").alias("component")
        )
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return materialized(
        skew_safe_left_join(members, min_ids, "component").select(
            "node", "component", "component_id"
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = skew_safe_left_join(edges, _min_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the minimum of its neighbourhood."""
    joined = skew_safe_left_join(edges, _min_neighbours(edges, "high"), "high")
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("smallest").alias("low")).distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(join_key, "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        explode_records(
            {"node": col(end), "is_high": lit(end == "high")} for end in ("high", "low")
        )
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter(col("is_high") & (col("degree") > 1)).count() == 0
