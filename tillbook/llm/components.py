"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.selection import materialize_by_row_count
from tillbook.operators.joins import join_lookup


def connected_components(edges_df: DataFrame, max_edges: float = math.inf) -> DataFrame:
    """Label each node of a two-column edge list with the minimum id in its connected component.

    Each step computes minimum ids, partially aggregated before the shuffle, and joins them back
    with skewed keys salted. No task needs to hold an entire component. Passing ``max_edges``, an
    upper bound on the edge count, avoids unnecessary tasks on small graphs.

    Returns:
        A DataFrame of ``node`` and ``root``, for every node that is not its own root.
    """
    edges = _canonicalize_edges(edges_df, max_edges)
    while True:
        symmetric_edges = edges.union(edges.select("root", "node"))
        nodes = materialize_by_row_count(
            symmetric_edges.groupBy("node").agg(
                F.expr("least(min(root), node) AS least"),
                F.expr("min(root) < node AND count(*) > 1 AS is_unsettled"),
            ),
            max_edges,
        )
        n_nodes, n_unconverged = nodes.selectExpr(
            "count(*)", "count_if(is_unsettled)"
        ).first()
        if not n_unconverged:
            return edges

        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        min_by_root = nodes.selectExpr("node AS root", "least")
        joined = join_lookup(edges, min_by_root, "root", lookup_rows=n_nodes)
        edges = materialize_by_row_count(
            joined.selectExpr("node", "least AS root"), max_edges
        )

        # Small star: connect each node and its smaller neighbours to the minimum among them.
        min_by_node = materialize_by_row_count(
            edges.groupBy("node").agg(F.min("root").alias("least")), max_edges
        )
        joined = join_lookup(edges, min_by_node, "node", lookup_rows=n_nodes)
        edges = _canonicalize_edges(
            joined.selectExpr("IF(root = least, node, root)", "least"), max_edges
        )


def _canonicalize_edges(edges_df: DataFrame, max_edges: float) -> DataFrame:
    """Drop self-loops, orient each edge so that ``node`` > ``root``, and deduplicate."""
    endpoints = edges_df.toDF("a", "b").filter("a != b")
    edges = endpoints.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    return materialize_by_row_count(edges.distinct(), max_edges)
