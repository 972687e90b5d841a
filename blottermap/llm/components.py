"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.llm.grouping import with_group_aggregates
from blottermap.storage.scratch import write_scratch_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, given edges ``(a, b)``. A component's root is its smallest node.

    The number of iterations grows with the logarithm of component size, not with diameter. Each iteration is
    materialized, and the edges of high-degree nodes are distributed across tasks to avoid skew.
    """
    edges = input_edges.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        edges = write_scratch_table(_small_star(_large_star(edges)), "components")
        if _has_converged(edges):
            return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges),
        "node",
        [F.min("neighbor").alias("smallest")],
        spread_by="neighbor",
    )
    return edges_with_min.filter("neighbor > node").selectExpr(
        "neighbor as high", "least(node, smallest) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    edges_with_min = with_group_aggregates(
        edges, "high", [F.min("low").alias("smallest")], spread_by="low"
    )
    return edges_with_min.selectExpr(
        "if(low = smallest, high, low) as high", "smallest as low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree 1, making another iteration a no-op."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbor").alias("smallest"), F.count("*").alias("degree"))
    )
    return nodes.filter("smallest < node and degree > 1").isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, low, high, high, low) as (node, neighbor)")
