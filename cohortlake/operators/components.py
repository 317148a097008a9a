"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest path, the edge count never grows, and a node's neighbours are only
ever aggregated to their minimum, so a huge component is never collected into a single task.
"""

from pyspark.sql import DataFrame

from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.joins import lookup_join
from cohortlake.sources.scratch import iterate


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node id. That node itself is omitted.

    ``node_pairs`` has two columns of node ids, in any order, and may contain duplicates.
    """
    id_cols = ", ".join(node_pairs.columns)
    edges = node_pairs.selectExpr(
        f"greatest({id_cols}) AS high", f"least({id_cols}) AS low"
    ).filter("high != low")
    stars = iterate(
        edges.distinct(),
        lambda df: _small_star(_large_star(df)),
        _is_forest_of_stars,
        "edges",
    )
    return stars.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*aliased_columns(lowest="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = lookup_join(edges, _min_neighbours(edges), "high")
    return edges_with_min.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(*aliased_columns(is_inner="bool_or(is_high) AND count(*) > 1"))
        .filter("is_inner")
        .isEmpty()
    )
