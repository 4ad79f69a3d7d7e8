"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each step reconnects some of a node's neighbours to the smallest node in its neighbourhood. Neither
increases the edge count, and together they turn each component into a star around its minimum node.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.groups import with_group_aggregates
from platewatch.llm.scratch import checkpoint_and_coalesce


def star_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in edges ``(a, b)`` to its ``component``, the smallest reachable node.

    Duplicate edges count once. Self-loops and edges with a null endpoint are ignored.
    """
    edges = checkpoint_and_coalesce(
        pairs.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("large"), F.least("a", "b").alias("small"))
        .distinct()
    )
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        edges = checkpoint_and_coalesce(next(steps)(edges))
    roots = edges.select(F.col("small").alias("large"), "small").distinct()
    return edges.union(roots).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def directed_edge(src_col: str, dst_col: str):
        return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("neighbour"))

    return edges.select(
        F.inline(
            F.array(directed_edge("large", "small"), directed_edge("small", "large"))
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_aggregates(
        _symmetrize_edges(edges), "node", smallest=F.min("neighbour")
    )
    return adjacency.filter(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("large"), F.least("smallest", "node").alias("small")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    adjacency = with_group_aggregates(edges, "large", smallest=F.min("small"))
    source = F.when(F.col("small") == F.col("smallest"), F.col("large")).otherwise(
        F.col("small")
    )
    return adjacency.select(
        source.alias("large"), F.col("smallest").alias("small")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(
        F.min("neighbour").alias("smallest"), F.count("*").alias("degree")
    )
    return degrees.filter("smallest < node AND degree > 1").count() == 0
