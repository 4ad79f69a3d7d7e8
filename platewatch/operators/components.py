"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the lowest hash. This shrinks any graph,
including long paths, by a constant factor, so the number of iterations is logarithmic and each
is cheaper than the previous one.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.operators.execution import materialize
from platewatch.operators.joins import join_lookup
from platewatch.schemas import columns
from platewatch.session import rows_per_task


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge ``(a, b)`` to another node.

    Each component is identified by the ID of one of its nodes.
    """
    return _compute_components(edges, depth=0)


def _compute_components(edges: DataFrame, depth: int) -> DataFrame:
    edges = materialize(
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    if edges.count() <= rows_per_task(edges.sparkSession):
        return _union_find_components(edges)

    def hash_priority(col_name: str):
        return F.struct(
            F.xxhash64(F.lit(depth), col_name).alias("hash"),
            F.col(col_name).alias("id"),
        )

    min_endpoint = F.least(hash_priority("a"), hash_priority("b")).alias("lower_end")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    leaders = materialize(
        endpoints.groupBy("node").agg(F.min("lower_end")["id"].alias("leader"))
    )
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.withColumn(endpoint, F.col("leader")).drop("leader")
    leader_components = _compute_components(edges, depth + 1).withColumnRenamed(
        "node", "leader"
    )
    labelled = join_lookup(leaders, leader_components, ["leader"], "left")
    return labelled.select("node", F.coalesce("component", "leader").alias("component"))


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Run union-find in a single task. The caller must check that ``edges`` is small enough."""

    def label_components(batches):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                parent[find_root(a)] = find_root(b)
        if parent:
            yield pd.DataFrame(
                {"node": list(parent), "component": [find_root(n) for n in parent]}
            )

    node_type = edges.schema["a"].dataType
    return edges.coalesce(1).mapInPandas(
        label_components, columns(node=node_type, component=node_type)
    )
