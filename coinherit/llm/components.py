"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.llm.frames import SizeBound, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its component, returned as `other`.

    Input edges must point from `node` to a smaller `other`. A component's minimum node has no output row.
    In each iteration, a node picks its smallest neighbour as its parent, reconnects its other neighbours to
    that parent, and links to its grandparent (pointer jumping). The edge count never grows, and the length
    of a chain halves.
    """
    edges = materialize(edges)
    size_bound = SizeBound.of(edges)
    while True:
        parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
        parent_lookups = edges.select("node", "other").union(
            parents.select("parent", "node")
        )
        next_edges = (
            size_bound.spread_join(parent_lookups, parents, ["node"], "other", "left")
            .selectExpr(
                "other AS node",
                "coalesce(parent, node) AS other",
                "parent IS NOT NULL AS moved",
            )
            .where("node != other")
            .groupBy("node", "other")
            .agg(F.max("moved").alias("moved"))
        )
        edges = materialize(size_bound.gathered(next_edges))
        if edges.where("moved").isEmpty():
            return edges.drop("moved")
