"""Connected components of an edge list, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.skew import lookup
from modelyard.workspace import materialize


def find_connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Roots themselves get no row. Edges point from the larger id to the smaller. Each iteration
    reconnects a node's smaller neighbours to the smallest of them, then applies pointer jumping to
    halve long chains. It converges when every component is a star. High-degree nodes use map-side
    aggregation and a skew-aware join, so no task holds a whole component.
    """
    src, dst = input_edges_df.columns
    edges_df = input_edges_df.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )
    while True:
        min_neighbor_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
        reconnected_df = lookup(edges_df, min_neighbor_df, ["node"]).selectExpr(
            "if(root = lowest, node, root) AS node",
            "lowest AS root",
            "root != lowest AS moved",
        )
        compressed_df = lookup(
            reconnected_df, min_neighbor_df.toDF("root", "lowest"), ["root"], "left"
        ).selectExpr(
            "node",
            "coalesce(lowest, root) AS root",
            "moved OR lowest IS NOT NULL AS moved",
        )
        deduplicated_df = materialize(
            compressed_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        edges_df = deduplicated_df.drop("moved")
        if deduplicated_df.filter("moved").isEmpty():
            return edges_df
