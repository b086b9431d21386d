"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows, a chain of n nodes converges in about log n iterations, and adjacency lists are never
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.workspace import materialize


def component_roots(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node in its component.

    Roots and nodes with no edge to another node are omitted.
    """
    graph = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    graph = materialize(graph.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    return graph


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "name"))
    degrees = endpoints.groupBy("name").agg(
        F.count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()
