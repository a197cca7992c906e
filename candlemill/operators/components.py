"""Distributed connected components for graphs of any size.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a component's
size rather than with its diameter. Each step is a grouped minimum and a join, so the neighbours
of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    directed_edges = materialize(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    """Return each node's minimum root.

    Materialized because Spark only splits a skewed join side if the other is not being aggregated.
    """
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's own minimum root, if it has one."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_roots, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    is_min_root = F.col("root") == F.col("least")
    node = F.when(is_min_root, F.col("node")).otherwise(F.col("root"))
    joined = edges.join(_get_min_roots(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has one root and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("as_node", "name")
    )
    node_stats = endpoints.groupBy("name").agg(
        F.max("as_node").alias("as_node"), F.count("*").alias("mentions")
    )
    return node_stats.filter(
        (F.col("as_node") == 1) & (F.col("mentions") > 1)
    ).isEmpty()
