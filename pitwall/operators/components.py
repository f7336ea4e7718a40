"""Connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations is logarithmic in the length of the longest path, and the number of
edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pitwall.workspace import materialise


def find_component_roots(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots themselves are omitted."""
    directed_edges = materialise(_orient_edges(edges, src, dst).distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialise(_small_star(_large_star(directed_edges)))
    return directed_edges


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    without_self_loops = edges.filter(col(src) != col(dst))
    return without_self_loops.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's minimum neighbour, if it has a smaller one."""
    root_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(root_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum neighbour, and connect its other roots to that neighbour."""
    joined = edges.join(_find_min_neighbours(edges), "node")
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    node_flags = endpoints.groupBy("end").agg(
        ((F.min("is_root") == 0) & (count("*") > 1)).alias("is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()
