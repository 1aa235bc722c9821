"""Connected components for graphs of any size, using only DataFrame operations."""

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

from gaugeflow.llm.tables import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    The smallest node of each component gets no row of its own. ``edges`` must have two columns of
    the same orderable type; self-loops and edges with a null endpoint are ignored.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a
    star. This converges in few iterations even for long chains, and the edge count never grows.
    Each step aggregates a node's minimum neighbour rather than collecting its adjacency list.
    """
    graph = workspace.store(_canonicalize_edges(edges))
    while not _is_star_forest(graph):
        graph = workspace.store(_large_star(graph, workspace))
        graph = workspace.store(_small_star(graph, workspace))
    return graph.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return edges.filter(col(src) != col(dst)).select(*endpoints).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = graph.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0


def _find_min_neighbours(graph: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.store(graph.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(graph: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(graph, workspace).withColumnRenamed(
        "high", "low"
    )
    joined = graph.join(min_neighbours, "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(graph: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = graph.join(_find_min_neighbours(graph, workspace), "high")
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(joined.select(node.alias("node"), "lowest"))
