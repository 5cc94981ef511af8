"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.staging import Stage


def connected_components(edge_list: DataFrame, stage: Stage) -> DataFrame:
    """Return ``(node, component)`` rows for an edge list with two id columns.

    A component is identified by its smallest node, which is omitted from the output. In each
    iteration a node selects its smallest neighbour as its parent, shortcuts to its grandparent,
    and moves its other edges to the parents (Liu and Tarjan, 2019). Path lengths halve with every
    iteration, the edge count never grows, and no adjacency list is collected.
    """
    src, dst = edge_list.columns
    edges = _orient_edges(edge_list, F.col(src), F.col(dst))
    while True:
        # Materialize so that adaptive execution can split joins skewed by high-degree nodes.
        nodes = stage(_with_parents(edges))
        parents = nodes.select("high", "parent")
        if nodes.filter(~F.col("is_leaf")).isEmpty():
            return parents.toDF("node", "component")
        edges = stage(_contract_edges(edges, parents))


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.filter(src != dst).select(*endpoints)


def _with_parents(edges: DataFrame) -> DataFrame:
    """Assign a parent to each node with a smaller neighbour; a leaf has no other neighbour."""
    low_nodes = edges.select(F.col("low").alias("high"))
    is_leaf = (F.min("low") == F.max("low")) & (F.count("low") == F.count("*"))
    nodes = edges.unionByName(low_nodes, allowMissingColumns=True).groupBy("high")
    return nodes.agg(F.min("low").alias("parent"), is_leaf.alias("is_leaf")).dropna()


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined = edges.join(parents.toDF("high", "high_parent"), "high")
    joined = joined.join(parents.toDF("low", "low_parent"), "low", "left")
    is_parent_edge = F.col("low") == F.col("high_parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
    return _orient_edges(joined, src, F.coalesce("low_parent", "low"))
