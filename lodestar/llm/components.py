"""Connected components of a graph of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.relational import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component): the smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type; direction and repeats don't matter and rows
    with a null are left out. Alternates two aggregate-and-join steps that hang every node below
    the smallest neighbour until nothing changes, which takes about as many rounds as the
    logarithm of the longest chain. Only aggregates combine a node's neighbours, so a node with
    very many links never gathers in one task. Each round is written to the checkpoint folder.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low")))
             .distinct())
    edges = materialize(edges)
    state = _state(edges)
    while state[0]:
        edges = materialize(_hang_lower(_hang_higher(edges)))
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select("node", F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def _hang_higher(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("low", "node"))
    smallest = (both.groupBy("node").agg(F.min("low").alias("least"))
                .select("node", F.least("node", "least").alias("least")))
    return (both.where(F.col("low") > F.col("node")).join(smallest, "node")
            .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())


def _hang_lower(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "node").where(F.col("low") != F.col("least"))
    return (moved.select(F.col("low").alias("node"), F.col("least").alias("low"))
            .union(smallest).distinct())
