"""Connected components of a link table, by alternating star contractions.

Every round replaces links by links to the smallest neighbour, first on the
larger side of each node and then on the smaller side, until every node points
straight at the smallest node of its component. A node with very many links is
handled by a partial aggregate and a join whose hot keys Spark may split; no
neighbour list is ever gathered in one place. Rounds are cut with
``checkpoint()``, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``(node, component)`` for every node of ``links`` that has a link to another node.

    ``component`` is the smallest node reachable. Links are undirected and may
    repeat; rows with a NULL end and self-links say nothing and are ignored, so
    nodes named only there do not appear. An empty table gives an empty table.
    """
    edges = links.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("to")
    ).where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("to"))).distinct().checkpoint()
    before = _state(edges)
    while True:
        edges = _towards_smaller(_towards_larger(edges)).checkpoint()
        after = _state(edges)
        if after == before:
            return edges.select("node", F.col("to").alias("component")).unionByName(
                edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            )
        before = after


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the links: equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to")), F.bit_xor(F.xxhash64("to"))).first())


def _towards_larger(edges: DataFrame) -> DataFrame:
    """Each node hands its larger neighbours to its smallest neighbour, or to itself."""
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.min("to").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    )
    return both.where("to > node").join(smallest, "node").select(
        F.col("to").alias("node"), F.col("least").alias("to")
    ).distinct()


def _towards_smaller(edges: DataFrame) -> DataFrame:
    """Each node hands its smaller neighbours, and itself, to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("to").alias("least"))
    handed = edges.join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return handed.unionByName(smallest.select("node", F.col("least").alias("to"))).where("node != to").distinct()
