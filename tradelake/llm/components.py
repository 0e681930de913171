"""Connected components of a large edge table, as rounds of joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each neighbour of a node, and the node, to the smallest among them.

    The smallest is a partial aggregate and comes back by a join, so a node with very many
    neighbours is never gathered in one task.
    """
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return edges.join(smallest, "a").select("a", "b", "root")


def _canonical(a: str, b: str, edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end, without loops."""
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges(a, b)``; the label is the smallest node.

    Two steps alternate. The first hangs a node's larger neighbours on its smallest
    neighbour, the second does so with its smaller ones; the edges then shrink to stars in a
    number of rounds that grows with the logarithm of the longest path. Nulls are not nodes.
    """
    current = stored(_canonical("a", "b", edges.where("a is not null and b is not null")), "edges")
    mark = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a")
        hung = _canonical("b", "root", larger)
        smaller = _to_smallest(hung)
        down = smaller.select("b", "root").union(smaller.select(F.col("a").alias("b"), "root"))
        current = stored(_canonical("b", "root", down), "edges")
        found = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == mark:
            break
        mark = found
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("label"))
    roots = current.select("b").distinct()
    return labels.union(roots.select(F.col("b").alias("node"), F.col("b").alias("label")))
