"""Connected components of a graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The nodes of ``edges`` (columns ``a`` and ``b``) as ``node, root``, the root being the smallest of them.

    Each round ties every node's neighbours to the smallest one, first the
    larger neighbours and then the smaller ones, until only stars are left.  The
    number of rounds grows with the logarithm of the longest path.  Roots
    themselves are included; nodes are values of any one type with an order, and
    edges with a NULL or to the node itself are ignored.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20, 0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        tied = larger.join(smallest, "a")
        smaller = tied.select("a", F.col("root").alias("b")).union(
            tied.where("b > root").select("b", "root")).distinct()
        edges = materialize(smaller, "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
