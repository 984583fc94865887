"""Connected components of links between longs, by alternating star contractions.

In each step every node's neighbours are hung below the smallest node that it
knows; edges shrink to one from each node to its component's smallest member.
No component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadflow.llm.tables import kept_table


def _hang(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours below each node's smallest one: the larger neighbours, or the smaller ones and the node."""
    if larger_only:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(least, "a")
    if larger_only:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b")))
    return hung.where("a != b").distinct()


def _unsettled(edges: DataFrame) -> bool:
    """Whether some node hangs below several others, or below one that hangs itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionAll(
        edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return bool(nodes.where("hangs > 1 or hangs = 1 and holds = 1").agg(F.count("*")).first()[0])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in the links (a, b).

    A link from a node to itself makes no row; nodes without other links are absent.
    """
    # Written first: links may come from a step whose choice among equally good ones varies when it is run again.
    edges = kept_table(links.where("a != b"), "links")
    while True:
        edges = kept_table(_hang(_hang(edges, larger_only=True), larger_only=False), "components")
        if not _unsettled(edges):
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
