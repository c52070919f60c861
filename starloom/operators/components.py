"""Connected components by alternating large-star and small-star steps.

Edges are rewritten until every node points straight at the smallest node of
its component.  A large-star step links each node's larger neighbours to the
smallest node in its neighbourhood; a small-star step does the same for its
smaller neighbours.  Chains halve with each pair of steps, so the number of
rounds grows with the logarithm of the longest chain, not with its length.
Every step is a grouped minimum (combined before the shuffle) and a join that
adaptive execution can split, so a node with very many links is no hot spot.
Each round's edges are written to the shared folder, which bounds lineage and
survives executor loss; the round before is then removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import discard, write_table


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step over (a, b) edges with a > b."""
    if large:
        links = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        links = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = links.join(least, "u")
    if large:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components_of_edges(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has an edge; component is its smallest node.

    Edges with a NULL end or two equal ends link nothing and are left out.
    """
    spark = edges.sparkSession
    ordered = (edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"),
                            (F.col(left).isNotNull() & F.col(right).isNotNull()).alias("ok"))
               .where(F.col("ok") & (F.col("a") != F.col("b"))).select("a", "b").distinct())
    path = write_table(ordered, "edges")
    before = None
    while True:
        now = spark.read.parquet(path)
        # Settled when the edges no longer change: count and checksum agree.
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = mark
        following = write_table(_star(_star(now, True), False), "edges")
        discard(spark, path)
        path = following


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str,
                         value_col: str) -> DataFrame:
    """(node, cluster_id) for every node of ``nodes``; nodes are linked when they share a value.

    ``edges`` holds (node, value) pairs.  Each value links its nodes to the
    smallest of them, so a value shared by n nodes gives n edges, not n * n.
    """
    least = edges.groupBy(value_col).agg(F.min(node_col).alias("_least"))
    found = components_of_edges(edges.join(least, value_col), node_col, "_least")
    return (nodes.select(node_col).distinct()
            .join(found.withColumnRenamed("node", node_col), node_col, "left")
            .select(node_col, F.coalesce("component", node_col).alias("cluster_id")))
