"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that later steps don't repeat the work before them."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``edges (a, b)``; the root is the component's least node.

    Alternates two steps until every component is a star around its least
    node: each node first tells its greater neighbours, then its lesser ones,
    of the least node that it knows.  The number of edges never grows, and
    minima are combined before they are shuffled; where one node has very many
    edges, adaptive execution splits the join that reads them.  Nodes without
    an edge to another node are not returned; null ends are ignored.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        told = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = told.groupBy("a").agg(F.min("b").alias("m"))
        near = told.join(least, "a")
        edges = saved(near.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                      .union(least.select("a", F.col("m").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
