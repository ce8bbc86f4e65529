"""Connected components of an edge table, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import new_work_dir
from shopstream.sources.stores import save_table


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or else itself and the smaller
    ones) to the smallest of them all. Minima are combined before the shuffle, and
    the join back to a hub's many edges can be split."""
    turned = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    near = edges.unionByName(turned) if large else edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = near.join(least, "u")
    if large:
        out = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
               .unionByName(least.select("u", F.col("m").alias("v"))))
    return out.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``u``, ``v``): the
    component is its smallest node. Self-links, nulls and repeated edges add nothing.

    Each round is written to the checkpoint folder; the rounds end when the edges
    stay as they are, which takes about the logarithm of the longest path.
    """
    spark, before = edges.sparkSession, None
    edges = edges.select(F.col("u").cast("bigint"), F.col("v").cast("bigint")).where("u != v")
    while True:
        edges = save_table(_star(_star(edges, large=True), large=False),
                           new_work_dir(spark, "components"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    hubs = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        hubs.select("node", F.col("node").alias("component")))
