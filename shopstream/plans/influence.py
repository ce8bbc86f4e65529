"""Rank products by how much browsing leads to them, directly or through other products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.ordering import with_neighbour
from shopstream.sources.stores import computed_once

FOLLOWED = 0.85
# The sum of all errors that may remain.
PRECISION = 1e-8
# Rounds between two checks of the error.
ROUNDS = 10


def browsing_links(views: DataFrame) -> DataFrame:
    """``source, target, links``: how often customers went from one product to another.

    Views are ordered within months, so that a customer with very many is no hot key.
    """
    seen = views.select("customer_id", "product_id",
                        F.struct("timestamp", "view_id", "product_id").alias("at"))
    steps = with_neighbour(seen, ["customer_id"], "at", "product_id", "source",
                           F.trunc("at.timestamp", "month"))
    return (steps.where("source <> product_id")
            .groupBy("source", F.col("product_id").alias("target")).agg(F.count("*").alias("links")))


def influence(products: DataFrame, links: DataFrame) -> DataFrame:
    """``product_id, influence, links_in``: the chance that a customer who follows links, and
    now and then starts anew at any product, looks at this product.

    Every round passes each product's weight on along its links. What products without links
    would pass on goes to all alike, so it only scales the weights, and they are scaled
    to 1 in the end. A round shrinks the error by the share of followed links at least; rounds
    stop once the last change proves it small.
    """
    links = computed_once(links, "browsing_links")
    out = links.groupBy("source").agg(F.sum("links").alias("all"))
    shares = computed_once(links.join(out, "source").select(
        "source", "target", (F.col("links") / F.col("all")).alias("share")), "link_shares")
    into = links.groupBy(F.col("target").alias("product_id")).agg(F.sum("links").alias("links_in"))
    nodes = computed_once(products.join(into, "product_id", "left").select(
        "product_id", F.coalesce("links_in", F.lit(0)).cast("bigint").alias("links_in")), "linked_products")

    def follow(ranks: DataFrame) -> DataFrame:
        passed = (shares.join(ranks.withColumnRenamed("product_id", "source"), "source")
                  .groupBy(F.col("target").alias("product_id"))
                  .agg(F.sum(F.col("share") * F.col("weight")).alias("passed")))
        weight = 1 + FOLLOWED * F.coalesce("passed", F.lit(0.0))
        return nodes.join(passed, "product_id", "left").select("product_id", weight.alias("weight"))

    ranks, left = nodes.select("product_id", F.lit(1.0).alias("weight")), 1.0
    shrunk = FOLLOWED ** ROUNDS
    while left > PRECISION:
        after = ranks
        for _ in range(ROUNDS):
            after = follow(after)
        after = computed_once(after.join(ranks.withColumnRenamed("weight", "before"), "product_id"),
                              "influence")
        change, total = after.agg(F.sum(F.abs(F.col("weight") - F.col("before"))), F.sum("weight")).first()
        left = (change or 0.0) / (total or 1.0) * shrunk / (1 - shrunk)
        ranks = after.select("product_id", "weight")
    total = ranks.agg(F.sum("weight")).scalar()
    return ranks.join(nodes, "product_id").select(
        "product_id", (F.col("weight") / total).alias("influence"), "links_in")
