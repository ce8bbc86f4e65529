"""Paths to purchase: series of product views that often come before a sale."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.sources.stores import computed_once

LEAST_BUYERS, LEAST_PER_MILLE = 5, 5


def _common(rows: DataFrame, product: str, least: int) -> DataFrame:
    """The rows whose product at least ``least`` customers have."""
    often = rows.groupBy(product).agg(F.count_distinct("customer_id").alias("n")).where(F.col("n") >= least)
    return rows.join(often.select(product), product, "left_semi")


def paths_to_purchase(views: DataFrame, purchases: DataFrame, least_buyers: int = LEAST_BUYERS,
                      least_per_mille: int = LEAST_PER_MILLE) -> DataFrame:
    """``path, bought, buyers, viewers, conversion`` of each path that enough customers follow to
    a completed purchase: ``least_buyers`` and ``least_per_mille`` of all customers with one.

    Paths grow by one view at a time. Of a path, each customer's earliest end is all that longer
    ones need, since any later view can follow it. A path grows only while it and what is left
    without its first view have enough buyers; no longer path can have more. Each length is
    written out, so the next one starts from a table.
    """
    sales = (purchases.where("status = 'completed'")
             .groupBy("customer_id", F.col("product_id").alias("bought")).agg(F.max("date_time").alias("sold")))
    customers = sales.agg(F.count_distinct("customer_id")).first()[0]
    least = max(least_buyers, -(-customers * least_per_mille // 1000))
    sales = computed_once(_common(sales, "bought", least), "path_sales")
    views = computed_once(_common(views.select("customer_id", "product_id", "timestamp").distinct(),
                                  "product_id", least), "path_views")

    ends = views.groupBy("customer_id", F.array("product_id").alias("path")).agg(F.min("timestamp").alias("end"))
    lengths = []
    while True:
        ends = computed_once(ends, "path_ends")
        buyers = (ends.join(sales, "customer_id").where("sold > end").groupBy("path", "bought")
                  .agg(F.count("*").alias("buyers")).where(F.col("buyers") >= least))
        viewers = ends.groupBy("path").agg(F.count("*").alias("viewers"))
        found = computed_once(buyers.join(viewers, "path"), "paths")
        lengths.append(found)
        if found.isEmpty():
            break
        paths = found.select("path").distinct()
        longer = F.concat("path", F.array("product_id"))
        rest = paths.select(F.col("path").alias("rest"))
        ends = (ends.join(paths, "path", "left_semi").join(views, "customer_id").where("timestamp > end")
                .groupBy("customer_id", longer.alias("path")).agg(F.min("timestamp").alias("end"))
                .withColumn("rest", F.expr("slice(path, 2, size(path) - 1)"))
                .join(rest, "rest", "left_semi").drop("rest"))
    return reduce(DataFrame.unionByName, lengths).select(
        "path", "bought", "buyers", "viewers", (F.col("buyers") / F.col("viewers")).alias("conversion"))
