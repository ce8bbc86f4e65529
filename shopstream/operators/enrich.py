"""Enrich events from the dimensions with many-to-one left joins.

Dimensions are reduced to one row per key first, so a join never multiplies
events. The join strategy is left to the optimizer: adaptive execution
broadcasts a dimension when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.dimensions import customers, products

PRODUCT_FIELDS = {"pname": "name", "category": "category", "price": "price",
                  "supplier": "supplier"}


def _product_attributes(catalog: DataFrame) -> DataFrame:
    return products(catalog).select(
        F.col("product_id").alias("_pid"),
        *[F.col(src).alias(f"_p_{dst}") for dst, src in PRODUCT_FIELDS.items()])


def _check_missing(enriched: DataFrame, marker: str, on_missing: str) -> DataFrame:
    if on_missing == "keep":
        return enriched
    if on_missing == "drop":
        return enriched.where(F.col(marker).isNotNull())
    if on_missing == "error":
        # A filter is always evaluated, so the check cannot be pruned away.
        known = F.when(F.col(marker).isNull(),
                       F.raise_error(F.lit("event refers to an unknown dimension key"))) \
            .otherwise(F.lit(True))
        return enriched.where(known)
    raise ValueError(f"on_missing must be keep, drop or error, not {on_missing!r}")


def enrich_transactions(tx: DataFrame, catalog: DataFrame, on_missing: str = "keep") -> DataFrame:
    """Add pname, category, price and supplier of each purchase's product.

    Attributes are null for a product absent from the catalog (``keep``), or
    such purchases are dropped (``drop``) or fail the job (``error``).
    """
    attrs = _product_attributes(catalog)
    joined = tx.join(attrs, tx["product_id"] == attrs["_pid"], "left")
    joined = _check_missing(joined, "_pid", on_missing)
    for dst in PRODUCT_FIELDS:
        joined = joined.withColumn(dst, F.col(f"_p_{dst}"))
    return joined.drop("_pid", *[f"_p_{d}" for d in PRODUCT_FIELDS])


def enrich_product_views(views: DataFrame, shoppers: DataFrame, catalog: DataFrame,
                         on_missing: str = "keep") -> DataFrame:
    """Add the customer's name as ``cname`` and the product's four attributes."""
    names = customers(shoppers).select(F.col("customer_id").alias("_cid"),
                                       F.col("name").alias("_cname"))
    joined = views.join(names, views["customer_id"] == names["_cid"], "left")
    joined = _check_missing(joined, "_cid", on_missing)
    joined = joined.withColumn("cname", F.col("_cname")).drop("_cid", "_cname")
    return enrich_transactions(joined, catalog, on_missing)
