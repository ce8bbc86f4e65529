"""Scans of the shop's collections.

A collection is a table in a folder of Parquet files by default; any other
Spark data source (for example a document-store connector) is a format
setting. ``ShopTables`` names every collection of one data set and derives
the views most jobs start from.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import dimensions
from shopstream.operators.dedupe import distinct_content
from shopstream.operators.parse import stored_purchases, stored_views, valid_records
from shopstream.schemas import PRODUCT_VIEWS, PURCHASES
from shopstream.session import configure


def read_collection(spark: SparkSession, store: str, name: str, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Scan the collection ``name`` of ``store``.

    For Parquet the store is a folder holding ``<name>.parquet``; for other
    formats ``name`` is passed as the ``collection`` option.
    """
    if fmt == "parquet":
        return spark.read.options(**(options or {})).parquet(f"{store.rstrip('/')}/{name}.parquet")
    return (spark.read.format(fmt).options(**(options or {}))
            .option("collection", name).load())


class ShopTables:
    """The collections of one data set in ``folder``, read lazily.

    ``compacted`` says the purchase and view stores were already rewritten
    without retried-batch copies (the store compaction jobs), so the derived
    views skip their own de-duplication and its shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, compacted: bool = False):
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")
        self.compacted = compacted

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_collection(self.spark, self.folder, name)

    # Raw collections and topics.
    @property
    def shoppers(self) -> DataFrame:
        return self.read("shoppers")

    @property
    def product_catalog(self) -> DataFrame:
        return self.read("product_catalog")

    @property
    def purchase_messages(self) -> DataFrame:
        return self.read("purchase_messages")

    @property
    def view_messages(self) -> DataFrame:
        return self.read("view_messages")

    @property
    def feed_messages(self) -> DataFrame:
        return self.read("feed_messages")

    @property
    def purchase_history(self) -> DataFrame:
        return self.read("purchase_history")

    @property
    def view_history(self) -> DataFrame:
        return self.read("view_history")

    # Derived views.
    @cached_property
    def customers(self) -> DataFrame:
        """First-inserted shopper document per customer_id."""
        return dimensions.customers(self.shoppers)

    @cached_property
    def products(self) -> DataFrame:
        """First-inserted catalog document per product_id."""
        return dimensions.products(self.product_catalog)

    @property
    def purchases(self) -> DataFrame:
        """Stored purchases with retried-batch copies collapsed (no doc_id)."""
        if self.compacted:
            return self.purchase_history.drop("doc_id")
        return distinct_content(self.purchase_history)

    @property
    def sales(self) -> DataFrame:
        """Stored purchases with status exactly 'completed', copies collapsed."""
        return self.purchases.where(F.col("status") == "completed")

    @property
    def views(self) -> DataFrame:
        """Stored views with retried-batch copies collapsed (no doc_id)."""
        if self.compacted:
            return self.view_history.drop("doc_id")
        return distinct_content(self.view_history)

    @property
    def live_purchases(self) -> DataFrame:
        """Rows the purchase ingest stores from topic transactions."""
        return stored_purchases(self.purchase_messages)

    @property
    def live_views(self) -> DataFrame:
        """Rows the view ingest stores from topic product_views."""
        return stored_views(self.view_messages)

    @property
    def purchase_arrivals(self) -> DataFrame:
        """Valid purchase records with copies at a position not yet collapsed,
        for jobs that order by arrival and collapse them in that exchange."""
        return valid_records(self.purchase_messages, PURCHASES)

    @property
    def view_arrivals(self) -> DataFrame:
        return valid_records(self.view_messages, PRODUCT_VIEWS)
