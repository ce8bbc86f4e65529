"""Customer and product dimensions from insert-only document collections.

A counter reset once re-inserted earlier ids with other content; producers
used the first-inserted document, which has the smallest ``doc_id``, so each
id resolves to that document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import iso_date, money, title_case


def first_documents(docs: DataFrame, key: str, with_count: str | None = None) -> DataFrame:
    """One row per ``key``: the document with the smallest ``doc_id``.

    ``with_count`` names an optional column counting the documents of the key.
    The window shuffles once by key; dimension keys repeat only a few times.
    """
    by_key = Window.partitionBy(key)
    out = docs.withColumn("_rank", F.row_number().over(by_key.orderBy("doc_id")))
    if with_count:
        out = out.withColumn(with_count, F.count(F.lit(1)).over(by_key))
    return out.where(F.col("_rank") == 1).drop("_rank")


def conform_shoppers(shoppers: DataFrame) -> DataFrame:
    """Customer dimension: one typed row per customer_id, values copied as stored."""
    first = first_documents(shoppers, "customer_id", with_count="duplicates")
    return first.select("customer_id", "name", "email", "location", "age", "gender",
                        iso_date("account_created").alias("account_created"), "duplicates")


def conform_product_catalog(products: DataFrame) -> DataFrame:
    """Product dimension: one row per product_id, title-cased name, rounded measures."""
    first = first_documents(products, "product_id", with_count="duplicates")
    return first.select("product_id", title_case("name").alias("name"), "category",
                        money("price").alias("price"), "supplier",
                        F.col("rating").try_cast("decimal(2,1)").alias("rating"), "duplicates")


def customers(shoppers: DataFrame) -> DataFrame:
    """Customers as producers see them (first-inserted document per id), untyped."""
    return first_documents(shoppers, "customer_id")


def products(catalog: DataFrame) -> DataFrame:
    """Products as producers see them (first-inserted document per id), untyped."""
    return first_documents(catalog, "product_id")


def project_keys(dim: DataFrame, key: str) -> DataFrame:
    """The distinct keys a producer may draw from."""
    return dim.select(key).distinct()


def lookup(dim: DataFrame, key: str, value, columns) -> DataFrame:
    """Rows of ``dim`` whose key equals ``value``, with the chosen columns."""
    return dim.where(F.col(key) == F.lit(value)).select(*columns)


# Reference SQL (DuckDB dialect) for the dimension jobs, over the stored collections.
CONFORM_SHOPPERS_SQL = """
SELECT customer_id, name, email, location, age, gender,
       CASE WHEN regexp_full_match(account_created, '\\d{4}-\\d{2}-\\d{2}')
            THEN TRY_CAST(account_created AS DATE) END AS account_created,
       COUNT(*) OVER (PARTITION BY customer_id) AS duplicates
FROM shoppers
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY doc_id) = 1
"""

CONFORM_PRODUCT_CATALOG_SQL = """
SELECT product_id,
       array_to_string(list_transform(string_split(lower(name), ' '),
                                      lambda w: upper(w[1]) || w[2:]), ' ') AS name,
       category, CAST(price AS DECIMAL(12,2)) AS price, supplier,
       CAST(rating AS DECIMAL(2,1)) AS rating,
       COUNT(*) OVER (PARTITION BY product_id) AS duplicates
FROM product_catalog
QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY doc_id) = 1
"""

PRODUCT_KEYS_SQL = "SELECT DISTINCT product_id FROM product_catalog"

PRODUCT_LOOKUP_SQL = """
SELECT doc_id, product_id, name, category, price, supplier FROM product_catalog
WHERE product_id = 7
"""
