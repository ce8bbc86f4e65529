"""Store maintenance: compaction and backfill merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import money
from shopstream.schemas import PURCHASES

MERGE_KEY = ["transaction_id", "date_time"]


def merge_purchases(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert stored message rows into the purchase history.

    One row per (transaction_id, date_time). A message row beats a history
    row; among message rows the latest broker time, then partition, then
    offset wins; among history rows the greatest doc_id. Merging the result
    with the same messages again gives the same result.
    """
    fields = PURCHASES.columns
    hist_doc = F.col("doc_id") if "doc_id" in history.columns else F.lit(None).cast("string")
    hist_flag = (F.col("from_messages") if "from_messages" in history.columns
                 else F.lit(False))
    hist_time = (F.col("broker_time") if "broker_time" in history.columns
                 else F.lit(None).cast("timestamp"))
    hist_part = (F.col("source_partition") if "source_partition" in history.columns
                 else F.lit(None).cast("int"))
    hist_off = (F.col("source_offset") if "source_offset" in history.columns
                else F.lit(None).cast("bigint"))
    old = history.select(*[c for c in fields if c != "price"], money("price").alias("price"),
                         hist_flag.alias("from_messages"), hist_time.alias("broker_time"),
                         hist_part.alias("source_partition"), hist_off.alias("source_offset"),
                         hist_doc.alias("doc_id"))
    new = messages.select(*[c for c in fields if c != "price"], money("price").alias("price"),
                          F.lit(True).alias("from_messages"), "broker_time",
                          "source_partition", "source_offset",
                          F.lit(None).cast("string").alias("doc_id"))
    best = Window.partitionBy(*MERGE_KEY).orderBy(
        F.col("from_messages").desc(), F.col("broker_time").desc_nulls_last(),
        F.col("source_partition").desc_nulls_last(), F.col("source_offset").desc_nulls_last(),
        F.col("doc_id").desc_nulls_last())
    merged = (old.unionByName(new).withColumn("_rank", F.row_number().over(best))
              .where(F.col("_rank") == 1).drop("_rank"))
    return merged.select(*fields, "from_messages", "broker_time", "source_partition",
                         "source_offset", "doc_id")


# Reference SQL (DuckDB dialect) for the store jobs, over the stored tables.
COMPACT_PURCHASE_STORE_SQL = """
SELECT MIN(doc_id) AS doc_id, transaction_id, customer_id, product_id, pname, category, price,
       supplier, quantity, date_time, status, payment_method, country, region, processing_time
FROM purchase_history
GROUP BY ALL
"""

COMPACT_VIEW_STORE_SQL = """
SELECT MIN(doc_id) AS doc_id, view_id, customer_id, product_id, cname, pname, category, price,
       supplier, timestamp, view_duration, processing_time
FROM view_history
GROUP BY ALL
"""

RESUME_PURCHASE_IDS_SQL = """
SELECT COUNT(*) AS row_count, COALESCE(MAX(transaction_id), 0) AS last_id FROM purchase_history
"""

RESUME_VIEW_IDS_SQL = """
SELECT COUNT(*) AS row_count, COALESCE(MAX(view_id), 0) AS last_id FROM view_history
"""

LATEST_PURCHASES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY transaction_id DESC, doc_id DESC) AS INTEGER) AS position,
       doc_id, transaction_id, customer_id, product_id, date_time, status
FROM purchase_history ORDER BY transaction_id DESC, doc_id DESC LIMIT 10
"""


def _merge_sql() -> str:
    from shopstream.operators.parse import STORED_PURCHASES_SQL
    cols = ("transaction_id, customer_id, product_id, pname, category, price, supplier, quantity, "
            "date_time, status, payment_method, country, region")
    return "WITH" + STORED_PURCHASES_SQL + f""",
candidates AS (
  SELECT transaction_id, customer_id, product_id, pname, category,
         CAST(price AS DECIMAL(12,2)) AS price, supplier, quantity, date_time, status,
         payment_method, country, region, FALSE AS from_messages,
         NULL::TIMESTAMPTZ AS broker_time, NULL::INTEGER AS source_partition,
         NULL::BIGINT AS source_offset, doc_id
  FROM purchase_history
  UNION ALL
  SELECT transaction_id, customer_id, product_id, pname, category, price, supplier, quantity,
         timezone('UTC', date_time), status, payment_method, country, region, TRUE,
         broker_time, source_partition, source_offset, NULL
  FROM parsed WHERE reason IS NULL)
SELECT {cols}, from_messages FROM candidates
QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id, date_time
                           ORDER BY from_messages DESC, broker_time DESC NULLS LAST,
                                    source_partition DESC NULLS LAST,
                                    source_offset DESC NULLS LAST, doc_id DESC NULLS LAST) = 1
"""


MERGE_PURCHASES_INTO_HISTORY_SQL = _merge_sql()
