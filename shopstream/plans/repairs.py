"""Repairs of the purchase store: lost prices, refused records and late sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import line_revenue, revenue_total
from shopstream.operators import dimensions
from shopstream.operators.parse import STORED_PURCHASES_SQL
from shopstream.plans.feeds import wire_value
from shopstream.schemas import PURCHASES
from shopstream.session import is_folder
from shopstream.sources.topics import TopicStore, publish_topic

POSITION = ["source_partition", "source_offset"]


def _nearest_prices(asked: DataFrame, priced: DataFrame) -> DataFrame:
    """``product_id, at, event_price`` for each of the ``asked`` products and times: the
    price of the nearest event in ``priced`` (``product_id, at, price``).

    Of equally near events the earlier counts, then the lower price. Each day of a
    product is searched on its own and sees other days only through their first and
    last events, so a product with very many events is spread over tasks.
    """
    needed = priced.join(asked.select("product_id").distinct(), "product_id", "left_semi")
    points = (needed.withColumn("asked", F.lit(False))
              .unionByName(asked.select("product_id", "at", F.lit(None).cast("double").alias("price"),
                                        F.lit(True).alias("asked")))
              .groupBy("product_id", "at").agg(F.min("price").alias("price"),
                                               F.max("asked").alias("asked"))
              .withColumn("day", F.to_date("at"))
              .withColumn("event", F.when(F.col("price").isNotNull(), F.struct("at", "price"))))
    by_day = Window.partitionBy("product_id").orderBy("day")
    days = (points.groupBy("product_id", "day")
            .agg(F.min("event").alias("first"), F.max("event").alias("last"))
            .select("product_id", "day",
                    F.last("last", True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
                    .alias("day_before"),
                    F.first("first", True).over(by_day.rowsBetween(1, Window.unboundedFollowing))
                    .alias("day_after")))
    within = Window.partitionBy("product_id", "day").orderBy("at")
    placed = points.select(
        "product_id", "at", "day", "asked",
        F.last("event", True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first("event", True).over(within.rowsBetween(0, Window.unboundedFollowing)).alias("after"))
    found = placed.where("asked").join(days, ["product_id", "day"]).select(
        "product_id", "at", F.coalesce("before", "day_before").alias("before"),
        F.coalesce("after", "day_after").alias("after"))
    later = F.unix_micros("after.at") - F.unix_micros("at")
    earlier = F.unix_micros("at") - F.unix_micros("before.at")
    return found.select("product_id", "at", F.when(
        F.col("before").isNull() | (later < earlier), F.col("after.price"))
        .otherwise(F.col("before.price")).alias("event_price"))


def repair_prices(purchases: DataFrame, views: DataFrame, catalog: DataFrame) -> DataFrame:
    """The purchase store with its null prices restored, and ``price_source`` beside them.

    A lost price comes from the catalog, which producers took it from, or else from the
    stored event of the same product nearest in time; failing both it stays null.
    """
    listed = dimensions.products(catalog).select("product_id", F.col("price").alias("listed_price"))
    known = purchases.join(listed, "product_id", "left")
    asked = (known.where("price is null and listed_price is null")
             .select("product_id", F.col("date_time").alias("at"))
             .where("product_id is not null and at is not null").distinct())
    events = (purchases.select("product_id", F.col("date_time").alias("at"), "price")
              .unionByName(views.select("product_id", F.col("timestamp").alias("at"), "price"))
              .where("price is not null and at is not null"))
    nearest = _nearest_prices(asked, events).withColumnRenamed("at", "date_time")
    source = (F.when(F.col("price").isNotNull(), "stored")
              .when(F.col("listed_price").isNotNull(), "catalog")
              .when(F.col("event_price").isNotNull(), "event").otherwise("none"))
    return (known.join(nearest, ["product_id", "date_time"], "left")
            .withColumn("price_source", source)
            .withColumn("price", F.coalesce("price", "listed_price", "event_price"))
            .select(*purchases.columns, "price_source"))


def name_refused(refused: DataFrame, catalog: DataFrame) -> DataFrame:
    """Refused purchase records (typed, with ``reason``), those that lack only the product
    name given it from the catalog and encoded again: ``republished``, ``pname``, ``value``."""
    names = (dimensions.products(catalog).where("name is not null")
             .select("product_id", F.col("name").alias("listed_name")))
    lacking = F.col("reason") == "missing_pname"
    named = (refused.where(lacking).join(names, "product_id", "left")
             .withColumn("pname", F.col("listed_name"))
             .withColumn("republished", F.col("pname").isNotNull())
             .withColumn("value", F.when(F.col("republished"), wire_value(PURCHASES))))
    others = (refused.where(~lacking).withColumn("pname", F.lit(None).cast("string"))
              .withColumn("republished", F.lit(False))
              .withColumn("value", F.lit(None).cast("binary")))
    columns = [*POSITION, "reason", "republished", "pname", "value"]
    return named.select(*columns).unionByName(others.select(*columns))


def publish_once(records: DataFrame, sink: TopicStore, topic: str, ledger: str) -> None:
    """Publish the records whose position the ``ledger`` folder does not hold yet, then
    note them there. A run that dies between the two steps publishes its records again."""
    spark = records.sparkSession
    if is_folder(spark, ledger):
        records = records.join(spark.read.parquet(ledger), POSITION, "left_anti")
    publish_topic(records, sink, topic)
    records.select(*POSITION).write.mode("append").parquet(ledger)


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Completed sales and revenue per UTC day and category."""
    return (purchases.where(F.col("status") == "completed")
            .groupBy(F.to_date("date_time").alias("day"), "category")
            .agg(F.count("*").alias("sales"),
                 revenue_total(line_revenue(), zero_if_empty=True).alias("revenue")))


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily sales before and after a merge, for the days on which it stored messages.

    A message always wins its key, so the merged store names the touched days itself.
    """
    touched = after.where("from_messages").select(F.to_date("date_time").alias("day")).distinct()
    none = F.lit(0).cast("decimal(22,2)")
    sides = [daily_sales(store).join(touched, "day", "left_semi") for store in (before, after)]
    old = sides[0].select("day", "category", F.col("sales").alias("sales_before"),
                          F.lit(0).cast("bigint").alias("sales_after"),
                          F.col("revenue").alias("revenue_before"), none.alias("revenue_after"))
    new = sides[1].select("day", "category", F.lit(0).cast("bigint").alias("sales_before"),
                          F.col("sales").alias("sales_after"), none.alias("revenue_before"),
                          F.col("revenue").alias("revenue_after"))
    figures = ["sales_before", "sales_after", "revenue_before", "revenue_after"]
    return (old.unionByName(new).groupBy("day", "category")
            .agg(*(F.sum(c).cast(old.schema[c].dataType).alias(c) for c in figures)))


# Reference SQL (DuckDB dialect), over the stored tables and topics.
REPAIR_LOST_PRICES_SQL = """
WITH listed AS (
  SELECT product_id, price AS listed_price FROM product_catalog
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY doc_id) = 1),
events AS (
  SELECT product_id, date_time AS event_time, price AS event_price FROM purchase_history
  UNION ALL SELECT product_id, timestamp, price FROM view_history),
asked AS (SELECT DISTINCT product_id, date_time FROM purchase_history WHERE price IS NULL),
nearest AS (
  SELECT product_id, date_time, event_price FROM asked JOIN events USING (product_id)
  WHERE event_price IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, date_time
    ORDER BY abs(epoch_us(event_time) - epoch_us(date_time)), event_time, event_price) = 1)
SELECT doc_id, product_id, COALESCE(price, listed_price, event_price) AS price,
       CASE WHEN price IS NOT NULL THEN 'stored' WHEN listed_price IS NOT NULL THEN 'catalog'
            WHEN event_price IS NOT NULL THEN 'event' ELSE 'none' END AS price_source
FROM purchase_history LEFT JOIN listed USING (product_id)
LEFT JOIN nearest USING (product_id, date_time)
"""

# The new message itself is compared by parsing it back, since JSON texts may differ in form.
REPLAY_REJECTED_PURCHASES_SQL = "WITH" + STORED_PURCHASES_SQL + """,
names AS (
  SELECT product_id, name FROM product_catalog
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY doc_id) = 1)
SELECT source_partition, source_offset, reason,
       reason = 'missing_pname' AND name IS NOT NULL AS republished,
       CASE WHEN reason = 'missing_pname' THEN name END AS pname
FROM parsed LEFT JOIN names USING (product_id) WHERE reason IS NOT NULL
"""

RESTATE_DAILY_SALES_SQL = "WITH" + STORED_PURCHASES_SQL + """,
arrived AS (SELECT * REPLACE (timezone('UTC', date_time) AS date_time) FROM parsed
            WHERE reason IS NULL),
kept AS (SELECT * FROM purchase_history
         QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id, date_time
                                    ORDER BY doc_id DESC NULLS LAST) = 1),
latest AS (SELECT * FROM arrived
           QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id, date_time ORDER BY
             broker_time DESC, source_partition DESC, source_offset DESC) = 1),
lines AS (
  SELECT date_time, category, status, CAST(price AS DECIMAL(12,2)) * quantity AS revenue,
         1 AS before, 0 AS after FROM kept
  UNION ALL
  SELECT date_time, category, status, CAST(price AS DECIMAL(12,2)) * quantity, 0, 1
  FROM kept ANTI JOIN latest USING (transaction_id, date_time)
  UNION ALL
  SELECT date_time, category, status, price * quantity, 0, 1 FROM latest)
SELECT CAST(timezone('UTC', date_time) AS DATE) AS day, category,
       SUM(before) AS sales_before, SUM(after) AS sales_after,
       COALESCE(SUM(revenue * before), 0) AS revenue_before,
       COALESCE(SUM(revenue * after), 0) AS revenue_after
FROM lines
WHERE status = 'completed' AND CAST(timezone('UTC', date_time) AS DATE) IN (
  SELECT CAST(timezone('UTC', date_time) AS DATE) FROM arrived)
GROUP BY ALL
"""
