"""Price history: which price each product had at any time, from the prices events carried."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import money
from shopstream.operators.ordering import with_neighbour
from shopstream.operators.parse import parsed_records_sql
from shopstream.schemas import PRODUCT_VIEWS, PURCHASES


def observations(*events: tuple[DataFrame, str]) -> DataFrame:
    """``product_id, at, price`` from tables of events and their time columns. Of several
    prices of a product at one instant, the lowest counts."""
    found = None
    for rows, time in events:
        seen = rows.select("product_id", F.col(time).alias("at"), money("price").alias("price"))
        found = seen if found is None else found.unionByName(seen)
    return (found.where("product_id is not null and at is not null and price is not null")
            .groupBy("product_id", "at").agg(F.min("price").alias("price")))


def price_history(observed: DataFrame) -> DataFrame:
    """One row per product and price, valid from its first observation to that of the next
    price. Times are compared within hours, so a product seen all the time is no hot key."""
    hour = F.date_trunc("hour", "at")
    changes = with_neighbour(observed, ["product_id"], "at", "price", "before", hour) \
        .where("before is null or before <> price").drop("before")
    return with_neighbour(changes, ["product_id"], "at", "at", "valid_to", hour, following=True) \
        .select("product_id", F.col("at").alias("valid_from"), "valid_to", "price")


def price_at(events: DataFrame, history: DataFrame, time: str) -> DataFrame:
    """Events with the price their product had at the event's ``time``, as ``price_then``;
    null before the product's first known price.

    Prices and events meet per product and month, with the price at the start of each
    month carried into it, so that neither long validity nor busy products make hot keys.
    """
    month = F.trunc(F.col(time), "month")
    months = events.agg(F.min(month).alias("low"), F.max(month).alias("high"))
    last = F.least(F.coalesce(F.trunc("valid_to", "month"), F.col("high")), F.col("high"))
    first = F.greatest(F.trunc("valid_from", "month"), F.col("low"))
    spread = (history.join(F.broadcast(months), first <= last)
              .select(F.col("product_id").alias("_product"), "valid_from", "valid_to",
                      F.col("price").alias("price_then"),
                      F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("_month")))
    at = F.col(time)
    return (events.withColumn("_at_month", month)
            .join(spread, (F.col("product_id") == F.col("_product")) & (F.col("_at_month") == F.col("_month"))
                  & (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))), "left")
            .select(*events.columns, "price_then"))


# Reference SQL (DuckDB dialect).
PRODUCT_PRICE_HISTORY_SQL = ("WITH" + parsed_records_sql("purchase_messages", PURCHASES, "bought") + ","
                             + parsed_records_sql("view_messages", PRODUCT_VIEWS, "viewed") + """,
seen AS (
  SELECT product_id, timezone('UTC', date_time) AS seen_at, price FROM purchase_history
  UNION ALL SELECT product_id, timezone('UTC', timestamp), price FROM view_history
  UNION ALL SELECT product_id, date_time, price FROM bought WHERE reason IS NULL
  UNION ALL SELECT product_id, event_time, price FROM viewed WHERE reason IS NULL),
lowest AS (SELECT product_id, seen_at, MIN(CAST(price AS DECIMAL(12,2))) AS price FROM seen
           WHERE price IS NOT NULL GROUP BY ALL),
changes AS (SELECT * FROM lowest QUALIFY price IS DISTINCT FROM
            LAG(price) OVER (PARTITION BY product_id ORDER BY seen_at))
SELECT product_id, seen_at AS valid_from, LEAD(seen_at) OVER (PARTITION BY product_id ORDER BY seen_at) AS valid_to,
       price FROM changes
""")
