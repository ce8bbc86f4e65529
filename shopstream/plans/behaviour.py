"""Time-ordered customer behaviour: sessions, abandoned views, attribution.

Each plan splits time into fixed buckets so that no customer's whole history
has to sit in one task: range conditions become equi-joins on (customer,
product, bucket) with the bucket rows replicated to the neighbour bucket a
range can reach, and sessions are built per (customer, bucket) and then
stitched across bucket edges from a table with one row per customer-bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.plans.sales import completed
from shopstream.sources.stores import computed_once

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def _bucket(ts, width_us: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(width_us)).cast("bigint")


def view_sessions(views: DataFrame, gap_minutes: int = 30, bucket_hours: int = 1) -> DataFrame:
    """Browsing sessions: a customer's views less than ``gap_minutes`` apart."""
    gap_us = gap_minutes * 60_000_000
    v = views.select("customer_id", F.col("timestamp").alias("ts"), "product_id",
                     "view_duration").withColumn("_bucket", _bucket("ts", bucket_hours * _HOUR_US))
    in_bucket = Window.partitionBy("customer_id", "_bucket").orderBy("ts")
    micros = F.unix_micros("ts")
    prev = F.lag(micros).over(in_bucket)
    v = v.withColumn("_starts", prev.isNull() | (micros - prev >= gap_us))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    v = (v.withColumn("_local", F.sum(F.col("_starts").cast("int")).over(running))
         .withColumn("_local_start", F.max(F.when(F.col("_starts"), F.col("ts"))).over(running)))
    # One row per customer and bucket: enough to stitch sessions across bucket edges.
    edges = (v.groupBy("customer_id", "_bucket")
             .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"),
                  F.max("_local").alias("_sessions"),
                  F.max(F.when(F.col("_starts"), F.col("ts"))).alias("_last_start")))
    by_bucket = Window.partitionBy("customer_id").orderBy("_bucket")
    prev_last = F.lag(F.unix_micros("_last")).over(by_bucket)
    edges = edges.withColumn("_continues", F.coalesce(
        F.unix_micros("_first") - prev_last < gap_us, F.lit(False)))
    # The bucket's last session starts fresh unless it is its only one and continues.
    anchor = (F.col("_sessions") > 1) | ~F.col("_continues")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("_carried", F.last(F.when(anchor, F.col("_last_start")), True)
                             .over(earlier))
    joined = v.join(edges.select("customer_id", "_bucket", "_continues", "_carried"),
                    ["customer_id", "_bucket"])
    start = F.when((F.col("_local") == 1) & F.col("_continues"), F.col("_carried")) \
        .otherwise(F.col("_local_start"))
    return (joined.withColumn("session_start", start)
            .groupBy("customer_id", "session_start")
            .agg((F.max("ts") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                 F.count(F.lit(1)).alias("views"),
                 F.count_distinct("product_id").alias("distinct_products"),
                 F.sum("view_duration").cast("bigint").alias("total_duration")))


def browse_abandonment(views: DataFrame, purchases: DataFrame, hours: int = 24) -> DataFrame:
    """Views not followed by a completed purchase of the product within ``hours``."""
    v = views.select("customer_id", "product_id", F.col("timestamp").alias("t"))
    v = v.withColumn("_bucket", _bucket("t", _DAY_US))
    bought = completed(purchases).select("customer_id", "product_id", "date_time").distinct()
    # A purchase can follow a view of the same or the previous day's bucket.
    reach = (bought.withColumn("_day", _bucket("date_time", _DAY_US))
             .withColumn("_bucket", F.explode(F.array(F.col("_day"), F.col("_day") - 1)))
             .drop("_day").withColumnRenamed("customer_id", "_c")
             .withColumnRenamed("product_id", "_p").withColumnRenamed("_bucket", "_b"))
    cond = ((v["customer_id"] == reach["_c"]) & (v["product_id"] == reach["_p"])
            & (v["_bucket"] == reach["_b"]) & (reach["date_time"] >= v["t"])
            & (reach["date_time"] <= v["t"] + F.expr(f"INTERVAL {hours} HOURS")))
    abandoned = (v.join(reach, cond, "left_anti")
                 .groupBy("customer_id", "product_id")
                 .agg(F.count(F.lit(1)).alias("abandoned_views"),
                      F.max("t").alias("last_abandoned")))
    ever = bought.select("customer_id", "product_id").distinct().withColumn("_ever", F.lit(True))
    return (abandoned.join(ever, ["customer_id", "product_id"], "left")
            .withColumn("ever_bought", F.coalesce("_ever", F.lit(False))).drop("_ever"))


def view_to_purchase_attribution(purchases: DataFrame, views: DataFrame,
                                 minutes: int = 60) -> DataFrame:
    """For each purchase, the latest view of the same product by the same
    customer within ``minutes`` before it, and how many such views there are."""
    width = minutes * 60_000_000
    p = purchases.select("source_partition", "source_offset", "transaction_id", "customer_id",
                         "product_id", "date_time") \
        .withColumn("_bucket", _bucket("date_time", width))
    v = (views.select(F.col("customer_id").alias("_c"), F.col("product_id").alias("_p"),
                      "event_time")
         .withColumn("_own", _bucket("event_time", width))
         .withColumn("_b", F.explode(F.array(F.col("_own"), F.col("_own") + 1))).drop("_own"))
    cond = ((p["customer_id"] == v["_c"]) & (p["product_id"] == v["_p"]) & (p["_bucket"] == v["_b"])
            & (v["event_time"] >= p["date_time"] - F.expr(f"INTERVAL {minutes} MINUTES"))
            & (v["event_time"] <= p["date_time"]))
    return (p.join(v, cond, "left")
            .groupBy("source_partition", "source_offset", "transaction_id", "customer_id",
                     "product_id")
            .agg(F.max("event_time").alias("last_view_time"),
                 F.count("event_time").alias("views_in_hour"))
            .withColumn("attributed", F.col("last_view_time").isNotNull())
            .select("source_partition", "source_offset", "transaction_id", "customer_id",
                    "product_id", "attributed", "last_view_time", "views_in_hour"))


# Reference SQL (DuckDB dialect), restating each definition over the stored tables.
VIEW_SESSIONS_SQL = """
WITH views AS (SELECT DISTINCT * EXCLUDE (doc_id) FROM view_history),
     gaps AS (SELECT *, CASE WHEN LAG(timestamp) OVER w IS NULL
                              OR timestamp - LAG(timestamp) OVER w >= INTERVAL 30 MINUTE
                         THEN 1 ELSE 0 END AS starts
              FROM views WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp)),
     numbered AS (SELECT *, SUM(starts) OVER (PARTITION BY customer_id ORDER BY timestamp
                                              ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT customer_id, MIN(timestamp) AS session_start,
       MAX(timestamp) + INTERVAL 30 MINUTE AS session_end, COUNT(*) AS views,
       COUNT(DISTINCT product_id) AS distinct_products,
       CAST(SUM(view_duration) AS BIGINT) AS total_duration
FROM numbered GROUP BY customer_id, session
"""

BROWSE_ABANDONMENT_SQL = """
WITH views AS (SELECT DISTINCT * EXCLUDE (doc_id) FROM view_history),
     sales AS (SELECT DISTINCT customer_id, product_id, date_time FROM purchase_history
               WHERE status = 'completed'),
     abandoned AS (SELECT v.customer_id, v.product_id, v.timestamp FROM views v
                   WHERE NOT EXISTS (SELECT 1 FROM sales s
                                     WHERE s.customer_id = v.customer_id
                                       AND s.product_id = v.product_id
                                       AND s.date_time BETWEEN v.timestamp
                                           AND v.timestamp + INTERVAL 24 HOUR))
SELECT a.customer_id, a.product_id, COUNT(*) AS abandoned_views,
       MAX(a.timestamp) AS last_abandoned,
       EXISTS (SELECT 1 FROM sales s WHERE s.customer_id = a.customer_id
                                       AND s.product_id = a.product_id) AS ever_bought
FROM abandoned a GROUP BY a.customer_id, a.product_id
"""


def _attribution_sql() -> str:
    from shopstream.operators.parse import PRODUCT_VIEWS, PURCHASES, parsed_records_sql
    return ("WITH" + parsed_records_sql("purchase_messages", PURCHASES, "purchases") + ","
            + parsed_records_sql("view_messages", PRODUCT_VIEWS, "views") + """
SELECT p.source_partition, p.source_offset, p.transaction_id, p.customer_id, p.product_id,
       COUNT(v.event_time) > 0 AS attributed, MAX(v.event_time) AS last_view_time,
       COUNT(v.event_time) AS views_in_hour
FROM purchases p
LEFT JOIN views v ON v.reason IS NULL AND v.customer_id = p.customer_id
 AND v.product_id = p.product_id
 AND v.event_time BETWEEN p.date_time - INTERVAL 1 HOUR AND p.date_time
WHERE p.reason IS NULL
GROUP BY 1, 2, 3, 4, 5
""")


VIEW_TO_PURCHASE_ATTRIBUTION_SQL = _attribution_sql()


def sale_gaps(purchases: DataFrame, bucket: str = "month") -> DataFrame:
    """Days between each completed sale and the customer's previous one.

    Gaps are taken within (customer, ``bucket``) and, for each bucket's first
    sale, from the last sale of the customer's previous non-empty bucket, so
    no customer's whole history has to sit in one task.
    """
    sales = completed(purchases).select("customer_id", F.col("date_time").alias("t")) \
        .withColumn("_bucket", F.date_trunc(bucket, "t"))
    in_bucket = Window.partitionBy("customer_id", "_bucket").orderBy("t")
    days = F.lit(86_400_000_000.0)
    inner = (sales.withColumn("_prev", F.lag("t").over(in_bucket))
             .where(F.col("_prev").isNotNull())
             .select("customer_id", ((F.unix_micros("t") - F.unix_micros("_prev")) / days)
                     .alias("gap_days")))
    edges = sales.groupBy("customer_id", "_bucket").agg(F.min("t").alias("_first"),
                                                        F.max("t").alias("_last"))
    by_bucket = Window.partitionBy("customer_id").orderBy("_bucket")
    across = (edges.withColumn("_prev", F.lag("_last").over(by_bucket))
              .where(F.col("_prev").isNotNull())
              .select("customer_id", ((F.unix_micros("_first") - F.unix_micros("_prev")) / days)
                      .alias("gap_days")))
    return inner.unionByName(across)


def churn_flags(purchases: DataFrame, factor: float = 3.0, accuracy: int = 10000) -> DataFrame:
    """Buyers whose time since their last sale exceeds ``factor`` times their
    own median gap between sales (buyers with one sale have no gap and are
    not flagged). The median is approximate, from a bounded sketch per
    customer, with rank error at most ``1/accuracy`` of the customer's gaps."""
    purchases = computed_once(completed(purchases).select("customer_id", "date_time", "status"),
                              "completed_sales")
    per_customer = (purchases.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("sales"), F.max("date_time").alias("last_sale")))
    latest = per_customer.agg(F.max("last_sale")).scalar()
    medians = sale_gaps(purchases).groupBy("customer_id").agg(
        F.percentile_approx("gap_days", 0.5, accuracy).alias("median_gap_days"))
    since = ((F.unix_micros(latest) - F.unix_micros("last_sale")) / F.lit(86_400_000_000.0))
    return (per_customer.join(medians, "customer_id", "left")
            .withColumn("days_since_last", since)
            .withColumn("churn_risk", F.coalesce(
                F.col("days_since_last") > F.lit(factor) * F.col("median_gap_days"), F.lit(False)))
            .select("customer_id", "sales", "last_sale", "median_gap_days", "days_since_last",
                    "churn_risk"))

# Reference SQL (DuckDB dialect) for the churn flags; the lower median it states
# is what the sketch returns when a customer has fewer gaps than its accuracy.
CUSTOMER_CHURN_FLAGS_SQL = """
WITH sales AS (SELECT DISTINCT * EXCLUDE (doc_id) FROM purchase_history
               WHERE status = 'completed'),
     gaps AS (SELECT customer_id,
                     (epoch_us(date_time) - epoch_us(LAG(date_time) OVER (
                         PARTITION BY customer_id ORDER BY date_time))) / 86400000000.0
                     AS gap_days
              FROM sales),
     medians AS (SELECT customer_id, quantile_disc(gap_days, 0.5) AS median_gap_days
                 FROM gaps WHERE gap_days IS NOT NULL GROUP BY 1),
     per AS (SELECT customer_id, COUNT(*) AS sales, MAX(date_time) AS last_sale
             FROM sales GROUP BY 1),
     latest AS (SELECT MAX(date_time) AS t FROM sales)
SELECT per.customer_id, sales, last_sale, median_gap_days,
       (epoch_us(latest.t) - epoch_us(last_sale)) / 86400000000.0 AS days_since_last,
       COALESCE((epoch_us(latest.t) - epoch_us(last_sale)) / 86400000000.0
                > 3 * median_gap_days, FALSE) AS churn_risk
FROM per LEFT JOIN medians USING (customer_id), latest
"""
