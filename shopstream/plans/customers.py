"""Customer behaviour, growth and identity checks.

``customers`` is the customer dimension (first-inserted document per id);
``purchases`` and ``views`` are the stored facts with retried-batch copies
collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import derive_email, email_prefix, iso_date, line_revenue, revenue_total
from shopstream.plans.sales import completed


def customer_behavior(customers: DataFrame, purchases: DataFrame, views: DataFrame) -> DataFrame:
    """Per customer: sales, revenue, last sale, views, distinct products viewed and
    mean view duration. Each fact is aggregated per customer before the joins,
    so the joins are one-to-one; customers without activity keep zeros."""
    bought = (completed(purchases).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("sales"),
                   revenue_total(line_revenue()).alias("revenue"),
                   F.max("date_time").alias("last_sale")))
    viewed = (views.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("views"),
                   F.count_distinct("product_id").alias("distinct_products"),
                   F.avg("view_duration").alias("mean_duration")))
    zero = F.lit(0).cast("bigint")
    return (customers.select("customer_id", "age", "gender")
            .join(bought, "customer_id", "left")
            .join(viewed, "customer_id", "left")
            .select("customer_id", "age", "gender",
                    F.coalesce("sales", zero).alias("sales"),
                    F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue"),
                    "last_sale",
                    F.coalesce("views", zero).alias("views"),
                    F.coalesce("distinct_products", zero).alias("distinct_products"),
                    "mean_duration"))


def inactive_customers(customers: DataFrame, purchase_history: DataFrame,
                       view_history: DataFrame) -> DataFrame:
    """Customers found in neither store (any purchase status, any view)."""
    return (customers
            .join(purchase_history.select("customer_id"), "customer_id", "left_anti")
            .join(view_history.select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "name", iso_date("account_created").alias("account_created")))


def monthly_new_shoppers(customers: DataFrame) -> DataFrame:
    """New accounts per creation month with the running total (one window row
    per month, so the running sum is over a calendar-sized table)."""
    months = (customers.select(F.trunc(iso_date("account_created"), "month").alias("month"))
              .where(F.col("month").isNotNull())
              .groupBy("month").agg(F.count(F.lit(1)).alias("new_accounts")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("cumulative", F.sum("new_accounts").over(running))


def derive_shopper_emails(shoppers: DataFrame, domain: str = "example.com") -> DataFrame:
    """Each document's address by the shop's rule, next to the stored one."""
    return shoppers.select(
        "doc_id", "customer_id",
        derive_email("name", "customer_id", domain).alias("derived_email"),
        F.col("email").alias("stored_email"),
        F.col("email").startswith(email_prefix("name")).alias("same_local_prefix"))


def time_to_first_purchase(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per viewing customer: first view, first completed purchase and the hours between them
    (negative when the sale came first)."""
    first_view = views.groupBy("customer_id").agg(F.min("timestamp").alias("first_view"))
    first_sale = completed(purchases).groupBy("customer_id").agg(
        F.min("date_time").alias("first_sale"))
    hours = (F.unix_micros("first_sale") - F.unix_micros("first_view")) / F.lit(3.6e9)
    return (first_view.join(first_sale, "customer_id", "left")
            .withColumn("hours_to_buy", hours.cast("double")))


# Reference SQL (DuckDB dialect), restating each definition over the stored tables.
_FIRST_SHOPPERS = ("WITH shopper AS (SELECT * FROM shoppers QUALIFY ROW_NUMBER() OVER "
                   "(PARTITION BY customer_id ORDER BY doc_id) = 1) ")

CUSTOMER_BEHAVIOR_SQL = _FIRST_SHOPPERS + """
, purchases AS (SELECT DISTINCT * EXCLUDE (doc_id) FROM purchase_history),
  views AS (SELECT DISTINCT * EXCLUDE (doc_id) FROM view_history),
  bought AS (SELECT customer_id, COUNT(*) AS sales,
                    SUM(CAST(price AS DECIMAL(12,2)) * quantity) AS revenue,
                    MAX(date_time) AS last_sale
             FROM purchases WHERE status = 'completed' GROUP BY 1),
  viewed AS (SELECT customer_id, COUNT(*) AS views, COUNT(DISTINCT product_id) AS distinct_products,
                    AVG(view_duration) AS mean_duration FROM views GROUP BY 1)
SELECT s.customer_id, s.age, s.gender, COALESCE(b.sales, 0) AS sales,
       CAST(COALESCE(b.revenue, 0) AS DECIMAL(22,2)) AS revenue, b.last_sale,
       COALESCE(v.views, 0) AS views, COALESCE(v.distinct_products, 0) AS distinct_products,
       v.mean_duration
FROM shopper s LEFT JOIN bought b USING (customer_id) LEFT JOIN viewed v USING (customer_id)
"""

INACTIVE_CUSTOMERS_SQL = _FIRST_SHOPPERS + """
SELECT customer_id, name,
       CASE WHEN regexp_full_match(account_created, '\\d{4}-\\d{2}-\\d{2}')
            THEN TRY_CAST(account_created AS DATE) END AS account_created
FROM shopper
WHERE customer_id NOT IN (SELECT customer_id FROM purchase_history)
  AND customer_id NOT IN (SELECT customer_id FROM view_history)
"""

MONTHLY_NEW_SHOPPERS_SQL = _FIRST_SHOPPERS + """
, months AS (SELECT CAST(date_trunc('month', TRY_CAST(account_created AS DATE)) AS DATE) AS month,
                    COUNT(*) AS new_accounts
             FROM shopper WHERE regexp_full_match(account_created, '\\d{4}-\\d{2}-\\d{2}')
               AND TRY_CAST(account_created AS DATE) IS NOT NULL GROUP BY 1)
SELECT month, new_accounts, CAST(SUM(new_accounts) OVER (ORDER BY month) AS BIGINT) AS cumulative
FROM months
"""

DERIVE_SHOPPER_EMAILS_SQL = """
WITH parts AS (SELECT doc_id, customer_id, name, email,
                      COALESCE(string_split(name, ' ')[1], '') || COALESCE(string_split(name, ' ')[2], '')
                      AS prefix FROM shoppers)
SELECT doc_id, customer_id,
       CASE WHEN name IS NOT NULL THEN prefix || CAST(customer_id AS VARCHAR) || '@example.com' END
       AS derived_email,
       email AS stored_email,
       CASE WHEN name IS NOT NULL THEN starts_with(email, prefix) END AS same_local_prefix
FROM parts
"""

TIME_TO_FIRST_PURCHASE_SQL = """
WITH fv AS (SELECT customer_id, MIN(timestamp) AS first_view FROM view_history GROUP BY 1),
     fs AS (SELECT customer_id, MIN(date_time) AS first_sale FROM purchase_history
            WHERE status = 'completed' GROUP BY 1)
SELECT fv.customer_id, first_view, first_sale,
       (epoch_us(first_sale) - epoch_us(first_view)) / 3600000000.0 AS hours_to_buy
FROM fv LEFT JOIN fs USING (customer_id)
"""
