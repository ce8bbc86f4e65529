"""Sales trends and breakdowns over stored purchases.

Inputs are stored purchases with retried-batch copies already collapsed
(``ShopTables.purchases``). A sale is a purchase with status exactly
``completed``; revenue is price (at 2 places) times quantity, summed as a
decimal so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import line_revenue, month_start, revenue_total
from shopstream.operators.ordering import ordered_scan, top_k_per_group
from shopstream.sources.stores import computed_once

COMPLETED = "completed"
CANCELED = "canceled"

# Reference SQL for the monthly trend, over the stored purchase table.
MONTHLY_SALES_BY_REGION_SQL = """
WITH purchases AS (
  SELECT DISTINCT * EXCLUDE (doc_id) FROM purchase_history
)
SELECT CAST(date_trunc('month', timezone('UTC', date_time)) AS DATE) AS month, region,
       COUNT(*) AS sales, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(price AS DECIMAL(12,2)) * quantity) AS DECIMAL(22,2)) AS revenue
FROM purchases WHERE status = 'completed'
GROUP BY 1, 2
"""


def completed(tx: DataFrame) -> DataFrame:
    """Purchases with status exactly 'completed' (the sales)."""
    return tx.where(F.col("status") == COMPLETED)


def sales_trend(tx: DataFrame, grain: str = "month", by=("region",),
                ts: str = "date_time") -> DataFrame:
    """Sales count, units and revenue per period (``day``, ``week``, ``month``,
    ``quarter`` or ``year``, as a date) and group."""
    period = F.date_trunc(grain, F.col(ts)).cast("date").alias(grain)
    return (completed(tx).groupBy(period, *by)
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 revenue_total(line_revenue()).alias("revenue")))


def monthly_sales_by_region(tx: DataFrame) -> DataFrame:
    """Completed sales, units and revenue per calendar month and region."""
    return sales_trend(tx, "month", ("region",))


def sales_breakdown(tx: DataFrame, dims=("region", "category", "payment_method")) -> DataFrame:
    """Transactions, cancellation rate and completed revenue with rollup subtotals.

    ``level`` counts the rolled-up columns: 0 for full detail, ``len(dims)``
    for the grand total.
    """
    level = sum((F.grouping(d) for d in dims[1:]), F.grouping(dims[0])).cast("int")
    revenue = F.when(F.col("status") == COMPLETED, line_revenue())
    return (tx.rollup(*dims)
            .agg(level.alias("level"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("status") == CANCELED).alias("canceled"),
                 revenue_total(revenue, zero_if_empty=True).alias("revenue"))
            .withColumn("cancellation_rate", F.col("canceled") / F.col("transactions"))
            .select(*dims, "level", "transactions", "canceled", "cancellation_rate", "revenue"))


def category_monthly_growth(tx: DataFrame) -> DataFrame:
    """Revenue per category and month, with the previous calendar month's revenue."""
    monthly = (completed(tx)
               .groupBy("category", month_start("date_time").alias("month"))
               .agg(revenue_total(line_revenue()).alias("revenue")))
    prior = monthly.select(F.col("category").alias("_category"),
                           F.add_months("month", 1).alias("_month"),
                           F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prior, monthly["category"].eqNullSafe(prior["_category"])
                          & (monthly["month"] == prior["_month"]), "left")
    change = (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), None) \
        .otherwise(change.cast("double"))
    return joined.select("category", "month", "revenue", "prev_revenue", growth.alias("growth"))


def country_sales_ranking(tx: DataFrame) -> DataFrame:
    """Completed revenue per country text, dense-ranked (one row per country,
    so the ranking window holds one row per distinct country)."""
    per_country = (completed(tx).groupBy("country")
                   .agg(F.count(F.lit(1)).alias("sales"),
                        revenue_total(line_revenue()).alias("revenue")))
    rank = F.dense_rank().over(Window.orderBy(F.col("revenue").desc_nulls_last()))
    return per_country.withColumn("rank", rank.cast("int"))


def daily_revenue_trend(tx: DataFrame) -> DataFrame:
    """Daily revenue from the first to the last day with a sale, with a trailing
    seven-day mean. The calendar has one row per day of the span."""
    daily = (completed(tx).groupBy(F.to_date("date_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("sales"),
                  revenue_total(line_revenue(), zero_if_empty=True).alias("revenue")))
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    full = (calendar.join(daily, "day", "left")
            .select("day",
                    F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue")))
    week = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return full.withColumn("avg_7d", F.avg(F.col("revenue").cast("double")).over(week))


def hourly_sales_profile(tx: DataFrame) -> DataFrame:
    """Completed sales and revenue by ISO weekday (1 = Monday) and hour."""
    return (completed(tx)
            .groupBy((F.weekday("date_time") + 1).cast("int").alias("weekday"),
                     F.hour("date_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 revenue_total(line_revenue()).alias("revenue")))


def payment_method_mix(tx: DataFrame) -> DataFrame:
    """Each payment method's share of a month's completed sales."""
    counts = (completed(tx)
              .groupBy(month_start("date_time").alias("month"), "payment_method")
              .agg(F.count(F.lit(1)).alias("sales")))
    month_total = F.sum("sales").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("sales") / month_total)


def supplier_performance(tx: DataFrame) -> DataFrame:
    """Per supplier text: transactions, completions, cancellations, revenue and products sold."""
    is_done = F.col("status") == COMPLETED
    return (tx.groupBy("supplier")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(is_done).alias("completed"),
                 F.count_if(F.col("status") == CANCELED).alias("canceled"),
                 revenue_total(F.when(is_done, line_revenue()), zero_if_empty=True)
                 .alias("revenue"),
                 F.count_distinct(F.when(is_done, F.col("product_id"))).alias("products"))
            .withColumn("cancellation_rate", F.col("canceled") / F.col("transactions"))
            .select("supplier", "transactions", "completed", "canceled", "cancellation_rate",
                    "revenue", "products"))


def top_customers_per_country(tx: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest completed revenue per country text."""
    per_customer = (completed(tx).groupBy("country", "customer_id")
                    .agg(F.count(F.lit(1)).alias("sales"),
                         revenue_total(line_revenue()).alias("revenue")))
    ranked = top_k_per_group(per_customer, ["country"],
                             [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()],
                             k, salt_cols=["customer_id"])
    return ranked.select("country", F.col("rank").cast("int"), "customer_id", "sales", "revenue")


def customer_lifetime_value(tx: DataFrame) -> DataFrame:
    """Per buyer: first and last sale, sales, revenue and average order value."""
    priced = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    return (completed(tx).groupBy("customer_id")
            .agg(F.min("date_time").alias("first_sale"),
                 F.max("date_time").alias("last_sale"),
                 F.count(F.lit(1)).alias("sales"),
                 revenue_total(line_revenue(), zero_if_empty=True).alias("revenue"),
                 F.count_if(priced).alias("_priced"))
            .withColumn("avg_order_value",
                        F.when(F.col("_priced") > 0,
                               (F.col("revenue") / F.col("_priced")).cast("double")))
            .drop("_priced"))


def rfm_scores(tx: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 by position among buyers.

    Positions come from distributed ordered scans, never a single-task sort.
    """
    per_customer = (completed(tx).groupBy("customer_id")
                    .agg(F.to_date(F.max("date_time")).alias("_last"),
                         F.count(F.lit(1)).alias("frequency"),
                         revenue_total(line_revenue(), zero_if_empty=True).alias("monetary")))
    per_customer = computed_once(per_customer, "buyers")
    latest = per_customer.agg(F.max("_last")).scalar()
    buyers = per_customer.agg(F.count(F.lit(1))).scalar()
    base = per_customer.withColumn("recency_days", F.datediff(latest, F.col("_last")).cast("int"))

    def score(order, name):
        scanned = ordered_scan(base.select("customer_id", "recency_days", "frequency", "monetary"),
                               order, position="_p")
        position_score = F.floor(F.lit(5) * (F.col("_p") - 1) / buyers) + 1
        return scanned.select("customer_id", position_score.cast("int").alias(name))

    r = score([F.col("recency_days").desc(), F.col("customer_id").asc()], "r_score")
    f = score([F.col("frequency").asc(), F.col("customer_id").asc()], "f_score")
    m = score([F.col("monetary").asc(), F.col("customer_id").asc()], "m_score")
    return (base.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")
            .select("customer_id", "recency_days", "frequency", "monetary",
                    "r_score", "f_score", "m_score"))


def _customer_months(tx: DataFrame) -> DataFrame:
    months = completed(tx).select("customer_id", month_start("date_time").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    return months.join(first, "customer_id")


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Active members of each first-sale-month cohort in every later month."""
    cm = _customer_months(tx)
    sizes = cm.groupBy("cohort").agg(F.count_distinct("customer_id").alias("cohort_size"))
    active = (cm.withColumn("months_since",
                            F.months_between("month", "cohort").cast("int"))
              .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort")
            .withColumn("retention", F.col("active") / F.col("cohort_size"))
            .select("cohort", "months_since", "cohort_size", "active", "retention"))


def repeat_purchase_rate(tx: DataFrame) -> DataFrame:
    """Per month, buyers and those who had bought in an earlier month."""
    cm = _customer_months(tx)
    return (cm.groupBy("month")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("month") > F.col("cohort")).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")))


def age_band(age) -> F.Column:
    """Age band label of an age column; 'unknown' when null."""
    a = F.col(age) if isinstance(age, str) else age
    return (F.when(a.isNull(), "unknown").when(a < 25, "18-24").when(a < 35, "25-34")
            .when(a < 45, "35-44").when(a < 55, "45-54").when(a < 65, "55-64").otherwise("65+"))


def demographic_sales(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers and revenue by age band and gender; unknown customers count as 'unknown'."""
    people = customers.select(F.col("customer_id").alias("_cid"), "age", "gender")
    sales = completed(tx).join(people, F.col("customer_id") == F.col("_cid"), "left")
    return (sales.groupBy(age_band("age").alias("age_band"), "gender")
            .agg(F.count_distinct("customer_id").alias("buyers"),
                 F.count(F.lit(1)).alias("sales"),
                 revenue_total(line_revenue()).alias("revenue")))


def order_value_quantiles(tx: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of completed order value per
    category; rank error is at most ``1/accuracy`` of the category's orders."""
    orders = completed(tx).where(F.col("price").isNotNull() & F.col("quantity").isNotNull())
    value = (F.col("price") * F.col("quantity")).cast("double")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("category")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("category", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# Reference SQL (DuckDB dialect) for the sales KPIs, over the stored tables.
# Each restates the KPI definition directly, as an independent check.
_PURCHASES = ("WITH purchases AS (SELECT DISTINCT * EXCLUDE (doc_id) FROM purchase_history), "
              "sales AS (SELECT *, timezone('UTC', date_time) AS utc_time, "
              "CAST(price AS DECIMAL(12,2)) * quantity AS line FROM purchases "
              "WHERE status = 'completed') ")

SALES_BREAKDOWN_ROLLUP_SQL = """
WITH purchases AS (SELECT DISTINCT * EXCLUDE (doc_id) FROM purchase_history)
SELECT region, category, payment_method,
       CAST(GROUPING(region) + GROUPING(category) + GROUPING(payment_method) AS INTEGER) AS level,
       COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE status = 'canceled') AS canceled,
       COUNT(*) FILTER (WHERE status = 'canceled') / COUNT(*) AS cancellation_rate,
       CAST(COALESCE(SUM(CAST(price AS DECIMAL(12,2)) * quantity)
            FILTER (WHERE status = 'completed'), 0) AS DECIMAL(22,2)) AS revenue
FROM purchases GROUP BY ROLLUP (region, category, payment_method)
"""

HOURLY_SALES_PROFILE_SQL = _PURCHASES + """
SELECT CAST(isodow(utc_time) AS INTEGER) AS weekday, CAST(hour(utc_time) AS INTEGER) AS hour,
       COUNT(*) AS sales, CAST(SUM(line) AS DECIMAL(22,2)) AS revenue
FROM sales GROUP BY 1, 2
"""

PAYMENT_METHOD_MIX_SQL = _PURCHASES + """
, counts AS (SELECT CAST(date_trunc('month', utc_time) AS DATE) AS month, payment_method,
                    COUNT(*) AS sales FROM sales GROUP BY 1, 2)
SELECT month, payment_method, sales, sales / SUM(sales) OVER (PARTITION BY month) AS share
FROM counts
"""

SUPPLIER_PERFORMANCE_SQL = """
WITH purchases AS (SELECT DISTINCT * EXCLUDE (doc_id) FROM purchase_history)
SELECT supplier, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE status = 'completed') AS completed,
       COUNT(*) FILTER (WHERE status = 'canceled') AS canceled,
       COUNT(*) FILTER (WHERE status = 'canceled') / COUNT(*) AS cancellation_rate,
       CAST(COALESCE(SUM(CAST(price AS DECIMAL(12,2)) * quantity)
            FILTER (WHERE status = 'completed'), 0) AS DECIMAL(22,2)) AS revenue,
       COUNT(DISTINCT product_id) FILTER (WHERE status = 'completed') AS products
FROM purchases GROUP BY supplier
"""

CUSTOMER_LIFETIME_VALUE_SQL = _PURCHASES + """
SELECT customer_id, MIN(date_time) AS first_sale, MAX(date_time) AS last_sale,
       COUNT(*) AS sales, CAST(COALESCE(SUM(line), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(COALESCE(SUM(line), 0) AS DOUBLE) / NULLIF(COUNT(line), 0) AS avg_order_value
FROM sales GROUP BY customer_id
"""

COHORT_RETENTION_SQL = _PURCHASES + """
, months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', utc_time) AS DATE) AS month
             FROM sales),
  cohorts AS (SELECT customer_id, MIN(month) AS cohort FROM months GROUP BY 1),
  sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_since,
       s.cohort_size, COUNT(*) AS active, COUNT(*) / s.cohort_size AS retention
FROM months m JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort = c.cohort
GROUP BY 1, 2, 3
"""

REPEAT_PURCHASE_RATE_SQL = _PURCHASES + """
, months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', utc_time) AS DATE) AS month
             FROM sales),
  cohorts AS (SELECT customer_id, MIN(month) AS cohort FROM months GROUP BY 1)
SELECT month, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE month > cohort) AS repeat_buyers,
       COUNT(*) FILTER (WHERE month > cohort) / COUNT(*) AS repeat_rate
FROM months JOIN cohorts USING (customer_id) GROUP BY month
"""

COUNTRY_SALES_RANKING_SQL = _PURCHASES + """
, per AS (SELECT country, COUNT(*) AS sales, CAST(SUM(line) AS DECIMAL(22,2)) AS revenue
          FROM sales GROUP BY country)
SELECT country, sales, revenue,
       CAST(DENSE_RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank FROM per
"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = _PURCHASES + """
, per AS (SELECT country, customer_id, COUNT(*) AS sales,
                 CAST(SUM(line) AS DECIMAL(22,2)) AS revenue
          FROM sales GROUP BY country, customer_id),
  ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY country
                     ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank FROM per)
SELECT country, rank, customer_id, sales, revenue FROM ranked WHERE rank <= 5
"""

DAILY_REVENUE_TREND_SQL = _PURCHASES + """
, daily AS (SELECT CAST(utc_time AS DATE) AS day, COUNT(*) AS sales,
                   CAST(COALESCE(SUM(line), 0) AS DECIMAL(22,2)) AS revenue FROM sales GROUP BY 1),
  calendar AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE)
               AS day FROM daily),
  full_days AS (SELECT c.day, COALESCE(d.sales, 0) AS sales,
                       CAST(COALESCE(d.revenue, 0) AS DECIMAL(22,2)) AS revenue
                FROM calendar c LEFT JOIN daily d USING (day))
SELECT day, sales, revenue,
       AVG(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
       AS avg_7d
FROM full_days
"""

RFM_SCORES_SQL = _PURCHASES + """
, per AS (SELECT customer_id, CAST(MAX(utc_time) AS DATE) AS last_day, COUNT(*) AS frequency,
                 CAST(COALESCE(SUM(line), 0) AS DECIMAL(22,2)) AS monetary
          FROM sales GROUP BY customer_id),
  scored AS (SELECT customer_id,
                    CAST(date_diff('day', last_day, MAX(last_day) OVER ()) AS INTEGER) AS recency_days,
                    frequency, monetary, COUNT(*) OVER () AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n)
            AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY frequency, customer_id) - 1) / n)
            AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY monetary, customer_id) - 1) / n)
            AS INTEGER) AS m_score
FROM scored
"""

CATEGORY_MONTHLY_GROWTH_SQL = _PURCHASES + """
, monthly AS (SELECT category, CAST(date_trunc('month', utc_time) AS DATE) AS month,
                     CAST(SUM(line) AS DECIMAL(22,2)) AS revenue FROM sales GROUP BY 1, 2)
SELECT m.category, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST((m.revenue - p.revenue) AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM monthly m LEFT JOIN monthly p
  ON m.category IS NOT DISTINCT FROM p.category AND p.month = m.month - INTERVAL 1 MONTH
"""

WEEKLY_CATEGORY_TREND_SQL = _PURCHASES + """
SELECT CAST(date_trunc('week', utc_time) AS DATE) AS week, category, COUNT(*) AS sales,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(line) AS DECIMAL(22,2)) AS revenue
FROM sales GROUP BY 1, 2
"""

DEMOGRAPHIC_SALES_SQL = _PURCHASES + """
, shopper AS (SELECT customer_id, age, gender FROM shoppers
              QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY doc_id) = 1),
  banded AS (SELECT s.customer_id, p.gender, s.line,
                    CASE WHEN p.age IS NULL THEN 'unknown' WHEN p.age < 25 THEN '18-24'
                         WHEN p.age < 35 THEN '25-34' WHEN p.age < 45 THEN '35-44'
                         WHEN p.age < 55 THEN '45-54' WHEN p.age < 65 THEN '55-64'
                         ELSE '65+' END AS age_band
             FROM sales s LEFT JOIN shopper p USING (customer_id))
SELECT age_band, gender, COUNT(DISTINCT customer_id) AS buyers, COUNT(*) AS sales,
       CAST(SUM(line) AS DECIMAL(22,2)) AS revenue
FROM banded GROUP BY age_band, gender
"""
