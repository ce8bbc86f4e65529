"""Customers over time: how many are active, when they buy again, and what each of them did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.ordering import ordered_scan, with_neighbour

# 2^14 registers: a standard error of 0.8 percent, at most 16 kB a day.
SKETCH_BITS = 14
RANGES = (1, 7, 30)


def daily_sketches(*events: tuple[DataFrame, str]) -> DataFrame:
    """``day, customers``: a sketch of the customers with an event on each UTC day, from
    tables of events and their time columns."""
    found = None
    for rows, time in events:
        seen = rows.select(F.to_date(time).alias("day"), "customer_id")
        found = seen if found is None else found.unionByName(seen)
    return (found.where("day is not null and customer_id is not null").groupBy("day")
            .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))


def merge_sketches(*days: DataFrame) -> DataFrame:
    """Daily sketches of several loads as one: late events just join the customers of their day."""
    found = days[0]
    for more in days[1:]:
        found = found.unionByName(more)
    return found.groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))


def active_between(sketches: DataFrame, first, last) -> int:
    """About how many different customers were active from ``first`` to ``last``."""
    union = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return sketches.where(F.col("day").between(F.lit(first), F.lit(last))).agg(union).first()[0] or 0


def rolling_active(sketches: DataFrame) -> DataFrame:
    """Active customers per day and in the 7 and 30 days that end with it.

    There is one row per day of the calendar, so a single task can order them.
    """
    days = sketches.withColumn("_day", F.unix_date("day"))

    def active(length: int):
        span = Window.orderBy("_day").rangeBetween(1 - length, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("customers").over(span)).alias(f"active_{length}d")

    return days.select("day", *(active(length) for length in RANGES))


def waits(purchases: DataFrame) -> DataFrame:
    """``days, finished, waits``: how many waits between a customer's sales last this many
    whole days. The wait after the last sale is unfinished and lasts to the end of the data."""
    end = purchases.agg(F.max("date_time")).scalar()
    sales = (purchases.where("status = 'completed' and date_time is not null and customer_id is not null")
             .select("customer_id", "date_time").distinct())
    following = with_neighbour(sales, ["customer_id"], "date_time", "date_time", "next",
                               F.trunc("date_time", "month"), following=True)
    length = F.unix_micros(F.coalesce(F.col("next"), end)) - F.unix_micros("date_time")
    return (following.select(F.floor(length / 86_400_000_000).cast("int").alias("days"),
                             F.col("next").isNotNull().alias("finished"))
            .groupBy("days", "finished").agg(F.count("*").alias("waits")))


def time_to_next_purchase(purchases: DataFrame) -> DataFrame:
    """The share of waits that last longer than each number of days (Kaplan and Meier's
    estimate), which counts customers who haven't bought again yet for as long as they were seen."""
    lengths = waits(purchases).groupBy("days").agg(
        F.sum("waits").alias("all"), F.sum(F.when(F.col("finished"), F.col("waits")).otherwise(0))
        .cast("bigint").alias("bought"))
    # One row per length in days, so one task can add them up.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (lengths.withColumn("at_risk", F.sum("all").over(longer)).where("bought > 0")
            .withColumn("still_waiting", F.product(1 - F.col("bought") / F.col("at_risk")).over(shorter))
            .select("days", "at_risk", "bought", "still_waiting"))


_EVENT = ["customer_id", "event_time", "kind", "event_id", "product_id", "detail"]


def _events(rows: DataFrame, time: str, kind: str, event_id: str, detail) -> DataFrame:
    return rows.select("customer_id", F.col(time).alias("event_time"), F.lit(kind).alias("kind"),
                       F.col(event_id).cast("string").alias("event_id"), "product_id",
                       detail.cast("string").alias("detail"))


def customer_timeline(purchases: list[DataFrame], views: list[tuple[DataFrame, str]],
                      interactions: DataFrame) -> DataFrame:
    """Everything each customer did, once, numbered in order of time.

    Rows are ordered as a whole and a customer's first place is taken off, so a customer
    with very many events is spread over tasks.
    """
    parts = [_events(rows, "date_time", "purchase", "transaction_id", F.col("status")) for rows in purchases]
    parts += [_events(rows, time, "view", "view_id", F.lit(None)) for rows, time in views]
    known = interactions.where("customer_id is not null and event_time is not null")
    parts.append(_events(known, "event_time", "interaction", "interaction_id", F.col("interaction_type")))
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    placed = ordered_scan(events.distinct(), _EVENT, position="place")
    first = placed.groupBy("customer_id").agg(F.min("place").alias("first"))
    return placed.join(first, "customer_id").select(
        "customer_id", (F.col("place") - F.col("first") + 1).alias("event_no"), *_EVENT[1:])


# Reference SQL (DuckDB dialect). Active customers are counted exactly.
ROLLING_ACTIVE_CUSTOMERS_SQL = """
WITH seen AS (
  SELECT DISTINCT CAST(timezone('UTC', seen_at) AS DATE) AS day, customer_id FROM (
    SELECT date_time AS seen_at, customer_id FROM purchase_history
    UNION ALL SELECT timestamp, customer_id FROM view_history)),
days AS (SELECT DISTINCT day FROM seen)
SELECT d.day, COUNT(DISTINCT customer_id) FILTER (WHERE s.day = d.day) AS active_1d,
       COUNT(DISTINCT customer_id) FILTER (WHERE s.day > d.day - 7) AS active_7d,
       COUNT(DISTINCT customer_id) AS active_30d
FROM days d JOIN seen s ON s.day <= d.day AND s.day > d.day - 30 GROUP BY d.day
"""

TIME_TO_NEXT_PURCHASE_SQL = """
WITH sales AS (SELECT DISTINCT customer_id, date_time FROM purchase_history WHERE status = 'completed'),
following AS (SELECT *, LEAD(date_time) OVER (PARTITION BY customer_id ORDER BY date_time) AS next
              FROM sales),
waits AS (SELECT next IS NOT NULL AS finished, (epoch_us(COALESCE(next, (SELECT MAX(date_time)
                 FROM purchase_history))) - epoch_us(date_time)) // 86400000000 AS days FROM following),
steps AS (SELECT days, COUNT(*) FILTER (WHERE finished) AS bought,
                 SUM(COUNT(*)) OVER (ORDER BY days DESC) AS at_risk FROM waits GROUP BY days)
SELECT days, at_risk, bought, product(1 - bought / at_risk) OVER (ORDER BY days) AS still_waiting
FROM steps WHERE bought > 0
"""


def _customer_timeline_sql() -> str:
    from shopstream.operators.parse import parsed_records_sql
    from shopstream.schemas import INTERACTIONS, PRODUCT_VIEWS, PURCHASES
    return ("WITH" + parsed_records_sql("purchase_messages", PURCHASES, "bought") + ","
            + parsed_records_sql("view_messages", PRODUCT_VIEWS, "viewed") + ","
            + parsed_records_sql("feed_messages", INTERACTIONS, "acted") + """,
events AS (
  SELECT customer_id, timezone('UTC', date_time) AS event_time, 'purchase' AS kind,
         CAST(transaction_id AS VARCHAR) AS event_id, product_id, status AS detail FROM purchase_history
  UNION SELECT customer_id, date_time, 'purchase', CAST(transaction_id AS VARCHAR), product_id, status
        FROM bought WHERE reason IS NULL
  UNION SELECT customer_id, timezone('UTC', timestamp), 'view', CAST(view_id AS VARCHAR), product_id, NULL
        FROM view_history
  UNION SELECT customer_id, event_time, 'view', CAST(view_id AS VARCHAR), product_id, NULL
        FROM viewed WHERE reason IS NULL
  UNION SELECT customer_id, event_time, 'interaction', interaction_id, product_id, interaction_type
        FROM acted WHERE reason IS NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL)
SELECT customer_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY event_time, kind,
       event_id NULLS FIRST, product_id NULLS FIRST, detail NULLS FIRST) AS event_no,
       event_time, kind, event_id, product_id, detail
FROM events
""")


CUSTOMER_TIMELINE_SQL = _customer_timeline_sql()
