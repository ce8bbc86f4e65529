"""Data-quality checks over raw feeds, stores and dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import iso_timestamp, json_alone, json_field, json_payload, region_of
from shopstream.operators.dedupe import content_columns


def feed_quality_summary(*message_tables: DataFrame) -> DataFrame:
    """Per topic: records, distinct positions, replays, retries, unparseable
    payloads, events more than an hour older than their broker time, and the
    broker-time span.

    One aggregate per record position carries everything the counts need: the
    number of copies, the parse flags and a SHA-256 digest of the payload, so
    payloads are never shuffled and the message tables are scanned once;
    retries are positions whose digest already occurred at a smaller offset of
    the same partition.
    """
    msgs = reduce(lambda a, b: a.unionByName(b),
                  [m.select("topic", "partition", "offset", "timestamp", "value",
                            F.explode_outer(F.array(json_payload("value"))).alias("_payload"))
                   for m in message_tables])
    fields = F.try_variant_get("_payload", "$[0]", "map<string,variant>")
    parseable = F.coalesce((F.size(fields) > 0) & json_alone("_payload", "value"), F.lit(False))
    event_time = F.coalesce(*(iso_timestamp(json_field("_payload", name))
                              for name in ("date_time", "timestamp")))
    late = parseable & (event_time < F.col("timestamp") - F.expr("INTERVAL 1 HOUR"))
    positions = (msgs.select("topic", "partition", "offset", "timestamp",
                             parseable.alias("_ok"), F.coalesce(late, F.lit(False)).alias("_late"),
                             F.sha2(F.col("value"), 256).alias("_digest"))
                 .groupBy("topic", "partition", "offset", "timestamp")
                 .agg(F.count(F.lit(1)).alias("_copies"), F.first("_ok").alias("_ok"),
                      F.first("_late").alias("_late"), F.first("_digest").alias("_digest")))
    # Positions with a payload, minus distinct (partition, payload) pairs, are the
    # positions repeating a payload seen at a smaller offset of their partition.
    retried = F.count(F.col("_digest")) - F.count_distinct(F.col("partition"), F.col("_digest"))
    return (positions.groupBy("topic")
            .agg(F.sum("_copies").alias("records"), F.count(F.lit(1)).alias("positions"),
                 retried.alias("retried"),
                 F.count_if(~F.col("_ok")).alias("unparseable"),
                 F.count_if(F.col("_late")).alias("late_hour"),
                 F.min("timestamp").alias("min_broker"), F.max("timestamp").alias("max_broker"))
            .select("topic", F.col("records").cast("bigint"), "positions",
                    (F.col("records") - F.col("positions")).cast("bigint").alias("replayed"),
                    F.col("retried").cast("bigint"), "unparseable", "late_hour",
                    "min_broker", "max_broker"))


def orphan_event_keys(purchase_history: DataFrame, view_history: DataFrame,
                      shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored events whose customer or product is missing from the dimensions.

    Each store is scanned once: both keys are checked against the (distinct)
    dimension keys with left joins, and the missing ones are grouped by
    (kind, key).
    """
    customer_ids = shoppers.select(F.col("customer_id").alias("_known_customer")).distinct()
    product_ids = catalog.select(F.col("product_id").alias("_known_product")).distinct()

    def orphans(events, source, ts):
        checked = (events.select("customer_id", "product_id", F.col(ts).alias("_ts"))
                   .join(customer_ids, F.col("customer_id") == F.col("_known_customer"), "left")
                   .join(product_ids, F.col("product_id") == F.col("_known_product"), "left"))
        missing = F.array_compact(F.array(
            F.when(F.col("_known_customer").isNull(),
                   F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("key_id"))),
            F.when(F.col("_known_product").isNull(),
                   F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("key_id")))))
        return (checked.select(F.explode(missing).alias("_m"), "_ts")
                .groupBy("_m.kind", "_m.key_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("_ts").alias("first_seen"),
                     F.max("_ts").alias("last_seen"))
                .select(F.lit(source).alias("source"), "kind", "key_id", "rows", "first_seen",
                        "last_seen"))

    return orphans(purchase_history, "purchase_history", "date_time").unionByName(
        orphans(view_history, "view_history", "timestamp"))


def duplicate_keys(docs: DataFrame, key: str, dimension: str) -> DataFrame:
    """Keys inserted more than once, and whether their documents disagree."""
    content = F.struct(*[F.col(c) for c in content_columns(docs)])
    return (docs.groupBy(key)
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"),
                 (F.count_distinct(content) > 1).alias("conflicting"))
            .where(F.col("documents") > 1)
            .select(F.lit(dimension).alias("dimension"), F.col(key).alias("key_id"),
                    "documents", "first_doc_id", "last_doc_id", "conflicting"))


def duplicate_dimension_keys(shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reused ids of both dimensions, labelled by dimension."""
    return duplicate_keys(shoppers, "customer_id", "shoppers").unionByName(
        duplicate_keys(catalog, "product_id", "product_catalog"))


def restored_batch_duplicates(history: DataFrame) -> DataFrame:
    """Micro-batches (by processing time) stored twice, and their surplus rows."""
    groups = history.groupBy(*content_columns(history)).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.groupBy("processing_time")
            .agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("surplus"),
                 F.max("_n").alias("_largest"))
            .where(F.col("_largest") >= 2)
            .select("processing_time", F.col("rows").cast("bigint"),
                    F.col("surplus").cast("bigint")))


def reused_transaction_ids(history: DataFrame) -> DataFrame:
    """Transaction ids held for two or more different purchases."""
    versions = history.drop("doc_id", "processing_time").distinct()
    return (versions.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("date_time").alias("first_date_time"),
                 F.max("date_time").alias("last_date_time"),
                 F.count_distinct("customer_id").alias("customers"))
            .where(F.col("versions") >= 2))


def region_of_country(history: DataFrame) -> DataFrame:
    """Each stored country text with its region by the shop's rule, and how many
    stored rows carry a different region."""
    computed = region_of("country")
    return (history.groupBy("country")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(~F.col("region").eqNullSafe(computed)).alias("stored_mismatch"))
            .select("country", region_of("country").alias("region"), "rows", "stored_mismatch"))


# Reference SQL (DuckDB dialect), restating each definition over the stored tables.
DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'shoppers' AS dimension, customer_id AS key_id, COUNT(*) AS documents,
       MIN(doc_id) AS first_doc_id, MAX(doc_id) AS last_doc_id,
       COUNT(DISTINCT (name, email, location, age, gender, account_created)) > 1 AS conflicting
FROM shoppers GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'product_catalog', product_id, COUNT(*), MIN(doc_id), MAX(doc_id),
       COUNT(DISTINCT (name, category, price, supplier, rating)) > 1
FROM product_catalog GROUP BY product_id HAVING COUNT(*) > 1
"""

RESTORED_BATCH_DUPLICATES_SQL = """
WITH groups AS (SELECT processing_time, COUNT(*) AS n FROM purchase_history
                GROUP BY ALL_COLUMNS_BUT_DOC_ID)
SELECT processing_time, CAST(SUM(n) AS BIGINT) AS rows, CAST(SUM(n - 1) AS BIGINT) AS surplus
FROM groups GROUP BY processing_time HAVING MAX(n) >= 2
""".replace("ALL_COLUMNS_BUT_DOC_ID",
            "transaction_id, customer_id, product_id, pname, category, price, supplier, quantity, "
            "date_time, status, payment_method, country, region, processing_time")

REUSED_TRANSACTION_IDS_SQL = """
WITH versions AS (SELECT DISTINCT * EXCLUDE (doc_id, processing_time) FROM purchase_history)
SELECT transaction_id, COUNT(*) AS versions, MIN(date_time) AS first_date_time,
       MAX(date_time) AS last_date_time, COUNT(DISTINCT customer_id) AS customers
FROM versions GROUP BY transaction_id HAVING COUNT(*) >= 2
"""

REGION_OF_COUNTRY_SQL = """
WITH mapped AS (SELECT country, region AS stored,
                       CASE WHEN country IN ('India', 'Russia', 'China') THEN 'Asia'
                            WHEN country IN ('Germany', 'France', 'England') THEN 'Europe'
                            WHEN country IN ('USA', 'Mexico', 'Canada') THEN 'North_America'
                            ELSE '' END AS region FROM purchase_history)
SELECT country, ANY_VALUE(region) AS region, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE stored IS DISTINCT FROM region) AS stored_mismatch
FROM mapped GROUP BY country
"""

ORPHAN_EVENT_KEYS_SQL = """
SELECT 'purchase_history' AS source, 'customer' AS kind, customer_id AS key_id, COUNT(*) AS rows,
       MIN(date_time) AS first_seen, MAX(date_time) AS last_seen
FROM purchase_history WHERE customer_id NOT IN (SELECT customer_id FROM shoppers) GROUP BY 3
UNION ALL
SELECT 'purchase_history', 'product', product_id, COUNT(*), MIN(date_time), MAX(date_time)
FROM purchase_history WHERE product_id NOT IN (SELECT product_id FROM product_catalog) GROUP BY 3
UNION ALL
SELECT 'view_history', 'customer', customer_id, COUNT(*), MIN(timestamp), MAX(timestamp)
FROM view_history WHERE customer_id NOT IN (SELECT customer_id FROM shoppers) GROUP BY 3
UNION ALL
SELECT 'view_history', 'product', product_id, COUNT(*), MIN(timestamp), MAX(timestamp)
FROM view_history WHERE product_id NOT IN (SELECT product_id FROM product_catalog) GROUP BY 3
"""


def _feed_quality_sql() -> str:
    from shopstream.operators.parse import _SQL_TYPERS
    when = _SQL_TYPERS["time"]
    return """
WITH msgs AS (
  SELECT topic, partition, "offset", timestamp, value FROM purchase_messages
  UNION ALL SELECT topic, partition, "offset", timestamp, value FROM view_messages
  UNION ALL SELECT topic, partition, "offset", timestamp, value FROM feed_messages),
totals AS (SELECT topic, COUNT(*) AS records, MIN(timestamp) AS min_broker,
                  MAX(timestamp) AS max_broker FROM msgs GROUP BY topic),
positions AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM msgs),
flagged AS (
  SELECT *, TRY(decode(value)) AS raw FROM positions),
objects AS (
  SELECT *, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS j
  FROM flagged),
checked AS (
  SELECT *, COALESCE(len(json_keys(j)) > 0, FALSE) AS ok FROM objects),
timed AS (
  SELECT *, COALESCE(""" + when.format(w="json_extract_string(j, '$.date_time')") + """,
                     """ + when.format(w="json_extract_string(j, '$.timestamp')") + """)
            AS event_time FROM checked),
per_topic AS (
  SELECT topic, COUNT(*) AS positions, COUNT(*) FILTER (WHERE NOT ok) AS unparseable,
         COUNT(*) FILTER (WHERE ok AND timezone('UTC', event_time)
                                        < timestamp - INTERVAL 1 HOUR) AS late_hour
  FROM timed GROUP BY topic),
retries AS (
  SELECT topic, CAST(SUM(n - 1) AS BIGINT) AS retried
  FROM (SELECT topic, partition, value, COUNT(*) AS n FROM positions
        WHERE value IS NOT NULL GROUP BY ALL) GROUP BY topic)
SELECT t.topic, records, positions, records - positions AS replayed,
       COALESCE(retried, 0) AS retried, unparseable, late_hour, min_broker, max_broker
FROM totals t JOIN per_topic USING (topic) LEFT JOIN retries USING (topic)
"""


# Reference SQL (DuckDB dialect) for the per-topic quality counts.
FEED_QUALITY_SUMMARY_SQL = _feed_quality_sql()
