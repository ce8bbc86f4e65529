"""The shop's live flow: publish enriched events, ingest them, keep a daily dashboard.

Five streams, each with its own checkpoint: two enrich bare purchases and views and publish
them to their topics, two ingest those topics into the store, and one restates the
dashboard. They can run side by side or one after another, each from where it stopped.

The dashboard isn't computed from the store, which can be large and of any format. Each
ingest batch leaves a summary per day, category and customer; the last stream reads which
days have new summaries and restates those days from all summaries they have. As every
batch replaces only what it wrote itself, neither the cut into batches nor a restart
changes a result. Kafka itself may hold a message twice after a failed publishing batch; each copy then counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import line_revenue, revenue_total
from shopstream.operators.ordering import assign_ids
from shopstream.plans import feeds
from shopstream.schemas import BARE_PURCHASES, BARE_VIEWS, PRODUCT_VIEWS, PURCHASES
from shopstream.sources.stores import batch_writer, checkpoint_tag, write_batch
from shopstream.sources.topics import TopicStore, publish_topic, read_topic
from shopstream.streaming.ingest import ledger_of, run_ingest
from shopstream.streaming.offsets import OffsetLedger

_SUMMARY = ("day date, category string, customer_id bigint, views bigint, sales bigint, "
            "units bigint, revenue decimal(22,2), query_id string, batch_id bigint")
DAILY_COLUMNS = ["day", "category", "views", "viewers", "sales", "units", "revenue"]


@dataclass(frozen=True)
class LiveShop:
    """Where the live flow reads and writes.

    ``feed`` holds the bare events. ``topics`` gives the store of each published topic (one
    Kafka cluster, or a folder each). Collections are written to ``store`` in format ``fmt``.
    ``work`` is a shared folder for checkpoints and summaries. ``dimensions()`` returns the
    customer and product documents, read anew for every batch, and published views are
    numbered from ``last_view_id`` on.
    """

    feed: TopicStore
    topics: dict[str, TopicStore]
    store: str
    work: str
    dimensions: Callable[[], tuple[DataFrame, DataFrame]]
    last_view_id: int = 0
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    max_per_trigger: int | None = None

    def collection(self, name: str) -> str:
        """The path of a collection in a folder, its plain name for a connector."""
        return f"{self.store}/{name}" if self.fmt == "parquet" else name


def _publishing(shop: LiveShop, topic: str, checkpoint: str, enrich) -> Callable:
    """A ``foreachBatch`` function that publishes the new records of a batch. ``enrich(batch,
    published)`` gets the number of records published before.

    In the file stand-in, messages get the next offsets of one partition, in an order
    that a repeated batch keeps.
    """
    seen, sent = ledger_of(checkpoint), OffsetLedger(f"{checkpoint}_published")
    sink = shop.topics[topic]
    write = batch_writer(sink.path, tag=checkpoint_tag(checkpoint)) if sink.format == "files" else None

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = seen.unseen(batch, batch_id).persist()
        start = sent.next_offset(batch.sparkSession, batch_id)
        rows = assign_ids(enrich(new, start).select("topic", "value", *feeds.LOCATION),
                          "offset", feeds.LOCATION, start - 1)
        messages = rows.select("topic", F.lit(0).alias("partition"), "offset",
                               F.current_timestamp().alias("timestamp"), "value").persist()
        if write is None:
            publish_topic(messages, sink)
        else:
            write(messages, batch_id)
        sent.note(messages.select("partition", "offset"), batch_id)
        seen.note(new.select("partition", "offset"), batch_id)
        messages.unpersist()
        new.unpersist()

    return publish


def _publish_stream(spark: SparkSession, shop: LiveShop, source: str, topic: str, enrich):
    checkpoint = f"{shop.work}/publish_{topic}"
    raw = read_topic(spark, shop.feed, source, starting="earliest",
                     max_per_trigger=shop.max_per_trigger)
    return (raw.writeStream.foreachBatch(_publishing(shop, topic, checkpoint, enrich))
            .option("checkpointLocation", checkpoint).trigger(**shop.trigger).start())


def publish_purchases(spark: SparkSession, shop: LiveShop):
    """Enrich bare purchases and publish them to topic ``transactions``."""
    def enrich(batch: DataFrame, published: int) -> DataFrame:
        return feeds.enriched_purchases(batch, shop.dimensions()[1])

    return _publish_stream(spark, shop, BARE_PURCHASES.topic, PURCHASES.topic, enrich)


def publish_views(spark: SparkSession, shop: LiveShop):
    """Number and enrich bare views and publish them to topic ``product_views``."""
    def enrich(batch: DataFrame, published: int) -> DataFrame:
        return feeds.enriched_views(batch, *shop.dimensions(), shop.last_view_id + published)

    return _publish_stream(spark, shop, BARE_VIEWS.topic, PRODUCT_VIEWS.topic, enrich)


def summarise(rows: DataFrame) -> DataFrame:
    """Stored purchases or views per UTC day, category and customer."""
    none = F.lit(0).cast("bigint")
    if "view_id" in rows.columns:
        return (rows.groupBy(F.to_date("event_time").alias("day"), "category", "customer_id")
                .agg(F.count("*").alias("views"), none.alias("sales"), none.alias("units"),
                     F.lit(0).cast("decimal(22,2)").alias("revenue")))
    sold = F.col("status") == "completed"
    return (rows.groupBy(F.to_date("date_time").alias("day"), "category", "customer_id")
            .agg(none.alias("views"), F.count_if(sold).alias("sales"),
                 F.coalesce(F.sum(F.when(sold, F.col("quantity"))), none).alias("units"),
                 revenue_total(F.when(sold, line_revenue()), zero_if_empty=True).alias("revenue")))


def ingest_topic(spark: SparkSession, shop: LiveShop, topic: str):
    """Ingest a published topic into its collection, with refused records beside it, and
    summarise each batch for the dashboard."""
    checkpoint = f"{shop.work}/ingest_{topic}"
    tag = checkpoint_tag(checkpoint)

    def keep_summary(rows: DataFrame, batch_id: int) -> None:
        summary = (summarise(rows).withColumn("query_id", F.lit(tag))
                   .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        write_batch(summary, f"{shop.work}/summaries", ("day", "query_id", "batch_id"))

    return run_ingest(spark, topic, shop.topics[topic], shop.collection(topic), checkpoint,
                      rejects=shop.collection(f"{topic}_rejects"), trigger=shop.trigger,
                      max_per_trigger=shop.max_per_trigger, fmt=shop.fmt, options=shop.options,
                      on_stored=keep_summary)


def daily_figures(summaries: DataFrame) -> DataFrame:
    """Views, viewers, sales, units and revenue per day and category."""
    viewer = F.when(F.col("views") > 0, F.col("customer_id"))
    return (summaries.groupBy("day", "category")
            .agg(F.sum("views").alias("views"), F.count_distinct(viewer).alias("viewers"),
                 F.sum("sales").alias("sales"), F.sum("units").alias("units"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .select(*DAILY_COLUMNS))


def keep_dashboard(spark: SparkSession, shop: LiveShop):
    """Restate the dashboard for the days that have new summaries."""
    folder = f"{shop.work}/summaries"

    def restate(batch: DataFrame, batch_id: int) -> None:
        # One row per day that changed; only those days' folders are read.
        days = [row["day"] for row in batch.select("day").distinct().collect()]
        if days:
            summaries = (spark.read.schema(_SUMMARY).option("basePath", folder)
                         .parquet(*[f"{folder}/day={day}" for day in days]))
            write_batch(daily_figures(summaries), shop.collection("daily_dashboard"), ("day",),
                        shop.fmt, shop.options)

    changes = (spark.readStream.schema(_SUMMARY).option("ignoreMissingFiles", True)
               .option("maxFilesPerTrigger", 10_000).parquet(folder))
    return (changes.writeStream.foreachBatch(restate).trigger(**shop.trigger)
            .option("checkpointLocation", f"{shop.work}/dashboard").start())


def run_live_shop(spark: SparkSession, shop: LiveShop) -> None:
    """Take everything that has arrived through all five streams."""
    for query in [publish_purchases(spark, shop), publish_views(spark, shop)]:
        query.awaitTermination()
    for query in [ingest_topic(spark, shop, topic) for topic in shop.topics]:
        query.awaitTermination()
    keep_dashboard(spark, shop).awaitTermination()


def _live_shop_to_dashboard_sql() -> str:
    from shopstream.operators.parse import parsed_records_sql
    return ("WITH" + parsed_records_sql("feed_messages", BARE_PURCHASES, "bare") + ","
            + parsed_records_sql("feed_messages", BARE_VIEWS, "seen") + """,
product AS (SELECT * FROM product_catalog
            QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY doc_id) = 1),
events AS (
  SELECT CAST(event_time AS DATE) AS day, category, s.customer_id AS viewer, 1 AS view,
         0 AS sale, 0 AS units, 0 AS revenue
  FROM seen s LEFT JOIN product USING (product_id)
  WHERE parseable AND customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
  UNION ALL
  SELECT CAST(date_time AS DATE), category, NULL, 0, CAST(status = 'completed' AS INTEGER),
         quantity, CAST(price AS DECIMAL(12,2)) * quantity
  FROM bare b JOIN product USING (product_id)
  WHERE reason IS NULL AND customer_id IS NOT NULL AND date_time IS NOT NULL AND name IS NOT NULL)
SELECT day, category, SUM(view) AS views, COUNT(DISTINCT viewer) AS viewers,
       COALESCE(SUM(sale), 0) AS sales, COALESCE(SUM(units * sale), 0) AS units,
       COALESCE(SUM(revenue * sale), 0) AS revenue
FROM events GROUP BY day, category
""")


# Reference SQL (DuckDB dialect) for the dashboard, straight from the bare event feed.
LIVE_SHOP_TO_DASHBOARD_SQL = _live_shop_to_dashboard_sql()
