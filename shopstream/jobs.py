"""Runnable jobs: each reads one data set's collections from a folder,
runs one plan and returns its result as a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet file per collection (``shoppers``, ``product_catalog``,
``purchase_messages``, ``view_messages``, ``feed_messages``,
``purchase_history``, ``view_history``). Jobs whose result is a table for
others to read (a KPI table, a conformed dimension, a store) write it under
the session's checkpoint folder and return it read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from shopstream.functions import stamp_processing_time
from shopstream.operators import dimensions
from shopstream.operators.dedupe import compact
from shopstream.operators.enrich import enrich_product_views
from shopstream.operators.ordering import assign_ids, high_water_mark, latest_records
from shopstream.operators.parse import (parse_records, refused_purchases, reject_reason,
                                        rejected_records)
from shopstream.plans import (activity, audit, behaviour, customers, feeds, influence, journeys, maintenance,
                              models, prices, products, quality, recommend, repairs, sales)
from shopstream.schemas import (PRODUCT_VIEWS, PURCHASE_STORE_COLUMNS, PURCHASES,
                                VIEW_STORE_COLUMNS)
from shopstream.session import lasting_dir, new_work_dir
from shopstream.sources import arranged
from shopstream.sources.stores import (read_store, replace_table_contents, run_database,
                                       save_table)
from shopstream.sources.tables import ShopTables
from shopstream.sources.topics import TopicStore, publish_topic, read_topic
from shopstream.streaming import ingest, live, shop

REJECT_COLUMNS = ["source_partition", "source_offset", "broker_time", "reason", "raw"]


def _tables(spark: SparkSession, tables_dir: str) -> ShopTables:
    return ShopTables(spark, tables_dir)


# Sales trends and breakdowns.

def monthly_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales, units and revenue per month and region, written as a KPI table."""
    t = _tables(spark, tables_dir)
    kpi = sales.monthly_sales_by_region(t.purchases)
    return save_table(kpi, new_work_dir(spark, "monthly_sales_by_region"))


def sales_breakdown_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, cancellation rate and completed revenue with subtotals over
    region, category and payment method."""
    return sales.sales_breakdown(_tables(spark, tables_dir).purchases)


def category_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month completed revenue growth per product category."""
    return sales.category_monthly_growth(_tables(spark, tables_dir).purchases)


def country_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per country text as sent, dense-ranked."""
    return sales.country_sales_ranking(_tables(spark, tables_dir).purchases)


def daily_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily completed revenue over the whole span with a trailing seven-day mean."""
    return sales.daily_revenue_trend(_tables(spark, tables_dir).purchases)


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales and revenue by ISO weekday and hour of day."""
    return sales.hourly_sales_profile(_tables(spark, tables_dir).purchases)


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment method's share of a month's completed sales."""
    return sales.payment_method_mix(_tables(spark, tables_dir).purchases)


def supplier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: transactions, completions, cancellations, revenue and products sold."""
    return sales.supplier_performance(_tables(spark, tables_dir).purchases)


def top_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five customers with the highest completed revenue in each country."""
    return sales.top_customers_per_country(_tables(spark, tables_dir).purchases)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: first and last sale, sales, revenue and average order value."""
    return sales.customer_lifetime_value(_tables(spark, tables_dir).purchases)


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every buyer."""
    return sales.rfm_scores(_tables(spark, tables_dir).purchases)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention of buyer cohorts by month of first sale."""
    return sales.cohort_retention(_tables(spark, tables_dir).purchases)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of buyers who had bought in an earlier month."""
    return sales.repeat_purchase_rate(_tables(spark, tables_dir).purchases)


def demographic_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers, sales and revenue by customer age band and gender."""
    t = _tables(spark, tables_dir)
    return sales.demographic_sales(t.purchases, t.customers)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order value per category."""
    return sales.order_value_quantiles(_tables(spark, tables_dir).purchases)


# Customers.

def customer_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: sales, revenue, last sale, views, distinct products viewed
    and mean view duration."""
    t = _tables(spark, tables_dir)
    return customers.customer_behavior(t.customers, t.purchases, t.views)


def inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered customers with no stored purchase and no stored view."""
    t = _tables(spark, tables_dir)
    return customers.inactive_customers(t.customers, t.purchase_history, t.view_history)


def monthly_new_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New accounts per creation month with the running total."""
    return customers.monthly_new_shoppers(_tables(spark, tables_dir).customers)


def derive_shopper_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper document's address by the shop's e-mail rule, next to the stored one."""
    return customers.derive_shopper_emails(_tables(spark, tables_dir).shoppers)


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from each customer's first product view to their first completed purchase."""
    t = _tables(spark, tables_dir)
    return customers.time_to_first_purchase(t.view_history, t.purchase_history)


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means behaviour segments over recency, frequency, monetary value and views."""
    t = _tables(spark, tables_dir)
    return models.customer_segments(models.customer_features(t.customers, t.purchases, t.views))


# Products.

def product_popularity_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products per category with views, revenue, rating and sales per view."""
    t = _tables(spark, tables_dir)
    return products.product_popularity(t.products, t.purchases, t.views, k=10)


def catalog_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog overview per category: products, suppliers, price range and means."""
    return products.catalog_category_stats(_tables(spark, tables_dir).products)


def rating_sales_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of product rating with units sold, per category."""
    t = _tables(spark, tables_dir)
    return products.rating_sales_correlation(t.products, t.purchases)


def product_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the share of viewing customers who also completed a purchase of it."""
    t = _tables(spark, tables_dir)
    return products.product_conversion_rate(t.views, t.purchases)


def view_duration_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View count, mean and lower-median view duration per category."""
    return products.view_duration_by_category(_tables(spark, tables_dir).views)


def price_drift_vs_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, purchase messages whose price differs from the catalog price."""
    t = _tables(spark, tables_dir)
    return products.price_drift(t.live_purchases, t.products)


def co_viewed_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs viewed by one customer on one day, in at least two such baskets."""
    return products.co_viewed_pairs(_tables(spark, tables_dir).views)


def bought_together_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules over daily purchase baskets, with support and confidence."""
    return products.bought_together(_tables(spark, tables_dir).purchases)


def trending_products_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed products in each one-hour window sliding every fifteen minutes."""
    return products.trending_products(_tables(spark, tables_dir).live_views)


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least one percent of all live views."""
    return products.heavy_hitters(_tables(spark, tables_dir).live_views)


def approx_distinct_viewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and estimated distinct viewers per product."""
    return products.distinct_viewers(_tables(spark, tables_dir).view_history)


def stratified_view_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of stored views in every category."""
    return products.stratified_sample(_tables(spark, tables_dir).view_history)


def cancellation_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation probability of open purchases from a model trained on settled ones."""
    t = _tables(spark, tables_dir)
    feats = models.purchase_features(t.purchases, t.customers, t.products)
    return models.open_purchase_scores(feats)


def category_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed units per category for the next four weeks."""
    return models.demand_forecast(_tables(spark, tables_dir).purchases)


# Behaviour over time.

def view_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browsing sessions: a customer's views less than 30 minutes apart."""
    return behaviour.view_sessions(_tables(spark, tables_dir).views)


def browse_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views not followed by a completed purchase of the product within 24 hours."""
    t = _tables(spark, tables_dir)
    return behaviour.browse_abandonment(t.views, t.purchases)


def view_to_purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase's latest view of the product by the same customer within the hour before."""
    t = _tables(spark, tables_dir)
    return behaviour.view_to_purchase_attribution(t.live_purchases, t.live_views)


# Data quality and store checks.

def feed_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, replays, retries, unparseable payloads and late arrivals."""
    t = _tables(spark, tables_dir)
    return quality.feed_quality_summary(t.purchase_messages, t.view_messages, t.feed_messages)


def orphan_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events whose customer or product is missing from the dimensions."""
    t = _tables(spark, tables_dir)
    return quality.orphan_event_keys(t.purchase_history, t.view_history, t.shoppers,
                                     t.product_catalog)


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension ids inserted more than once, and whether their documents disagree."""
    t = _tables(spark, tables_dir)
    return quality.duplicate_dimension_keys(t.shoppers, t.product_catalog)


def restored_batch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-batches stored twice in the purchase store, with their surplus rows."""
    return quality.restored_batch_duplicates(_tables(spark, tables_dir).purchase_history)


def reused_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids stored for more than one different purchase."""
    return quality.reused_transaction_ids(_tables(spark, tables_dir).purchase_history)


def region_of_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored country text with its sales region and stored-region mismatches."""
    return quality.region_of_country(_tables(spark, tables_dir).purchase_history)


# Dimensions, keys and ids.

def conform_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension, written as a table."""
    dim = dimensions.conform_shoppers(_tables(spark, tables_dir).shoppers)
    return save_table(dim, new_work_dir(spark, "conform_shoppers"))


def conform_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension, written as a table."""
    dim = dimensions.conform_product_catalog(_tables(spark, tables_dir).product_catalog)
    return save_table(dim, new_work_dir(spark, "conform_product_catalog"))


def product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct product ids a producer may draw from."""
    return dimensions.project_keys(_tables(spark, tables_dir).product_catalog, "product_id")


PRODUCT_LOOKUP_ID = 7


def product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog document of one product id, as a producer's lookup returns them."""
    return dimensions.lookup(_tables(spark, tables_dir).product_catalog, "product_id",
                             PRODUCT_LOOKUP_ID,
                             ["doc_id", "product_id", "name", "category", "price", "supplier"])


def resume_purchase_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and last transaction id of the purchase store."""
    return high_water_mark(_tables(spark, tables_dir).purchase_history, "transaction_id")


def resume_view_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and last view id of the view store."""
    return high_water_mark(_tables(spark, tables_dir).view_history, "view_id")


def latest_purchases(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` stored purchases with the greatest ids, numbered from 1."""
    top = latest_records(_tables(spark, tables_dir).purchase_history, "transaction_id", n,
                         tie_break="doc_id")
    # At most n rows remain, so numbering them in one window is cheap.
    order = F.row_number().over(
        Window.orderBy(F.col("transaction_id").desc(), F.col("doc_id").desc()))
    return top.select(order.cast("int").alias("position"), "doc_id", "transaction_id",
                      "customer_id", "product_id", "date_time", "status")


def assign_purchase_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New purchases renumbered after the store's high-water mark, in arrival order."""
    t = _tables(spark, tables_dir)
    mark = high_water_mark(t.purchase_history, "transaction_id").select("last_id").scalar()
    rows = t.purchase_arrivals.select(
        "transaction_id", "broker_time", "source_partition", "source_offset")
    numbered = assign_ids(rows, "new_id", live.ARRIVAL_ORDER, mark, distinct=True)
    return numbered.select("source_partition", "source_offset",
                           F.col("transaction_id").alias("sent_id"), "new_id")


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products that each registered customer is likely to buy next, written as a table."""
    t = _tables(spark, tables_dir)
    return recommend.recommend_products(
        t.shoppers.select("customer_id").distinct(),
        dimensions.project_keys(t.product_catalog, "product_id").where("product_id is not null"),
        t.purchases, t.views, new_work_dir(spark, "recommend_products"))


# Side feeds and publishing.

def parse_user_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user-interaction feed typed into rows, review text kept only on reviews."""
    return feeds.parse_user_interactions(_tables(spark, tables_dir).feed_messages)


def parse_system_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The system-log feed typed into rows."""
    return feeds.parse_system_logs(_tables(spark, tables_dir).feed_messages)


def interaction_summary_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: wish-list additions, reviews, ratings and mean rating."""
    return feeds.interaction_summary(_tables(spark, tables_dir).feed_messages)


def error_log_rate_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines per level and the error share per hour."""
    logs = feeds.parse_system_logs(_tables(spark, tables_dir).feed_messages)
    return feeds.error_rate_per_hour(logs)


def error_spike_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose error count exceeds the mean by three standard deviations."""
    logs = feeds.parse_system_logs(_tables(spark, tables_dir).feed_messages)
    return feeds.error_spike_hours(logs)


def traceback_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracebacks in the system log grouped by their final exception line."""
    return feeds.traceback_signatures(
        feeds.parse_system_logs(_tables(spark, tables_dir).feed_messages))


def funnel_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers who viewed, wish-listed and bought, per category."""
    t = _tables(spark, tables_dir)
    return feeds.funnel_by_category(t.feed_messages, t.products)


def _publish(spark: SparkSession, rows: DataFrame, label: str, topic: str | None) -> DataFrame:
    work = new_work_dir(spark, label)
    published = save_table(rows, f"{work}/rows")
    publish_topic(published, TopicStore(path=f"{work}/topics"), topic)
    return published


def publish_enriched_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched purchases, published to topic transactions (file stand-in)."""
    t = _tables(spark, tables_dir)
    return _publish(spark, feeds.enriched_purchases(t.feed_messages, t.product_catalog),
                    "publish_enriched_purchases", PURCHASES.topic)


def publish_enriched_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered, enriched views, published to topic product_views (file stand-in)."""
    t = _tables(spark, tables_dir)
    mark = high_water_mark(t.view_history, "view_id").select("last_id").scalar()
    rows = feeds.enriched_views(t.feed_messages, t.shoppers, t.product_catalog, mark)
    return _publish(spark, rows, "publish_enriched_views", PRODUCT_VIEWS.topic)


def monthly_sales_through_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly completed sales after publishing purchases as JSON and parsing them back."""
    return feeds.monthly_sales_through_wire(publish_enriched_purchases(spark, tables_dir))


def route_side_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side-feed records re-encoded and published, each to the topic of its kind."""
    rows = feeds.route_side_topics(_tables(spark, tables_dir).feed_messages)
    return _publish(spark, rows, "route_side_topics", None)


# Maintenance.

def _store_table(spark: SparkSession, db: str, name: str, rows: DataFrame) -> str:
    table = f"{db}.{name}"
    rows.write.saveAsTable(table)
    return table


def compact_purchase_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the purchase store into this run's catalog and compact it in place."""
    t = _tables(spark, tables_dir)
    return _compact_in_place(spark, "compact_purchase_store", t.purchase_history)


def compact_view_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the view store into this run's catalog and compact it in place."""
    t = _tables(spark, tables_dir)
    return _compact_in_place(spark, "compact_view_store", t.view_history)


def _compact_in_place(spark: SparkSession, label: str, history: DataFrame) -> DataFrame:
    db = run_database(spark, label)
    table = _store_table(spark, db, "store", history)
    staging = new_work_dir(spark, f"{label}_staging")
    return replace_table_contents(spark, table, compact(spark.table(table)), staging)


def merge_purchases_into_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill valid purchase messages into the purchase history, written as a table."""
    t = _tables(spark, tables_dir)
    merged = maintenance.merge_purchases(t.purchase_history, t.live_purchases)
    stored = save_table(merged, new_work_dir(spark, "merge_purchases_into_history"))
    return stored.select(*PURCHASES.columns, "from_messages")


def repair_lost_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the purchase store with its lost prices restored; return each row's price."""
    t = _tables(spark, tables_dir)
    repaired = repairs.repair_prices(t.purchase_history, t.view_history, t.product_catalog)
    stored = save_table(repaired, new_work_dir(spark, "repair_lost_prices"))
    return stored.select("doc_id", "product_id", "price", "price_source")


def replay_rejected_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name refused purchases that lack only the product name and publish them again, each
    once however often the job runs; the others stay in a quarantine table."""
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "replay_rejected_purchases")
    refused = save_table(refused_purchases(t.purchase_messages), f"{work}/refused")
    judged = save_table(repairs.name_refused(refused, t.product_catalog), f"{work}/judged")
    lasting = lasting_dir(spark, "replayed_purchases", t.folder)
    repairs.publish_once(judged.where("republished"), TopicStore(path=f"{lasting}/topics"),
                         PURCHASES.topic, f"{lasting}/published")
    save_table(refused.join(judged.where("republished"), repairs.POSITION, "left_anti"),
               f"{work}/quarantine")
    return judged


def restate_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly arrived purchases into the history, written as a table, and restate
    daily sales for the days they touch."""
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "restate_daily_sales")
    merged = save_table(maintenance.merge_purchases(t.purchase_history, t.live_purchases),
                        f"{work}/store")
    before = maintenance.merge_purchases(t.purchase_history, t.live_purchases.limit(0))
    return save_table(repairs.restated_days(before, merged), f"{work}/daily_sales")


# Streams. Each job runs the stream to completion (availableNow) in a fresh
# work folder under the checkpoint root and returns what it stored.

def _ingest(spark: SparkSession, t: ShopTables, feed: str) -> dict:
    work = new_work_dir(spark, f"ingest_{feed}")
    paths = {"store": f"{work}/store", "rejects": f"{work}/rejects",
             "checkpoint": f"{work}/checkpoint", "work": work}
    source_table = "purchase_messages" if feed == "transactions" else "view_messages"
    query = ingest.run_ingest(spark, feed, TopicStore(path=t.path(source_table)), paths["store"],
                              paths["checkpoint"], rejects=paths["rejects"])
    query.awaitTermination()
    return paths


def live_shop_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole live flow over the bare event feed, in fresh topics and a fresh store,
    and return its dashboard: sales and views per day and category."""
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "live_shop")
    last = high_water_mark(t.view_history, "view_id").first()["last_id"]
    flow = shop.LiveShop(
        feed=TopicStore(path=t.path("feed_messages")),
        topics={topic: TopicStore(path=f"{work}/topics/{topic}") for topic in ingest.FEEDS},
        store=f"{work}/store", work=f"{work}/streams", last_view_id=last,
        dimensions=lambda: (t.shoppers, t.product_catalog))
    shop.run_live_shop(spark, flow)
    return spark.read.parquet(flow.collection("daily_dashboard")).select(*shop.DAILY_COLUMNS)


def _read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], like.schema)


def ingest_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream topic transactions into a purchase store and return the store."""
    paths = _ingest(spark, _tables(spark, tables_dir), "transactions")
    return read_store(spark, paths["store"], PURCHASE_STORE_COLUMNS)


def ingest_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream topic product_views into a view store and return the store."""
    paths = _ingest(spark, _tables(spark, tables_dir), "product_views")
    return read_store(spark, paths["store"], VIEW_STORE_COLUMNS)


def purchase_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the purchase ingest and return its rejects table."""
    t = _tables(spark, tables_dir)
    paths = _ingest(spark, t, "transactions")
    like = rejected_records(t.purchase_messages, PURCHASES)
    return _read_or_empty(spark, paths["rejects"], like).select(*REJECT_COLUMNS)


def view_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the view ingest and return its rejects table."""
    t = _tables(spark, tables_dir)
    paths = _ingest(spark, t, "product_views")
    like = rejected_records(t.view_messages, PRODUCT_VIEWS)
    return _read_or_empty(spark, paths["rejects"], like).select(*REJECT_COLUMNS)


def _store_stream(spark: SparkSession, store: str) -> DataFrame:
    """The rows of an ingest store, read as a stream."""
    return spark.readStream.schema(spark.read.parquet(store).schema).parquet(store)


def live_region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per region and status over the purchase stream, restated each batch."""
    paths = _ingest(spark, _tables(spark, tables_dir), "transactions")
    table, checkpoint = f"{paths['work']}/region_totals", f"{paths['work']}/totals_checkpoint"
    live.start_running_totals(_store_stream(spark, paths["store"]), table, checkpoint) \
        .awaitTermination()
    return live.latest_restatement(spark, table)


def dedupe_purchase_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction id's first arrival from the purchase stream."""
    paths = _ingest(spark, _tables(spark, tables_dir), "transactions")
    table, checkpoint = f"{paths['work']}/deduped", f"{paths['work']}/dedupe_checkpoint"
    live.start_dedupe(_store_stream(spark, paths["store"]), table, checkpoint).awaitTermination()
    return spark.read.parquet(table).select(
        "transaction_id", "customer_id", "product_id", "price", "quantity", "date_time", "status",
        "source_partition", "source_offset")


def approx_live_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers and views per hour on the view stream."""
    paths = _ingest(spark, _tables(spark, tables_dir), "product_views")
    table, checkpoint = f"{paths['work']}/active", f"{paths['work']}/active_checkpoint"
    live.start_active_customers(_store_stream(spark, paths["store"]), table, checkpoint) \
        .awaitTermination()
    return live.latest_windows(spark, table, ["window_start"])


def processing_time_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per window of arrival time, watermarked on arrival time."""
    paths = _ingest(spark, _tables(spark, tables_dir), "product_views")
    table, checkpoint = f"{paths['work']}/arrivals", f"{paths['work']}/arrivals_checkpoint"
    live.start_processing_time_counts(_store_stream(spark, paths["store"]), table, checkpoint) \
        .awaitTermination()
    return live.latest_windows(spark, table, ["window_start", "window_end"])


def refresh_dimension_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest views while enriching each micro-batch from freshly read dimensions."""
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "refresh_dimension_enrichment")
    raw = read_topic(spark, TopicStore(path=t.path("view_messages")), PRODUCT_VIEWS.topic,
                     starting="earliest")

    def enrich(batch, shoppers, catalog):
        parsed = parse_records(batch, PRODUCT_VIEWS) \
            .withColumn("reason", reject_reason(PRODUCT_VIEWS))
        valid = parsed.where(F.col("reason").isNull()).select(
            "view_id", "customer_id", "product_id", "event_time", "view_duration",
            "source_partition", "source_offset")
        return enrich_product_views(valid, shoppers, catalog)

    def load_dims():
        fresh = ShopTables(spark, tables_dir)
        return fresh.shoppers, fresh.product_catalog

    ingest.enrich_stream(raw, enrich, load_dims, f"{work}/store", f"{work}/checkpoint") \
        .awaitTermination()
    return spark.read.parquet(f"{work}/store").drop("query_id")


# Live KPIs: the stored stream, read as a stream, with per-record lateness.

def _live_kpis(spark: SparkSession, tables_dir: str, feed: str, ts: str, partials: dict,
               finals: dict, keep=None) -> DataFrame:
    paths = _ingest(spark, _tables(spark, tables_dir), feed)
    work = paths["work"]
    live.start_exact_live_kpis(_store_stream(spark, paths["store"]), ts, partials,
                               f"{work}/kpis", f"{work}/kpi_state", f"{work}/kpi_checkpoint",
                               keep=keep).awaitTermination()
    return live.finished_windows(spark, f"{work}/kpis", finals)


def live_sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales per hour and category from the purchase stream, late events dropped."""
    return _live_kpis(spark, tables_dir, "transactions", "date_time", live.SALES_PARTIALS,
                      live.SALES_FINALS, keep=F.col("status") == "completed")


def live_view_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and mean view duration per hour and category from the view stream."""
    return _live_kpis(spark, tables_dir, "product_views", "event_time", live.VIEW_PARTIALS,
                      live.VIEW_FINALS)


def late_purchase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases too late for the live KPIs, written to their own table."""
    late = live.late_events(_tables(spark, tables_dir).purchase_arrivals, "date_time",
                            copies=True)
    report = late.select("source_partition", "source_offset", "transaction_id", "date_time",
                         "broker_time", "lateness_seconds")
    return save_table(report, new_work_dir(spark, "late_purchase_report"))


# Histories and audits over stored and live events.

def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's prices over time, from the prices that stored and live events carried."""
    t = _tables(spark, tables_dir)
    return prices.price_history(prices.observations(
        (t.purchase_history, "date_time"), (t.view_history, "timestamp"),
        (t.live_purchases, "date_time"), (t.live_views, "event_time")))


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many customers were active per day, week and month, from daily sketches that
    are written as a table."""
    t = _tables(spark, tables_dir)
    sketches = save_table(activity.daily_sketches((t.purchase_history, "date_time"),
                                                  (t.view_history, "timestamp")),
                          new_work_dir(spark, "daily_customers"))
    return activity.rolling_active(sketches)


def time_to_next_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long customers wait until they buy again."""
    return activity.time_to_next_purchase(_tables(spark, tables_dir).purchase_history)


def paths_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series of product views that often lead customers to a purchase."""
    t = _tables(spark, tables_dir)
    return journeys.paths_to_purchase(t.view_history, t.purchase_history)


def customer_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's stored and live events and interactions in order, written as a table."""
    t = _tables(spark, tables_dir)
    timeline = activity.customer_timeline(
        [t.purchase_history, t.live_purchases],
        [(t.view_history, "timestamp"), (t.live_views, "event_time")],
        feeds.parse_user_interactions(t.feed_messages))
    return save_table(timeline, new_work_dir(spark, "customer_timeline"))


def product_browsing_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by how much browsing leads to them."""
    views = _tables(spark, tables_dir).views
    return influence.influence(views.select("product_id").distinct(), influence.browsing_links(views))


def lost_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that producers gave out but that neither store holds, as runs with their cause."""
    t = _tables(spark, tables_dir)
    feeds_read = [(PURCHASES, "transaction_id", t.purchase_history, t.purchase_messages),
                  (PRODUCT_VIEWS, "view_id", t.view_history, t.view_messages)]
    events = []
    for feed, key, history, messages in feeds_read:
        ids = [F.lit(feed.topic).alias("feed"), F.col(key).alias("id")]
        parsed = parse_records(messages.where(F.col("topic") == feed.topic), feed)
        events += [history.select(*ids, F.lit(False).alias("refused")),
                   parsed.select(*ids, reject_reason(feed).isNotNull().alias("refused"))]
    return audit.missing_ids(reduce(DataFrame.unionByName, events))


def arrange_stores_by_event_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrange both event stores by event day, take up newly ingested rows, and report each
    day's rows before and after."""
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "arranged")
    reports = []
    for feed, history, live_rows, time in (
            (PURCHASES, t.purchase_history, t.live_purchases, "date_time"),
            (PRODUCT_VIEWS, t.view_history.withColumnRenamed("timestamp", "event_time"), t.live_views,
             "event_time")):
        path = f"{work}/{feed.topic}"
        arranged.create(history, path, time)
        before = save_table(arranged.rows_per_day(spark, path), f"{work}/{feed.topic}_before") \
            .withColumnRenamed("rows", "rows_before")
        fresh = stamp_processing_time(live_rows.withColumn("price", F.col("price").cast("double")))
        added = arranged.take_up(spark, path, fresh, time)
        none = F.lit(0).cast("bigint")
        reports.append(save_table(before.join(added, "day", "full").select(
            F.lit(feed.topic).alias("feed"), "day", F.coalesce("rows_before", none).alias("rows_before"),
            F.coalesce("added", none).alias("added")), f"{work}/{feed.topic}_report"))
    return reduce(DataFrame.unionByName, reports).select(
        "feed", "day", "rows_before", (F.col("rows_before") + F.col("added")).alias("rows_after"),
        (F.col("added") > 0).alias("rewritten"))


# Further jobs of the shop's own.

def weekly_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales, units and revenue per ISO week (its Monday) and category."""
    return sales.sales_trend(_tables(spark, tables_dir).purchases, "week", ("category",))


def live_sales_kpis_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live sales KPI as Structured Streaming computes it: the purchase store
    read as a stream, a one-hour event-time watermark, hourly windows per
    category, finished windows appended to a KPI table under a checkpoint."""
    paths = _ingest(spark, _tables(spark, tables_dir), "transactions")
    table, checkpoint = f"{paths['work']}/live_sales", f"{paths['work']}/live_sales_checkpoint"
    live.start_live_kpis(_store_stream(spark, paths["store"]), "date_time", live.SALES_MEASURES,
                         table, checkpoint, keep=F.col("status") == "completed").awaitTermination()
    like = live.windowed_kpis(spark.read.parquet(paths["store"]).limit(0), "date_time",
                              live.SALES_MEASURES)
    return _read_or_empty(spark, table, like)


def customer_churn_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers silent for more than three times their own median gap between sales."""
    return behaviour.churn_flags(_tables(spark, tables_dir).purchases)
