"""Laws of the publishing, routing, maintenance and approximate jobs."""

import math
import time

from pyspark.sql import functions as F

from shopstream import jobs
from shopstream.operators.dedupe import compact
from shopstream.operators.parse import parse_records
from shopstream.plans import maintenance
from shopstream.schemas import PURCHASES, SYSTEM_LOGS
from shopstream.sources.stores import save_table
from shopstream.sources.tables import ShopTables


def test_published_views_continue_the_high_water_mark(spark, medium):
    t = ShopTables(spark, medium)
    mark = t.view_history.agg(F.max("view_id")).first()[0]
    ids = sorted(r.view_id for r in jobs.publish_enriched_views(spark, medium).collect())
    assert ids == list(range(mark + 1, mark + 1 + len(ids)))


def test_compaction_and_merge_are_idempotent(spark, medium):
    t = ShopTables(spark, medium)
    once = compact(t.purchase_history)
    assert compact(once).exceptAll(once).count() == 0
    assert once.count() == t.purchases.count()
    merged = maintenance.merge_purchases(t.purchase_history, t.live_purchases)
    again = maintenance.merge_purchases(merged, t.live_purchases)
    cols = PURCHASES.columns + ["from_messages"]
    assert merged.select(*cols).exceptAll(again.select(*cols)).count() == 0
    assert merged.count() == merged.select("transaction_id", "date_time").distinct().count()
    stored = jobs.compact_purchase_store(spark, medium)
    assert stored.count() == once.count()


def test_approximate_jobs_meet_their_bounds(spark, medium):
    t = ShopTables(spark, medium)
    exact = {r.product_id: r.n for r in t.view_history.groupBy("product_id")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in jobs.approx_distinct_viewers_per_product(spark, medium).collect():
        n = exact[r.product_id]
        assert abs(r.viewers - n) <= (1 if n < 20 else 0.05 * n)
    views = t.live_views
    total = views.count()
    counts = {r.product_id: r.n for r in views.groupBy("product_id").agg(F.count("*").alias("n"))
              .collect()}
    hitters = {r.product_id: r.est_views for r in jobs.heavy_hitter_products(spark, medium).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(hitters)
    assert all(counts[p] >= 0.009 * total and abs(e - counts[p]) <= 0.001 * total
               for p, e in hitters.items())
    sales = t.sales.where(F.col("price").isNotNull() & F.col("quantity").isNotNull())
    values = {}
    for r in sales.select("category", (F.col("price") * F.col("quantity")).alias("v")).collect():
        values.setdefault(r.category, []).append(r.v)
    for r in jobs.approx_order_value_quantiles(spark, medium).collect():
        vs = sorted(values[r.category])
        n = len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if math.isclose(v, got)]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_side_feed_parsers_keep_review_text_only_on_reviews(spark, medium):
    rows = jobs.parse_user_interactions(spark, medium)
    assert rows.where((F.col("interaction_type") != "review") & F.col("details").isNotNull()) \
        .count() == 0
    logs = jobs.parse_system_logs(spark, medium)
    assert logs.count() == logs.select("source_partition", "source_offset").distinct().count()
    assert SYSTEM_LOGS.topic == "ecommerce_system_logs"


def test_models_score_and_forecast(spark, medium):
    scores = jobs.cancellation_propensity_model(spark, medium)
    assert scores.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0
    assert scores.where(F.col("status") != "pending").count() == 0
    segments = jobs.customer_segments_kmeans(spark, medium)
    assert segments.select("customer_id").distinct().count() == segments.count()
    assert {r.segment for r in segments.collect()} <= set(range(4))
    forecast = jobs.category_demand_forecast(spark, medium)
    per_category = forecast.groupBy("category").count().collect()
    assert per_category and all(r["count"] == 28 for r in per_category)
    assert forecast.where(F.col("forecast_units") < 0).count() == 0


def test_cancellation_model_is_no_worse_than_the_base_rate_on_held_out_rows(spark, medium):
    from pyspark.ml.functions import vector_to_array
    from shopstream.plans import models
    t = ShopTables(spark, medium)
    feats = models.purchase_features(t.purchases, t.customers, t.products)
    settled = feats.where(F.col("status").isin("completed", "canceled"))
    train, held_out = settled.randomSplit([0.8, 0.2], seed=11)
    model = models.cancellation_model(train)
    scored = model.transform(held_out).withColumn("p", vector_to_array("probability")[1])
    rows = scored.select((F.col("status") == "canceled").alias("y"), "p").collect()
    accuracy = sum((r.p >= 0.5) == r.y for r in rows) / len(rows)
    base = max(sum(r.y for r in rows), sum(not r.y for r in rows)) / len(rows)
    assert accuracy >= base - 0.05


def test_streams_publish_to_topics_and_store_in_other_formats(spark, medium, workdir):
    from shopstream.sources.stores import stream_to_collection
    from shopstream.sources.topics import TopicStore, publish_topic, read_topic
    source = TopicStore(path=f"{medium}/purchase_messages.parquet")
    messages = read_topic(spark, source, "transactions")
    sink = TopicStore(path=f"{workdir}/topics")
    for _ in range(2):  # the second query resumes and finds nothing new
        publish_topic(messages, sink, "copied", checkpoint=f"{workdir}/published") \
            .awaitTermination()
        stream_to_collection(messages.select("partition", "offset"), f"{workdir}/store",
                             f"{workdir}/stored", fmt="orc").awaitTermination()
    expected = spark.read.parquet(source.path).where("topic = 'transactions'").count()
    assert spark.read.parquet(sink.path).where("topic = 'copied'").count() == expected
    assert spark.read.orc(f"{workdir}/store").count() == expected


def test_saved_tables_leave_no_shuffle_files(spark, workdir):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = blocks.getAllFiles()
        names = (files.apply(i).getName() for i in range(files.size()))
        return {name for name in names if name.startswith("shuffle_")}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, files = spark.conf.get(setting, None), shuffled()
    saved = save_table(spark.range(1000).repartition(4, "id"), f"{workdir}/saved")
    for _ in range(50):  # the files are deleted in the background
        if shuffled() <= files:
            break
        time.sleep(0.2)
    assert shuffled() <= files and saved.count() == 1000
    assert spark.conf.get(setting, None) == before
