"""Streaming jobs: restart, replayed batches, dimension refresh, watermarks."""

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from shopstream.schemas import MESSAGE_SCHEMA
from shopstream.sources.stores import batch_writer
from shopstream.streaming import live

UTC = dt.timezone.utc


def write_messages(spark, folder, records):
    """Write raw topic records (payload dicts) as one file of the topic stand-in."""
    rows = [(topic, part, off, ts, json.dumps(p).encode()) for topic, part, off, ts, p in records]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def view(view_id, t, product=3):
    return {"view_id": view_id, "customer_id": 7, "product_id": product, "cname": "Ana",
            "pname": "Lamp", "category": "Books", "price": 1.5, "supplier": "Acme",
            "timestamp": t.strftime("%Y-%m-%dT%H:%M:%S"), "view_duration": 2}


def test_a_retried_batch_overwrites_its_own_rows(spark, workdir):
    store = f"{workdir}/store"
    write = batch_writer(store, tag="t")
    batch = spark.createDataFrame([(1,), (2,)], "x int")
    write(batch, 0)
    write(batch, 0)
    write(spark.createDataFrame([(3,)], "x int"), 1)
    assert sorted(r.x for r in spark.read.parquet(store).collect()) == [1, 2, 3]


def test_stream_dedupe_remembers_keys_across_restarts(spark, workdir):
    feed, table, ck = f"{workdir}/feed", f"{workdir}/deduped", f"{workdir}/ck"
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    schema = ("transaction_id bigint, broker_time timestamp, source_partition int, "
              "source_offset bigint, status string")

    def add(rows, name):
        spark.createDataFrame(rows, schema).write.parquet(f"{feed}/{name}")

    def run():
        stream = spark.readStream.schema(spark.read.parquet(f"{feed}/*").schema) \
            .parquet(f"{feed}/*")
        live.start_dedupe(stream, table, ck).awaitTermination()
        return {r.transaction_id: (r.source_partition, r.source_offset, r.status)
                for r in spark.read.parquet(table).collect()}

    later = t0 + dt.timedelta(seconds=5)
    add([(1, later, 0, 7, "retry"), (1, t0, 1, 3, "first"), (2, t0, 0, 1, "first")], "a")
    assert run() == {1: (1, 3, "first"), 2: (0, 1, "first")}
    add([(2, later, 0, 9, "reused"), (3, later, 0, 10, "first")], "b")
    assert run() == {1: (1, 3, "first"), 2: (0, 1, "first"), 3: (0, 10, "first")}


def test_exact_live_kpis_do_not_depend_on_the_batch_cut(spark, medium, workdir):
    import time
    from shopstream.sources.tables import ShopTables
    stored = ShopTables(spark, medium).live_purchases
    expected = sorted(live.live_sales_replay(stored).collect())
    # Four chunks in arrival order, each its own file set, fed one per micro-batch.
    ordered = stored.withColumn("_chunk", F.ntile(4).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*live.ARRIVAL_ORDER)))
    for chunk in range(1, 5):
        ordered.where(F.col("_chunk") == chunk).drop("_chunk").coalesce(1) \
            .write.parquet(f"{workdir}/feed/c{chunk}")
        time.sleep(1.1)
    stream = (spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", 1)
              .parquet(f"{workdir}/feed/*"))
    query = live.start_exact_live_kpis(stream, "date_time", live.SALES_PARTIALS, f"{workdir}/kpis",
                                       f"{workdir}/state", f"{workdir}/ck",
                                       keep=F.col("status") == "completed")
    query.awaitTermination()
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == 4
    # Only the versions that a retry of the last batch needs are left.
    kept = spark.read.parquet(f"{workdir}/state/high").select("batch_id").distinct().collect()
    assert sorted(r.batch_id for r in kept) == [2, 3]
    got = sorted(live.finished_windows(spark, f"{workdir}/kpis", live.SALES_FINALS).collect())
    assert got == expected
    # Each batch removed the folder of its own ordered scan.
    import os
    from shopstream.session import checkpoint_root
    scans = checkpoint_root(spark).replace("file:", "") + "/shopstream/live_kpis_scan"
    assert not os.path.isdir(scans) or os.listdir(scans) == []


def test_arrival_counts_use_the_stored_arrival_time(spark, workdir):
    store = f"{workdir}/store"
    for minute, n in ((0, 2), (30, 3)):
        (spark.range(n).withColumn("processing_time", F.lit(dt.datetime(2026, 1, 1, 8, minute)))
         .write.mode("append").parquet(store))
    stream = spark.readStream.schema(spark.read.parquet(store).schema).parquet(store)
    live.start_processing_time_counts(stream, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    found = live.latest_windows(spark, f"{workdir}/out", ["window_start", "window_end"]).collect()
    assert sorted((r.window_start.minute, r.views) for r in found) == [(0, 2), (30, 3)]


def test_lost_live_state_is_an_error(spark, workdir):
    with pytest.raises(AnalysisException):
        live._previous(spark, f"{workdir}/high", 3)
    assert live._previous(spark, f"{workdir}/high", 0) is None


def test_active_customers_are_within_five_percent(spark, workdir):
    store = f"{workdir}/store"
    start = F.lit(dt.datetime(2026, 1, 1, 8))
    (spark.range(20000).select((F.col("id") % 4000).alias("customer_id"), start.alias("event_time"))
     .write.parquet(store))
    stream = spark.readStream.schema(spark.read.parquet(store).schema).parquet(store)
    live.start_active_customers(stream, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    found = live.latest_windows(spark, f"{workdir}/out", ["window_start"]).first()
    assert found.views == 20000 and abs(found.active_customers - 4000) <= 200
