"""Repairs of the purchase store, over the test tables and over rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows, mismatches
from shopstream import jobs
from shopstream.operators.parse import refused_purchases, stored_purchases
from shopstream.plans import repairs
from shopstream.session import lasting_dir
from shopstream.sources.topics import TopicStore


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_refused_purchases_are_named_and_can_be_stored(spark, request, data):
    tables = request.getfixturevalue(data)
    judged = jobs.replay_rejected_purchases(spark, tables)
    columns, expected = duckdb_rows(tables, repairs.REPLAY_REJECTED_PURCHASES_SQL)
    assert mismatches([tuple(r) for r in judged.select(*columns).collect()], expected) == []

    sent = judged.where("republished")
    again = stored_purchases(sent.select(
        F.lit("transactions").alias("topic"), F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"), F.current_timestamp().alias("timestamp"), "value"))
    refused = refused_purchases(spark.read.parquet(f"{tables}/purchase_messages.parquet"))
    fields = [c for c in again.columns if c not in ("pname", "broker_time")]
    before = refused.join(sent.select(*repairs.POSITION), repairs.POSITION, "left_semi")
    assert sorted(again.select(*fields).collect(), key=str) == sorted(
        before.select(*fields).collect(), key=str)


def test_a_second_replay_publishes_nothing(spark, workdir):
    records = spark.createDataFrame([(0, 1, b"{}"), (0, 2, b"{}")],
                                    "source_partition int, source_offset bigint, value binary")
    sink = TopicStore(path=f"{workdir}/topics")
    for rows in (records.limit(1), records, records):
        repairs.publish_once(rows, sink, "transactions", f"{workdir}/ledger")
    assert spark.read.parquet(sink.path).count() == 2


def test_lost_prices_come_from_the_nearest_event_across_days(spark):
    def at(day, hour=0):
        return dt.datetime(2025, 3, day, hour)

    purchases = spark.createDataFrame(
        [("a", 1, at(5), None), ("b", 1, at(4), 10.0), ("c", 1, at(6), 20.0), ("d", 1, at(8), None),
         ("e", 2, at(5), None), ("f", 3, at(5), None), ("g", 3, at(5), 7.005)],
        "doc_id string, product_id bigint, date_time timestamp, price double")
    views = spark.createDataFrame([(1, at(8, 1), 31.0), (1, at(8, 1), 30.0)],
                                  "product_id bigint, timestamp timestamp, price double")
    catalog = spark.createDataFrame([("x", 3, 5.5), ("y", 3, 6.5)],
                                    "doc_id string, product_id bigint, price double")
    repaired = repairs.repair_prices(purchases, views, catalog)
    assert {r.doc_id: (r.price, r.price_source) for r in repaired.collect()} == {
        "a": (10.0, "event"), "b": (10.0, "stored"), "c": (20.0, "stored"), "d": (30.0, "event"),
        "e": (None, "none"), "f": (5.5, "catalog"), "g": (7.005, "stored")}
    twice = repairs.repair_prices(repaired.drop("price_source"), views, catalog)
    assert sorted(twice.select("doc_id", "price").collect()) == sorted(
        repaired.select("doc_id", "price").collect())


def test_runs_of_the_replay_job_publish_each_record_once(spark, small):
    topics = f"{lasting_dir(spark, 'replayed_purchases', small)}/topics"
    replayed = jobs.replay_rejected_purchases(spark, small).where("republished").count()
    first = spark.read.parquet(topics).count()
    assert first == replayed > 0
    assert jobs.replay_rejected_purchases(spark, f"{small}/").where("republished").count() == replayed
    assert spark.read.parquet(topics).count() == first
