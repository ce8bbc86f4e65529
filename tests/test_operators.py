"""Operators used by the jobs, exercised directly on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.operators.dimensions import first_documents, lookup, project_keys
from shopstream.operators.enrich import enrich_product_views, enrich_transactions
from shopstream.operators.ordering import latest_records
from shopstream.operators.parse import conform_types, drop_incomplete
from shopstream.plans.sales import sales_breakdown, sales_trend
from shopstream.sources.stores import append_collection, save_table
from shopstream.sources.tables import read_collection
from shopstream.sources.topics import (TopicStore, kafka_options, publish_topic,
                                       route_topics)

# Made-up catalog rows for the tests: product 1 was re-inserted with other content.
CATALOG = [("a1", 1, "Lamp", "Home & Garden", 10.0, "Acme", 4.0),
           ("a2", 2, "Book", "Books", 5.5, None, 3.0),
           ("a3", 1, "Other", "Books", 99.0, "Else", 1.0)]
CATALOG_SCHEMA = ("doc_id string, product_id bigint, name string, category string, "
                  "price double, supplier string, rating double")


def test_first_documents_and_lookups(spark):
    catalog = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    first = {r.product_id: (r.doc_id, r.n) for r in
             first_documents(catalog, "product_id", with_count="n").collect()}
    assert first == {1: ("a1", 2), 2: ("a2", 1)}
    assert sorted(r.product_id for r in project_keys(catalog, "product_id").collect()) == [1, 2]
    assert sorted(r.doc_id for r in lookup(catalog, "product_id", 1, ["doc_id"]).collect()) == \
        ["a1", "a3"]
    assert [r.transaction_id for r in latest_records(
        spark.createDataFrame([(3,), (9,), (5,)], "transaction_id int"), "transaction_id", 2)
        .collect()] == [9, 5]


def test_enrichment_keeps_drops_or_fails_on_unknown_products(spark):
    catalog = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    tx = spark.createDataFrame([(10, 1), (11, 2), (12, 3)], "transaction_id int, product_id bigint")
    kept = {r.transaction_id: r.pname for r in enrich_transactions(tx, catalog).collect()}
    assert kept == {10: "Lamp", 11: "Book", 12: None}
    dropped = [r.transaction_id for r in enrich_transactions(tx, catalog, "drop").collect()]
    assert sorted(dropped) == [10, 11]
    with pytest.raises(Exception):
        enrich_transactions(tx, catalog, "error").collect()
    with pytest.raises(ValueError):
        enrich_transactions(tx, catalog, "ignore")
    # Made-up shopper rows for the test.
    shoppers = spark.createDataFrame([("s1", 7, "Ana Diaz"), ("s2", 7, "Someone Else")],
                                     "doc_id string, customer_id bigint, name string")
    views = spark.createDataFrame([(1, 7, 2)], "view_id int, customer_id bigint, product_id bigint")
    row = enrich_product_views(views, shoppers, catalog).first()
    assert (row.cname, row.pname, row.category) == ("Ana Diaz", "Book", "Books")


def test_drop_incomplete_and_conform_types(spark):
    df = spark.createDataFrame([("1", "a"), (None, "b"), ("x", None)], "id string, v string")
    kept, rejected = drop_incomplete(df, ["id"])
    assert kept.count() == 2 and rejected.count() == 1
    kept_all, rejected_all = drop_incomplete(df)
    assert kept_all.count() + rejected_all.count() == df.count()
    typed = conform_types(df, spark.createDataFrame([], "id bigint").schema)
    assert [r.id for r in typed.collect()] == [1, None, None]


def test_sales_trend_grains_and_breakdown_levels(spark):
    t = dt.datetime(2025, 3, 5, 10)
    rows = [(t, "Asia", "Books", "PayPal", "completed", 10.0, 2),
            (t, "Asia", "Books", "PayPal", "canceled", 10.0, 1),
            (t + dt.timedelta(days=30), "Europe", "Books", "PayPal", "completed", None, 1)]
    tx = spark.createDataFrame(rows, "date_time timestamp, region string, category string, "
                                     "payment_method string, status string, price double, "
                                     "quantity int")
    weekly = {(r.week, r.region): (r.sales, r.units) for r in sales_trend(tx, "week").collect()}
    assert weekly == {(dt.date(2025, 3, 3), "Asia"): (1, 2), (dt.date(2025, 3, 31), "Europe"): (1, 1)}
    levels = {r.level: r.transactions for r in sales_breakdown(tx).where(
        F.col("region").isNull() | (F.col("region") == "Asia")).collect()}
    assert levels[3] == 3 and levels[0] == 2


def test_topic_file_sink_round_trip_and_routing(spark, workdir):
    store = TopicStore(path=f"{workdir}/topics")
    frames = {"a": spark.createDataFrame([(1, "x")], "id int, v string"),
              "b": spark.createDataFrame([(2, None)], "id int, v string")}
    routed = route_topics(frames)
    publish_topic(routed, store)
    back = spark.read.parquet(store.path)
    assert {r.topic: r.value.decode() for r in back.collect()} == {
        "a": '{"id":1,"v":"x"}', "b": '{"id":2,"v":null}'}
    assert kafka_options("broker:9092", security_protocol="SSL") == {
        "kafka.bootstrap.servers": "broker:9092", "kafka.security_protocol": "SSL"}


def test_collections_append_and_read_back(spark, workdir):
    df = spark.createDataFrame([(1,)], "x int")
    append_collection(df, workdir, "things")
    append_collection(df, workdir, "things")
    assert spark.read.parquet(f"{workdir}/things").count() == 2
    saved = save_table(df, f"{workdir}/saved")
    assert saved.count() == 1
    spark.range(2).write.parquet(f"{workdir}/named.parquet")
    assert read_collection(spark, workdir, "named").count() == 2


def test_compacted_stores_skip_de_duplication_with_the_same_result(spark, medium, workdir):
    from shopstream.operators.dedupe import compact
    from shopstream.plans.sales import monthly_sales_by_region
    from shopstream.sources.tables import ShopTables
    raw = ShopTables(spark, medium)
    compact(raw.purchase_history).write.parquet(f"{workdir}/purchase_history.parquet")
    compacted = ShopTables(spark, workdir, compacted=True)
    assert sorted(monthly_sales_by_region(compacted.purchases).collect()) == \
        sorted(monthly_sales_by_region(raw.purchases).collect())
