"""Product recommendations: what may be listed, and whether tastes are learned."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from shopstream import jobs
from shopstream.plans import recommend
from shopstream.sources.tables import ShopTables


def test_every_customer_gets_products_not_yet_bought(spark, odd):
    t = ShopTables(spark, odd)
    rows = jobs.recommend_products(spark, odd).toPandas()
    bought = {tuple(r) for r in t.sales.select("customer_id", "product_id").distinct().collect()}
    products = {r[0] for r in t.product_catalog.select("product_id").distinct().collect()}
    customers = {r[0] for r in t.shoppers.select("customer_id").distinct().collect()}
    assert set(rows["customer_id"]) == customers and rows["score"].notna().all()
    assert not bought & set(zip(rows["customer_id"], rows["product_id"], strict=True))
    assert set(rows["product_id"]) <= products
    for customer, listed in rows.sort_values("rank").groupby("customer_id"):
        eligible = len(products - {p for c, p in bought if c == customer})
        assert list(listed["rank"]) == list(range(1, min(10, eligible) + 1))
        assert listed["product_id"].is_unique and listed["score"].is_monotonic_decreasing


def test_tastes_are_learned_beyond_popularity(spark, monkeypatch):
    """Made-up shoppers of eight tastes, each with 20 products of its own."""
    monkeypatch.setattr(recommend, "_BLOCK", 100)  # products come in several blocks
    rng = np.random.default_rng(2)
    rows = [(10**10 + c, int(20 * (c % 8) + rng.integers(0, 20)), "completed", dt.datetime(2025, 1, 1))
            for c in range(400) for _ in range(8)]
    events = spark.createDataFrame(rows, "customer_id bigint, product_id bigint, status string, at timestamp")
    views = events.select("customer_id", "product_id").limit(0)
    customers = events.select("customer_id").distinct()
    products = events.select("product_id").distinct()
    best = recommend.evaluate(customers, products, events, views).agg(
        F.max("found"), F.max("plain_popularity"), F.max("held_out")).first()
    assert best[0] > 3 * best[1] and best[0] > 0.4 * best[2]


def test_the_greatest_scores_are_found_among_many():
    scores = np.random.default_rng(5).integers(0, 50, (30, 64 * 40)).astype(np.float32)
    scores[3, 10:] = -np.inf
    found = np.take_along_axis(scores, recommend._greatest(scores, 10), axis=1)
    assert (np.sort(found) == np.sort(scores)[:, -10:]).all()


def test_only_customers_with_held_out_purchases_are_evaluated(spark, monkeypatch):
    listed = []
    best_products = recommend.best_products

    def count(customers, products):
        listed.append(customers.count())
        return best_products(customers, products)

    monkeypatch.setattr(recommend, "best_products", count)
    rows = [(c, (c * 7 + k) % 30, "completed") for c in range(100) for k in range(2)]
    events = spark.createDataFrame(rows, "customer_id bigint, product_id bigint, status string")
    customers, products = (events.select(f"{x}_id").distinct() for x in ("customer", "product"))
    tested = recommend.evaluate(customers, products, events, events.drop("status")).first().held_out
    assert listed and 0 < max(listed) <= tested < 100
