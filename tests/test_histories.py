"""Histories and audits over stored and live events, against reference SQL and plain versions."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from compare import duckdb_rows, mismatches
from pyspark.sql import functions as F

from shopstream import jobs
from shopstream.plans import activity, audit, influence, prices
from shopstream.sources import arranged
from shopstream.sources.tables import ShopTables

BY_SQL = [(jobs.product_price_history, prices.PRODUCT_PRICE_HISTORY_SQL),
          (jobs.time_to_next_purchase, activity.TIME_TO_NEXT_PURCHASE_SQL),
          (jobs.customer_timeline, activity.CUSTOMER_TIMELINE_SQL),
          (jobs.lost_events, audit.LOST_EVENTS_SQL)]


@pytest.mark.parametrize("data", ["medium", "odd"])
@pytest.mark.parametrize("job,sql", BY_SQL, ids=[job.__name__ for job, _ in BY_SQL])
def test_equals_reference_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    cols, rows = duckdb_rows(folder, sql)
    got = job(spark, folder)
    assert got.columns == cols and rows
    assert mismatches([tuple(r) for r in got.collect()], rows) == []


def test_active_customers_are_within_the_stated_error(spark, medium):
    _, rows = duckdb_rows(medium, activity.ROLLING_ACTIVE_CUSTOMERS_SQL)
    exact = {row[0]: row[1:] for row in rows}
    got = jobs.rolling_active_customers(spark, medium).collect()
    assert {row["day"] for row in got} == set(exact)
    for row in got:
        for count, estimate in zip(exact[row["day"]], row[1:], strict=True):
            assert abs(count - estimate) <= (1 if count < 20 else 0.05 * count)


def test_sketches_of_two_loads_count_a_customer_once(spark):
    day = dt.datetime(2025, 3, 1, 12)
    loads = [spark.createDataFrame([(c, day + dt.timedelta(days=c % 3)) for c in ids],
                                   "customer_id bigint, at timestamp") for ids in (range(60), range(30, 90))]
    merged = activity.merge_sketches(*(activity.daily_sketches((load, "at")) for load in loads))
    assert activity.active_between(merged, day.date(), dt.date(2025, 3, 9)) == 90
    assert activity.active_between(merged, day.date(), day.date()) == 30
    assert activity.active_between(merged, dt.date(2024, 1, 1), dt.date(2024, 1, 2)) == 0


def test_events_find_the_price_of_their_time(spark):
    at = dt.datetime(2025, 1, 31, 23)
    seen = [(1, at, 5.0), (1, at + dt.timedelta(days=40), 6.0), (1, at + dt.timedelta(days=80), 5.0), (2, at, 9.0)]
    history = prices.price_history(prices.observations(
        (spark.createDataFrame(seen, "product_id bigint, at timestamp, price double"), "at")))
    asked = [(1, at - dt.timedelta(seconds=1)), (1, at), (1, at + dt.timedelta(days=39)),
             (1, at + dt.timedelta(days=40)), (1, at + dt.timedelta(days=400)), (2, at + dt.timedelta(days=200)), (3, at)]
    events = spark.createDataFrame(asked, "product_id bigint, time timestamp")
    got = {(r["product_id"], r["time"]): r["price_then"] for r in prices.price_at(events, history, "time").collect()}
    assert [got[key] and float(got[key]) for key in asked] == [None, 5, 5, 6, 5, 9, None]


def test_influence_equals_a_dense_solution(spark, odd):
    views = ShopTables(spark, odd).views
    rows = views.select("customer_id", "timestamp", "view_id", "product_id").collect()
    products = sorted({row["product_id"] for row in rows})
    place = {p: i for i, p in enumerate(products)}
    links = Counter()
    ordered = sorted(tuple(row) for row in rows)
    for a, b in zip(ordered, ordered[1:], strict=False):
        if a[0] == b[0] and a[3] != b[3]:
            links[place[b[3]], place[a[3]]] += 1
    n = len(products)
    matrix = np.zeros((n, n))
    for (i, j), count in links.items():
        matrix[i, j] = count
    out = matrix.sum(axis=0)
    steps = np.where(out > 0, matrix / np.where(out > 0, out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * steps, np.full(n, 0.15 / n))
    got = jobs.product_browsing_influence(spark, odd).collect()
    assert {row["product_id"] for row in got} == set(products) and abs(sum(r["influence"] for r in got) - 1) < 1e-8
    for row in got:
        i = place[row["product_id"]]
        assert abs(row["influence"] - exact[i]) < 1e-8 and row["links_in"] == matrix[i].sum()
    none = influence.influence(views.select("product_id").limit(0), influence.browsing_links(views.limit(0)))
    assert none.count() == 0


def test_arranged_stores_take_up_each_record_once(spark, odd, workdir):
    t = ShopTables(spark, odd)
    report = jobs.arrange_stores_by_event_day(spark, odd).toPandas()
    assert not report.duplicated(["feed", "day"]).any()
    for feed, history, live in (("transactions", t.purchase_history, t.live_purchases),
                                ("product_views", t.view_history, t.live_views)):
        rows = report[report["feed"] == feed]
        assert rows["rows_before"].sum() == history.count()
        assert rows["rows_after"].sum() == history.count() + live.count()
        assert (rows["rewritten"] == (rows["rows_after"] > rows["rows_before"])).all()
        assert rows["rewritten"].any() and not rows["rewritten"].all()

    path, live = f"{workdir}/store", t.live_purchases.withColumn("price", F.col("price").cast("double"))
    arranged.create(t.purchase_history, path, "date_time")
    assert arranged.take_up(spark, path, live, "date_time").count() > 0
    files = sorted(spark.read.parquet(path).inputFiles())
    assert arranged.take_up(spark, path, live, "date_time").count() == 0
    assert sorted(spark.read.parquet(path).inputFiles()) == files
    day = dt.date(2025, 6, 1)
    plan = arranged.period(spark, path, day, day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and str(day) in plan.split("PartitionFilters")[1].split("]")[0]


def test_audit_parses_each_message_once(spark, small, monkeypatch):
    parsed, parse = spark.sparkContext.accumulator(0), jobs.parse_records

    def count(parseable):
        parsed.add(1)
        return parseable

    counted = F.udf(count, "boolean")
    monkeypatch.setattr(jobs, "parse_records", lambda messages, feed: parse(messages, feed)
                        .withColumn("parseable", counted("parseable")))
    jobs.lost_events(spark, small).collect()
    t = ShopTables(spark, small)
    assert 0 < parsed.value <= t.purchase_messages.count() + t.view_messages.count()
