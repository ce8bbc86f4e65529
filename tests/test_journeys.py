"""Paths to purchase against a plain search through made-up histories."""

import datetime as dt
import random
from itertools import product

from shopstream import jobs
from shopstream.plans import journeys

START = dt.datetime(2025, 1, 1)


def _end(views, path):
    """When a customer first completes a path, or None."""
    at = START - dt.timedelta(days=1)
    for wanted in path:
        later = [time for time, item in views if item == wanted and time > at]
        if not later:
            return None
        at = min(later)
    return at


def test_equals_a_plain_search(spark):
    rng = random.Random(11)

    def events(most):
        return [(START + dt.timedelta(minutes=rng.randrange(12)), rng.randrange(1, 4))
                for _ in range(rng.randrange(most))]

    views, sales = ({c: events(most) for c in range(40)} for most in (7, 4))
    view_rows = [(c, item, time) for c, found in views.items() for time, item in found]
    sale_rows = [(c, item, time, "completed") for c, found in sales.items() for time, item in found]
    other = [(c, 1, START + dt.timedelta(days=1), status) for c in range(40) for status in ("cancelled", None)]
    got = journeys.paths_to_purchase(
        spark.createDataFrame(view_rows + view_rows[:30], "customer_id bigint, product_id bigint, timestamp timestamp"),
        spark.createDataFrame(sale_rows + sale_rows[:9] + other,
                              "customer_id bigint, product_id bigint, date_time timestamp, status string"),
        least_buyers=3, least_per_mille=100).collect()
    least = max(3, -(-sum(map(bool, sales.values())) // 10))
    expected = {}
    for path in (p for n in range(1, 7) for p in product((1, 2, 3), repeat=n)):
        ends = {c: _end(views[c], path) for c in views}
        for bought in (1, 2, 3):
            buyers = sum(end is not None and any(item == bought and time > end for time, item in sales[c])
                         for c, end in ends.items())
            if buyers >= least:
                expected[path, bought] = buyers, sum(end is not None for end in ends.values())
    assert {(tuple(r.path), r.bought): (r.buyers, r.viewers) for r in got} == expected
    assert len(got) == len(expected) and max(len(r.path) for r in got) > 1
    assert all(r.conversion == r.buyers / r.viewers for r in got)


def test_no_sales_give_no_paths(spark):
    views = spark.createDataFrame([(1, 1, START)], "customer_id bigint, product_id bigint, timestamp timestamp")
    sales = spark.createDataFrame([], "customer_id bigint, product_id bigint, date_time timestamp, status string")
    assert journeys.paths_to_purchase(views, sales).collect() == []


def test_shorter_paths_have_no_fewer_buyers(spark, medium):
    found = {(tuple(r.path), r.bought): r.buyers for r in jobs.paths_to_purchase(spark, medium).collect()}
    for (path, bought), buyers in found.items():
        for i in range(len(path) if len(path) > 1 else 0):
            assert found[path[:i] + path[i + 1:], bought] >= buyers
