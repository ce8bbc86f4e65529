"""Order-dependent operators against brute-force Python versions."""

import random

from pyspark.sql import functions as F

from shopstream.operators.ordering import (assign_ids, high_water_mark, ordered_scan,
                                           top_k_per_group)


def test_high_water_mark_is_numeric_and_zero_when_empty(spark):
    ids = spark.createDataFrame([("9",), ("10",)], "view_id string")
    assert high_water_mark(ids, "view_id").first().asDict() == {"row_count": 2, "last_id": 10}
    empty = spark.createDataFrame([], "view_id bigint")
    assert high_water_mark(empty, "view_id").first().asDict() == {"row_count": 0, "last_id": 0}


def test_ids_do_not_depend_on_partitioning(spark):
    rows = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    for parts in (1, 8):
        out = assign_ids(rows.repartition(parts), "id", ["k"], 10).orderBy("k").collect()
        assert [(r.k, r.id) for r in out] == [(1, 11), (2, 12), (3, 13)]


def test_positions_and_running_max_match_brute_force(spark):
    rnd = random.Random(5)
    data = [(rnd.randint(0, 50), i, rnd.randint(0, 1000)) for i in range(400)]
    df = spark.createDataFrame(data, "a int, b int, value int").repartition(7)
    out = ordered_scan(df, ["a", "b"], position="pos", max_before=("value", "high"),
                       partitions=5).collect()
    ordered = sorted(data)
    expected, high = {}, None
    for pos, (a, b, value) in enumerate(ordered, start=1):
        expected[(a, b)] = (pos, high)
        high = value if high is None else max(high, value)
    assert {(r.a, r.b): (r.pos, r.high) for r in out} == expected


def test_top_k_per_group_matches_sorting_each_group(spark):
    rnd = random.Random(9)
    data = [(rnd.choice("xyz"), i, rnd.randint(0, 20)) for i in range(300)]
    df = spark.createDataFrame(data, "g string, id int, score int")
    out = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 4,
                          salt_cols=["id"]).collect()
    got = {(r.g, r["rank"]): r.id for r in out}
    expected = {}
    for g in "xyz":
        members = sorted((-s, i) for gg, i, s in data if gg == g)[:4]
        expected.update({(g, n + 1): i for n, (_, i) in enumerate(members)})
    assert got == expected
