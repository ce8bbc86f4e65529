"""The live flow from bare events to the dashboard, and the ledger of handled offsets."""

import pytest
from compare import duckdb_rows, mismatches
from pyspark.sql import functions as F

from shopstream import jobs
from shopstream.sources.tables import ShopTables
from shopstream.sources.topics import TopicStore
from shopstream.streaming import shop


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_dashboard_equals_reference_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    got = jobs.live_shop_to_dashboard(spark, folder)
    cols, rows = duckdb_rows(folder, shop.LIVE_SHOP_TO_DASHBOARD_SQL)
    assert got.columns == cols
    assert mismatches([tuple(r) for r in got.collect()], rows) == []


def test_neither_batch_cut_nor_restart_changes_the_dashboard(spark, small, workdir):
    t = ShopTables(spark, small)
    part = F.pmod(F.xxhash64("partition", "offset", "topic"), F.lit(2))
    first, rest = (t.feed_messages.where(part == k) for k in range(2))
    pieces = [first.repartition(2), rest.unionByName(first).coalesce(1)]  # some come again later

    def flow():
        return shop.LiveShop(
            feed=TopicStore(path=f"{workdir}/feed"),
            topics={name: TopicStore(path=f"{workdir}/topics/{name}")
                    for name in ("transactions", "product_views")},
            store=f"{workdir}/store", work=f"{workdir}/streams", max_per_trigger=1,
            last_view_id=100, dimensions=lambda: (t.shoppers, t.product_catalog))

    for piece in pieces:
        piece.write.mode("append").parquet(f"{workdir}/feed")
        shop.run_live_shop(spark, flow())
    got = spark.read.parquet(f"{workdir}/store/daily_dashboard").select(*shop.DAILY_COLUMNS)
    _, rows = duckdb_rows(small, shop.LIVE_SHOP_TO_DASHBOARD_SQL)
    assert mismatches([tuple(r) for r in got.collect()], rows) == []
    ids = spark.read.parquet(f"{workdir}/store/product_views").agg(
        F.min("view_id"), F.max("view_id"), F.count_distinct("view_id"), F.count("*")).first()
    assert (ids[0], ids[1]) == (101, 100 + ids[3]) and ids[2] == ids[3]


def records(spark, offsets):
    return spark.createDataFrame([("t", p, o) for p, o in offsets],
                                 "topic string, partition int, offset bigint")
