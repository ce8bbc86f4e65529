"""Parsing rules, the shop's scalar rules and the reject law."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopstream.functions import derive_email, encode_json, iso_format, region_of, title_case
from shopstream.operators.parse import (distinct_records, parse_records, rejected_records,
                                        stored_records)
from shopstream.plans.quality import feed_quality_summary
from shopstream.schemas import MESSAGE_SCHEMA, PRODUCT_VIEWS, PURCHASES
from shopstream.sources.tables import ShopTables

BROKER = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def messages(spark, payloads, topic="transactions"):
    rows = [(topic, 0, i, BROKER, None if p is None else p.encode("utf-8"))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")


def purchase(**over):
    base = {"transaction_id": 1, "customer_id": 7, "product_id": 3, "pname": "Lamp",
            "category": "Home & Garden", "price": 12.34, "supplier": "Acme", "quantity": 2,
            "date_time": "2024-03-01T10:00:00", "status": "completed", "payment_method": "PayPal",
            "country": "India", "region": "Asia"}
    base.update(over)
    import json
    return json.dumps({k: v for k, v in base.items() if v is not KeyError})


def test_prices_ids_and_times_are_typed_leniently(spark):
    payloads = [purchase(price=12.34), purchase(price=12.0), purchase(price="12.34"),
                purchase(customer_id="7"), purchase(customer_id="x"),
                purchase(transaction_id=3000000000),
                purchase(date_time="2024-03-01 10:00:00.123456Z"),
                purchase(date_time="2024-03-01"),
                purchase(coupon="EXTRA")]
    rows = parse_records(messages(spark, payloads), PURCHASES).orderBy("source_offset").collect()
    assert [r.price for r in rows[:3]] == [Decimal("12.34"), Decimal("12.00"), Decimal("12.34")]
    assert rows[3].customer_id == 7 and rows[4].customer_id is None
    assert rows[5].transaction_id == 3000000000
    assert rows[6].date_time == dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    assert rows[7].date_time is None
    assert rows[8].parseable and rows[8].pname == "Lamp"


def test_broken_payloads_are_unparseable_rejects(spark):
    # Deliberately corrupted payloads, made up for the test.
    payloads = ["{oops", "", None, "{}", "[" + purchase() + "]", purchase(pname=KeyError),
                purchase()]
    msgs = messages(spark, payloads)
    rejects = {r.source_offset: r.reason for r in rejected_records(msgs, PURCHASES).collect()}
    assert rejects == {0: "unparseable", 1: "unparseable", 2: "unparseable", 3: "unparseable",
                       4: "unparseable", 5: "missing_pname"}
    assert [r.source_offset for r in stored_records(msgs, PURCHASES).collect()] == [6]


def test_kept_plus_rejected_cover_every_position_once(spark, medium):
    t = ShopTables(spark, medium)
    for msgs, feed in ((t.purchase_messages, PURCHASES), (t.view_messages, PRODUCT_VIEWS)):
        kept = stored_records(msgs, feed).select("source_partition", "source_offset")
        rejected = rejected_records(msgs, feed).select("source_partition", "source_offset")
        positions = distinct_records(msgs).count()
        assert kept.count() + rejected.count() == positions
        assert kept.intersect(rejected).count() == 0


def test_region_rule_is_exact(spark):
    df = spark.createDataFrame([("India",), ("Brazil",), ("india",), (None,), (" USA",),
                                ("England",), ("Canada",)], "country string")
    got = [r[0] for r in df.select(region_of("country")).collect()]
    assert got == ["Asia", "", "", "", "", "Europe", "North_America"]


def test_email_rule_keeps_tokens_as_they_are(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Ana Diaz", 7), ("Dr. Ana Diaz", 7), ("Ana", 7), (" Ana Diaz", 7),
                                (None, 7)], "name string, id bigint")
    got = [r[0] for r in df.select(derive_email("name", "id")).collect()]
    assert got == ["AnaDiaz7@example.com", "Dr.Ana7@example.com", "Ana7@example.com",
                   "Ana7@example.com", None]


def test_title_case_does_not_split_on_hyphens(spark):
    df = spark.createDataFrame([("sun-lamp",), ("bIG lamp",)], "name string")
    assert [r[0] for r in df.select(title_case("name")).collect()] == ["Sun-lamp", "Big Lamp"]


def test_json_encoding_round_trips_nulls_and_microseconds(spark):
    ts = dt.datetime(2024, 3, 1, 9, 58, 0, 123456)
    df = spark.createDataFrame([(1, None, ts)], "view_id bigint, cname string, t timestamp")
    value = df.select(encode_json(F.col("view_id"), F.col("cname"),
                                  iso_format("t").alias("timestamp")).alias("v")).first().v
    assert value.decode() == '{"view_id":1,"cname":null,"timestamp":"2024-03-01T09:58:00.123456"}'


def test_payload_rules_for_prices_and_malformed_text(spark):
    # Made-up payloads, some of them deliberately broken.
    payloads = {
        b'{"customer_id": 7, "price": 12345678.90}': ("7", "12345678.90"),
        b'{"customer_id": 7, "price": 10000000.00}': ("7", "10000000.00"),
        b'{"customer_id": "7", "price": 0.0001}': ("7", "0.00"),
        b'{"customer_id": 7} junk': None, b'{"customer_id": 7}}': None,
        b"{'customer_id': 7}": None, b'[{"customer_id": 7}]': None, b'{"customer_id": 7},{}': None,
        b'{"customer_id": 7, "pname": "\xff"}': None, b"": None, b"{}": None,
    }
    rows = [("transactions", 0, i, dt.datetime(2026, 1, 1), value)
            for i, value in enumerate(payloads)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    found = parse_records(messages, PURCHASES).orderBy("source_offset").collect()
    for row, wanted in zip(found, payloads.values(), strict=True):
        assert row.parseable == (wanted is not None), row.raw
        if wanted:
            assert (str(row.customer_id), str(row.price)) == wanted
    unparseable = feed_quality_summary(messages).first().unparseable
    assert unparseable == sum(wanted is None for wanted in payloads.values())


def test_encoding_a_raw_timestamp_keeps_microseconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 9, 58, 0, 123456),)], "t timestamp")
    assert df.select(encode_json(F.col("t")).alias("v")).first().v.decode() == \
        '{"t":"2024-03-01T09:58:00.123456"}'


def test_a_payload_must_be_one_object_and_nothing_else(spark):
    # Deliberately corrupted payloads, made up for the test.
    good = purchase()
    broken = [good + end for end in ("]", "] junk", "],[1", ",1]", ", 2", "}", " {}", " //", "]]", ",[")]
    msgs = messages(spark, [*broken, " " + good + "\n", good])
    assert [r.source_offset for r in stored_records(msgs, PURCHASES).orderBy("source_offset").collect()] \
        == [len(broken), len(broken) + 1]
    assert feed_quality_summary(msgs).first()["unparseable"] == len(broken)


def test_json_numbers_may_have_exponents_and_empty_fractions(spark):
    payloads = [purchase().replace('"quantity": 2', f'"quantity": {q}')
                for q in ("1e1", "2.0", "2.5", '"2.0"', '"1e1"', "-3", "1e30", "true")]
    payloads += [purchase().replace("12.34", p) for p in ("1.5e2", "1e9", '"1e2"')]
    rows = parse_records(messages(spark, payloads), PURCHASES).orderBy("source_offset").collect()
    assert [r.quantity for r in rows[:8]] == [10, 2, None, None, None, -3, None, None]
    assert [r.price for r in rows[8:]] == [Decimal("150.00"), Decimal("1000000000.00"), None]
