"""Ingest rules against a plain-Python reading of the same raw records."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from shopstream.operators.parse import rejected_records, stored_records
from shopstream.plans import quality
from shopstream.schemas import PRODUCT_VIEWS, PURCHASES
from shopstream.sources.tables import ShopTables

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$")
INT = re.compile(r"^-?\d+$")
DEC = re.compile(r"^-?\d+(\.\d+)?$")


def raw_records(tables, name):
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT ON (topic, partition, \"offset\") topic, partition, "
                       f"\"offset\", timestamp, value FROM '{tables}/{name}.parquet'").fetchall()
    return rows


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else (
        "true" if v is True else "false" if v is False else str(v))


def typed(kind, text):
    if text is None:
        return None
    if kind in ("long", "int"):
        return int(text) if INT.match(text) else None
    if kind == "money":
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if DEC.match(text) else None
    if kind == "time":
        if not ISO.match(text):
            return None
        body = text.rstrip("Z").replace(" ", "T")
        if "." in body:
            head, frac = body.split(".")
            body = f"{head}.{frac[:6].ljust(6, '0')}"
        try:
            return dt.datetime.fromisoformat(body)
        except ValueError:
            return None
    return text


def python_ingest(rows, feed):
    kept, rejected = {}, {}
    for _topic, part, off, _ts, value in rows:
        obj = None
        if value is not None:
            try:
                obj = json.loads(value.decode("utf-8"))
            except (ValueError, UnicodeDecodeError):
                obj = None
        if not isinstance(obj, dict) or all(obj.get(n) is None for n in feed.names):
            rejected[(part, off)] = "unparseable"
            continue
        record = {feed.column(n): typed(kind, as_text(obj.get(n))) for n, kind in feed.fields}
        missing = [n for n in feed.required if record[feed.column(n)] is None]
        if missing:
            rejected[(part, off)] = f"missing_{missing[0]}"
        else:
            kept[(part, off)] = record
    return kept, rejected


@pytest.mark.parametrize("data", ["medium", "odd"])
@pytest.mark.parametrize("table,feed", [("purchase_messages", PURCHASES),
                                        ("view_messages", PRODUCT_VIEWS)])
def test_ingest_matches_a_plain_reading(spark, request, data, table, feed):
    tables = request.getfixturevalue(data)
    t = ShopTables(spark, tables)
    kept, rejected = python_ingest(raw_records(tables, table), feed)
    stored = {(r.source_partition, r.source_offset): r for r in
              stored_records(t.read(table), feed).collect()}
    refused = {(r.source_partition, r.source_offset): r.reason for r in
               rejected_records(t.read(table), feed).collect()}
    assert refused == rejected
    assert set(stored) == set(kept)
    for key, record in kept.items():
        got = stored[key]
        for col, value in record.items():
            assert got[col] == value, (key, col)


def test_feed_quality_counts_match_a_plain_reading(spark, medium):
    t = ShopTables(spark, medium)
    got = {r.topic: r for r in quality.feed_quality_summary(
        t.purchase_messages, t.view_messages, t.feed_messages).collect()}
    con = duckdb.connect()
    for name in ("purchase_messages", "view_messages", "feed_messages"):
        all_rows = con.execute(f"SELECT topic, partition, \"offset\", timestamp, value "
                               f"FROM '{medium}/{name}.parquet'").fetchall()
        positions = {}
        for topic, part, off, ts, value in all_rows:
            positions[(topic, part, off)] = (ts, value)
        for topic in {k[0] for k in positions}:
            mine = {k: v for k, v in positions.items() if k[0] == topic}
            first_offset = {}
            unparseable = late = 0
            for (_, part, off), (ts, value) in sorted(mine.items()):
                if value is not None:
                    first_offset.setdefault((part, value), off)
                obj = None
                if value is not None:
                    try:
                        obj = json.loads(value.decode("utf-8"))
                    except (ValueError, UnicodeDecodeError):
                        obj = None
                if not isinstance(obj, dict) or not obj:
                    unparseable += 1
                    continue
                when = typed("time", as_text(obj.get("date_time"))) or \
                    typed("time", as_text(obj.get("timestamp")))
                if when and when.replace(tzinfo=dt.timezone.utc) < ts - dt.timedelta(hours=1):
                    late += 1
            retried = sum(1 for (_, part, off), (ts, value) in mine.items()
                          if value is not None and first_offset[(part, value)] < off)
            row = got[topic]
            assert (row.positions, row.unparseable, row.late_hour, row.retried) == \
                (len(mine), unparseable, late, retried), topic
            assert row.records == sum(1 for r in all_rows if r[0] == topic)


def arrival_ordered(tables):
    """Stored purchases (plain reading) in broker time, partition, offset order."""
    rows = raw_records(tables, "purchase_messages")
    kept, _ = python_ingest(rows, PURCHASES)
    broker = {(part, off): ts for _t, part, off, ts, _v in rows}
    keys = sorted(kept, key=lambda k: (broker[k], k[0], k[1]))
    return [(k, broker[k], kept[k]) for k in keys]


def test_arrival_order_jobs_match_a_plain_scan(spark, medium):
    from shopstream import jobs
    ordered = arrival_ordered(medium)
    mark = duckdb.connect().execute(
        f"SELECT COALESCE(MAX(transaction_id), 0) FROM '{medium}/purchase_history.parquet'"
    ).fetchone()[0]
    ids = {(r.source_partition, r.source_offset): r.new_id
           for r in jobs.assign_purchase_ids(spark, medium).collect()}
    assert ids == {k: mark + i + 1 for i, (k, _b, _r) in enumerate(ordered)}

    first = {}
    for k, _b, rec in ordered:
        first.setdefault(rec["transaction_id"], k)
    deduped = {r.transaction_id: (r.source_partition, r.source_offset)
               for r in jobs.dedupe_purchase_stream(spark, medium).collect()}
    assert deduped == first

    high, kept_rows, late = None, [], {}
    for k, _b, rec in ordered:
        t = rec["date_time"]
        if high is not None and t < high - dt.timedelta(hours=1):
            late[k] = int((high - t).total_seconds())
        else:
            kept_rows.append(rec)
        high = t if high is None else max(high, t)
    report = {(r.source_partition, r.source_offset): r.lateness_seconds
              for r in jobs.late_purchase_report(spark, medium).collect()}
    assert report == late

    closed = max(rec["date_time"] for _k, _b, rec in ordered) - dt.timedelta(hours=1)
    windows = {}
    for rec in kept_rows:
        if rec["status"] != "completed":
            continue
        start = rec["date_time"].replace(minute=0, second=0, microsecond=0)
        if start + dt.timedelta(hours=1) > closed:
            continue
        w = windows.setdefault((start, rec["category"]), [0, 0, Decimal(0)])
        w[0] += 1
        w[1] += rec["quantity"] or 0
        if rec["price"] is not None and rec["quantity"] is not None:
            w[2] += rec["price"] * rec["quantity"]
    got = {(r.window_start, r.category): [r.sales, r.units, r.revenue]
           for r in jobs.live_sales_kpis(spark, medium).collect()}
    assert got == windows
