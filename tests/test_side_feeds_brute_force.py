"""Side-feed jobs against a plain-Python reading of the raw feed records."""

import datetime as dt
import json
import statistics

import duckdb
import pytest

from shopstream import jobs
from shopstream.schemas import BARE_PURCHASES, BARE_VIEWS, INTERACTIONS, SYSTEM_LOGS

from test_ingest_brute_force import as_text, python_ingest, raw_records, typed


def side_records(tables, feed):
    """Typed records of one side topic whose id field is present."""
    rows = [r for r in raw_records(tables, "feed_messages") if r[0] == feed.topic]
    out = {}
    for _topic, part, off, ts, value in rows:
        try:
            obj = json.loads(value.decode("utf-8")) if value is not None else None
        except (ValueError, UnicodeDecodeError):
            obj = None
        if not isinstance(obj, dict):
            continue
        rec = {feed.column(n): typed(kind, as_text(obj.get(n))) for n, kind in feed.fields}
        if rec[feed.column(feed.required[0])] is None:
            continue
        rec["_broker"] = ts
        out[(part, off)] = rec
    return out


def first_products(tables):
    con = duckdb.connect()
    return {pid: (cat, price) for pid, cat, price in con.execute(
        f"SELECT product_id, category, price FROM '{tables}/product_catalog.parquet' "
        f"QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY doc_id) = 1").fetchall()}


@pytest.fixture(scope="module")
def logs(medium):
    return side_records(medium, SYSTEM_LOGS)


def test_interaction_jobs(spark, medium):
    recs = side_records(medium, INTERACTIONS)
    parsed = {(r.source_partition, r.source_offset): r
              for r in jobs.parse_user_interactions(spark, medium).collect()}
    assert set(parsed) == set(recs)
    for k, rec in recs.items():
        want = rec["details"] if rec["interaction_type"] == "review" else None
        assert parsed[k].details == want and parsed[k].event_time == rec["event_time"]
    summary = {}
    for rec in recs.values():
        if rec["product_id"] is None:
            continue
        s = summary.setdefault(rec["product_id"], [0, 0, 0, []])
        kind = rec["interaction_type"]
        s[0] += kind == "wishlist_addition"
        s[1] += kind == "review"
        s[2] += kind == "rating"
        d = rec["details"]
        if kind == "rating" and d is not None and len(d) == 1 and d in "12345":
            s[3].append(int(d))
    got = {r.product_id: r for r in jobs.interaction_summary_by_product(spark, medium).collect()}
    assert set(got) == set(summary)
    for pid, (w, rv, rt, vals) in summary.items():
        r = got[pid]
        assert (r.wishlist, r.reviews, r.ratings, r.rated) == (w, rv, rt, len(vals))
        assert r.mean_rating == (pytest.approx(sum(vals) / len(vals)) if vals else None)


def test_log_jobs(spark, medium, logs):
    timed = [r for r in logs.values() if r["event_time"] is not None]
    hours = {}
    for r in timed:
        h = r["event_time"].replace(minute=0, second=0, microsecond=0)
        c = hours.setdefault(h, [0, 0, 0, 0])
        c[{"INFO": 0, "WARNING": 1, "ERROR": 2}.get(r["level"], 3)] += 1
    got = {r.hour_start: (r.info, r.warning, r.error, r.other)
           for r in jobs.error_log_rate_per_hour(spark, medium).collect()}
    assert got == {h: tuple(c) for h, c in hours.items()}

    lo, hi = min(hours), max(hours)
    counts, h = [], lo
    errors = {h: c[2] for h, c in hours.items()}
    while h <= hi:
        counts.append((h, errors.get(h, 0)))
        h += dt.timedelta(hours=1)
    mean = statistics.fmean(c for _, c in counts)
    sd = statistics.pstdev(c for _, c in counts)
    spikes = {h for h, c in counts if c > mean + 3 * sd}
    assert {r.hour_start for r in jobs.error_spike_hours(spark, medium).collect()} == spikes

    sigs = {}
    for r in logs.values():
        msg = r["message"]
        if msg is None or not msg.startswith("Traceback (most recent call last):"):
            continue
        sig = msg.split("\n")[-1].strip()
        s = sigs.setdefault(sig, [0, []])
        s[0] += 1
        if r["event_time"] is not None:
            s[1].append(r["event_time"])
    got = {r.signature: (r.exception, r.occurrences, r.first_seen, r.last_seen)
           for r in jobs.traceback_signatures(spark, medium).collect()}
    assert got == {s: (s.split(":")[0], n, min(t) if t else None, max(t) if t else None)
                   for s, (n, t) in sigs.items()}


def test_funnel_by_category(spark, medium):
    products = first_products(medium)
    roles = {"viewers": (BARE_VIEWS, lambda r: True),
             "wishlisters": (INTERACTIONS, lambda r: r["interaction_type"] == "wishlist_addition"),
             "buyers": (BARE_PURCHASES, lambda r: r["status"] == "completed")}
    sets = {}
    for role, (feed, counted) in roles.items():
        for r in side_records(medium, feed).values():
            if r["customer_id"] is None or r["product_id"] is None or not counted(r):
                continue
            cat = (products.get(r["product_id"]) or (None, None))[0] or "unknown"
            sets.setdefault(cat, {k: set() for k in roles})[role].add(r["customer_id"])
    got = {r.category: (r.viewers, r.wishlisters, r.buyers)
           for r in jobs.funnel_by_category(spark, medium).collect()}
    assert got == {c: (len(s["viewers"]), len(s["wishlisters"]), len(s["buyers"]))
                   for c, s in sets.items()}


def test_price_drift(spark, medium):
    from decimal import ROUND_HALF_UP, Decimal
    from shopstream.schemas import PURCHASES
    kept, _ = python_ingest(raw_records(medium, "purchase_messages"), PURCHASES)
    products = first_products(medium)
    want = {}
    for rec in kept.values():
        pid = rec["product_id"]
        w = want.setdefault(pid, [0, 0, 0, 0, None])
        w[0] += 1
        known = pid in products
        w[1] += not known
        w[2] += rec["price"] is None
        cat = products[pid][1] if known else None
        if cat is not None:
            cat = Decimal(repr(cat)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if rec["price"] is not None and cat is not None and rec["price"] != cat:
            w[3] += 1
            diff = abs(rec["price"] - cat)
            w[4] = diff if w[4] is None else max(w[4], diff)
    got = {r.product_id: [r.messages, r.unknown_product, r.null_price, r.drifted, r.max_abs_diff]
           for r in jobs.price_drift_vs_catalog(spark, medium).collect()}
    assert got == want
