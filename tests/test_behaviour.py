"""Time-ordered plans against brute-force Python versions on small made-up data."""

import datetime as dt
import random

from shopstream.plans import behaviour
from shopstream.streaming import live

T0 = dt.datetime(2026, 1, 1, 0, 0)


def test_sessions_cross_bucket_edges_like_a_simple_scan(spark):
    rnd = random.Random(3)
    rows, t = [], {c: T0 for c in (1, 2, 3)}
    for i in range(600):
        c = rnd.choice((1, 1, 1, 2, 3))  # customer 1 is hot
        t[c] += dt.timedelta(minutes=rnd.choice((1, 5, 20, 29, 30, 31, 90, 400)))
        rows.append((c, t[c], rnd.randint(1, 9), rnd.choice((1, 2, None))))
    views = spark.createDataFrame(rows, "customer_id bigint, timestamp timestamp, "
                                        "product_id bigint, view_duration int")
    got = {(r.customer_id, r.session_start): (r.session_end, r.views, r.distinct_products,
                                              r.total_duration)
           for r in behaviour.view_sessions(views).collect()}
    expected = {}
    for c in (1, 2, 3):
        mine = sorted(r for r in rows if r[0] == c)
        sessions = []
        for row in mine:
            if not sessions or row[1] - sessions[-1][-1][1] >= dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(row)
        for s in sessions:
            durations = [r[3] for r in s if r[3] is not None]
            expected[(c, s[0][1])] = (s[-1][1] + dt.timedelta(minutes=30), len(s),
                                      len({r[2] for r in s}), sum(durations) if durations else None)
    assert got == expected


def test_abandonment_and_attribution_match_brute_force(spark):
    rnd = random.Random(4)
    views = [(rnd.randint(1, 3), rnd.randint(1, 3), T0 + dt.timedelta(minutes=rnd.randint(0, 5000)))
             for _ in range(300)]
    buys = [(rnd.randint(1, 3), rnd.randint(1, 3), T0 + dt.timedelta(minutes=rnd.randint(0, 5000)),
             rnd.choice(("completed", "pending"))) for _ in range(120)]
    vdf = spark.createDataFrame(views, "customer_id bigint, product_id bigint, timestamp timestamp")
    pdf = spark.createDataFrame(buys, "customer_id bigint, product_id bigint, date_time timestamp, "
                                      "status string")
    got = {(r.customer_id, r.product_id): (r.abandoned_views, r.last_abandoned, r.ever_bought)
           for r in behaviour.browse_abandonment(vdf, pdf).collect()}
    done = [(c, p, t) for c, p, t, s in buys if s == "completed"]
    expected = {}
    for c, p, t in views:
        if not any(c == c2 and p == p2 and t <= t2 <= t + dt.timedelta(hours=24)
                   for c2, p2, t2 in done):
            n, last, _ = expected.get((c, p), (0, None, None))
            expected[(c, p)] = (n + 1, t if last is None else max(last, t),
                                any(c == c2 and p == p2 for c2, p2, _ in done))
    assert got == expected

    purchases = spark.createDataFrame(
        [(0, i, i, c, p, t) for i, (c, p, t, _) in enumerate(buys)],
        "source_partition int, source_offset bigint, transaction_id bigint, customer_id bigint, "
        "product_id bigint, date_time timestamp")
    live_views = vdf.withColumnRenamed("timestamp", "event_time")
    got = {r.source_offset: (r.last_view_time, r.views_in_hour)
           for r in behaviour.view_to_purchase_attribution(purchases, live_views).collect()}
    for i, (c, p, t, _) in enumerate(buys):
        hits = [tv for cv, pv, tv in views
                if cv == c and pv == p and t - dt.timedelta(hours=1) <= tv <= t]
        assert got[i] == (max(hits) if hits else None, len(hits))


def test_late_events_follow_the_arrival_order(spark):
    rnd = random.Random(8)
    rows = [(rnd.randint(0, 2), i, T0 + dt.timedelta(seconds=i),
             T0 + dt.timedelta(minutes=rnd.randint(0, 600))) for i in range(200)]
    df = spark.createDataFrame(rows, "source_partition int, source_offset bigint, "
                                     "broker_time timestamp, date_time timestamp")
    got = {r.source_offset: r.lateness_seconds for r in live.late_events(df, "date_time").collect()}
    expected, high = {}, None
    for part, off, broker, t in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if high is not None and t < high - dt.timedelta(hours=1):
            expected[off] = int((high - t).total_seconds())
        high = t if high is None else max(high, t)
    assert got == expected


def test_sale_gaps_and_churn_flags_match_brute_force(spark):
    rnd = random.Random(12)
    rows = []
    for c in range(1, 6):
        t = T0
        for _ in range(rnd.randint(1, 40) if c != 1 else 300):  # customer 1 is hot
            t += dt.timedelta(hours=rnd.choice((1, 5, 30, 200, 900)))
            rows.append((c, t, "completed"))
    rows.append((9, T0, "canceled"))
    df = spark.createDataFrame(rows, "customer_id bigint, date_time timestamp, status string")
    got = sorted((r.customer_id, round(r.gap_days, 9))
                 for r in behaviour.sale_gaps(df).collect())
    expected = []
    for c in range(1, 6):
        times = sorted(t for cc, t, s in rows if cc == c and s == "completed")
        expected += [(c, round((b - a).total_seconds() / 86400, 9)) for a, b in zip(times, times[1:])]
    assert got == sorted(expected)
    flags = {r.customer_id: r for r in behaviour.churn_flags(df).collect()}
    latest = max(t for _, t, s in rows if s == "completed")
    assert 9 not in flags
    for c, r in flags.items():
        gaps = sorted(g for cc, g in expected if cc == c)
        assert r.sales == len(gaps) + 1
        if not gaps:
            assert r.median_gap_days is None and r.churn_risk is False
            continue
        assert round(r.median_gap_days, 9) in gaps
        since = (latest - r.last_sale).total_seconds() / 86400
        assert r.churn_risk == (since > 3 * r.median_gap_days)
