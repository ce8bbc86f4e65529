"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("shoppers", "product_catalog", "purchase_messages", "view_messages", "feed_messages",
          "purchase_history", "view_history")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def normalise(rows):
    def key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=key)


def mismatches(spark_rows, sql_rows, tol: float = 1e-6):
    """Row-by-row differences after sorting both sides; empty when they agree."""
    a, b = normalise(spark_rows), normalise(sql_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            problems.append(f"widths differ: {ra} vs {rb}")
            continue
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                    problems.append(f"{ra} vs {rb}")
                    break
            elif x != y:
                problems.append(f"{ra} vs {rb}")
                break
        if len(problems) > 5:
            break
    return problems
