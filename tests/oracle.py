"""Compare a job's result with SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "sales_feed", "delivery_files", "delivery_lines", "warehouse_sales", "validation_runs", "run_sources",
    "suite_rules", "target_columns", "lineitem", "documents", "events", "customer", "orders",
)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()], df.columns


def _sort_key(row):
    # Floats are summed in different orders by the two engines; sort on a
    # rounded form so rows still line up.
    return repr(tuple(f"{v:.6g}" if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, root: str, sql: str, ordered: bool = False):
    got, gcols = rows_of(df)
    cols, want = duck(root, sql)
    assert [c.lower() for c in gcols] == [c.lower() for c in cols], (gcols, cols)
    want = [tuple(_norm(v) for v in r) for r in want]
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
