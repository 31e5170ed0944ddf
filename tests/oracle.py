"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("raw_orders", "raw_order_items", "raw_customers", "raw_products")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v.to_integral_value() else v.quantize(decimal.Decimal("0.0001")))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_canon(x) for x in v))
    if v is None:
        return ("~",)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _key(row):
    return tuple(("0",) if x[0] == "~" else ("1", repr(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def compare(spark_df, con, sql: str, ignore: tuple[str, ...] = ()) -> None:
    """Assert that both sides hold the same rows (order-insensitive) and column names."""
    cols = [c for c in spark_df.columns if c not in ignore]
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    rel = con.sql(sql)
    names = [c for c in rel.columns if c not in ignore]
    assert names == cols, f"columns differ: {names} vs {cols}"
    idx = [rel.columns.index(c) for c in names]
    want = [tuple(r[i] for i in idx) for r in rel.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    got_s = sorted(got, key=lambda r: _key([_canon(x) for x in r]))
    want_s = sorted(want, key=lambda r: _key([_canon(x) for x in r]))
    bad = [(g, w) for g, w in zip(got_s, want_s) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs reference {bad[0][1]}"
