"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import collections
import decimal
import math
import os

import duckdb

from atlasgraph.schemas import INPUTS


def duck_connect(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUTS:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def bag(rows, columns):
    return collections.Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def compare(spark_df, con, sql: str, limit: int = 5):
    """Return (ok, message) after comparing both results as bags of rows."""
    cols = spark_df.columns
    got = bag([r.asDict() for r in spark_df.collect()], cols)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want_rows = [dict(zip(names, r)) for r in cur.fetchall()]
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"reference lacks columns {missing}"
    want = bag(want_rows, cols)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:limit]
    lack = list((want - got).items())[:limit]
    return False, (f"spark {sum(got.values())} rows, reference {sum(want.values())};"
                   f" only in spark: {extra}; only in reference: {lack}")
