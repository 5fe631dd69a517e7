"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb


def duck_views(data_dir: str, tables=("interval_readings", "stage_lines", "mixture_models", "customer_segments")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _canon(float(v), digits)
    if isinstance(v, (_dt.datetime,)):
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _canon(v.tolist(), digits)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def canonical_rows(rows, digits=9):
    out = [tuple(_canon(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same(df, con, sql, columns=None, digits=9):
    columns = columns or df.columns
    got = canonical_rows(spark_rows(df, columns), digits)
    exp = canonical_rows(duck_rows(con, sql, columns), digits)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for a, b in zip(got, exp):
        assert a == b, f"first difference:\n spark {a}\n duck  {b}"
