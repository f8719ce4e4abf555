"""Comparing a Spark result with the rows of a reference SQL statement run in DuckDB.

Decimals must be equal to the last place; doubles may differ by rounding.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "ledger_events", "ledger_labels", "confirmation_lines", "late_confirmation_lines", "maker_confirmation_lines",
    "case_events", "asset_classes",
)


def run_reference_sql(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, (float, decimal.Decimal)):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    return str(v)


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, (float, decimal.Decimal)):
            out.append((1, f"{v:.3f}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return a == b
    if isinstance(a, (float, decimal.Decimal)) and isinstance(b, (float, decimal.Decimal)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, ref_cols, ref_rows, key: list[str] | None = None) -> None:
    got_cols = spark_df.columns
    assert got_cols == ref_cols, f"columns differ: {got_cols} != {ref_cols}"
    got = [tuple(_canon(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_canon(v) for v in r) for r in ref_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key:
        idx = [got_cols.index(k) for k in key]
        got.sort(key=lambda r: [str(r[i]) for i in idx])
        want.sort(key=lambda r: [str(r[i]) for i in idx])
    else:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n spark {g}\n   sql {w}"
