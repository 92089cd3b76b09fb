"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "loan_lines", "loan_docs", "borrowers", "income_reports", "feature_requests",
    "holidays", "events", "orders", "customer",
]


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (decimal.Decimal,)):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return _close(b, a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _plain_date(v):
    """A time at midnight as its date: DuckDB returns both alike."""
    return v.date() if isinstance(v, dt.datetime) and v.time() == dt.time(0) else v


def assert_same(spark_df, root: str, sql: str, key: list[str], rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Assert the Spark DataFrame equals the DuckDB statement row for row, by key."""
    left = [{k: _norm(v) for k, v in r.asDict().items()} for r in spark_df.collect()]
    right_df = duckdb_rows(root, sql)
    right = [{k: _norm(v) for k, v in rec.items()} for rec in right_df.to_dict("records")]
    cols = spark_df.columns
    assert list(right_df.columns) == cols, (list(right_df.columns), cols)
    lk = {tuple(_plain_date(r[k]) for k in key): r for r in left}
    rk = {tuple(_plain_date(r[k]) for k in key): r for r in right}
    assert len(lk) == len(left), "duplicate keys in the Spark result"
    assert set(lk) == set(rk), (
        f"key sets differ: only spark {list(set(lk) - set(rk))[:5]}, only sql {list(set(rk) - set(lk))[:5]}"
    )
    bad = []
    for k, r in lk.items():
        o = rk[k]
        for c in cols:
            if not _close(r[c], o[c], rel, abs_):
                bad.append((k, c, r[c], o[c]))
    assert not bad, f"{len(bad)} differing cells, e.g. {bad[:5]}"
    return len(left)
