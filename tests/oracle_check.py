"""Compare Spark job output with reference DuckDB statements."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["applications", "contact_attempts", "payments", "risk_configs", "offer_rules"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tz_localize") and getattr(v, "tzinfo", None) is not None:
        return v.tz_convert("UTC").tz_localize(None)
    if isinstance(v, pd.Timestamp):
        return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _sort_key(row):
    return tuple((v is not None, str(v) if not isinstance(v, (int, float)) else f"{float(v):+030.10f}")
                 for v in row)


def compare(spark_df, expected: pd.DataFrame, ordered: bool = False, max_report: int = 5) -> list[str]:
    """Differences between a Spark result and the expected frame (empty when equal)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        return [f"columns differ: {list(got.columns)} vs {list(expected.columns)}"]
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")
    g, e = _rows(got), _rows(expected)
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    for i, (rg, re_) in enumerate(zip(g, e)):
        bad = [c for c, x, y in zip(got.columns, rg, re_) if not _close(x, y)]
        if bad:
            problems.append(f"row {i}: {bad}: {rg} vs {re_}")
            if len(problems) >= max_report:
                break
    return problems
