"""Result comparison helpers: rows as normalised, order-free multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ["datapoints", "dump_lines", "archive_lines", "summary_docs", "stream_catalog"]


def _norm(v, digits: int = 8):
    if isinstance(v, Row):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df) -> Counter:
    return Counter(_norm(tuple(r)) for r in df.collect())


def duckdb_rows(base_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return Counter(_norm(tuple(r)) for r in con.sql(sql).fetchall())


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9)
    return x == y


def _coarse(v):
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    if isinstance(v, float):
        return round(v, 2)
    return v


def same_rows(a: Counter, b: Counter) -> bool:
    """Equal multisets of rows, floats compared with a relative tolerance."""
    if a == b:
        return True
    xs = sorted(a.elements(), key=lambda r: repr(_coarse(r)))
    ys = sorted(b.elements(), key=lambda r: repr(_coarse(r)))
    return len(xs) == len(ys) and all(_close(x, y) for x, y in zip(xs, ys))


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in first: {only_a}\nonly in second: {only_b}"
