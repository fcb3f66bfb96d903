"""Corpus jobs that have reference SQL return the same rows as DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from devicelake.llm import jobs

SQL = Path(jobs.__file__).parent / "sql"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name, job", [("ranked_documents", jobs.ranked_documents), ("fill_middle", jobs.fill_in_middle)])
def test_same_rows(spark, data_root, scale, name, job):
    base = Path(data_root) / scale
    if not base.exists():
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, job(spark, str(base)).collect()), key=key) == sorted(con.sql((SQL / f"{name}.sql").read_text()).fetchall(), key=key)
