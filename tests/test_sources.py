"""Reading and writing stores: keyed documents, raw dump files, inferred archives, number text, kept views."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from devicelake.operators import filters
from devicelake.sources import dumps, store
from tests.test_analytics import frame, point


def test_read_keyed(spark, scratch):
    spark.createDataFrame([("k1", 1, None), (None, 2, "é\n")], "_id string, n int, text string").write.json(f"{scratch}/docs")
    rows = {r._id: json.loads(r.doc) for r in store.read_keyed(spark, f"{scratch}/docs", format="json").collect()}
    assert rows["k1"]["n"] == 1 and rows[None] == {"_id": None, "n": 2, "text": "é\n"}
    by_number = store.read_keyed(spark, f"{scratch}/docs", format="json", key="n")
    assert sorted(r.n for r in by_number.collect()) == [1, 2]


def test_read_dump_files(spark, scratch):
    # Made-up dump files, one of them in a sub-folder.
    files = {"a_coverage.csv": "ch;dev;x;x;5|1\r\n\nch;dev\n", "later/b_presence.csv": "ch;dev;x;x;x;ON|2"}
    for name, text in files.items():
        Path(scratch, name).parent.mkdir(exist_ok=True)
        Path(scratch, name).write_text(text)
    rows = dumps.read_dump_files(spark, scratch).collect()
    found = sorted((r.path.rsplit("/", 1)[1], r.line) for r in rows)
    assert found == [("a_coverage.csv", ""), ("a_coverage.csv", "ch;dev"), ("a_coverage.csv", "ch;dev;x;x;5|1"), ("b_presence.csv", "ch;dev;x;x;x;ON|2")]
    assert all(r.modified is not None for r in rows)
    assert dumps.read_dump_files(spark, scratch, recursive=False).count() == 3


NUMBERS = ["9.50", "0.0005", "1e5", "-0.0", "1E-7", "100000000000000000000000.10", "0", "-12"]


def test_persisted_view(spark):
    points = frame(spark, [point("a", "coverage", "d", 5, value="5"), point("b", "coverage", "d", 6, value="6")])
    with filters.persisted_view(points) as view:
        assert view.is_cached and view.count() == 2 and view.where("value = '5'").count() == 1
    assert not view.is_cached
    with pytest.raises(ZeroDivisionError), filters.persisted_view(points) as view:
        1 / 0
    assert not view.is_cached
