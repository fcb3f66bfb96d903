"""Retiring old points and erasing devices: nothing lost, nothing left, and nothing to do the second time."""

from __future__ import annotations

from pathlib import Path

import pytest

from devicelake.model import DATAPOINT_SCHEMA, KEYED_SUMMARY_SCHEMA
from devicelake.plans import retention
from devicelake.sources import versioned
from tests.helpers import spark_rows

HOUR = 3_600_000


def _points(spark):
    # Made-up points: repeats, null times and streams, text that needs escaping.
    rows = []
    for i in range(60):
        epoch = None if i % 10 == 0 else i * HOUR
        value = ['a "b"\n \\', None, "9.50", "é🙂" * 500, ""][i % 5]
        rows.append((f"{i // 2:024x}", None, None if i % 7 == 0 else f"s{i % 3}", f"d{i % 4}", "o", "c", (epoch,) + (0.0,) * 11, None, value, "keep" if i % 2 else None))
    return spark.createDataFrame(rows + rows[5:9], DATAPOINT_SCHEMA)


def test_retire_moves_once(spark, scratch):
    points = _points(spark)
    versioned.write_version(points, f"{scratch}/store")
    run = lambda: retention.retire(spark, f"{scratch}/store", f"{scratch}/archives", hours=24, anchor_ms=54 * HOUR)
    first = run().collect()
    assert sum(r.moved for r in first) == points.where(f"date.epoch <= {30 * HOUR}").count() > 0
    archives = retention.retired_archives(spark, f"{scratch}/store", f"{scratch}/archives")
    kept = spark.read.parquet(versioned.latest_version(spark, f"{scratch}/store"))
    both = retention.read_retired(spark, archives[0], points).unionByName(kept)
    assert len(archives) == 1 and spark_rows(both) == spark_rows(points)
    second = run().collect()
    assert {r.moved for r in second} == {0} and sum(r.kept for r in second) == kept.count()
    assert len(versioned.complete_versions(spark, f"{scratch}/store")) == 2


def test_damaged_archive_leaves_the_store(spark, scratch, monkeypatch):
    versioned.write_version(_points(spark), f"{scratch}/store")
    read = retention.read_retired
    monkeypatch.setattr(retention, "read_retired", lambda *a: read(*a).where("value is not null"))
    with pytest.raises(RuntimeError, match="left as it is"):
        retention.retire(spark, f"{scratch}/store", f"{scratch}/archives", hours=24, anchor_ms=54 * HOUR)
    assert len(versioned.complete_versions(spark, f"{scratch}/store")) == 1
    assert retention.retired_archives(spark, f"{scratch}/store", f"{scratch}/archives") == []
    assert len(list(Path(scratch, "archives").iterdir())) == 1  # left behind, but not counted


def test_erase_leaves_nothing(spark, scratch):
    # Made-up archive and dump lines, some cut short.
    archive = ['{"deviceId":"d1","note":"d2"}', '{"deviceId":"d\\u0031"}', '{"deviceId":"d2","x":"d1"}', '{"deviceId":"d1","va', '{"x":"d1","deviceId":"d2"', '["d1"]', '"d1"', "d1", "", '{"deviceId":null}']
    dump = ["c;d1;x;x;5|1", "c; d2\t;x", "c;d11;x", "d1;c", "", "c", "c;d1"]
    tables = {
        "datapoints": _points(spark),
        "archive_lines": spark.createDataFrame([("f", x) for x in archive], "path string, line string"),
        "dump_lines": spark.createDataFrame([("f", x) for x in dump], "path string, line string"),
        "summary_docs": spark.createDataFrame([(("d1", "s", "o", "c"), 1, None, None, None, None), (None, 2, None, None, None, None)], KEYED_SUMMARY_SCHEMA)}
    stores = {name: f"{scratch}/{name}" for name in tables}
    for name, df in tables.items():
        versioned.write_version(df, stores[name])
    erased = {(r.source, r.deviceId): r.erased for r in retention.erase(spark, stores, ["d1", "d2", "d1", "nobody"]).collect()}
    d1, d2 = (tables["datapoints"].where(f"deviceId = '{d}'").count() for d in ("d1", "d2"))
    assert erased == {("datapoints", "d1"): d1, ("datapoints", "d2"): d2, ("archive_lines", "d1"): 4, ("archive_lines", "d2"): 2,
                      ("dump_lines", "d1"): 2, ("dump_lines", "d2"): 1, ("summary_docs", "d1"): 1, ("summary_docs", "d2"): 0,
                      **{(s, "nobody"): 0 for s in tables}}
    left = {name: spark.read.parquet(versioned.latest_version(spark, root)) for name, root in stores.items()}
    assert sorted(r.line for r in left["archive_lines"].collect()) == sorted(['["d1"]', '"d1"', "d1", "", '{"deviceId":null}'])
    assert spark_rows(left["datapoints"]) == spark_rows(tables["datapoints"].where("deviceId not in ('d1', 'd2')"))
    assert {r.erased for r in retention.erase(spark, stores, ["d1", "d2"]).collect()} == {0}
