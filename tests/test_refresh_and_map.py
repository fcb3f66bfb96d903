"""Summary refresh, coverage by area, the activity calendar and archive copies against plain versions."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from devicelake.model import DATAPOINT_SCHEMA
from devicelake.operators.coverage_map import coverage_map
from devicelake.plans import fleet, refresh

SCALE = "sf0.001"


def test_coverage_map_as_brute_force(spark):
    # Made-up readings, hours apart so that positions are carried over several chunks.
    rows, hour = [], 3_600_000
    for i in range(400):
        stream = "location" if i % 7 == 0 else "coverage"
        value = ["1.25, -3.5", "95,0", "nowhere", " -0.01,179.99 "][i // 7 % 4] if stream == "location" else ["5", "x", "-2.5e1", None][i % 4]
        rows.append((f"{i * 37 % 400:03}", stream, f"d{i % 5}" if i % 11 else None, i // 3 * hour // 2 if i % 13 else None, value))
    points = [(i, None, s, d, "o", "c", (e,) + (0.0,) * 11, None, v, None) for i, s, d, e, v in rows]
    got = {(r.lat_cell, r.lon_cell): (r.readings, r.devices, round(r.avg, 9)) for r in coverage_map(spark.createDataFrame(points, DATAPOINT_SCHEMA)).collect()}
    places = {"1.25, -3.5": (1.25, -3.5), " -0.01,179.99 ": (-0.01, 179.99)}
    cells = defaultdict(list)
    for _, stream, device, epoch, value in rows:
        if stream == "coverage" and value in ("5", "-2.5e1") and device and epoch is not None:
            known = [(e, i, places[v]) for i, s, d, e, v in rows if s == "location" and d == device and e is not None and e <= epoch and v in places]
            at = max(known)[2] if known else None
            cells[tuple(math.floor(10 * x) for x in at) if at else (None, None)].append((device, float(value)))
    assert len(cells) == 3
    assert got == {c: (len(v), len({d for d, _ in v}), round(sum(x for _, x in v) / len(v), 9)) for c, v in cells.items()}


def test_calendar_counts_every_dated_point(spark, data_root):
    days = fleet.series_activity_calendar(spark, f"{data_root}/{SCALE}")
    dated = spark.read.parquet(f"{data_root}/{SCALE}/datapoints.parquet").where("date.epoch is not null").count()
    assert days.agg(F.sum("points")).first()[0] == dated
    assert days.where("first_epoch > last_epoch or day != floor(first_epoch / 86400000) or day != floor(last_epoch / 86400000)").count() == 0


def test_refresh_touches_new_series_only_and_once(spark, data_root, scratch):
    base = f"{data_root}/{SCALE}"
    want = refresh.refresh_summaries_from_dumps(spark, base)
    spark.read.parquet(f"{base}/datapoints.parquet").write.parquet(f"{scratch}/points")
    lines = spark.read.parquet(f"{base}/dump_lines.parquet")
    run = lambda: refresh.refresh_stores(spark, lines, f"{scratch}/points", f"{scratch}/summaries", f"{scratch}/rejects")
    first = {r._id: (r["count"], r.accumulators, r.new_points) for r in run().collect()}
    assert first and first == {r._id: (r["count"], r.accumulators, r.new_points) for r in want.collect()}
    rejected = spark.read.parquet(f"{scratch}/rejects").count()
    assert run().count() == 0
    assert spark.read.parquet(f"{scratch}/rejects").count() == rejected > 0
