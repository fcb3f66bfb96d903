"""Dump ingest: file selection, typing, line layouts and rejects on hand-built lines."""

from __future__ import annotations

import pytest

from devicelake.operators import ingest
from devicelake.plans.ingest import ingest_lines_to_store

# Made-up dump lines in the three layouts, with one line per reject reason.
GOOD = [
    ("/in/ed_status.csv", "ch1;dev1;x;x;9|1296868500000"),
    ("/in/ed_status.csv", "ch1;dev1;x;x;10|1296868560000"),
    ("/in/ed_status.csv", "ch1;dev1;x;x;100|1296868620000"),
    ("/in/ed_status.csv", "ch1;dev1;x;x;77|1296865799628"),
    ("/in/ed_status.csv", "ch1;dev2;x;x;42.5|1296865799629"),
    ("/in/ed_status.csv", "ch1;dev3;x;x;5|1296869399629"),
    ("/in/ed_presence.csv", "ch1;dev1;x;x;x;ON|1296868500000"),
    ("/in/ed_presence.csv", "ch1;dev1;x;x;x;OFF|1296868560000"),
    ("/in/ed_presence.csv", "ch1;dev1;x;x;x;ON|1296868620000\r"),
    ("/in/ed_inventory_imei.csv", "ch1;dev1;x;x;000000000000017|1296868500000"),
    ("/in/ed_inventory_imsi.csv", "ch1;dev1;x;x;001010000000001|1296868500000"),
    ("/in/ed_inventory_icc.csv", "ch1;dev1;x;x;8900000000000000001|1296868500000"),
    ("/in/ed_inventory_manufacturer.csv", "ch1;dev1;x;x;Acme|M100|1296868500000"),
    ("/in/ed_inventory_firmware.csv", "ch1;dev1;x;x;1.2.0|1296868500000"),
    ("/in/ed_location.csv", "ch1;dev1;x;x;40.4,-3.7|1296868500000"),
]
BAD = [
    ("/in/notes.csv", "ch1;dev1;x;x;a|1296868500000", "unknown_file_type"),
    ("/in/status.csv", "ch1;dev1", "missing_payload"),
    ("/in/status.csv", "", "missing_payload"),
    ("/in/status.csv", "ch1;dev1;x;x;9", "bad_epoch"),
    ("/in/status.csv", "ch1;dev1;x;x;9|soon", "bad_epoch"),
    ("/in/status.csv", "ch1;dev1;x;x;high|1296868500000", "bad_value"),
    ("/in/status.csv", "ch1;dev1;x;x;NaN|1296868500000", "bad_value"),
]
SKIPPED = [
    ("/in/GPRS_Session_status.csv", "ch1;dev1;x;x;9|1296868500000"),
    ("/in/status.CSV", "ch1;dev1;x;x;9|1296868500000"),
    ("/in/status.txt", "ch1;dev1;x;x;9|1296868500000"),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line string")


def test_points_and_rejects(spark):
    lines = _lines(spark, GOOD + [(p, l) for p, l, _ in BAD] + SKIPPED)
    parsed = ingest.parse_lines(lines)
    points = ingest.to_datapoints(parsed, "org1").collect()
    assert len(points) == 15
    by_stream = {}
    for p in points:
        by_stream.setdefault(p.datastreamId, []).append(p)
    assert sorted(by_stream) == ["coverage", "firmware", "icc", "imei", "imsi", "location", "manufacturer",
                                 "presence"]
    assert [p.value for p in by_stream["imei"]] == ["000000000000017"]
    assert by_stream["manufacturer"][0].date.epoch == 1296868500000
    assert by_stream["manufacturer"][0].value == "Acme"
    assert {p.date.epoch for p in by_stream["presence"]} == {1296868500000, 1296868560000, 1296868620000}
    p = points[0]
    assert p.feedId is None and p["from"] is None and p.organizationId == "org1"
    assert p.date.year == 0.0 and p.date.second == 0.0
    rejects = sorted((r.file, r.line, r.reason) for r in ingest.rejects(parsed).collect())
    assert rejects == sorted(BAD)


def test_every_selected_line_is_a_point_or_a_reject(spark):
    lines = _lines(spark, GOOD + [(p, l) for p, l, _ in BAD] + SKIPPED)
    parsed = ingest.parse_lines(lines)
    assert parsed.count() == len(GOOD) + len(BAD)
    assert parsed.where("reason is null").count() == len(GOOD)


@pytest.mark.parametrize("name,selected,file_type", [
    ("GPRS_Session_status.csv", False, None),
    ("status.CSV", False, None),
    ("status.csv.bak", True, "coverage"),
    ("Presence_status.csv", True, "presence"),
    ("inventory_imsi_imei.csv", True, "imei"),
    ("inventory_status.csv", True, "unknown"),
    ("imei.csv", True, "unknown"),
    ("_ed_location_1.csv", True, "location"),
])
def test_classification_by_name_only(spark, name, selected, file_type):
    lines = _lines(spark, [(f"/landing/presence_replay/{name}", "x"), (f"/other/{name}", "y")])
    rows = ingest.classify_files(lines).collect()
    assert {(r.file_name, r.selected, r.file_type, r.lines) for r in rows} == {(name, selected, file_type, 1)}


def test_fail_mode_raises(spark):
    lines = _lines(spark, GOOD + [("/in/status.csv", "ch1;dev1;x;x;high|1296868500000")])
    with pytest.raises(Exception, match="rejected dump line"):
        ingest.to_datapoints(ingest.parse_lines(lines), on_error="fail").collect()


def test_ingest_job_writes_points_and_rejects(spark, scratch):
    lines = _lines(spark, GOOD + [(p, l) for p, l, _ in BAD])
    ingest_lines_to_store(lines, f"{scratch}/points", f"{scratch}/rejects", organization="org1")
    assert spark.read.parquet(f"{scratch}/points").count() == 15
    assert spark.read.parquet(f"{scratch}/rejects").count() == len(BAD)
