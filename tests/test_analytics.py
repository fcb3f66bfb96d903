"""Series analytics on hand-built points: statistics, histograms and both document shapes."""

from __future__ import annotations

import math

from devicelake.model import DATAPOINT_SCHEMA, TIME_FIELDS
from devicelake.operators import documents, filters, summaries
from devicelake.plans.analytics import analyze_archive_lines, analyze_frame

ANCHOR = 1296869399628


def point(_id, stream, device, epoch, value, channel="ch1", org="org1", note=None):
    date = None if epoch is None else (epoch, *[0.0] * len(TIME_FIELDS))
    return (_id, None, stream, device, org, channel, date, None, value, note)


def frame(spark, rows):
    return spark.createDataFrame(rows, DATAPOINT_SCHEMA)


def golden(spark):
    rows = [
        point("a1", "coverage", "dev1", 1296868500000, "9"),
        point("a2", "coverage", "dev1", 1296868560000, "10"),
        point("a3", "coverage", "dev1", 1296868620000, "100"),
        point("a4", "coverage", "dev1", 1296865799628, "77"),
        point("a5", "coverage", "dev2", 1296865799629, "42.5"),
        point("a6", "coverage", "dev3", 1296869399629, "5"),
        point("a7", "presence", "dev1", 1296868500000, "ON"),
        point("a8", "presence", "dev1", 1296868560000, "OFF"),
        point("a9", "presence", "dev1", 1296868620000, "ON"),
        point("b1", "imei", "dev1", 1296868500000, "000000000000017"),
        point("b2", "coverage", "dev4", 1296868500000, "n/a"),
        point("b3", "coverage", "dev4", 1296868500001, None),
        point("b4", "presence", "dev5", 1296868500000, None),
        point("b5", None, "dev5", 1296868500000, "x"),
        point("b6", "coverage", "dev6", None, "1"),
    ]
    return frame(spark, rows)


def test_continuous_statistics(spark):
    df = filters.lookback(golden(spark), 1, ANCHOR)
    stats = {r.deviceId: r for r in summaries.coverage_stats(filters.for_stream(df, "coverage")).collect()}
    d1 = stats["dev1"]
    assert (d1["count"], d1["max"], d1["min"]) == (3, 100.0, 9.0)
    assert math.isclose(d1["avg"], 39.666666666, rel_tol=1e-9)
    assert math.isclose(d1["stddev"], 52.2525916, rel_tol=1e-7)
    assert stats["dev2"]["stddev"] is None and stats["dev2"]["count"] == 1
    assert stats["dev3"]["avg"] == 5.0
    # A non-numeric value counts but is not averaged; a null value does not count.
    assert (stats["dev4"]["count"], stats["dev4"]["avg"]) == (1, None)


def test_text_extrema(spark):
    df = filters.lookback(golden(spark), 1, ANCHOR)
    rows = {r.deviceId: r for r in summaries.coverage_stats_text_extrema(filters.for_stream(df, "coverage")).collect()}
    assert (rows["dev1"]["max"], rows["dev1"]["min"]) == (9.0, 10.0)


def test_analyze_shapes_and_histograms(spark):
    out = {(r.deviceId, r.datastreamId): r for r in analyze_frame(golden(spark), 1, ANCHOR).collect()}
    presence = out[("dev1", "presence")]
    assert presence.stats is None
    assert [(a.name, a["count"]) for a in presence.accumulators] == [("OFF", 1), ("ON", 2)]
    assert [(a.name, a["count"]) for a in out[("dev5", "presence")].accumulators] == [(None, 1)]
    assert out[("dev5", None)].accumulators[0].name == "x"
    assert out[("dev1", "coverage")].accumulators is None
    assert ("dev6", "coverage") not in out
    # Histogram counts sum to the kept rows of the series.
    assert sum(a["count"] for a in presence.accumulators) == 3


def test_null_sorts_first_in_histograms(spark):
    rows = [point(f"i{i}", "location", "d", 1296868500000 + i, v) for i, v in enumerate(["b", None, "A", "é", "b"])]
    acc = summaries.analyze(frame(spark, rows)).collect()[0].accumulators
    assert [(a.name, a["count"]) for a in acc] == [(None, 1), ("A", 1), ("b", 2), ("é", 1)]


def test_keyed_counts_rows(spark):
    rows = [point("k1", "coverage", "d", 1296868500000, "4"), point("k2", "coverage", "d", 1296868500001, None),
            point("k3", "coverage", "d", 1296868500002, "bad")]
    k = summaries.keyed_summaries(frame(spark, rows)).collect()[0]
    assert (k["count"], k["avg"], k["_id"]["datastreamId"]) == (3, 4.0, "coverage")


def test_summary_documents_keep_nulls(spark):
    import json
    out = documents.summary_documents(summaries.analyze(golden(spark))).collect()
    docs = {(r.deviceId, r.datastreamId): json.loads(r.doc) for r in out}
    d = docs[("dev2", "coverage")]
    assert list(d) == ["deviceId", "organizationId", "channelId", "datastreamId", "stats"]
    assert d["stats"]["stddev"] is None
    assert "accumulators" in docs[("dev1", "presence")]


def test_archive_analysis_equals_collection_analysis(spark):
    df = golden(spark)
    lines = documents.archive_lines(df).selectExpr("'/a/part-0.json' as path", "line")
    from_archive = sorted(map(str, analyze_archive_lines(lines, None).collect()))
    from_collection = sorted(map(str, analyze_frame(df, None).collect()))
    assert from_archive == from_collection
