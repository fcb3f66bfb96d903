"""Queries without reference SQL, checked against brute-force pandas versions and stated bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest

from devicelake.plans import fleet

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def points(data_root) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_root}/{SCALE}/datapoints.parquet")
    df["epoch"] = df["date"].map(lambda d: None if d is None else d["epoch"])
    return df


def _base(data_root):
    return f"{data_root}/{SCALE}"


def _presence(points):
    p = points[(points.datastreamId == "presence") & points.deviceId.notna() & points.epoch.notna()].copy()
    p["state"] = p.value.map(lambda v: None if v is None else v.strip().lower())
    p = p[p.state.isin(["on", "off"])]
    return p.sort_values(["deviceId", "epoch", "_id"], kind="mergesort")


def test_presence_sessions(spark, data_root, points):
    want = []
    for dev, g in _presence(points).groupby("deviceId"):
        start = None
        prev = None
        for e, s in zip(g.epoch, g.state):
            if s == "on" and prev != "on":
                start = int(e)
            if s == "off" and prev == "on":
                want.append((dev, start, int(e), int(e) - start))
            prev = s
        if prev == "on":
            want.append((dev, start, None, None))
    got = [tuple(r) for r in fleet.presence_sessions(spark, _base(data_root)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_presence_uptime(spark, data_root, points):
    anchor, hours = 1296869399628, 24
    ws = anchor - hours * 3_600_000
    want = {}
    p = _presence(points)
    p = p[p.epoch <= anchor]
    for dev, g in p.groupby("deviceId"):
        e = [int(x) for x in g.epoch] + [anchor]
        known = on = 0
        for i, s in enumerate(g.state):
            piece = max(0, min(e[i + 1], anchor) - max(e[i], ws))
            known += piece
            on += piece if s == "on" else 0
        want[dev] = (known, on, on / known if known else None)
    got = {r.deviceId: (r.known_ms, r.on_ms, r.uptime) for r in fleet.presence_uptime(spark, _base(data_root)).collect()}
    assert got.keys() == want.keys()
    for dev, (k, o, u) in want.items():
        gk, go, gu = got[dev]
        assert (gk, go) == (k, o)
        assert (u is None and gu is None) or math.isclose(gu, u, rel_tol=1e-12)


def test_identifier_components(spark, data_root, points):
    ids = points[points.deviceId.notna() & points.datastreamId.isin(["imei", "imsi", "icc"])
                 & points.value.notna() & (points.value != "")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (stream, value), g in ids.groupby(["datastreamId", "value"]):
        devs = sorted(set(g.deviceId))
        for d in devs:
            find(d)
        for d in devs[1:]:
            a, b = find(devs[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for d in list(parent):
        members[find(d)].append(d)
    want = {d: (min(m), len(m)) for m in members.values() for d in m}
    got = {r.deviceId: (r.component, r.size) for r in fleet.identifier_components(spark, _base(data_root)).collect()}
    assert got == want


def _numeric(v):
    import re
    if v is None:
        return None
    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*", v)
    if not m:
        return None
    x = float(m.group(1))
    return x if math.isfinite(x) else None


def test_approx_quantiles_within_rank_error(spark, data_root, points):
    eps = 0.01
    cov = points[points.datastreamId == "coverage"].copy()
    cov["num"] = cov.value.map(_numeric)
    cov = cov[cov.num.notna()]
    key = ["deviceId", "organizationId", "channelId", "datastreamId"]
    groups = {tuple(None if isinstance(x, float) else x for x in k): sorted(g.num)
              for k, g in cov.groupby(key, dropna=False)}
    rows = fleet.approx_coverage_quantiles(spark, _base(data_root), eps).collect()
    assert len(rows) == len(groups)
    for r in rows:
        xs = groups[(r.deviceId, r.organizationId, r.channelId, r.datastreamId)]
        n = len(xs)
        assert r.readings == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            rank, e = math.ceil(p * n), math.ceil(eps * n)
            assert v in xs
            assert sum(x < v for x in xs) < rank + e
            assert sum(x <= v for x in xs) >= rank - e


def test_approx_distinct_devices_bound(spark, data_root, points):
    p = points[points.epoch.notna()].copy()
    p["day"] = (p.epoch // 86_400_000).astype("int64")
    exact = {(s, d): g.deviceId.dropna().nunique() for (s, d), g in p.groupby(["datastreamId", "day"], dropna=False)}
    for r in fleet.approx_distinct_devices(spark, _base(data_root)).collect():
        k = (r.datastreamId if r.datastreamId is not None else float("nan"), r.day)
        x = next(v for kk, v in exact.items() if (kk[0] == k[0] or (kk[0] != kk[0] and k[0] != k[0])) and kk[1] == k[1])
        assert abs(r.devices - x) <= 0.05 * x
        if x <= 10:
            assert r.devices == x


def test_approx_top_values_bounds(spark, data_root, points):
    k, eps = 10, 0.001
    d = points[(points.datastreamId != "coverage") & points.value.notna()]
    rows = fleet.approx_top_values(spark, _base(data_root), k, eps).collect()
    by_stream = defaultdict(list)
    for r in rows:
        by_stream[r.datastreamId].append(r)
    for stream, g in d.groupby("datastreamId", dropna=False):
        counts = g.value.value_counts()
        n = int(counts.sum())
        ck = int(counts.iloc[k - 1]) if len(counts) >= k else 0
        sk = stream if isinstance(stream, str) else None
        got = {r.value: r.estimated_count for r in by_stream[sk]}
        assert len(got) <= k
        for v, est in got.items():
            assert counts[v] <= est <= counts[v] + eps * n
            assert counts[v] >= ck - 2 * eps * n
        for v, c in counts.items():
            if c >= ck + 2 * eps * n:
                assert v in got


def test_sample_fraction_per_stream(spark, data_root, points):
    f = 0.05
    got = fleet.sample_points_by_stream(spark, _base(data_root), f, seed=3).toPandas()
    assert got._id.is_unique
    again = fleet.sample_points_by_stream(spark, _base(data_root), f, seed=3).toPandas()
    assert sorted(got._id) == sorted(again._id)
    for stream, g in points.groupby("datastreamId", dropna=False):
        n = len(g)
        s = int((got.datastreamId == stream).sum()) if isinstance(stream, str) else int(got.datastreamId.isna().sum())
        assert abs(s - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_location_clusters_cover_all_positions(spark, data_root):
    rows = fleet.location_clusters(spark, _base(data_root), k=4).collect()
    assert len(rows) == 4
    from devicelake.operators.clustering import positions
    from devicelake.sources.tables import datapoints
    assert sum(r.points for r in rows) == positions(datapoints(spark, _base(data_root))).count()


def test_forecast_beats_flat_mean_on_a_trend(spark):
    from devicelake.model import DATAPOINT_SCHEMA
    from devicelake.operators import forecast
    hour = 3_600_000
    anchor = 1_000 * hour
    rows = []
    # Made-up readings: a device whose coverage climbs one unit per hour.
    for h in range(0, 78):
        for j in range(3):
            e = anchor - 72 * hour + h * hour + j * 600_000
            rows.append((f"r{h}-{j}", None, "coverage", "dev", "o", "c", (e,) + (0.0,) * 11, None,
                         str(10 + h + (j - 1) * 0.5), None))
    df = spark.createDataFrame(rows, DATAPOINT_SCHEMA)
    train = df.where(df["date.epoch"] <= anchor)
    preds = forecast.forecast(train, anchor, horizon_hours=6).orderBy("hour_start").toPandas()
    truth = [10 + 72 + 1 + i for i in range(6)]
    mae = sum(abs(p - t) for p, t in zip(preds.forecast, truth)) / 6
    flat = sum(abs((10 + 10 + 72) / 2 - t) for t in truth) / 6
    assert len(preds) == 6 and mae < flat / 3


def test_duplicate_dump_files(spark, data_root):
    from collections import Counter

    from devicelake.plans import quality
    lines = pd.read_parquet(f"{data_root}/{SCALE}/dump_lines.parquet")
    content = {p: frozenset(Counter(g.line).items()) for p, g in lines.groupby("path")}
    groups = defaultdict(list)
    for p, c in content.items():
        groups[c].append(p)
    want = set()
    for paths in groups.values():
        if len(paths) >= 2:
            first = min(paths)
            want |= {(p, first, int((lines.path == p).sum())) for p in paths if p != first}
    got = {(r.path, r.duplicate_of, r.lines) for r in quality.duplicate_dump_files(spark, _base(data_root)).collect()}
    assert got == want and want
