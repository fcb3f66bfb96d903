"""Archives, exports, clones, compaction, restore and keyed-summary writes."""

from __future__ import annotations

import json

import pytest

from devicelake.model import KEYED_SUMMARY_SCHEMA
from devicelake.operators import documents
from devicelake.plans import keyed
from tests.test_analytics import frame, golden

# Made-up archive lines: plain and wrapped ids and epochs, a null and a missing
# value, an extra field, and lines that are not documents.
LINES = [
    '{"deviceId":"dev1","organizationId":"org1","channelId":"ch1","datastreamId":"coverage","date":{"epoch":1296868500000},"value":9.0}',
    '{"deviceId":"dev1","organizationId":"org1","channelId":"ch1","datastreamId":"coverage","date":{"epoch":1296868560000},"value":null}',
    '{"_id":{"$oid":"000000000000000000000001"},"deviceId":"dev1","organizationId":"org1","channelId":"ch1","datastreamId":"presence","date":{"epoch":{"$numberLong":"1296868500000"}},"value":"ON","note":"keep"}',
    '{"_id":"x2","deviceId":"dev2","datastreamId":"presence","date":{"epoch":1296868500000}}',
    '',
    '   ',
    '{"_id":"x3","deviceId":"dev2"',
    '[1,2]',
    '{"_id":"x4","deviceId":"dev2","datastreamId":"presence"}',
    '{"_id":"x5","deviceId":"dev2","date":{"epoch":5}}',
    '{"_id":"x6","datastreamId":"presence","date":{"epoch":5}}',
]


def _lines(spark):
    return spark.createDataFrame([("/arc/a.json", l) for l in LINES], "path string, line string")


def test_keyed_text_lines(spark):
    rows = documents.keyed_text_lines(golden(spark)).collect()
    line = next(r.line for r in rows if r._id == "a1")
    assert line.startswith("(a1,{") and line.endswith("})")
    assert json.loads(line[len("(a1,"):-1])["value"] == "9"


def test_insert_new_twice_inserts_nothing(spark, scratch):
    fresh = keyed.keyed_frame(golden(spark), 0)
    target = f"{scratch}/summaries"
    first = keyed.insert_new(spark, fresh, target).count()
    assert first == fresh.count()
    assert keyed.insert_new(spark, fresh, target).count() == 0
    assert spark.read.parquet(target).count() == first


def test_upsert_replaces_and_keeps(spark):
    fresh = keyed.keyed_frame(golden(spark), 0)
    stored = spark.createDataFrame([
        (("dev1", "coverage", "org1", "ch1"), 1, 1.0, 1.0, 1.0, None),
        (("gone", "coverage", None, "ch9"), 2, 2.0, 2.0, 2.0, None),
    ], KEYED_SUMMARY_SCHEMA)
    once = keyed.upsert(fresh, stored)
    rows = {tuple(r._id): r for r in once.collect()}
    assert rows[("dev1", "coverage", "org1", "ch1")]["count"] == 4
    assert rows[("gone", "coverage", None, "ch9")]["count"] == 2
    twice = keyed.upsert(fresh, once)
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))
