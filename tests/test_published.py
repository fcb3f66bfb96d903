"""Publishing: once per name, as often as wanted per warehouse, and what a missing table gives."""

from __future__ import annotations

import pytest

from devicelake.plans import published
from devicelake.sources import tables


def test_publish_probe_and_query(spark, data_root):
    base = f"{data_root}/sf0.001"
    for _ in range(2):  # a second run finds what the first left
        rows = published.publish_datapoints(spark, base).count()
        assert tuple(published.probe_published(spark, base).first()) == ("ed_datapoints", True, rows)
        assert published.adhoc_sql_published(spark, base, "SELECT count(*) AS n FROM IDENTIFIER(:table)").first().n == rows > 0
        assert published.adhoc_sql_published(spark, base).count() > 0
    assert published.probe(spark, "no_such_table") == (False, None)
    name = f"{published.new_schema(spark)}.points"
    published.publish(spark, tables.datapoints(spark, base), name)
    with pytest.raises(Exception, match="already exists"):
        published.publish(spark, tables.datapoints(spark, base), name)


def test_stream_filter_reaches_the_scan(spark, data_root):
    from devicelake.plans import fleet

    for job in (fleet.coverage_hourly, fleet.coverage_trend_fit, fleet.presence_uptime):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(datastreamId," in plan
