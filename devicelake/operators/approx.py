"""Approximate aggregates with stated error bounds, and sampling.

All of these are mergeable sketches that Spark aggregates partially on the
map side, so a hot series or stream never funnels raw rows into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelake.functions.streams import is_continuous
from devicelake.functions.time import day_number
from devicelake.model import KEY
from devicelake.operators.coverage import readings

# log2 of the HLL sketch's bucket count: relative standard error about 0.4 %.
HLL_LG_K = 16


def _distinct_estimate(col: str):
    """HLL estimate of distinct non-null values (exact for small sets, within 5 % beyond).

    The sketch passes over empty strings, so every value gets a first character.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), HLL_LG_K))


def coverage_quantiles(df: DataFrame, eps: float = 0.01) -> DataFrame:
    """Approximate median and 90th percentile of numeric coverage per series within rank error ``eps``."""
    accuracy = max(10_000, int(math.ceil(10.0 / eps)))
    r = readings(df, require_epoch=False)
    agg = r.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("reading", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select(*KEY, "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def distinct_devices(df: DataFrame) -> DataFrame:
    """Per stream and UTC day: exact points and an estimate of distinct devices."""
    rows = df.where(F.col("date.epoch").isNotNull())
    return rows.groupBy("datastreamId", day_number(F.col("date.epoch")).alias("day")).agg(
        F.count(F.lit(1)).alias("points"), _distinct_estimate("deviceId").alias("devices"))


def distinct_values(df: DataFrame) -> DataFrame:
    """Per discrete series: exact points and an estimate of distinct non-null values."""
    return df.where(~is_continuous()).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("points"), _distinct_estimate("value").alias("distinct_values"))


def top_values(df: DataFrame, k: int = 10, eps: float = 0.001) -> DataFrame:
    """Approximately most frequent values of each discrete stream (frequent-items sketch).

    The sketch tracks enough items that every estimate exceeds the exact
    count by at most ``eps`` times the stream's values.
    """
    tracked = max(k, 1 << int(math.ceil(math.log2(4.0 / eps))))
    rows = df.where(~is_continuous() & F.col("value").isNotNull())
    top = rows.groupBy("datastreamId").agg(F.expr(f"approx_top_k(value, {int(k)}, {int(tracked)})").alias("_top"))
    items = top.select("datastreamId", F.explode("_top").alias("_t")).select(
        "datastreamId", F.col("_t.item").alias("value"), F.col("_t.count").cast("bigint").alias("estimated_count"))
    w = Window.partitionBy("datastreamId").orderBy(F.col("estimated_count").desc(), F.col("value").asc())
    return items.select("datastreamId", F.row_number().over(w).cast("int").alias("rank"), "value",
                        "estimated_count")


def sample_by_stream(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Sample keeping each row with the same probability, so every stream keeps the same share.

    A row's ``_id`` and the seed decide, so the sample does not depend on how the rows are stored.
    """
    draw = F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(1 << 40))
    return df.where(draw < F.lit(int(fraction * (1 << 40)))).select(
        "_id", "datastreamId", "deviceId", F.col("date.epoch").alias("date_epoch"), "value")
