"""Ordered per-entity sequences that stay parallel when one entity is hot.

A plain ``lag`` over ``Window.partitionBy(device)`` sends every row of a device
to one task; a gateway reporting a third of the fleet's rows would then be one
task.  Here each entity's timeline is cut into time chunks: the window runs per
(entity, chunk), and the first row of each chunk takes its predecessor from a
small per-chunk summary (the last row of the nearest earlier non-empty chunk).
The summary has one row per (entity, chunk), so its own window is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelake.model import HOUR_MS


#: Bounds of the classes in which values are summed.
MAGNITUDES = [0.0, 1e4, 1e9, 1e18, 1e60, float("inf")]


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on columns where null equals null; the right side's key columns are dropped."""
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return out
    return out.drop(*renamed.values())


def with_previous(df: DataFrame, by: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  time_col: str, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Add ``prev_<c>`` for every column in ``carry``, plus ``has_prev``.

    The previous row is the one before in ``order`` (which must make rows
    unique, e.g. epoch then ``_id``) within the same ``by`` group.  ``time_col``
    is the leading, non-null order column used to cut the timeline into chunks.
    """
    by = list(by)
    order_cols = [F.col(c) for c in order]
    d = df.withColumn("_chunk", F.floor(F.col(time_col) / F.lit(chunk_ms)).cast("bigint"))
    w = Window.partitionBy(*by, "_chunk").orderBy(*order_cols)
    rec = F.struct(*[F.col(c).alias(c) for c in carry])
    d = (d.withColumn("_rn", F.row_number().over(w))
         .withColumn("_prev", F.lag(rec).over(w))
         .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    # The last row of each chunk comes out of the same window (no extra
    # aggregation); the chunk summary then has one row per (group, chunk).
    tails = d.where("_is_last").select(*by, "_chunk", rec.alias("_last"))
    tails = tails.select(*by, "_chunk", F.lag("_last").over(
        Window.partitionBy(*by).orderBy("_chunk")).alias("_before"))
    joined = null_safe_join(d, tails, [*by, "_chunk"], how="left")
    prev = F.when(F.col("_rn") == 1, F.col("_before")).otherwise(F.col("_prev"))
    out = joined.withColumn("_p", prev)
    cols = [c for c in df.columns]
    return out.select(
        *cols,
        F.col("_p").isNotNull().alias("has_prev"),
        *[F.col(f"_p.{c}").alias(f"prev_{c}") for c in carry],
    )


def with_last_known(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, time_col: str, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Add ``known_<value>``: the group's latest non-null value up to each row, the row itself included."""
    d = df.withColumn("_chunk", F.floor(F.col(time_col) / F.lit(chunk_ms)).cast("bigint"))
    w = Window.partitionBy(*by, "_chunk").orderBy(*order)
    d = (d.withColumn("_known", F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    tails = d.where("_is_last").select(*by, "_chunk", F.last("_known", ignorenulls=True).over(earlier).alias("_before"))
    return null_safe_join(d, tails, [*by, "_chunk"], how="left").select(
        *df.columns, F.coalesce("_known", "_before").alias(f"known_{value}"))


def with_max_before(df: DataFrame, by: Sequence[str], order: str, value: str, chunk: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the group's earlier rows in ``order``; null for the first.

    ``chunk`` is a column that never falls along ``order``.  Windows run within a chunk; what came
    before it is taken from one row for each chunk.  ``by`` may be empty for an order over all rows.
    """
    inside = F.max(value).over(Window.partitionBy(*by, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.max("_top").over(Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1))
    tops = df.groupBy(*by, chunk).agg(F.max(value).alias("_top")).select(*by, chunk, earlier.alias("_earlier"))
    joined = null_safe_join(df.withColumn("_inside", inside), tops, [*by, chunk])
    return joined.select(*df.columns, F.greatest("_inside", "_earlier").alias(name))


def chunked_range_window(df: DataFrame, by: Sequence[str], time_col: str, value_col: str,
                         window_ms: int, chunk_ms: int | None = None) -> DataFrame:
    """Trailing time-window mean and count per row: rows of the same group with
    time in ``[t − window_ms, t]``, ties included.

    Each group's timeline is cut into chunks of ``chunk_ms``; rows within
    ``window_ms`` of a chunk's end are copied into the next chunk as context,
    so every window is complete inside one (group, chunk) partition and a hot
    group spreads over many tasks.  Only ``window_ms / chunk_ms`` of the rows
    are copied.
    """
    by = list(by)
    chunk = chunk_ms or max(24 * window_ms, HOUR_MS)
    if chunk < window_ms:
        raise ValueError("chunk_ms must be at least window_ms")
    t = F.col(time_col)
    base = df.withColumn("_chunk", F.floor(t / F.lit(chunk)).cast("bigint")).withColumn("_ctx", F.lit(False))
    ctx = (base.where(t >= (F.col("_chunk") + 1) * F.lit(chunk) - F.lit(window_ms))
           .withColumn("_chunk", F.col("_chunk") + 1).withColumn("_ctx", F.lit(True)))
    both = base.unionByName(ctx)
    # Sums up to now less sums up to the window's start take one pass.  Large values are
    # summed apart from small ones, which would lose their last digits in a common sum.
    order = Window.partitionBy(*by, "_chunk").orderBy(t)
    now, before = order.rangeBetween(Window.unboundedPreceding, 0), order.rangeBetween(Window.unboundedPreceding, -window_ms - 1)
    inside = lambda x: F.sum(x).over(now) - F.coalesce(F.sum(x).over(before), F.lit(0))
    value, size = F.col(value_col), F.abs(F.col(value_col))
    parts = [F.when((size >= low) & (size < high), value).otherwise(0.0) for low, high in zip(MAGNITUDES, MAGNITUDES[1:])]
    count = inside(F.when(value.isNotNull(), 1).otherwise(0))
    summed = both.select(*df.columns, "_ctx", count.alias("window_readings"), sum(map(inside, parts[1:]), inside(parts[0])).alias("_sum"))
    return summed.where(~F.col("_ctx")).select(
        *df.columns, F.when(F.col("window_readings") > 0, F.col("_sum") / F.col("window_readings")).alias("moving_avg"), "window_readings")
