"""Fleet and device analyses: inventory, activity, volume and skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelake.functions.streams import is_continuous, stream_is
from devicelake.functions.time import day_number, epoch_col, hour_start
from devicelake.model import CONTINUOUS_STREAM, CATALOG_STREAMS, HOUR_MS, IDENTIFIER_STREAMS, INVENTORY_STREAMS, KEY
from devicelake.operators.coverage import latest_value
from devicelake.operators.sequence import with_previous



def inventory_latest(df: DataFrame, streams: Sequence[str] = INVENTORY_STREAMS) -> DataFrame:
    """Each device's latest value of every identity stream, in one partial-aggregating pass."""
    rows = df.where(F.col("deviceId").isNotNull() & epoch_col().isNotNull() & F.col("datastreamId").isin(list(streams)))
    latest = [
        F.max(F.when(F.col("datastreamId") == s, F.struct(
            epoch_col().alias("e"), F.col("_id").alias("i"), F.col("value").alias("v")))).alias(f"_{s}")
        for s in streams
    ]
    agg = rows.groupBy("deviceId").agg(*latest, F.max(epoch_col()).alias("last_epoch"))
    return agg.select("deviceId", *[F.col(f"_{s}.v").alias(s) for s in streams], "last_epoch")


def inventory_changes(df: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Each identity reading that differs from the device's previous reading of the same stream."""
    rows = df.where(F.col("deviceId").isNotNull() & epoch_col().isNotNull()
                    & F.col("datastreamId").isin(IDENTIFIER_STREAMS)).select(
        "_id", "deviceId", "datastreamId", epoch_col().alias("epoch"), "value")
    seq = with_previous(rows, ["deviceId", "datastreamId"], ["epoch", "_id"], ["value"], "epoch", chunk_ms)
    changed = seq.where(F.col("has_prev") & ~F.col("value").eqNullSafe(F.col("prev_value")))
    return changed.select("_id", "deviceId", "datastreamId", F.col("epoch").alias("date_epoch"),
                          F.col("prev_value").alias("previous_value"), "value")


def shared_identifiers(df: DataFrame) -> DataFrame:
    """Identity values reported by two or more devices, with the sorted device list."""
    rows = df.where(F.col("datastreamId").isin(IDENTIFIER_STREAMS) & F.col("deviceId").isNotNull()
                    & F.col("value").isNotNull() & (F.col("value") != ""))
    per_device = rows.groupBy("datastreamId", "value", "deviceId").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_device.groupBy("datastreamId", "value").agg(
        F.count(F.lit(1)).alias("device_count"),
        F.sort_array(F.collect_list("deviceId")).alias("devices"),
        F.sum("_n").alias("points"))
    return agg.where(F.col("device_count") >= 2)


def last_seen(df: DataFrame, anchor_ms: int, stale_hours: float) -> DataFrame:
    """Last reading time, points and streams per device, flagged stale against an anchor."""
    agg = df.where(F.col("deviceId").isNotNull()).groupBy("deviceId").agg(
        F.max(epoch_col()).alias("last_epoch"), F.count(F.lit(1)).alias("points"),
        F.count_distinct("datastreamId").alias("streams"))
    limit = float(anchor_ms) - float(stale_hours) * HOUR_MS
    stale = F.col("last_epoch").isNull() | (F.col("last_epoch") < F.lit(limit))
    return agg.select("deviceId", "last_epoch", "points", "streams", stale.alias("stale"))


def reporting_gaps(df: DataFrame, gap_ms: int = HOUR_MS, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Silences between consecutive coverage reading times of a device longer than ``gap_ms``."""
    epochs = df.where(stream_is(CONTINUOUS_STREAM) & F.col("deviceId").isNotNull() & epoch_col().isNotNull()).select(
        "deviceId", epoch_col().alias("epoch")).distinct()
    seq = with_previous(epochs, ["deviceId"], ["epoch"], ["epoch"], "epoch", chunk_ms)
    gaps = seq.where(F.col("has_prev") & (F.col("epoch") - F.col("prev_epoch") > F.lit(int(gap_ms))))
    return gaps.select("deviceId", F.col("prev_epoch").alias("gap_start"), F.col("epoch").alias("gap_end"),
                       (F.col("epoch") - F.col("prev_epoch")).alias("gap_length_ms"))


def top_devices(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most points and their share of all rows.

    Ordering and the limit run as a distributed top-k (each partition keeps
    its best ``k``); the total is a scalar subquery.
    """
    counts = df.groupBy("deviceId").agg(F.count(F.lit(1)).alias("points"))
    total = df.select(F.count(F.lit(1))).scalar()
    top = counts.where(F.col("deviceId").isNotNull()).orderBy(F.col("points").desc(), F.col("deviceId").asc()).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("points").desc(), F.col("deviceId").asc()))
        .cast("int").alias("rank"),
        "deviceId", "points", (F.col("points") / total).alias("share"))
    return ranked


def stream_matrix(df: DataFrame, catalog: DataFrame, streams: Sequence[str] = CATALOG_STREAMS) -> DataFrame:
    """Per device, points of each catalog stream as one wide row, plus points of other streams.

    The catalog is a fixed-size dimension (one row per known stream), so it is
    broadcast; its size does not grow with the data.
    """
    known = F.broadcast(catalog.select(F.col("datastreamId").alias("_known")).distinct())
    rows = df.where(F.col("deviceId").isNotNull()).select("deviceId", "datastreamId")
    tagged = rows.join(known, rows["datastreamId"] == known["_known"], "left").select(
        "deviceId", F.when(F.col("_known").isin(list(streams)), F.col("datastreamId")).otherwise(F.lit("other")).alias("_s"))
    wide = tagged.groupBy("deviceId").pivot("_s", list(streams) + ["other"]).agg(F.count(F.lit(1)))
    return wide.select("deviceId", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s)
                                     for s in list(streams) + ["other"]])


def catalog_totals(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Points, series and devices per stream with the catalog's kind, known-but-empty streams included.

    Three staged groupings replace three distinct counts, so no Expand
    multiplies the rows and each shuffle carries pre-aggregated data.
    """
    per_series = df.groupBy("datastreamId", "deviceId", "organizationId", "channelId").agg(
        F.count(F.lit(1)).alias("_n"))
    per_device = per_series.groupBy("datastreamId", "deviceId").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_series"))
    per_stream = per_device.groupBy("datastreamId").agg(
        F.sum("_n").alias("points"), F.sum("_series").alias("series"), F.count("deviceId").alias("devices"))
    cat = catalog.select(F.col("datastreamId").alias("_cat_stream"), "kind")
    joined = per_stream.join(cat, per_stream["datastreamId"] == cat["_cat_stream"], "full_outer")
    return joined.select(
        F.coalesce(F.col("datastreamId"), F.col("_cat_stream")).alias("datastreamId"),
        "kind",
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
        F.coalesce(F.col("series"), F.lit(0)).cast("bigint").alias("series"),
        F.coalesce(F.col("devices"), F.lit(0)).cast("bigint").alias("devices"),
    )


def discrete_cardinality(df: DataFrame) -> DataFrame:
    """Per discrete series: points, distinct non-null values, and the most frequent value."""
    counts = df.where(~is_continuous()).groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.when(F.col("value").isNotNull(), F.struct(
        (-F.col("_n")).alias("neg"), F.col("value").alias("v"))))
    agg = counts.groupBy(*KEY).agg(
        F.sum("_n").alias("points"), F.count("value").alias("distinct_values"), best.alias("_top"))
    return agg.select(*KEY, "points", "distinct_values", F.col("_top.v").alias("top_value"),
                      (-F.col("_top.neg")).alias("top_count"))


def channel_moves(df: DataFrame) -> DataFrame:
    """Devices seen on two or more channels, with the sorted channel list and their points."""
    per = df.where(F.col("deviceId").isNotNull()).groupBy("deviceId", "channelId").agg(
        F.count(F.lit(1)).alias("_n"))
    agg = per.groupBy("deviceId").agg(
        F.count("channelId").alias("channel_count"),
        F.sort_array(F.collect_list("channelId")).alias("channels"),
        F.sum("_n").alias("points"))
    return agg.where(F.col("channel_count") >= 2)


def firmware_distribution(df: DataFrame) -> DataFrame:
    """Devices per firmware version, by each device's latest firmware reading."""
    latest = latest_value(df, "firmware")
    total = latest.select(F.count(F.lit(1))).scalar()
    return latest.groupBy(F.col("value").alias("firmware")).agg(F.count(F.lit(1)).alias("devices")).select(
        "firmware", "devices", (F.col("devices") / total).alias("share"))


def mobility(df: DataFrame) -> DataFrame:
    """Per device and UTC day: location points and distinct location texts."""
    rows = df.where(stream_is("location") & F.col("deviceId").isNotNull() & epoch_col().isNotNull())
    return rows.groupBy("deviceId", day_number(epoch_col()).alias("day")).agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("value").alias("distinct_locations"))


def stream_volume_hourly(df: DataFrame) -> DataFrame:
    """Points and distinct devices per stream and UTC clock hour."""
    rows = df.where(epoch_col().isNotNull())
    return rows.groupBy("datastreamId", hour_start(epoch_col()).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("deviceId").alias("devices"))


def series_time_range(df: DataFrame) -> DataFrame:
    """First and last reading time, points and distinct reading times of every series."""
    return df.groupBy(*KEY).agg(
        F.min(epoch_col()).alias("first_epoch"), F.max(epoch_col()).alias("last_epoch"),
        F.count(F.lit(1)).alias("points"), F.count_distinct(epoch_col()).alias("distinct_epochs"))
