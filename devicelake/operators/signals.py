"""Coverage in the minutes before a device disconnects, to tell signal loss from other causes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.functions.numbers import finite_number
from devicelake.functions.streams import stream_is
from devicelake.functions.time import stored_ms
from devicelake.model import CONTINUOUS_STREAM
from devicelake.operators.presence import state_changes, states


def relevant(points: DataFrame, max_lag_ms: int) -> DataFrame:
    """Connection states and coverage readings that were stored in time: ``_id, deviceId, epoch, stored_ms, state, reading``."""
    lag = F.col("stored_ms") - F.col("epoch")
    ons = states(points).select("_id", "deviceId", "epoch", stored_ms(F.col("_id")).alias("stored_ms"), "state", F.lit(None).cast("double").alias("reading"))
    readings = points.where(stream_is(CONTINUOUS_STREAM) & F.col("deviceId").isNotNull()).select(
        "_id", "deviceId", F.col("date.epoch").alias("epoch"), stored_ms(F.col("_id")).alias("stored_ms"), F.lit(None).cast("string").alias("state"),
        finite_number("value").alias("reading")).where("reading is not null")
    return ons.unionByName(readings).where((lag > -1000) & (lag <= F.lit(int(max_lag_ms))))


def disconnects(rows: DataFrame, before_ms: int) -> DataFrame:
    """Each switch from on to off, with the count and least of the device's readings in the ``before_ms`` up to it.

    Readings and disconnects meet in time slots as long as that period; a disconnect looks into two of them.
    """
    slot = lambda ms: F.floor(ms / F.lit(int(before_ms))).cast("bigint")
    changes = state_changes(rows.where("state is not null").select("_id", "deviceId", "epoch", "state"))
    offs = changes.where("from_state = 'on' and to_state = 'off'").select("_id", "deviceId", F.col("date_epoch").alias("off_ms"))
    offs = offs.withColumn("slot", F.explode(F.array_distinct(F.array(slot(F.col("off_ms") - before_ms), slot(F.col("off_ms"))))))
    readings = rows.where("reading is not null").select(F.col("deviceId").alias("_device"), "epoch", "reading", slot(F.col("epoch")).alias("_slot"))
    near = (F.col("deviceId") == F.col("_device")) & (F.col("slot") == F.col("_slot")) & F.col("epoch").between(F.col("off_ms") - before_ms, F.col("off_ms"))
    return offs.join(readings, near, "left").groupBy("_id", "deviceId", "off_ms").agg(
        F.count("reading").alias("readings"), F.min("reading").alias("lowest"))


def still_needed(rows: DataFrame, complete_ms: int, before_ms: int) -> DataFrame:
    """Rows that disconnects from ``complete_ms`` on can depend on: later ones, readings shortly before, and each device's last state."""
    epoch = F.col("epoch")
    recent = rows.where((epoch >= F.lit(int(complete_ms))) | (F.col("reading").isNotNull() & (epoch >= F.lit(int(complete_ms - before_ms)))))
    earlier = rows.where((epoch < F.lit(int(complete_ms))) & F.col("state").isNotNull())
    last = earlier.groupBy("deviceId").agg(F.max(F.struct("epoch", "_id", "stored_ms", "state", "reading", "_batch")).alias("r")).select("deviceId", "r.*")
    return recent.unionByName(last)
