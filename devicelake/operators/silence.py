"""Devices that fall silent while the rest of the fleet reports on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.functions.time import hour_start, stored_ms
from devicelake.operators.sequence import with_max_before, with_previous
from devicelake.operators.spread import join_spread
from devicelake.session import cut_lineage

#: What is known of a device between batches: its newest reading time, that time when it was last
#: awake, and the same of the silence for which an alarm was raised.
DEVICE_DDL = "deviceId string, last bigint, awake_last bigint, alarm bigint"


def advance(points: DataFrame, known: DataFrame, clock: int | None, silence_ms: int) -> tuple[DataFrame, DataFrame, int | None]:
    """Take in more points, in the order of ``_id``: new and ended alarms, all devices, and the fleet's clock.

    The clock is the greatest reading time so far.  A device is silent while its own lies more
    than ``silence_ms`` behind.  A late point that leaves it silent neither ends the silence nor starts
    another.  Points with a reading time after they were stored come from clocks that run ahead and do not count.
    """
    silent = lambda now, last: F.coalesce(F.col(now) - F.col(last) > F.lit(int(silence_ms)), F.lit(False))
    rows = points.select("_id", "deviceId", F.col("date.epoch").alias("epoch"), stored_ms(F.col("_id")).alias("stored")).where(
        "deviceId is not null and epoch < stored + 1000").withColumn("hour", hour_start(F.col("stored")))
    rows = with_max_before(rows, [], "_id", "epoch", "stored", "clock_before")
    rows = with_max_before(rows, ["deviceId"], "_id", "epoch", "hour", "last_before")
    rows = join_spread(rows, known.select("deviceId", F.col("last").alias("_last"), "awake_last"), ["deviceId"], "left")
    rows = (rows.withColumn("clock_before", F.greatest("clock_before", F.lit(clock).cast("bigint")))
            .withColumn("last_before", F.greatest("last_before", "_last"))
            .withColumn("last", F.greatest("last_before", "epoch")).withColumn("clock", F.greatest("clock_before", "epoch")))
    rows = cut_lineage(rows.select("_id", "deviceId", "epoch", "stored", "last", "awake_last", silent("clock_before", "last_before").alias("was_silent"),
                                   (~silent("clock", "last") | F.col("last_before").isNull()).alias("awake")))
    newest = rows.agg(F.max("epoch")).first()[0]
    clock = max([t for t in (clock, newest) if t is not None], default=None)

    awake = with_previous(rows.where("awake"), ["deviceId"], ["_id"], ["last"], "stored")
    ended = awake.where("was_silent").select("deviceId", F.coalesce("prev_last", "awake_last").alias("last_epoch"), F.col("_id").alias("ended_by"))
    here = rows.select("deviceId", "last", F.when(F.col("awake"), F.col("last")).alias("awake_last"), F.lit(None).cast("bigint").alias("alarm"),
                       F.when(F.col("awake"), F.col("_id")).alias("at"))
    devices = here.unionByName(known.select("deviceId", "last", "awake_last", "alarm", F.lit("").alias("at"))).groupBy("deviceId").agg(
        F.max("last").alias("last"), F.max_by("awake_last", "at").alias("awake_last"), F.max("alarm").alias("alarm"))
    is_silent = F.lit(clock) - F.col("last") > F.lit(int(silence_ms))
    fresh = F.coalesce(is_silent, F.lit(False)) & ~F.col("alarm").eqNullSafe(F.col("awake_last"))
    devices = cut_lineage(devices.withColumn("fresh", fresh).withColumn("alarm", F.when(fresh, F.col("awake_last")).otherwise(F.col("alarm"))))
    raised = devices.where("fresh").select("deviceId", F.col("awake_last").alias("last_epoch"), F.lit(None).cast("string").alias("ended_by"))
    return ended.unionByName(raised), devices.drop("fresh"), clock
