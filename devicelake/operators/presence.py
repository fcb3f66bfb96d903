"""Connection state from presence readings: transitions, sessions and uptime."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelake.functions.streams import stream_is
from devicelake.functions.time import hour_start
from devicelake.model import HOUR_MS
from devicelake.operators.sequence import with_previous


def states(df: DataFrame) -> DataFrame:
    """Presence readings with a clear state: ``_id``, ``deviceId``, ``epoch``, ``state`` ('on' or 'off').

    Case and surrounding white space of the value never matter.
    """
    state = F.lower(F.regexp_replace(F.col("value"), r"^\s+|\s+$", ""))
    rows = df.where(stream_is("presence") & F.col("deviceId").isNotNull() & F.col("date.epoch").isNotNull())
    return rows.select("_id", "deviceId", F.col("date.epoch").alias("epoch"), state.alias("state")).where(
        F.col("state").isin("on", "off"))


def transitions(df: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Rows whose state differs from the device's previous state; the first row's ``from_state`` is null."""
    return state_changes(states(df), chunk_ms)


def state_changes(readings: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """The transitions among rows that ``states`` returned."""
    seq = with_previous(readings, ["deviceId"], ["epoch", "_id"], ["state"], "epoch", chunk_ms)
    changed = seq.where(~F.col("has_prev") | (F.col("state") != F.col("prev_state")))
    return changed.select("deviceId", F.col("epoch").alias("date_epoch"), "_id",
                          F.col("prev_state").alias("from_state"), F.col("state").alias("to_state"))


def sessions(df: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Connection sessions: from a switch to 'on' until the next 'off' (open sessions end null).

    Transitions alternate between on and off, so a session is an 'on'
    transition followed by the next transition, or by nothing yet.
    """
    t = transitions(df, chunk_ms).select("deviceId", "_id", F.col("date_epoch").alias("epoch"),
                                         F.col("to_state").alias("state"))
    seq = with_previous(t, ["deviceId"], ["epoch", "_id"], ["state", "epoch"], "epoch", chunk_ms)
    closed = seq.where((F.col("state") == "off") & F.col("has_prev") & (F.col("prev_state") == "on")).select(
        "deviceId", F.col("prev_epoch").alias("start_ms"), F.col("epoch").alias("end_ms"))
    last = t.groupBy("deviceId").agg(F.max(F.struct("epoch", "_id", "state")).alias("_l"))
    still_open = last.where(F.col("_l.state") == "on").select(
        "deviceId", F.col("_l.epoch").alias("start_ms"), F.lit(None).cast("bigint").alias("end_ms"))
    both = closed.unionByName(still_open)
    return both.select("deviceId", "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"))


def uptime(df: DataFrame, anchor_ms: int, hours: float, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Share of known time each device was connected in ``[anchor − hours, anchor]``.

    Each reading's state holds until the next reading (the last until the
    anchor); interval pieces are clipped to the window and summed per device.
    """
    start = int(anchor_ms - hours * HOUR_MS)
    s = states(df).where(F.col("epoch") <= F.lit(int(anchor_ms)))
    seq = with_previous(s, ["deviceId"], ["epoch", "_id"], ["state", "epoch"], "epoch", chunk_ms)
    # Interval [prev_epoch, epoch) carries the previous state.
    inner = seq.where(F.col("has_prev")).select(
        "deviceId", F.col("prev_epoch").alias("_from"), F.col("epoch").alias("_to"),
        F.col("prev_state").alias("_state"))
    last = s.groupBy("deviceId").agg(F.max(F.struct("epoch", "_id", "state")).alias("_l"))
    tail = last.select("deviceId", F.col("_l.epoch").alias("_from"), F.lit(int(anchor_ms)).cast("bigint").alias("_to"),
                       F.col("_l.state").alias("_state"))
    pieces = inner.unionByName(tail)
    overlap = F.greatest(F.lit(0).cast("bigint"),
                         F.least(F.col("_to"), F.lit(int(anchor_ms))) - F.greatest(F.col("_from"), F.lit(start)))
    agg = pieces.groupBy("deviceId").agg(
        F.sum(overlap).alias("known_ms"),
        F.sum(F.when(F.col("_state") == "on", overlap).otherwise(F.lit(0))).alias("on_ms"))
    return agg.select("deviceId", F.col("known_ms").cast("bigint"), F.col("on_ms").cast("bigint"),
                      F.when(F.col("known_ms") > 0, F.col("on_ms") / F.col("known_ms")).alias("uptime"))


def connected_hourly(df: DataFrame, start_ms: int, end_ms: int, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Peak and mean number of connected devices for each clock hour from ``start_ms`` to ``end_ms``.

    Every switch adds or takes away one device.  The counts of an hour's milliseconds are
    summed up within the hour, on top of what all earlier hours add up to, so that no task
    sees more than one hour.  Of several readings of a device in one millisecond the last counts.
    """
    last = states(df).groupBy("deviceId", "epoch").agg(F.max(F.struct("_id", "state")).alias("r")).select(
        "deviceId", "epoch", "r._id", "r.state")
    switches = state_changes(last, chunk_ms).where("to_state = 'on' or from_state = 'on'").select(
        F.col("date_epoch").alias("ms"), F.when(F.col("to_state") == "on", 1).otherwise(-1).alias("change"))
    first, final = (ms // HOUR_MS * HOUR_MS for ms in (start_ms, end_ms))
    hours = df.sparkSession.range(first, final + 1, HOUR_MS).select(F.col("id").alias("ms"), F.lit(0).alias("change"))
    steps = switches.unionByName(hours).groupBy("ms").agg(F.sum("change").alias("change")).withColumn("hour_start", hour_start(F.col("ms")))
    totals = steps.groupBy("hour_start").agg(F.sum("change").alias("total"))
    before = totals.select("hour_start", (F.sum("total").over(Window.orderBy("hour_start")) - F.col("total")).alias("before"))
    inside = Window.partitionBy("hour_start").orderBy("ms")
    until = F.lead("ms", 1).over(inside)
    counts = steps.where(F.col("hour_start").between(first, final)).join(before, "hour_start").select(
        "hour_start", "ms", (F.col("before") + F.sum("change").over(inside)).alias("connected"),
        (F.coalesce(until, F.col("hour_start") + HOUR_MS) - F.col("ms")).alias("lasted"))
    return counts.groupBy("hour_start").agg(
        F.max("connected").alias("peak"), F.min_by("ms", F.struct(-F.col("connected"), "ms")).alias("peak_ms"),
        (F.sum(F.col("connected") * F.col("lasted")) / HOUR_MS).alias("avg"))
