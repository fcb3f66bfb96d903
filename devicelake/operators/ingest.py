"""Dump-line parsing: select files by name, type them, parse each line by its layout.

Line layouts (fields split on ``;``, the payload field split on ``|``)::

    presence          channel;device;x;x;x;value|epoch
    manufacturer      channel;device;x;x;value|model|epoch
    everything else   channel;device;x;x;value|epoch

The whole parser is one projection over the lines: no Python, no per-file
jobs, no shuffle.  A line either becomes a datapoint or a reject with the
first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.functions.numbers import is_finite_number, signed_integer
from devicelake.model import DEFAULT_ORGANIZATION, TIME_FIELDS, TIME_TYPE

# Inventory file names name one of these streams; the first one contained wins.
INVENTORY_KINDS = ["imei", "imsi", "manufacturer", "icc", "firmware"]

# File type whose readings are numeric; its files are "status" dumps.
NUMERIC_FILE_TYPE = "coverage"

UNKNOWN = "unknown"


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.substring_index(path, "/", -1)


def is_selected(name: Column) -> Column:
    """Dump files are those whose name contains ``.csv`` (case-sensitive) and is not a GPRS session dump."""
    return name.contains(".csv") & ~F.lower(name).contains("gprs_session")


def file_type(name: Column) -> Column:
    """Stream a dump file feeds, from its name only (folders never matter); ``unknown`` otherwise."""
    n = F.lower(name)
    inventory = F.lit(UNKNOWN)
    for kind in reversed(INVENTORY_KINDS):
        inventory = F.when(n.contains(kind), F.lit(kind)).otherwise(inventory)
    return (
        F.when(n.contains("presence"), "presence")
        .when(n.contains("inventory"), inventory)
        .when(n.contains("status"), NUMERIC_FILE_TYPE)
        .when(n.contains("location"), "location")
        .otherwise(UNKNOWN)
    )


def classify_files(lines: DataFrame) -> DataFrame:
    """One row per file: its name, whether ingest selects it, its type and line count."""
    per_path = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    name = file_name(F.col("path"))
    selected = is_selected(name)
    return per_path.select(
        "path", name.alias("file_name"), selected.alias("selected"),
        F.when(selected, file_type(name)).alias("file_type"), "lines",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of selected files.

    Returns path, line, the parsed fields (``stream``, ``channelId``,
    ``deviceId``, ``value``, ``epoch``) and ``reason`` — null for a good line,
    else ``unknown_file_type``, ``missing_payload``, ``bad_epoch`` or ``bad_value``.
    """
    name = file_name(F.col("path"))
    typed = lines.where(is_selected(name)).withColumn("_type", file_type(name))
    fields = F.split(F.col("line"), ";", -1)
    payload_index = F.when(F.col("_type") == "presence", 5).otherwise(4)
    epoch_index = F.when(F.col("_type") == "manufacturer", 2).otherwise(1)
    parsed = typed.select(
        "path", "line", "_type",
        F.get(fields, 0).alias("channelId"),
        F.get(fields, 1).alias("deviceId"),
        (F.size(fields) >= payload_index + 1).alias("_has_payload"),
        F.split(F.get(fields, payload_index), r"\|", -1).alias("_tokens"),
        epoch_index.alias("_epoch_index"),
    ).select(
        "path", "line", "_type", "channelId", "deviceId", "_has_payload",
        F.get(F.col("_tokens"), 0).alias("value"),
        signed_integer(F.get(F.col("_tokens"), F.col("_epoch_index"))).alias("epoch"),
    )
    reason = (
        F.when(F.col("_type") == UNKNOWN, "unknown_file_type")
        .when(~F.col("_has_payload"), "missing_payload")
        .when(F.col("epoch").isNull(), "bad_epoch")
        .when((F.col("_type") == NUMERIC_FILE_TYPE) & ~is_finite_number(F.col("value")), "bad_value")
    )
    return parsed.select(
        "path", "line", F.col("_type").alias("stream"), "channelId", "deviceId", "value", "epoch",
        reason.alias("reason"),
    )


def reading_time(epoch: Column) -> Column:
    """A stored reading time: the epoch and eleven zeroed calendar fields."""
    return F.struct(epoch.alias("epoch"), *[F.lit(0.0).alias(f) for f in TIME_FIELDS])


def to_datapoints(parsed: DataFrame, organization: str = DEFAULT_ORGANIZATION,
                  on_error: str = "quarantine") -> DataFrame:
    """Datapoints of the good lines.

    With ``on_error="fail"`` the job fails on the first rejected line instead;
    the check runs inside the same scan, with no extra pass.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    if on_error == "fail":
        parsed = parsed.withColumn("value", F.when(F.col("reason").isNull(), F.col("value")).otherwise(
            F.raise_error(F.concat(F.lit("rejected dump line ("), F.col("reason"), F.lit(") in "),
                                   F.col("path"), F.lit(": "), F.col("line")))))
        good = parsed
    else:
        good = parsed.where(F.col("reason").isNull())
    return good.select(
        F.lit(None).cast("string").alias("feedId"),
        F.col("stream").alias("datastreamId"),
        "deviceId",
        F.lit(organization).alias("organizationId"),
        "channelId",
        reading_time(F.col("epoch")).alias("date"),
        F.lit(None).cast(TIME_TYPE).alias("from"),
        "value",
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """The quarantine side output: file, line and reason of every rejected line."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.col("path").alias("file"), "line", "reason")
