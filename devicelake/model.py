"""Data model: schemas, series key, stream catalog constants and defaults."""

from __future__ import annotations

from pyspark.sql import types as T

# A series is every point sharing these four fields (null is a value of its own).
KEY = ["deviceId", "organizationId", "channelId", "datastreamId"]

# Field order of the composite `_id` of keyed summary documents.
KEYED_ID_FIELDS = ["deviceId", "datastreamId", "organizationId", "channelId"]

# The only stream whose readings are numeric; every other stream is discrete.
CONTINUOUS_STREAM = "coverage"

# Streams summarised by the keyed analytics variant, in its processing order.
KEYED_STREAMS = ["coverage", "manufacturer", "presence", "imei", "location", "imsi", "icc"]

# Identity streams: module (IMEI), subscriber (IMSI) and SIM card (ICC).
IDENTIFIER_STREAMS = ["imei", "imsi", "icc"]

# Streams that describe what a device is rather than what it measures.
INVENTORY_STREAMS = ["imei", "imsi", "icc", "manufacturer", "firmware"]

# The known streams, as the stream catalog lists them.
CATALOG_STREAMS = ["coverage", "presence", "location", "imei", "imsi", "icc", "manufacturer", "firmware"]

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# The fleet's data span (2011-01-26 06:58:27.433 to 2011-02-05 01:29:59.628 UTC).
SPAN_START_MS = 1296025107433
SPAN_END_MS = 1296869399628

# Defaults of the jobs: the anchor is the end of the span, the default lookback
# reaches back to the start of the span, and "since" thresholds sit one
# millisecond before the span starts.
DEFAULT_ANCHOR_MS = SPAN_END_MS
DEFAULT_LOOKBACK_HOURS = 234.5256
DEFAULT_SINCE_MS = 1296025107432

# Organization stamped on points ingested from dumps.
DEFAULT_ORGANIZATION = "Test_organization"

# Preset periods of the coverage report: name and lookback hours (None = since
# the start of the span).
PRESET_PERIODS = [("all", None), ("24h", 24), ("1h", 1), ("15m", 0.25)]

# Calendar fields stored beside `epoch` in a reading time; always zero.
TIME_FIELDS = ["year", "month", "day", "weekday", "yearday", "yearweek", "monthweek",
               "dstoffset", "hour", "minute", "second"]

TIME_TYPE = T.StructType(
    [T.StructField("epoch", T.LongType())] + [T.StructField(f, T.DoubleType()) for f in TIME_FIELDS]
)

DATAPOINT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("feedId", T.StringType()),
    T.StructField("datastreamId", T.StringType()),
    T.StructField("deviceId", T.StringType()),
    T.StructField("organizationId", T.StringType()),
    T.StructField("channelId", T.StringType()),
    T.StructField("date", TIME_TYPE),
    T.StructField("from", TIME_TYPE),
    T.StructField("value", T.StringType()),
    T.StructField("note", T.StringType()),
])

# Columns a datapoint carries besides its store key.
CONTENT_COLUMNS = [f.name for f in DATAPOINT_SCHEMA.fields if f.name != "_id"]

WORKING_VIEW_COLUMNS = ["organizationId", "channelId", "datastreamId", "deviceId", "date_epoch", "value"]

STATS_TYPE = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("avg", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
])

ACCUMULATORS_TYPE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("count", T.LongType()),
]))

KEYED_ID_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in KEYED_ID_FIELDS])

KEYED_SUMMARY_SCHEMA = T.StructType([
    T.StructField("_id", KEYED_ID_TYPE),
    T.StructField("count", T.LongType()),
    T.StructField("avg", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("accumulators", ACCUMULATORS_TYPE),
])
