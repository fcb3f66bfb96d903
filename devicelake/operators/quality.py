"""Data quality: validation, late arrivals, re-ingested copies, duplicate deliveries, variant reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.functions.numbers import finite_number
from devicelake.functions.streams import is_continuous, stream_is
from devicelake.model import CONTINUOUS_STREAM, CONTENT_COLUMNS, KEY


def violations(df: DataFrame, span_start: int, span_end: int) -> DataFrame:
    """One (``_id``, reason) row per broken rule of each datapoint; valid rows give none."""
    epoch = F.col("date.epoch")
    rules = [
        ("null_device", F.col("deviceId").isNull() | (F.col("deviceId") == "")),
        ("null_stream", F.col("datastreamId").isNull() | (F.col("datastreamId") == "")),
        ("null_epoch", F.col("date").isNull() | epoch.isNull()),
        ("out_of_span", (epoch < F.lit(int(span_start))) | (epoch > F.lit(int(span_end)))),
        ("null_value", F.col("value").isNull()),
        ("non_numeric_coverage", is_continuous() & F.col("value").isNotNull() & finite_number("value").isNull()),
    ]
    tags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return df.select("_id", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("reason"))


def late_arrivals(df: DataFrame, max_lag_ms: int) -> DataFrame:
    """Points stored more than ``max_lag_ms`` after their reading time.

    The storage time is the insertion second in the first eight hexadecimal
    characters of the store key.
    """
    hex8 = F.substring(F.col("_id"), 1, 8)
    inserted = F.when(F.col("_id").rlike("^[0-9a-fA-F]{8}"),
                      F.conv(hex8, 16, 10).cast("bigint") * F.lit(1000))
    rows = df.select("_id", "deviceId", "datastreamId", F.col("date.epoch").alias("date_epoch"),
                     inserted.alias("inserted_ms")).where(
        F.col("inserted_ms").isNotNull() & F.col("date_epoch").isNotNull())
    rows = rows.withColumn("lag_ms", F.col("inserted_ms") - F.col("date_epoch"))
    return rows.where(F.col("lag_ms") > F.lit(int(max_lag_ms)))


def dedup(df: DataFrame) -> DataFrame:
    """Keep, of every group of rows equal in all columns but ``_id``, the one with the smallest ``_id``.

    One aggregation over the content columns (nulls group together), with
    map-side partial aggregation; the output rows are unchanged.
    """
    content = [c for c in df.columns if c != "_id"]
    kept = df.groupBy(*content).agg(F.min("_id").alias("_id"))
    return kept.select(*df.columns)


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Dump files delivered again under another path, by identical multiset of lines.

    Files are grouped by an order-independent fingerprint (line count and two
    sums of 64-bit line hashes), then every candidate is verified line by line
    against its group's smallest path, so a hash collision cannot report a
    false duplicate.  Only candidates' lines are compared, and no file's lines are
    ever collected into one row.
    """
    h1 = F.xxhash64("line").cast("decimal(38,0)")
    h2 = F.xxhash64(F.concat(F.lit("\u0001"), F.col("line"))).cast("decimal(38,0)")
    files = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.min("modified").alias("modified"),
        F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))
    reps = files.groupBy("lines", "_h1", "_h2").agg(F.min("path").alias("duplicate_of"),
                                                   F.count(F.lit(1)).alias("_paths"))
    cands = files.join(reps.where(F.col("_paths") >= 2), ["lines", "_h1", "_h2"]).where(
        F.col("path") != F.col("duplicate_of")).select("path", "duplicate_of", "lines", "modified")
    involved = cands.select(F.explode(F.array("path", "duplicate_of")).alias("path")).distinct()
    counts = lines.join(involved, "path", "left_semi").groupBy("path", "line").agg(F.count(F.lit(1)).alias("_n"))
    mine = counts.join(cands.select("path", "duplicate_of"), "path")
    theirs = counts.select(F.col("path").alias("duplicate_of"), "line", F.col("_n").alias("_m"))
    checked = mine.join(theirs, ["duplicate_of", "line"], "left").groupBy("path").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("_n") == F.col("_m"), 1).otherwise(0)).alias("_matched"))
    rep_distinct = counts.groupBy(F.col("path").alias("duplicate_of")).agg(F.count(F.lit(1)).alias("_rep_distinct"))
    verified = (cands.join(checked, "path").join(rep_distinct, "duplicate_of")
                .where((F.col("_matched") == F.col("_distinct")) & (F.col("_distinct") == F.col("_rep_distinct"))))
    return verified.select("path", "duplicate_of", "lines", "modified")


def reconcile_variants(df: DataFrame) -> DataFrame:
    """Coverage series where the non-null count, the row count and the numeric count disagree."""
    num = finite_number("value")
    rows = df.where(stream_is(CONTINUOUS_STREAM)).select(*KEY, "value", num.alias("_num"))
    agg = rows.groupBy(*KEY).agg(
        F.count("value").alias("count_values"), F.count(F.lit(1)).alias("count_rows"),
        F.count("_num").alias("numeric"), F.avg("_num").alias("avg"))
    return agg.where((F.col("count_values") != F.col("count_rows")) | (F.col("count_rows") != F.col("numeric")))
