"""Dump ingest: raw device dump lines to datapoints, with a quarantine for rejected lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.model import DEFAULT_ORGANIZATION, TIME_TYPE
from devicelake.operators import ingest
from devicelake.operators.ingest import reading_time
from devicelake.operators.sequence import null_safe_join
from devicelake.session import cut_lineage
from devicelake.sources import dumps, tables
from devicelake.sources.store import read_collection, write_collection

IDENTITY = ["datastreamId", "deviceId", "organizationId", "channelId", "date_epoch", "value"]


def ingest_dumps(spark: SparkSession, base_dir: str, organization: str = DEFAULT_ORGANIZATION,
                 on_error: str = "quarantine") -> DataFrame:
    """Datapoints parsed from the dump lines of selected files."""
    return ingest.to_datapoints(ingest.parse_lines(tables.dump_lines(spark, base_dir)), organization, on_error)


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lines of selected dump files, with the reason."""
    return ingest.rejects(ingest.parse_lines(tables.dump_lines(spark, base_dir)))


def classify_dump_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.classify_files(tables.dump_lines(spark, base_dir))


def ingest_lines_to_store(lines: DataFrame, points_target: str, rejects_target: str | None = None,
                          organization: str = DEFAULT_ORGANIZATION, on_error: str = "quarantine",
                          format: str = "parquet") -> None:
    """Parse (path, line) rows once and append points and rejects to their stores.

    The parsed lines are persisted (memory, spilling to disk) so the two
    writes share one scan and one parse; a lost executor's blocks are
    recomputed from the source.
    """
    parsed = ingest.parse_lines(lines)
    if on_error == "fail" or rejects_target is None:
        write_collection(ingest.to_datapoints(parsed, organization, on_error), points_target, format=format)
        return
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_collection(ingest.to_datapoints(parsed, organization), points_target, format=format)
        write_collection(ingest.rejects(parsed), rejects_target, format=format)
    finally:
        parsed.unpersist()


def ingest_folder(spark: SparkSession, folder: str, points_target: str, rejects_target: str | None = None,
                  organization: str = DEFAULT_ORGANIZATION, on_error: str = "quarantine",
                  format: str = "parquet") -> None:
    """Ingest every dump file under a folder (one text scan, no per-file jobs)."""
    ingest_lines_to_store(dumps.read_dump_files(spark, folder), points_target, rejects_target,
                          organization, on_error, format)


def new_readings(points: DataFrame, collection: DataFrame) -> DataFrame:
    """Distinct readings of ``points`` that ``collection`` does not hold yet (identity compared null-safe)."""
    fresh = points.select(
        "datastreamId", "deviceId", "organizationId", "channelId",
        F.col("date.epoch").alias("date_epoch"), "value").distinct()
    stored = collection.select(
        "datastreamId", "deviceId", "organizationId", "channelId",
        F.col("date.epoch").alias("date_epoch"), "value")
    return null_safe_join(fresh, stored, IDENTITY, how="left_anti")


def merge_dumps_into_collection(spark: SparkSession, base_dir: str,
                                organization: str = "org_fleet_north") -> DataFrame:
    """Readings parsed from the dumps that the collection lacks: exactly what a merge appends."""
    points = ingest_dumps(spark, base_dir, organization)
    return new_readings(points, tables.datapoints(spark, base_dir))


def rows_to_merge(points: DataFrame, collection: DataFrame) -> DataFrame:
    """The readings that ``collection`` lacks, as rows of it.

    A row's ``_id`` comes from its reading time and content, in the form of the collection's own ids.
    """
    added = new_readings(points, collection)
    content = F.md5(F.to_json(F.struct(*IDENTITY), {"ignoreNullFields": "false"}))
    seconds = F.hex((F.greatest(F.coalesce("date_epoch", F.lit(0)), F.lit(0)) / 1000).cast("bigint"))
    return added.select(
        F.lower(F.concat(F.substring(F.lpad(seconds, 16, "0"), -8, 8), F.substring(content, 1, 16))).alias("_id"), F.lit(None).cast("string").alias("feedId"), "datastreamId", "deviceId", "organizationId", "channelId",
        reading_time(F.col("date_epoch")).alias("date"), F.lit(None).cast(TIME_TYPE).alias("from"), "value")


def merge_into_store(spark: SparkSession, lines: DataFrame, collection_path: str,
                     organization: str = "org_fleet_north", format: str = "parquet") -> DataFrame:
    """Append only unseen readings from dump lines to a collection; a rerun appends nothing."""
    parsed = ingest.to_datapoints(ingest.parse_lines(lines), organization)
    rows = rows_to_merge(parsed, read_collection(spark, collection_path, format))
    # Materialise the additions before appending, so the returned frame still
    # lists them after the collection has grown (a reliable checkpoint).
    staged = cut_lineage(rows)
    write_collection(staged, collection_path, format=format, mode="append")
    return staged
