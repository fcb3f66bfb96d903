"""Loading new dump files and bringing up to date just the summaries that they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.model import DEFAULT_SINCE_MS, KEY, KEYED_ID_FIELDS, KEYED_STREAMS
from devicelake.operators import ingest
from devicelake.operators.sequence import null_safe_join
from devicelake.plans.analytics import keyed_frame
from devicelake.plans.ingest import merge_dumps_into_collection, rows_to_merge
from devicelake.plans.keyed import SUMMARY_COLUMNS, upsert_store
from devicelake.session import cut_lineage
from devicelake.sources import tables, versioned
from devicelake.sources.store import collection_or_empty, read_collection, write_collection


def touched_summaries(added: DataFrame, collection: DataFrame, stored: DataFrame, since_ms: int = DEFAULT_SINCE_MS) -> DataFrame:
    """Summary documents of the series that ``added`` has points of, over old and new points.

    ``new_points`` counts a series' added points after ``since_ms``; ``replaced`` tells
    whether ``stored`` holds a document of it.  Only touched series are aggregated.
    """
    recent = added.where((F.col("date.epoch") > F.lit(int(since_ms))) & F.col("datastreamId").isin(KEYED_STREAMS))
    touched = recent.groupBy(*KEYED_ID_FIELDS).agg(F.count(F.lit(1)).alias("new_points"))
    columns = [*KEY, F.struct(F.col("date.epoch").alias("epoch")).alias("date"), "value"]
    points = collection.select(*columns).unionByName(added.select(*columns))
    fresh = keyed_frame(null_safe_join(points, touched, KEYED_ID_FIELDS, "left_semi"), since_ms)
    keys = [F.col(f"_id.{f}").alias(f) for f in KEYED_ID_FIELDS]
    counted = null_safe_join(fresh.select("*", *keys), touched, KEYED_ID_FIELDS)
    known = stored.select(*keys).distinct().withColumn("_known", F.lit(True))
    return null_safe_join(counted, known, KEYED_ID_FIELDS, "left").select(
        "_id", "count", "avg", "max", "min", "accumulators", "new_points", F.coalesce("_known", F.lit(False)).alias("replaced"))


def refresh_summaries_from_dumps(spark: SparkSession, base_dir: str, organization: str = "org_fleet_north",
                                 since_ms: int = DEFAULT_SINCE_MS) -> DataFrame:
    """The summary documents that loading the dumps would add or replace."""
    new = merge_dumps_into_collection(spark, base_dir, organization)
    added = new.withColumn("date", F.struct(F.col("date_epoch").alias("epoch")))
    return touched_summaries(added, tables.datapoints(spark, base_dir), tables.summary_docs(spark, base_dir), since_ms)


def quarantine_new(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Append rejected lines that the quarantine lacks; a line that repeats within a file is kept as often."""
    held = collection_or_empty(spark, path, rejects.schema)
    write_collection(cut_lineage(null_safe_join(rejects, held, rejects.columns, "left_anti")), path, mode="append")


def refresh_stores(spark: SparkSession, lines: DataFrame, collection_path: str, summaries_root: str, rejects_path: str,
                   organization: str = "org_fleet_north", since_ms: int = DEFAULT_SINCE_MS) -> DataFrame:
    """Load dump lines into a collection and replace the touched documents of a versioned summary store.

    Summaries are stored before the points: a run that stops in between is made good
    by the next, which finds the same points to be new.  After a whole run another
    one changes nothing and returns no rows.  Lines that cannot be parsed are appended
    to ``rejects_path`` unless it holds them already.
    """
    parsed = ingest.parse_lines(lines)
    quarantine_new(spark, ingest.rejects(parsed), rejects_path)
    collection = read_collection(spark, collection_path)
    added = cut_lineage(rows_to_merge(ingest.to_datapoints(parsed, organization), collection))
    current = versioned.latest_version(spark, summaries_root)
    stored = spark.read.parquet(current).select("_id") if current else spark.createDataFrame([], "_id struct<deviceId:string,datastreamId:string,organizationId:string,channelId:string>")
    documents = cut_lineage(touched_summaries(added, collection, stored, since_ms))
    if documents.limit(1).count():
        fresh = documents.select(*[c if c in documents.columns else F.lit(None).alias(c) for c in SUMMARY_COLUMNS])
        upsert_store(spark, fresh, summaries_root)
    write_collection(added, collection_path, mode="append")
    return documents
