"""Keyed summary documents: insert-new, upsert, staleness and drift against a stored summary collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.functions.numbers import finite_number
from devicelake.functions.streams import stream_is
from devicelake.model import CONTINUOUS_STREAM, DEFAULT_SINCE_MS, KEYED_ID_FIELDS, KEYED_SUMMARY_SCHEMA
from devicelake.operators import filters
from devicelake.plans.analytics import keyed_frame
from devicelake.session import cut_lineage
from devicelake.sources import tables, versioned
from devicelake.sources.store import collection_or_empty, write_collection

SUMMARY_COLUMNS = [f.name for f in KEYED_SUMMARY_SCHEMA.fields]


def _id_fields(df: DataFrame, prefix: str) -> DataFrame:
    return df.select("*", *[F.col(f"_id.{f}").alias(f"{prefix}{f}") for f in KEYED_ID_FIELDS])


def _id_match(left: DataFrame, right: DataFrame, lp: str, rp: str):
    cond = None
    for f in KEYED_ID_FIELDS:
        c = left[f"{lp}{f}"].eqNullSafe(right[f"{rp}{f}"])
        cond = c if cond is None else cond & c
    return cond


def missing_keys(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Documents of ``fresh`` whose ``_id`` (compared field by field, null-safe) ``stored`` lacks."""
    l = _id_fields(fresh, "_l_")
    r = _id_fields(stored.select("_id"), "_r_")
    return l.join(r, _id_match(l, r, "_l_", "_r_"), "left_anti").select(*fresh.columns)


def analyze_keyed_insert(spark: SparkSession, base_dir: str, since_ms: int = DEFAULT_SINCE_MS) -> DataFrame:
    """Keyed summaries whose key the summary collection does not hold: exactly what an insert adds."""
    fresh = keyed_frame(tables.datapoints(spark, base_dir), since_ms)
    return missing_keys(fresh, tables.summary_docs(spark, base_dir))


def insert_new(spark: SparkSession, fresh: DataFrame, target: str, format: str = "parquet",
               max_records_per_file: int | None = None) -> DataFrame:
    """Append documents whose key the target lacks; existing keys keep their documents.

    A missing target is treated as empty; a second run with the same input
    inserts nothing.  Assumes one writer at a time (file stores have no
    unique index).
    """
    stored = collection_or_empty(spark, target, KEYED_SUMMARY_SCHEMA, format)
    added = cut_lineage(missing_keys(fresh.select(*SUMMARY_COLUMNS), stored))
    opts = {"maxRecordsPerFile": str(max_records_per_file)} if max_records_per_file else None
    write_collection(added, target, format=format, mode="append", options=opts)
    return added


def upsert(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The collection after an upsert: fresh documents replace stored ones with the same key; others stay."""
    kept = missing_keys(stored.select(*SUMMARY_COLUMNS), fresh)
    return fresh.select(*SUMMARY_COLUMNS).unionByName(kept)


def upsert_summaries(spark: SparkSession, base_dir: str, since_ms: int = DEFAULT_SINCE_MS) -> DataFrame:
    fresh = keyed_frame(tables.datapoints(spark, base_dir), since_ms)
    return upsert(fresh, tables.summary_docs(spark, base_dir))


def upsert_store(spark: SparkSession, fresh: DataFrame, store_root: str) -> DataFrame:
    """Upsert into a versioned summary store: the merged collection becomes a new complete version."""
    current = versioned.latest_version(spark, store_root)
    stored = (spark.read.parquet(current) if current
              else spark.createDataFrame([], KEYED_SUMMARY_SCHEMA))
    path = versioned.write_version(upsert(fresh, stored), store_root)
    return spark.read.parquet(path)


def stale_summary_docs(spark: SparkSession, base_dir: str, since_ms: int = DEFAULT_SINCE_MS) -> DataFrame:
    """Stored summary documents whose series has no datapoint after the threshold."""
    live = filters.since(tables.datapoints(spark, base_dir), since_ms).select(
        *[F.col(f).alias(f"_r_{f}") for f in KEYED_ID_FIELDS]).distinct()
    docs = _id_fields(tables.summary_docs(spark, base_dir), "_l_")
    stale = docs.join(live, _id_match(docs, live, "_l_", "_r_"), "left_anti")
    return stale.select("_id", F.when(F.col("count").isNotNull(), "continuous").otherwise("discrete").alias("kind"))


def summary_drift(spark: SparkSession, base_dir: str, since_ms: int = DEFAULT_SINCE_MS) -> DataFrame:
    """Fresh coverage counts and means beside the stored ones, per key present in both."""
    dp = filters.since(tables.datapoints(spark, base_dir), since_ms).where(stream_is(CONTINUOUS_STREAM))
    fresh = dp.select(*KEYED_ID_FIELDS, finite_number("value").alias("_num")).groupBy(*KEYED_ID_FIELDS).agg(
        F.count(F.lit(1)).alias("count_fresh"), F.avg("_num").alias("avg_fresh"))
    fresh = fresh.select(*[F.col(f).alias(f"_l_{f}") for f in KEYED_ID_FIELDS], "count_fresh", "avg_fresh")
    stored = _id_fields(tables.summary_docs(spark, base_dir), "_r_")
    j = fresh.join(stored, _id_match(fresh, stored, "_l_", "_r_"))
    return j.select(
        "_id", F.col("count").alias("count_stored"), "count_fresh", F.col("avg").alias("avg_stored"), "avg_fresh",
        (F.col("avg_fresh") - F.col("avg")).alias("avg_delta"))
