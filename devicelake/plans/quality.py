"""Data-quality jobs over the datapoint collection and the dump landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicelake.model import DEFAULT_SINCE_MS, HOUR_MS, SPAN_END_MS, SPAN_START_MS
from devicelake.operators import filters, quality
from devicelake.sources import tables
from devicelake.sources.store import read_collection, write_collection


def validate_datapoints(spark: SparkSession, base_dir: str, span_start: int = SPAN_START_MS,
                        span_end: int = SPAN_END_MS) -> DataFrame:
    return quality.violations(tables.datapoints(spark, base_dir), span_start, span_end)


def write_violations(violations: DataFrame, target: str, format: str = "parquet", mode: str = "append") -> None:
    """Store validation results as a quarantine table."""
    write_collection(violations, target, format=format, mode=mode)


def late_arrivals(spark: SparkSession, base_dir: str, max_lag_ms: int = HOUR_MS) -> DataFrame:
    return quality.late_arrivals(tables.datapoints(spark, base_dir), max_lag_ms)


def dedup_datapoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dedup(tables.datapoints(spark, base_dir))


def dedup_collection(spark: SparkSession, source: str, target: str, format: str = "parquet") -> DataFrame:
    """Write the de-duplicated collection to ``target`` (a new location; the source is left as it is)."""
    kept = quality.dedup(read_collection(spark, source, format))
    write_collection(kept, target, format=format, mode="overwrite")
    return read_collection(spark, target, format)


def duplicate_dump_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_files(tables.dump_lines(spark, base_dir))


def reconcile_summary_variants(spark: SparkSession, base_dir: str, since_ms: int = DEFAULT_SINCE_MS) -> DataFrame:
    return quality.reconcile_variants(filters.since(tables.datapoints(spark, base_dir), since_ms))
