"""Named Parquet tables under one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def datapoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "datapoints")


def dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dump_lines")


def archive_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_lines")


def summary_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "summary_docs")


def stream_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stream_catalog")
