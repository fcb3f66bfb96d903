"""Raw device dump files: header-less ``;``-separated text, one reading per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dump_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Dump files under a folder as (path, modified, line) rows, in one text scan.

    File selection by name happens in the ingest plan, as a filter on the
    path that Spark evaluates at the scan.  Spark's file listing skips names
    that start with ``_`` or ``.``; such files must be renamed to be read.
    """
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("line"),
    )
