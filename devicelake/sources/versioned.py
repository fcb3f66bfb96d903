"""Versioned stores: replace a store's contents without ever exposing a partial write.

A versioned store is a folder of complete versions (``v-<time>-<id>``).  A
writer adds a new version; readers take the newest version that carries
Spark's ``_SUCCESS`` marker, so a failed or running write is never read and
the previous version keeps serving until the new one is complete.  Old
versions are left for the owner's retention policy; nothing is deleted here.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Folders that a task writes to at the same time; only rows of further folders are sorted first.
OPEN_FOLDERS = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete versions of a store, oldest first."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(name)
    return [f"{root.rstrip('/')}/{n}" for n in sorted(out)]


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def superseded_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete versions that are no longer read, for the owner's retention policy to delete."""
    return complete_versions(spark, root)[:-1]


def new_version_name() -> str:
    return f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes keep a file open for each folder, instead of sorting all rows of a task in memory."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(OPEN_FOLDERS, int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_version(df: DataFrame, root: str, format: str = "parquet",
                  partition_by: list[str] | None = None, name: str | None = None) -> str:
    """Write ``df`` as a new version of the store and return its path."""
    path = f"{root.rstrip('/')}/{name or new_version_name()}"
    writer = df.write.format(format).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(df.sparkSession):
        writer.save(path)
    return path
