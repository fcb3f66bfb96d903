"""Generic document stores: any Spark data source addressed by format, path and options.

A "collection" is a Spark data source.  File formats (Parquet, ORC, JSON) are
addressed by path; connector formats get their options passed through
untouched (a database connector's URI, database and collection options, say).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_collection(spark: SparkSession, path: str | None = None, format: str = "parquet",
                    options: Mapping[str, str] | None = None,
                    schema: StructType | None = None) -> DataFrame:
    """Partitioned scan of a collection."""
    reader = spark.read.format(format).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def write_collection(df: DataFrame, path: str | None = None, format: str = "parquet",
                     mode: str = "append", options: Mapping[str, str] | None = None,
                     partition_by: Sequence[str] | None = None) -> None:
    """Add (or, with ``mode="overwrite"``, replace) documents of a collection."""
    writer = df.write.format(format).mode(mode).options(**dict(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path) if path is not None else writer.save()


def read_keyed(spark: SparkSession, path: str | None = None, format: str = "parquet",
               options: Mapping[str, str] | None = None, key: str = "_id") -> DataFrame:
    """Unfiltered scan as (key, whole document as JSON) pairs."""
    df = read_collection(spark, path, format, options)
    return df.select(F.col(key).alias(key), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("doc"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def collection_or_empty(spark: SparkSession, path: str, schema: StructType,
                        format: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a collection, or an empty frame of the given schema when it does not exist yet."""
    if format in ("parquet", "orc", "json", "text", "csv") and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_collection(spark, path, format, options)
