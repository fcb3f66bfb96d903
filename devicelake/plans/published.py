"""Publishing a time slice as a SQL table, probing it and running ad-hoc SQL against it."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from devicelake.model import DEFAULT_ANCHOR_MS, DEFAULT_LOOKBACK_HOURS
from devicelake.operators import filters
from devicelake.sources import tables

DEFAULT_TABLE = "ed_datapoints"

# An example ad-hoc query: points and devices per stream after a time, with named parameters.
EXAMPLE_SQL = (
    "SELECT datastreamId, count(*) AS points, count(DISTINCT deviceId) AS devices "
    "FROM IDENTIFIER(:table) WHERE date_epoch > :since GROUP BY datastreamId"
)


def publish_table(df: DataFrame, name: str = DEFAULT_TABLE, replace: bool = False) -> None:
    """Save the frame as a managed catalog table; fails if the table exists unless ``replace``."""
    df.write.mode("overwrite" if replace else "errorifexists").saveAsTable(name)


def probe(spark: SparkSession, name: str = DEFAULT_TABLE) -> tuple[bool, int | None]:
    """Read one row, then count the rows; only an error makes the table unreadable."""
    try:
        if not spark.catalog.tableExists(name):
            return False, None
        spark.table(name).limit(1).collect()
        return True, spark.table(name).count()
    except Exception:
        return False, None


def publish(spark: SparkSession, points: DataFrame, name: str = DEFAULT_TABLE,
            hours: float | None = DEFAULT_LOOKBACK_HOURS, anchor_ms: int = DEFAULT_ANCHOR_MS,
            replace: bool = False) -> DataFrame:
    """Publish the working view of a time slice as ``name``, probe it, and return the table."""
    publish_table(filters.working_view(filters.lookback(points, hours, anchor_ms)), name, replace)
    readable, _ = probe(spark, name)
    if not readable:
        raise RuntimeError(f"published table {name} cannot be read")
    return spark.table(name)


def new_schema(spark: SparkSession) -> str:
    """A new, empty schema of the catalog, for a run that must not meet earlier tables."""
    name = f"published_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name}")
    return name


def publish_datapoints(spark: SparkSession, base_dir: str, name: str = DEFAULT_TABLE,
                       hours: float | None = DEFAULT_LOOKBACK_HOURS, anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    """Publish a slice of the collection as table ``name`` of a new schema."""
    return publish(spark, tables.datapoints(spark, base_dir), f"{new_schema(spark)}.{name}", hours, anchor_ms)


def probe_published(spark: SparkSession, base_dir: str, name: str = DEFAULT_TABLE) -> DataFrame:
    """Publish with the defaults, then report (table_name, readable, rows)."""
    full = f"{new_schema(spark)}.{name}"
    publish(spark, tables.datapoints(spark, base_dir), full)
    return spark.createDataFrame([(name, *probe(spark, full))], "table_name string, readable boolean, rows bigint")


def query(spark: SparkSession, sql: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run a user's SQL with named parameters (``:name``) in this session."""
    return spark.sql(sql, args=dict(args or {}))


def adhoc_sql_published(spark: SparkSession, base_dir: str, sql: str = EXAMPLE_SQL,
                        args: Mapping[str, object] | None = None, name: str = DEFAULT_TABLE) -> DataFrame:
    """Publish with the defaults, then run ``sql`` (by default, volume per stream over the last day).

    ``IDENTIFIER(:table)`` names the published table in the SQL, ``:since`` the last day's begin.
    """
    full = f"{new_schema(spark)}.{name}"
    publish(spark, tables.datapoints(spark, base_dir), full)
    return query(spark, sql, {"table": full, "since": DEFAULT_ANCHOR_MS - 24 * 3_600_000} | dict(args or {}))
