"""Session helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  When the session names none, a folder
    inside the session's warehouse is used and registered as the checkpoint
    folder.  A warehouse on a local disk serves only a local session: on a
    cluster the job stops and asks for the setting.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not re.fullmatch(r"local(\[.*\])?", sc.master) and (warehouse.startswith("file:") or "://" not in warehouse):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        conf = f"{warehouse}/_devicelake_work"
    sc.setCheckpointDir(conf)
    return conf.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, read from Parquet files in the shared work folder.

    A checkpoint would hand on the constraints that Spark derived from the old plan.
    In a loop that renames columns they multiply with every round and fill the
    driver's memory; a table that is read again starts without any.
    """
    path = new_work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "devicelake") -> SparkSession:
    """A local session tuned for small data: UI off, AQE on, UTC."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
