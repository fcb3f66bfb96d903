"""Taking rows out of stores: moving old points to archives, and erasing what belongs to a device.

Both replace a versioned store by a new complete version, so that a run that stops half-way
leaves every store as it was.  Earlier versions are no longer read but still lie in the
store's folder; ``versioned.superseded_versions`` lists them for deletion.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.functions.time import day_number, lookback_threshold
from devicelake.model import DEFAULT_ANCHOR_MS
from devicelake.operators import documents
from devicelake.session import new_work_dir
from devicelake.sources import tables, versioned
from devicelake.sources.store import path_exists

# --- old points ------------------------------------------------------------------


def _fingerprint(rows: DataFrame) -> tuple:
    """Number of rows and a sum over their contents, which does not depend on their order."""
    content = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(content)).first())


def read_retired(spark: SparkSession, archive: str, points: DataFrame) -> DataFrame:
    """The points of an archive folder, with the columns of ``points``."""
    return spark.read.text(archive).select(F.from_json("value", points.schema).alias("p")).select("p.*")


def _by_day(points: DataFrame, count: str) -> DataFrame:
    return points.groupBy("datastreamId", day_number(F.col("date.epoch")).alias("day")).agg(F.count(F.lit(1)).alias(count))


def retire(spark: SparkSession, store: str, archives: str, hours: float = 24, anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    """Move the points of a versioned store that were read at or before ``anchor - hours`` to a JSON-lines archive.

    The archive is read back and compared with the old rows before the store gets its new
    version.  Archive and version share a name: an archive counts only if the store has that
    version, so that one left behind by a run that stopped is never taken for moved points.
    Returns per stream and day how many points this run moved and how many stayed.
    """
    points = spark.read.parquet(versioned.latest_version(spark, store))
    is_old = F.coalesce(F.col("date.epoch") <= F.lit(lookback_threshold(anchor_ms, hours)), F.lit(False))
    old = points.where(is_old)
    if old.limit(1).count() == 0:
        return _by_day(points, "kept").select("datastreamId", "day", F.lit(0).cast("bigint").alias("moved"), "kept")
    name = versioned.new_version_name()
    archive = f"{archives.rstrip('/')}/{name}"
    old.select(documents.point_documents(old, numeric_values=False).alias("value")).write.text(archive)
    moved = read_retired(spark, archive, points)
    if _fingerprint(moved) != _fingerprint(old):
        raise RuntimeError(f"{archive} does not hold the old points; the collection was left as it is")
    kept = spark.read.parquet(versioned.write_version(points.where(~is_old), store, name=name))
    both = _by_day(moved, "moved").unionByName(_by_day(kept, "kept"), allowMissingColumns=True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return both.groupBy("datastreamId", "day").agg(count("moved"), count("kept"))


def retired_archives(spark: SparkSession, store: str, archives: str) -> list[str]:
    """The archives that hold points moved out of the store, oldest first."""
    names = [v.rsplit("/", 1)[1] for v in versioned.complete_versions(spark, store)]
    return [a for a in (f"{archives.rstrip('/')}/{n}" for n in names) if path_exists(spark, a)]


def retire_old_points(spark: SparkSession, base_dir: str, hours: float = 24, anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    """Retire the old points of a copy of the collection."""
    work = new_work_dir(spark, "retire")
    versioned.write_version(tables.datapoints(spark, base_dir), f"{work}/collection")
    return retire(spark, f"{work}/collection", f"{work}/archives", hours, anchor_ms)


# --- devices ---------------------------------------------------------------------

DEFAULT_ERASED = ("gw-central-01", "trk-00000001")


def _one_of(device: Column, devices: Sequence[str]) -> Column:
    return F.when(device.isin(*devices), F.array(device))


def _archive_owners(devices: Sequence[str]) -> Column:
    """Owners of an archive line; a line that is no valid JSON belongs to every device that it names in quotes."""
    parsed = F.try_parse_json("line")
    named = F.filter(F.array(*map(F.lit, devices)), lambda d: F.contains(F.col("line"), F.concat(F.lit('"'), d, F.lit('"'))))
    document = F.schema_of_variant(parsed).startswith("OBJECT")
    # Only lines that may name a device are parsed; one with a backslash may write it in another way.
    return F.when((F.size(named) == 0) & ~F.contains(F.col("line"), F.lit("\\")), F.array().cast("array<string>")).when(parsed.isNull(), named).when(
        document, _one_of(F.try_variant_get(parsed, "$.deviceId", "string"), devices))


#: For each store, the listed devices that a row belongs to.
OWNERS: dict[str, Callable[[Sequence[str]], Column]] = {
    "datapoints": lambda devices: _one_of(F.col("deviceId"), devices),
    "archive_lines": _archive_owners,
    "dump_lines": lambda devices: _one_of(F.trim(F.get(F.split("line", ";", 3), F.lit(1)), F.lit(" \t\r\n\f\v")), devices),
    "summary_docs": lambda devices: _one_of(F.col("_id.deviceId"), devices),
}


def owned_rows(rows: DataFrame, source: str, devices: Sequence[str]) -> DataFrame:
    """The rows of a store with ``_owners``, the listed devices that they belong to, perhaps none."""
    return rows.withColumn("_owners", F.coalesce(OWNERS[source](devices), F.array().cast("array<string>")))


def erase(spark: SparkSession, stores: dict[str, str], devices: Sequence[str] = DEFAULT_ERASED) -> DataFrame:
    """Erase all rows of the given devices from versioned stores, named as in ``OWNERS``.

    A store without such rows keeps its version.  Each new version is searched again, and the
    run fails if anything is left.  Returns the number of erased rows for each store and device.
    """
    devices = list(dict.fromkeys(devices))
    erased = []
    for source, store in stores.items():
        count = lambda version: dict(owned_rows(spark.read.parquet(version), source, devices).select(
            F.explode("_owners").alias("d")).groupBy("d").count().collect())
        current = versioned.latest_version(spark, store)
        found = count(current) if devices else {}
        erased += [(source, d, found.get(d, 0)) for d in devices]
        if found:
            rest = owned_rows(spark.read.parquet(current), source, devices).where(F.size("_owners") == 0).drop("_owners")
            if left := count(versioned.write_version(rest, store)):
                raise RuntimeError(f"{source} still holds rows of {sorted(left)}")
    return spark.createDataFrame(erased, "source string, deviceId string, erased bigint")


def erase_devices(spark: SparkSession, base_dir: str, devices: Sequence[str] = DEFAULT_ERASED) -> DataFrame:
    """Erase devices from copies of the collection, archives, dumps and summaries."""
    work = new_work_dir(spark, "erase")
    for source in OWNERS:
        versioned.write_version(tables.read_table(spark, base_dir, source), f"{work}/{source}")
    return erase(spark, {source: f"{work}/{source}" for source in OWNERS}, devices)
