"""Signal quality by area: every coverage reading at its device's last known position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.functions.numbers import finite_number
from devicelake.functions.streams import stream_is
from devicelake.model import CONTINUOUS_STREAM
from devicelake.operators.sequence import with_last_known

DECIMAL = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))"
POSITION = rf"^\s*{DECIMAL}\s*,\s*{DECIMAL}\s*$"


def coverage_map(points: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Readings, devices and mean coverage per grid cell; readings without a position share a null cell.

    A position counts from its own time on, however old it gets.  Positions that are
    not on the globe are ignored.
    """
    rows = points.where(F.col("deviceId").isNotNull() & F.col("date.epoch").isNotNull())
    key = ["deviceId", F.col("date.epoch").alias("epoch"), "_id"]
    latitude, longitude = (F.regexp_extract("value", POSITION, i).try_cast("double") for i in (1, 2))
    cell = F.struct(*[F.floor(x * cells_per_degree).cast("bigint").alias(n) for x, n in ((latitude, "lat_cell"), (longitude, "lon_cell"))])
    positions = rows.where(stream_is("location") & latitude.between(-90, 90) & longitude.between(-180, 180)).select(
        *key, cell.alias("cell"), F.lit(None).cast("double").alias("reading"))
    readings = rows.where(stream_is(CONTINUOUS_STREAM)).select(
        *key, F.lit(None).cast(positions.schema["cell"].dataType).alias("cell"), finite_number("value").alias("reading")).where("reading is not null")
    both = positions.unionByName(readings).withColumn("is_reading", F.col("reading").isNotNull())
    placed = with_last_known(both, ["deviceId"], ["epoch", "is_reading", "_id"], "cell", "epoch").where("is_reading")
    per_device = placed.groupBy("known_cell.lat_cell", "known_cell.lon_cell", "deviceId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reading").alias("total"))
    return per_device.groupBy("lat_cell", "lon_cell").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("devices"), (F.sum("total") / F.sum("n")).alias("avg"))
