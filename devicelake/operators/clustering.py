"""Clustering of the fleet's location readings (distributed k-means)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.functions.streams import stream_is

# "latitude,longitude" in decimal degrees, optional white space around each part.
LAT_LON_PATTERN = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*,\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"


def positions(df: DataFrame) -> DataFrame:
    """Location readings that hold a valid latitude/longitude pair."""
    rows = df.where(stream_is("location")).select(
        "_id", "deviceId",
        F.regexp_extract("value", LAT_LON_PATTERN, 1).try_cast("double").alias("lat"),
        F.regexp_extract("value", LAT_LON_PATTERN, 2).try_cast("double").alias("lon"))
    return rows.where(F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0))


def fit_clusters(points: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 50):
    """Train k-means (k-means|| initialisation) on (lat, lon); returns the fitted model."""
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                  predictionCol="cluster").fit(vec)


def assign(points: DataFrame, model) -> DataFrame:
    """Points with the index of their nearest cluster centre."""
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    return model.transform(vec).drop("features")


def location_clusters(df: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """One row per cluster: centre, points and distinct devices."""
    pts = positions(df)
    model = fit_clusters(pts, k, seed)
    assigned = assign(pts, model)
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    spark = df.sparkSession
    centre_df = spark.createDataFrame(centres, "cluster int, center_lat double, center_lon double")
    stats = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("deviceId").alias("devices"))
    return F.broadcast(centre_df).join(stats, "cluster", "left").select(
        "cluster", "center_lat", "center_lon",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"))
