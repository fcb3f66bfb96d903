"""Fleet analyses over the datapoint collection, as ``(spark, base_dir)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.functions.time import day_number
from devicelake.model import DEFAULT_ANCHOR_MS, HOUR_MS, KEY, SPAN_END_MS, SPAN_START_MS
from devicelake.operators import activity, approx, change_points, clustering, coverage, coverage_map, devices, forecast, graph, presence
from devicelake.session import new_work_dir
from devicelake.sources import tables


def _dp(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.datapoints(spark, base_dir)


def coverage_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.hourly(_dp(spark, base_dir))


def coverage_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.rollup(_dp(spark, base_dir))


def coverage_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.percentiles(_dp(spark, base_dir))


def coverage_outliers(spark: SparkSession, base_dir: str, z: float = 3.0) -> DataFrame:
    return coverage.outliers(_dp(spark, base_dir), z)


def coverage_moving_average(spark: SparkSession, base_dir: str, window_ms: int = HOUR_MS) -> DataFrame:
    return coverage.moving_average(_dp(spark, base_dir), window_ms)


def coverage_trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.trend_fit(_dp(spark, base_dir))


def coverage_by_manufacturer(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.by_manufacturer(_dp(spark, base_dir))


def coverage_forecast(spark: SparkSession, base_dir: str, anchor_ms: int = DEFAULT_ANCHOR_MS,
                      horizon_hours: int = 6, train_hours: int = 72) -> DataFrame:
    return forecast.forecast(_dp(spark, base_dir), anchor_ms, horizon_hours, train_hours)


def stream_volume_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.stream_volume_hourly(_dp(spark, base_dir))


def series_activity_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points and first and last reading of every series and UTC day."""
    rows = _dp(spark, base_dir).where("date.epoch is not null").select(*KEY, F.col("date.epoch").alias("epoch"))
    return rows.groupBy(*KEY, day_number(F.col("epoch")).alias("day")).agg(
        F.count(F.lit(1)).alias("points"), F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"))


def coverage_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean coverage per grid cell, with readings at their devices' last known positions."""
    return coverage_map.coverage_map(_dp(spark, base_dir))


def series_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.series_time_range(_dp(spark, base_dir))


def device_inventory_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.inventory_latest(_dp(spark, base_dir))


def inventory_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.inventory_changes(_dp(spark, base_dir))


def shared_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.shared_identifiers(_dp(spark, base_dir))


def identifier_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.components(graph.identifier_edges(_dp(spark, base_dir)))


def presence_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return presence.sessions(_dp(spark, base_dir))


def presence_uptime(spark: SparkSession, base_dir: str, anchor_ms: int = DEFAULT_ANCHOR_MS,
                    hours: float = 24) -> DataFrame:
    return presence.uptime(_dp(spark, base_dir), anchor_ms, hours)


def presence_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return presence.transitions(_dp(spark, base_dir))


def device_last_seen(spark: SparkSession, base_dir: str, anchor_ms: int = DEFAULT_ANCHOR_MS,
                     stale_hours: float = 24) -> DataFrame:
    return devices.last_seen(_dp(spark, base_dir), anchor_ms, stale_hours)


def reporting_gaps(spark: SparkSession, base_dir: str, gap_ms: int = HOUR_MS) -> DataFrame:
    return devices.reporting_gaps(_dp(spark, base_dir), gap_ms)


def top_devices_by_points(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return devices.top_devices(_dp(spark, base_dir), k)


def device_stream_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.stream_matrix(_dp(spark, base_dir), tables.stream_catalog(spark, base_dir))


def catalog_stream_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.catalog_totals(_dp(spark, base_dir), tables.stream_catalog(spark, base_dir))


def discrete_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.discrete_cardinality(_dp(spark, base_dir))


def channel_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.channel_moves(_dp(spark, base_dir))


def firmware_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.firmware_distribution(_dp(spark, base_dir))


def device_mobility(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.mobility(_dp(spark, base_dir))


def location_clusters(spark: SparkSession, base_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    return clustering.location_clusters(_dp(spark, base_dir), k, seed)


def approx_coverage_quantiles(spark: SparkSession, base_dir: str, eps: float = 0.01) -> DataFrame:
    return approx.coverage_quantiles(_dp(spark, base_dir), eps)


def approx_distinct_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.distinct_devices(_dp(spark, base_dir))


def approx_distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.distinct_values(_dp(spark, base_dir))


def approx_top_values(spark: SparkSession, base_dir: str, k: int = 10, eps: float = 0.001) -> DataFrame:
    return approx.top_values(_dp(spark, base_dir), k, eps)


def sample_points_by_stream(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    return approx.sample_by_stream(_dp(spark, base_dir), fraction, seed)


def connected_devices_hourly(spark: SparkSession, base_dir: str, span_start: int = SPAN_START_MS, span_end: int = SPAN_END_MS) -> DataFrame:
    return presence.connected_hourly(_dp(spark, base_dir), span_start, span_end)


def coverage_change_points(spark: SparkSession, base_dir: str, penalty: float = 2, min_readings: int = 10) -> DataFrame:
    return change_points.change_points(_dp(spark, base_dir), penalty, min_readings)


def active_devices_any_period(spark: SparkSession, base_dir: str, end_ms: int = 1296871200000, hours=(1, 24, 168, 236)) -> DataFrame:
    """Store hourly activity summaries of the collection, then answer the periods from them alone."""
    store = new_work_dir(spark, "activity")
    activity.hourly_activity(_dp(spark, base_dir)).write.parquet(store)
    return activity.active_devices(spark.read.parquet(store), end_ms, hours)
