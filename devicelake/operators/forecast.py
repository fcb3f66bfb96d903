"""Short-term coverage forecast per device.

The model is fitted per device on its hourly mean coverage over a training
window before the anchor: an ordinary least-squares line through the hourly
means (fitted with moment aggregates, one groupBy), damped towards the
device's recent level and clipped to the range it has reported.  Forecasts
are produced for each of the next ``horizon_hours`` clock hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.functions.time import hour_start
from devicelake.model import HOUR_MS
from devicelake.operators.coverage import readings


def hourly_device_means(df: DataFrame, anchor_ms: int, train_hours: int) -> DataFrame:
    """Mean coverage per device and clock hour inside the training window."""
    start = int(anchor_ms) - int(train_hours) * HOUR_MS
    r = readings(df).where((F.col("epoch") > F.lit(start)) & (F.col("epoch") <= F.lit(int(anchor_ms)))
                           & F.col("deviceId").isNotNull())
    return r.groupBy("deviceId", hour_start(F.col("epoch")).alias("hour_start")).agg(
        F.avg("reading").alias("y"))


def fit(hourly: DataFrame, recent_hours: int = 6) -> DataFrame:
    """Per-device model: slope per hour, level at the last trained hour, and the reported range."""
    h = F.col("hour_start") / F.lit(float(HOUR_MS))
    agg = hourly.withColumn("_t", h).groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("trained_hours"),
        F.max("_t").alias("_t_last"),
        F.avg("_t").alias("_tm"), F.avg("y").alias("_ym"),
        F.var_pop("_t").alias("_vt"), F.covar_pop("_t", "y").alias("_ct"),
        F.min("y").alias("_lo"), F.max("y").alias("_hi"))
    slope = F.when(F.col("_vt") > 0, F.col("_ct") / F.col("_vt")).otherwise(F.lit(0.0))
    level = F.col("_ym") + slope * (F.col("_t_last") - F.col("_tm"))
    return agg.select("deviceId", "trained_hours", slope.alias("slope_per_hour"), level.alias("level"),
                      (F.col("_t_last") * F.lit(HOUR_MS)).cast("bigint").alias("last_hour"),
                      F.col("_lo").alias("low"), F.col("_hi").alias("high"))


def predict(model: DataFrame, anchor_ms: int, horizon_hours: int = 6, damping: float = 0.8) -> DataFrame:
    """Forecast rows (deviceId, hour_start, forecast) for the clock hours after the anchor's hour."""
    first = (int(anchor_ms) // HOUR_MS + 1) * HOUR_MS
    steps = F.sequence(F.lit(0), F.lit(int(horizon_hours) - 1))
    rows = model.select("*", F.explode(steps).alias("_step"))
    target = F.lit(first) + F.col("_step").cast("bigint") * F.lit(HOUR_MS)
    ahead = (target - F.col("last_hour")) / F.lit(float(HOUR_MS))
    # Damped trend: the slope's effect decays geometrically with the horizon.
    damped = F.when(F.lit(damping) >= 1.0, ahead).otherwise(
        (F.lit(1.0) - F.pow(F.lit(damping), ahead)) / F.lit(1.0 - damping) * F.lit(damping))
    raw = F.col("level") + F.col("slope_per_hour") * damped
    clipped = F.least(F.greatest(raw, F.col("low")), F.col("high"))
    return rows.select("deviceId", target.alias("hour_start"), clipped.alias("forecast"), "trained_hours")


def forecast(df: DataFrame, anchor_ms: int, horizon_hours: int = 6, train_hours: int = 72) -> DataFrame:
    """Train on the hours before the anchor and forecast each device's coverage for the next hours."""
    return predict(fit(hourly_device_means(df, anchor_ms, train_hours)), anchor_ms, horizon_hours)
