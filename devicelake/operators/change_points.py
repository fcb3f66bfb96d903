"""When the coverage of a series moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.functions.time import hour_start
from devicelake.model import KEY
from devicelake.operators.coverage import readings

SEGMENT_DDL = ("deviceId string, organizationId string, channelId string, datastreamId string, "
               "segment_start bigint, readings bigint, avg double, change double")


def best_cuts(counts: np.ndarray, means: np.ndarray, inner: np.ndarray, penalty: float, min_readings: int) -> list[int]:
    """First hours of the segments of least cost.

    ``inner`` holds each hour's sum of squared differences from its own mean.  The best way
    to cut the first hours is found for every number of hours in turn.  Costs that differ
    by no more than rounding count as equal; then fewer segments win, then earlier starts.
    """
    n, total = len(counts), counts.sum()
    centred = means - np.average(means, weights=counts)
    size, first, second = (np.concatenate(([0], np.cumsum(x))) for x in (counts, counts * centred, inner + counts * centred**2))
    if total < 2 * min_readings or not np.isfinite(second[-1]):
        return [0]
    near = 1e-9 * second[-1]
    step = penalty * second[-1] / (total - 1) * np.log(total)
    cost, segments, starts = np.full(n + 1, np.inf), np.zeros(n + 1, int), [()] * (n + 1)
    cost[0] = -step  # the first segment is free
    for end in range(1, n + 1):
        held = size[end] - size[:end]
        spread = second[end] - second[:end] - (first[end] - first[:end])**2 / np.maximum(held, 1)
        costs = np.where(held >= min_readings, cost[:end] + np.maximum(spread, 0) + step, np.inf)
        if np.isfinite(least := costs.min()):
            ties = np.flatnonzero(costs <= least + near)
            ties = ties[segments[ties] == segments[ties].min()]
            begin = min(ties.tolist(), key=lambda i: (*starts[i], i)) if len(ties) > 1 else int(ties[0])
            cost[end], segments[end], starts[end] = costs[begin], segments[begin] + 1, (*starts[begin], begin)
    return list(starts[n])


def change_points(df: DataFrame, penalty: float = 2, min_readings: int = 10) -> DataFrame:
    """Cut each coverage series into segments of one level each: start, readings, mean and change from the segment before.

    Spark first sums up each clock hour; a task then sees one row for each hour of a series,
    however many readings there are.
    """
    hours = readings(df).groupBy(*KEY, hour_start(F.col("epoch")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("reading").alias("mean"), (F.var_pop("reading") * F.count(F.lit(1))).alias("inner"))

    def segments(series: pd.DataFrame) -> pd.DataFrame:
        hour = series.sort_values("hour_start")
        n, mean = hour["n"].to_numpy(), hour["mean"].to_numpy()
        cuts = best_cuts(n, mean, hour["inner"].to_numpy(), penalty, min_readings)
        counts = np.add.reduceat(n, cuts)
        avg = mean[0] + np.add.reduceat(n * (mean - mean[0]), cuts) / counts
        out = {k: hour[k].iloc[0] for k in KEY} | {"segment_start": hour["hour_start"].to_numpy()[cuts], "readings": counts, "avg": avg,
                                                  "change": pd.array([None, *np.diff(avg)], "Float64")}
        return pd.DataFrame(out)

    # The hours are few but take long: a fixed number of partitions is not merged for its small size.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hours.repartition(parts, *KEY).groupBy(*KEY).applyInPandas(segments, SEGMENT_DDL)
