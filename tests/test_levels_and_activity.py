"""Coverage levels against every way to cut a series, and activity summaries against exact counts."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from devicelake.model import DATAPOINT_SCHEMA
from devicelake.operators.change_points import best_cuts, change_points

HOUR = 3_600_000


def _frame(spark, rows):
    return spark.createDataFrame([(f"{i:024x}", None, s, d, "o", "c", (e,) + (0.0,) * 11, None, v, None) for i, (s, d, e, v) in enumerate(rows)], DATAPOINT_SCHEMA)


def every_cut(hours: list[list[float]], penalty: float, least: int) -> list[int]:
    """The best first hours of segments, by trying all of them."""
    values = [x for h in hours for x in h]
    step = penalty * np.var(values, ddof=1) * math.log(len(values)) if len(values) > 1 else 0
    found = []
    for k in range(len(hours)):
        for cuts in itertools.combinations(range(1, len(hours)), k):
            parts = [[x for h in hours[a:b] for x in h] for a, b in zip((0, *cuts), (*cuts, len(hours)))]
            if k == 0 or min(map(len, parts)) >= least:
                found.append((round(sum(np.var(p) * len(p) for p in parts) + k * step, 6), k, (0, *cuts)))
    return list(min(found)[2])


@pytest.mark.parametrize("seed", range(40))
def test_cuts_as_brute_force(seed):
    rng = random.Random(seed)
    level, hours = 0, []
    for _ in range(rng.randint(1, 9)):
        level = rng.choice([level, level, rng.randint(-3, 3) * 5])
        hours.append([level + rng.choice([0, 0, 1, -1]) for _ in range(rng.randint(1, 5))])
    for shift in (0, 1e6):
        n, mean = np.array([len(h) for h in hours]), np.array([np.mean(h) + shift for h in hours])
        got = best_cuts(n, mean, np.array([np.var(h) * len(h) for h in hours]), 2, 3)
        assert got == every_cut(hours, 2, 3)


def test_change_points(spark):
    # Made-up readings: two levels, a flat series, a short one, and values that are no numbers.
    rows = [("coverage", "a", i * HOUR // 4, str([10, 11, 10, 9][i % 4] + (20 if i >= 48 else 0))) for i in range(96)]
    rows += [("coverage", "flat", i * HOUR, "9.1") for i in range(50)] + [("coverage", None, 5, " 7 "), ("coverage", "a", None, "900"), ("coverage", "a", 5, "NaN"), ("presence", "a", 5, "1")]
    got = {(r.deviceId, r.segment_start): (r.readings, round(r.avg, 9), r.change) for r in change_points(_frame(spark, rows)).collect()}
    assert got == {("a", 0): (48, 10.0, None), ("a", 12 * HOUR): (48, 30.0, 20.0), ("flat", 0): (50, 9.1, None), (None, 0): (1, 7.0, None)}
