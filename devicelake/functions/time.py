"""Epoch arithmetic.  Reading times are milliseconds since 1970-01-01 UTC."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from devicelake.model import DAY_MS, HOUR_MS


def epoch_col() -> Column:
    """The reading time of a stored datapoint."""
    return F.col("date.epoch")


def lookback_threshold(anchor_ms: int, hours: float) -> int:
    """floor(anchor − hours × 1 hour), computed exactly for fractional hours.

    The result is an integer so that the comparison reaches the Parquet scan
    as a pushed filter on the long epoch column.
    """
    span = Decimal(str(hours)) * HOUR_MS
    return int(math.floor(Decimal(int(anchor_ms)) - span))


def hour_start(epoch: Column) -> Column:
    """Start of the UTC clock hour holding the epoch, in ms."""
    return F.floor(epoch / F.lit(HOUR_MS)).cast("bigint") * F.lit(HOUR_MS)


def window_start(epoch: Column, width_ms: int) -> Column:
    """Start of the tumbling window of the given width holding the epoch."""
    return F.floor(epoch / F.lit(width_ms)).cast("bigint") * F.lit(width_ms)


def day_number(epoch: Column) -> Column:
    """UTC days since 1970 of the epoch."""
    return F.floor(epoch / F.lit(DAY_MS)).cast("bigint")


def stored_ms(_id: Column) -> Column:
    """When a point was stored, from the hexadecimal seconds that its ``_id`` begins with; null if it does not."""
    return F.when(_id.rlike("^[0-9a-fA-F]{8}"), F.conv(F.substring(_id, 1, 8), 16, 10).cast("bigint") * 1000)
