"""Column expressions shared by the operators (all JVM-side built-ins)."""

from devicelake.functions.numbers import finite_number, is_finite_number, signed_integer
from devicelake.functions.time import hour_start, day_number, lookback_threshold, epoch_col
from devicelake.functions.streams import is_continuous, stream_is

__all__ = [
    "finite_number", "is_finite_number", "signed_integer",
    "hour_start", "day_number", "lookback_threshold", "epoch_col",
    "is_continuous", "stream_is",
]
