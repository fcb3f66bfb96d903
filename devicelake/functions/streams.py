"""Stream-name predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from devicelake.model import CONTINUOUS_STREAM


def stream_is(name: str) -> Column:
    """Exact, case-sensitive stream match for filters: a plain comparison, so that it reaches the scan."""
    return F.col("datastreamId") == F.lit(name)


def is_continuous() -> Column:
    """A flag for the numeric stream; every other stream, null included, is discrete.

    Filters that keep the numeric stream use ``stream_is``.
    """
    return F.coalesce(stream_is(CONTINUOUS_STREAM), F.lit(False))
