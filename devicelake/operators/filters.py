"""Time slices, stream selection and the flat working view."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.functions.time import epoch_col, lookback_threshold
from devicelake.model import DEFAULT_ANCHOR_MS


def lookback(df: DataFrame, hours: float | None, anchor_ms: int = DEFAULT_ANCHOR_MS,
             epoch=None) -> DataFrame:
    """Keep points read strictly after ``anchor − hours``; no upper bound.

    ``hours=None`` keeps every row, null epochs included.  The threshold is an
    integer literal, so the comparison is pushed into the Parquet scan.
    """
    if hours is None:
        return df
    e = epoch_col() if epoch is None else epoch
    return df.where(e > F.lit(lookback_threshold(anchor_ms, hours)))


def since(df: DataFrame, since_ms: int, stream: str | None = None, epoch=None) -> DataFrame:
    """Keep points read strictly after an absolute epoch, optionally of one stream."""
    e = epoch_col() if epoch is None else epoch
    out = df.where(e > F.lit(int(since_ms)))
    if stream is not None:
        out = out.where(F.col("datastreamId") == F.lit(stream))
    return out


def for_stream(df: DataFrame, stream: str) -> DataFrame:
    """Points of one stream, matched exactly."""
    return df.where(F.col("datastreamId") == F.lit(stream))


def only_streams(df: DataFrame, streams: Sequence[str]) -> DataFrame:
    """Points of the listed streams; others are skipped silently."""
    return df.where(F.col("datastreamId").isin(list(streams)))


def working_view(df: DataFrame) -> DataFrame:
    """The flat six-column projection analytics work on."""
    return df.select(
        "organizationId", "channelId", "datastreamId", "deviceId",
        epoch_col().alias("date_epoch"), "value",
    )


@contextmanager
def persisted_view(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """The working view, kept for several analyses: computed by the first one, released at the end of the block.

    What does not fit in memory goes to disk, and the blocks of a lost executor are computed again.
    """
    view = working_view(df).persist(level)
    try:
        yield view
    finally:
        view.unpersist()
