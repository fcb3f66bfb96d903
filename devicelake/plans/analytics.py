"""Series analytics over the datapoint collection and over JSON-lines archives."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.functions.time import lookback_threshold
from devicelake.model import (DEFAULT_ANCHOR_MS, DEFAULT_LOOKBACK_HOURS, DEFAULT_SINCE_MS, KEY,
                              KEYED_STREAMS, PRESET_PERIODS)
from devicelake.operators import filters, summaries
from devicelake.operators.documents import summary_documents
from devicelake.sources import archive, tables
from devicelake.sources.store import write_collection


def lookback_points(spark: SparkSession, base_dir: str, hours: float | None = DEFAULT_LOOKBACK_HOURS,
                    anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    """The flat working view of the points inside a lookback period."""
    return filters.working_view(filters.lookback(tables.datapoints(spark, base_dir), hours, anchor_ms))


def stream_points_since(spark: SparkSession, base_dir: str, since_ms: int = DEFAULT_SINCE_MS,
                        stream: str = "coverage") -> DataFrame:
    """Working-view rows of one stream read after an absolute epoch."""
    return filters.working_view(filters.since(tables.datapoints(spark, base_dir), since_ms, stream))


def coverage_stats_240h(spark: SparkSession, base_dir: str, hours: float = 240,
                        anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    """Count, mean, deviation, maximum and minimum of coverage per series over the last ``hours``."""
    dp = filters.for_stream(tables.datapoints(spark, base_dir), "coverage")
    return summaries.coverage_stats(filters.lookback(dp, hours, anchor_ms))


def coverage_stats_text_extrema(spark: SparkSession, base_dir: str,
                                hours: float | None = DEFAULT_LOOKBACK_HOURS,
                                anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    """Coverage statistics whose max and min compare value texts as strings (parity with older output)."""
    dp = filters.for_stream(tables.datapoints(spark, base_dir), "coverage")
    return summaries.coverage_stats_text_extrema(filters.lookback(dp, hours, anchor_ms))


def coverage_stats_by_period(spark: SparkSession, base_dir: str, anchor_ms: int = DEFAULT_ANCHOR_MS,
                             since_ms: int = DEFAULT_SINCE_MS,
                             periods=PRESET_PERIODS) -> DataFrame:
    """Coverage statistics per series for each preset period, in one pass.

    Each reading is tagged with every period it falls in (a reading of the
    last fifteen minutes is in all four), then one aggregation groups by
    period and series; the tagging happens before the map-side partial
    aggregation, so no raw row is shuffled.
    """
    dp = filters.for_stream(tables.datapoints(spark, base_dir), "coverage").where(
        F.col("date.epoch").isNotNull())
    epoch = F.col("date.epoch")
    tags = []
    for name, hours in periods:
        threshold = since_ms if hours is None else lookback_threshold(anchor_ms, hours)
        tags.append(F.when(epoch > F.lit(threshold), F.lit(name)))
    tagged = dp.select(*KEY, "value", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("period"))
    return summaries.coverage_stats(tagged, group=["period"])


def analyze_frame(points: DataFrame, hours: float | None = DEFAULT_LOOKBACK_HOURS,
                  anchor_ms: int = DEFAULT_ANCHOR_MS, epoch=None) -> DataFrame:
    """Summaries of every series in a lookback period of any point frame."""
    return summaries.analyze(filters.lookback(points, hours, anchor_ms, epoch=epoch))


def analyze_collection(spark: SparkSession, base_dir: str, hours: float | None = DEFAULT_LOOKBACK_HOURS,
                       anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    """Summaries of every series of the datapoint collection over a lookback period."""
    dp = tables.datapoints(spark, base_dir).select(*KEY, "date", "value")
    return analyze_frame(dp, hours, anchor_ms)


def analyze_archive_lines(lines: DataFrame, hours: float | None = DEFAULT_LOOKBACK_HOURS,
                          anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    """Summaries of every series found in archive lines, as the collection analytics computes them."""
    points = archive.archive_points(lines)
    return analyze_frame(points, hours, anchor_ms, epoch=F.col("date_epoch"))


def analyze_archive(spark: SparkSession, base_dir: str, hours: float | None = DEFAULT_LOOKBACK_HOURS,
                    anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    return analyze_archive_lines(tables.archive_lines(spark, base_dir), hours, anchor_ms)


def analyze_to_store(summaries_df: DataFrame, target: str, format: str = "parquet",
                     mode: str = "append", options: Mapping[str, str] | None = None) -> None:
    """Store summaries: appended by default, replacing the target with ``mode="overwrite"``."""
    write_collection(summaries_df, target, format=format, mode=mode, options=options)


def analyze_archive_files(spark: SparkSession, path: str, target: str | None = None,
                          hours: float | None = DEFAULT_LOOKBACK_HOURS,
                          anchor_ms: int = DEFAULT_ANCHOR_MS, mode: str = "append") -> DataFrame:
    """Analytics over archive files on any file system, optionally stored to a target."""
    result = analyze_archive_lines(archive.read_archive_lines(spark, path), hours, anchor_ms)
    if target is not None:
        analyze_to_store(result, target, mode=mode)
    return result


def value_counts(spark: SparkSession, base_dir: str, hours: float | None = DEFAULT_LOOKBACK_HOURS,
                 anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    """Long-form histogram: occurrences of each value per discrete series."""
    dp = filters.lookback(tables.datapoints(spark, base_dir), hours, anchor_ms)
    return summaries.value_counts(dp)


def list_streams(spark: SparkSession, base_dir: str, hours: float | None = DEFAULT_LOOKBACK_HOURS,
                 anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    """Streams present in a lookback period, whether each is continuous, and their points."""
    return summaries.list_streams(filters.lookback(tables.datapoints(spark, base_dir), hours, anchor_ms))


def keyed_frame(points: DataFrame, since_ms: int = DEFAULT_SINCE_MS) -> DataFrame:
    """Keyed summary documents of the listed streams since a threshold."""
    sliced = filters.only_streams(filters.since(points, since_ms), KEYED_STREAMS)
    return summaries.keyed_summaries(sliced)


def keyed_summaries(spark: SparkSession, base_dir: str, since_ms: int = DEFAULT_SINCE_MS) -> DataFrame:
    return keyed_frame(tables.datapoints(spark, base_dir).select(*KEY, "date", "value"), since_ms)


def summary_documents_json(spark: SparkSession, base_dir: str,
                           hours: float | None = DEFAULT_LOOKBACK_HOURS,
                           anchor_ms: int = DEFAULT_ANCHOR_MS) -> DataFrame:
    """The collection analytics rendered as one JSON document per series."""
    return summary_documents(analyze_collection(spark, base_dir, hours, anchor_ms))

