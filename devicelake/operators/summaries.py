"""Per-series summaries: statistics for the numeric stream, histograms for the rest.

Both shapes come out of one scan.  The first aggregation groups by series and
"bucket" — the value text for discrete series, a single bucket for the numeric
series — so map-side partial aggregation collapses raw rows before any shuffle,
including the rows of very hot series.  The second aggregation folds the
buckets of each series into its histogram; what it shuffles is already bounded
by the number of distinct (series, value) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.functions.numbers import finite_number
from devicelake.functions.streams import is_continuous
from devicelake.model import KEY, KEYED_ID_FIELDS


def value_counts(df: DataFrame, discrete_only: bool = True) -> DataFrame:
    """Occurrences of each exact value text per series; null is a value of its own."""
    if discrete_only:
        df = df.where(~is_continuous())
    return df.groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("count"))


def _histogram(bucket: Column, rows: Column) -> Column:
    """Sorted (name, count) list; null names sort first, text in code-point order."""
    return F.sort_array(F.collect_list(F.struct(bucket.alias("name"), rows.alias("count"))))


def series_aggregate(df: DataFrame, count_rows: bool = False) -> DataFrame:
    """KEY, continuous flag, count, avg, stddev, max, min and accumulators per series.

    ``count`` is the number of non-null values, or of all rows when
    ``count_rows`` is set.  Statistics are filled for the numeric stream only,
    accumulators for the discrete streams only.
    """
    cont = is_continuous()
    num = F.col("_num")
    bucket = F.when(cont, F.lit(None).cast("string")).otherwise(F.col("value"))
    buckets = (
        df.select(*KEY, "value", F.when(cont, finite_number("value")).alias("_num"))
        .groupBy(*KEY, bucket.alias("_bucket"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("value").alias("_values"),
            F.avg(num).alias("_avg"),
            F.stddev_samp(num).alias("_stddev"),
            F.max(num).alias("_max"),
            F.min(num).alias("_min"),
        )
    )
    count = F.col("_rows") if count_rows else F.col("_values")
    stats = F.struct(
        count.alias("count"), F.col("_avg").alias("avg"), F.col("_stddev").alias("stddev"),
        F.col("_max").alias("max"), F.col("_min").alias("min"),
    )
    folded = buckets.groupBy(*KEY).agg(
        F.first(F.when(cont, stats), ignorenulls=True).alias("stats"),
        F.sort_array(F.collect_list(F.when(~cont, F.struct(
            F.col("_bucket").alias("name"), F.col("_rows").alias("count"))))).alias("_acc"),
    )
    return folded.select(
        *KEY,
        cont.alias("continuous"),
        F.col("stats"),
        F.when(~cont, F.col("_acc")).alias("accumulators"),
    )


def analyze(df: DataFrame) -> DataFrame:
    """Summary documents of every series: ``stats`` for the numeric stream, ``accumulators`` otherwise."""
    agg = series_aggregate(df, count_rows=False)
    return agg.select(*KEY, "stats", "accumulators")


def keyed_summaries(df: DataFrame) -> DataFrame:
    """Keyed documents: a composite ``_id``, row-count statistics or a histogram."""
    agg = series_aggregate(df, count_rows=True)
    cont = F.col("continuous")
    return agg.select(
        F.struct(*[F.col(c) for c in KEYED_ID_FIELDS]).alias("_id"),
        F.when(cont, F.col("stats.count")).alias("count"),
        F.when(cont, F.col("stats.avg")).alias("avg"),
        F.when(cont, F.col("stats.max")).alias("max"),
        F.when(cont, F.col("stats.min")).alias("min"),
        F.col("accumulators"),
    )


def coverage_stats(df: DataFrame, group: list[str] | None = None) -> DataFrame:
    """count (non-null values), avg, sample stddev, max and min of numeric readings per series."""
    num = F.col("_num")
    df = df.select(*(group or []), *KEY, "value", finite_number("value").alias("_num"))
    return df.groupBy(*(group or []), *KEY).agg(
        F.count("value").alias("count"),
        F.avg(num).alias("avg"),
        F.stddev_samp(num).alias("stddev"),
        F.max(num).alias("max"),
        F.min(num).alias("min"),
    )


def coverage_stats_text_extrema(df: DataFrame) -> DataFrame:
    """As ``coverage_stats`` but max and min compare the value texts as strings, then read them as numbers."""
    num = F.col("_num")
    texts = df.select(*KEY, "value", finite_number("value").alias("_num")).groupBy(*KEY).agg(
        F.count("value").alias("count"),
        F.avg(num).alias("avg"),
        F.stddev_samp(num).alias("stddev"),
        F.max("value").alias("_max_text"),
        F.min("value").alias("_min_text"),
    )
    return texts.select(
        *KEY, "count", "avg", "stddev",
        finite_number("_max_text").alias("max"),
        finite_number("_min_text").alias("min"),
    )


def list_streams(df: DataFrame) -> DataFrame:
    """Distinct streams with their kind and point count."""
    return df.groupBy("datastreamId").agg(F.count(F.lit(1)).alias("points")).select(
        "datastreamId", is_continuous().alias("continuous"), "points")
