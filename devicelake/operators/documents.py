"""Rendering points and summaries as JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.functions.numbers import finite_number
from devicelake.functions.streams import is_continuous
from devicelake.model import DATAPOINT_SCHEMA, KEY

KEEP_NULLS = {"ignoreNullFields": "false"}

POINT_COLUMNS = [f.name for f in DATAPOINT_SCHEMA.fields]


def _point_struct(value: Column, columns: list[str]) -> Column:
    return F.struct(*[value.alias("value") if c == "value" else F.col(c) for c in columns])


def point_documents(df: DataFrame, numeric_values: bool = True) -> Column:
    """One JSON object per point holding every column, nulls written as null.

    With ``numeric_values`` a numeric-stream value that is a finite number is
    written as a JSON number; every other value is a JSON string.
    """
    columns = [c for c in df.columns]
    as_text = F.to_json(_point_struct(F.col("value"), columns), KEEP_NULLS)
    if not numeric_values:
        return as_text
    number = finite_number("value")
    as_number = F.to_json(_point_struct(number, columns), KEEP_NULLS)
    return F.when(is_continuous() & number.isNotNull(), as_number).otherwise(as_text)


def archive_lines(df: DataFrame) -> DataFrame:
    """(_id, line): each point as one JSON-lines document."""
    return df.select("_id", point_documents(df).alias("line"))


def keyed_text_lines(df: DataFrame, key: str = "_id") -> DataFrame:
    """(_id, line) with line = ``(<key>,<document>)``; the value is always a JSON string."""
    doc = point_documents(df, numeric_values=False)
    return df.select(
        F.col(key).alias(key),
        F.concat(F.lit("("), F.coalesce(F.col(key), F.lit("null")), F.lit(","), doc, F.lit(")")).alias("line"),
    )


def summary_documents(summaries: DataFrame) -> DataFrame:
    """One JSON document per series: its key and either ``stats`` or ``accumulators``."""
    keys = [F.col(c) for c in KEY]
    with_stats = F.to_json(F.struct(*keys, F.col("stats")), KEEP_NULLS)
    with_hist = F.to_json(F.struct(*keys, F.col("accumulators")), KEEP_NULLS)
    return summaries.select(*KEY, F.when(is_continuous(), with_stats).otherwise(with_hist).alias("doc"))
