"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts into which every key's rows are dealt.
SALTS = 16


def join_spread(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join rows with a table that has one row for each key.

    ``per_key`` is repeated once for each salt, so that a key's rows go to as many
    tasks; adaptive execution can split what is still too large, since both sides
    are dealt anew.  Null keys match nothing, as in any join.

    The part follows from the row's content: a task that is run again after a lost
    executor deals every row as before, whatever order its input arrives in.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(salts)).cast("int"))
    repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, [*keys, "_salt"], how).drop("_salt")
