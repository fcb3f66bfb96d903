"""Column expressions for words, lines and shingles of a text, all evaluated by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pairwise_hash(hashes: Column, distance: int) -> Column:
    """Hash of each element with the one ``distance`` places on; shorter by that distance."""
    def pairs(h: Column) -> Column:
        n = F.greatest(F.size(h) - distance, F.lit(0))
        return F.zip_with(F.slice(h, F.lit(1), n), F.slice(h, F.lit(distance + 1), n), lambda a, b: F.xxhash64(a, b))
    return let(hashes, pairs)


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def five_word_shingles(text: Column) -> Column:
    """Hashes of all runs of five words of the text in lower case, in order.

    A text of one to four words is one shingle.
    """
    def five(h: Column) -> Column:
        n = F.greatest(F.size(h) - 4, F.lit(0))
        long = F.zip_with(F.slice(pairwise_hash(pairwise_hash(h, 1), 2), F.lit(1), n), F.slice(h, F.lit(5), n), lambda a, b: F.xxhash64(a, b))
        return F.when(F.size(h) >= 5, long).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
    return let(word_hashes(F.lower(text)), five)
