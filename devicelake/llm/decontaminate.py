"""Test items found inside training documents.

Items are put in classes by their number of five-word shingles.  For each item,
``FUNCTIONS`` hash functions each pick the shingle with the least hash (its
MinHash).  The share of these shingles that a document contains estimates how
much of the item it contains, however long the document is, so short items are
found in long texts.  A document is only held against classes that can fit in it.
Pairs with enough hits are verified by exact shingle containment.

Only DataFrame functions are used.  The picked shingles are broadcast while there
are at most ``BROADCAST_ROWS`` of them, and joined by a shuffle beyond that.

Defined results: null and empty texts contain nothing and are contained in nothing; an
item of fewer than five words is one shingle and matches only a text that equals
it; rows repeated in a table are reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.llm.words import five_word_shingles

CONTAINMENT = 0.8
FUNCTIONS = 16
#: Hits that make a pair a candidate; an item contained to 0.8 has fewer once in 40,000 cases.
MIN_HITS = 5
BROADCAST_ROWS = 2_000_000


def item_shingles(items: DataFrame) -> DataFrame:
    """``item_id``, its different shingles ``s`` and its size class (log2 of their number)."""
    cut = items.select("item_id", F.array_distinct(five_word_shingles(F.col("text"))).alias("s")).distinct()
    return cut.where(F.size("s") > 0).withColumn("size_class", F.floor(F.log2(F.size("s"))).cast("int"))


def picked_shingles(items: DataFrame) -> DataFrame:
    """One row per item and hash function: the shingle with the least hash."""
    picks = items.withColumn("f", F.explode(F.sequence(F.lit(0), F.lit(FUNCTIONS - 1))))
    least = F.array_min(F.transform("s", lambda x: F.struct(F.xxhash64(x, F.col("f")).alias("h"), x.alias("x"))))
    return picks.select("item_id", "size_class", "f", least["x"].alias("shingle"))


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _contained(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``key`` (hash of id and text), ``doc_id, item_id, containment`` of every document that holds at least 0.8 of an item's shingles."""
    known = item_shingles(items)
    picked = picked_shingles(known)
    if picked.count() <= BROADCAST_ROWS:
        picked = F.broadcast(picked)
    key = _key().alias("key")
    cut = documents.select(key, five_word_shingles(F.col("text")).alias("s"))
    each = cut.select("key", F.size("s").alias("n"), F.explode_outer("s").alias("shingle"))
    hits = each.join(picked, "shingle").where(F.col("n") >= F.pow(F.lit(2.0), F.col("size_class")) * CONTAINMENT)
    found = hits.select("key", "item_id", "f").distinct().groupBy("key", "item_id").agg(F.count(F.lit(1)).alias("hits")).where(F.col("hits") >= MIN_HITS)
    per_document = found.join(known, "item_id").groupBy("key").agg(F.collect_list(F.struct("item_id", F.col("s").alias("wanted"))).alias("items"))
    texts = documents.select("doc_id", key, "text").join(per_document, "key")
    own = texts.select("key", "doc_id", "items", F.array_distinct(five_word_shingles(F.col("text"))).alias("s"))
    pairs = own.select("key", "doc_id", "s", F.explode("items").alias("i"))
    share = F.size(F.array_intersect("i.wanted", "s")) / F.size("i.wanted")
    return pairs.select("key", "doc_id", "i.item_id", share.alias("containment")).where(F.col("containment") >= CONTAINMENT)


def leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, containment`` of every document that holds at least 0.8 of an item's shingles."""
    return _contained(documents, items).select("doc_id", "item_id", "containment").distinct()


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item; others with the same id, or also without one, stay."""
    bad = _contained(documents, items).select(F.col("key").alias("_leak")).distinct()
    keyed = documents.withColumn("_key", _key())
    return keyed.join(bad, keyed["_key"] == bad["_leak"], "left_anti").drop("_key")
