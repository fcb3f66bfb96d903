"""Quality rules for documents, with lines that many documents of a host share.

Every line is put in a normal form and hashed.  Per host, the number of different
documents that show a line is counted; lines above a limit are menus, notices and
the like, and are removed.  A document of which too little is left is rejected, as
is one that is very short or repeats itself.

Copies of one document must not make its lines look like such a notice, so
documents with the same text count once.

Only DataFrame functions are used.  A line that a third of all documents show
is counted in parts and spread over tasks when it is looked up.

Defined results: a null text has no words and is rejected; a null source is a host of
its own; equal rows get equal results; other columns are passed on by ``clean``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.operators.spread import join_spread
from devicelake.llm.words import pairwise_hash, words

MIN_WORDS = 20
#: Percentage of words that may stand in runs of eight words which the text repeats.
MAX_REPEATED = 30
#: A line is removed if at least so many documents of a host show it, and at least this share of them.
LINE_DOCUMENTS = 20
LINE_SHARE = 0.02
#: A document must keep this share of the characters in its lines.
MIN_LEFT = 0.3


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _line_hash(line: Column) -> Column:
    """Lines that differ in case or outer spaces only are the same."""
    return F.xxhash64(F.lower(F.trim(line)))


def _key(documents: DataFrame) -> Column:
    return F.xxhash64(documents["doc_id"], documents["text"])


def text_counts(documents: DataFrame) -> DataFrame:
    """Counts of words, characters, repeated lines and repeated word runs; one pass, no shuffle."""
    text = F.coalesce("text", F.lit(""))
    counted = documents.select(
        "doc_id", _key(documents).alias("key"), words(F.col("text")).alias("w"), _lines(F.col("text")).alias("l"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"))
    hashed = counted.select(
        "doc_id", "key", "n_symbols", F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        pairwise_hash(pairwise_hash(pairwise_hash(F.transform("w", lambda w: F.xxhash64(w)), 1), 2), 4).alias("runs"))
    # runs found twice stand next to each other once sorted; texts without any are not sorted
    sorted_runs = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ordered = hashed.withColumn("s", sorted_runs)
    n = F.size("s") - 1
    twice = F.zip_with(F.slice("s", F.lit(1), n), F.slice("s", F.lit(2), n), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    places = ordered.withColumn("p", F.when(F.col("s").isNotNull(), F.array_sort(F.array_distinct(F.flatten(twice)))))
    m = F.size("p") - 1
    steps = F.zip_with(F.slice("p", F.lit(1), m), F.slice("p", F.lit(2), m), lambda a, b: F.least(F.lit(8), b - a).cast("long"))
    covered = F.when(F.col("p").isNotNull(), F.aggregate(steps, F.lit(8).cast("long"), lambda x, y: x + y)).otherwise(F.lit(0).cast("long"))
    return places.select("doc_id", "key", "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"))


def frequent_lines(documents: DataFrame) -> DataFrame:
    """``host, line`` (a hash) of the lines above the limits."""
    host = F.coalesce("source", F.lit("")).alias("host")
    copy = F.xxhash64("text").alias("copy")
    shown = documents.select(host, copy, F.explode(F.array_distinct(F.transform(_lines(F.col("text")), _line_hash))).alias("line"))
    counts = shown.distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    hosts = documents.select(host, copy).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    often = counts.where(F.col("n") >= LINE_DOCUMENTS)
    return join_spread(often, hosts, ["host"]).where(F.col("n") >= F.col("documents") * LINE_SHARE).select("host", "line")


def shared_lines(documents: DataFrame) -> DataFrame:
    """Per document that shows frequent lines: its key, those lines, and their share of its characters."""
    line = F.transform(_lines(F.col("text")), lambda x: F.struct(_line_hash(x).alias("line"), F.length(x).alias("chars")))
    rows = documents.select(_key(documents).alias("key"), F.coalesce("source", F.lit("")).alias("host"), line.alias("l"))
    total = F.aggregate("l", F.lit(0).cast("long"), lambda s, x: s + x["chars"])
    each = rows.select("key", "host", total.alias("total"), F.explode_outer("l").alias("x")).select("key", "host", "total", "x.*")
    found = join_spread(each, frequent_lines(documents), ["host", "line"])
    # equal rows share a key: a mean over them keeps the share right
    per_line = found.groupBy("key", "host", "line").agg(F.sum("chars").alias("chars"), F.first("total").alias("total"), F.count(F.lit(1)).alias("rows"))
    return per_line.groupBy("key").agg(F.collect_set("line").alias("lines"), F.sum("chars").alias("chars"), F.first("total").alias("total")).select(
        "key", "lines", (F.col("chars") / F.col("total")).alias("shared"))


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED)


def assess(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document."""
    counts = text_counts(documents)
    failed = _base_failed()
    judged = counts.join(shared_lines(documents).select("key", "shared"), "key", "left").withColumn("shared", F.coalesce("shared", F.lit(0.0)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.col("shared") <= 1 - MIN_LEFT)).alias("kept"), F.col("shared").alias("shared_line_chars"))


def clean(documents: DataFrame) -> DataFrame:
    """The documents that pass, without their frequent lines; ``n_chars`` follows the text."""
    passes = ~_base_failed()
    good = text_counts(documents).groupBy(F.col("key").alias("_good")).agg(F.min(passes).alias("_passes")).where("_passes")
    shared = shared_lines(documents).select(F.col("key").alias("_shared_key"), F.col("lines").alias("_lines"), F.col("shared").alias("_shared"))
    keyed = documents.withColumn("_key", _key(documents))
    passed = keyed.join(good, keyed["_key"] == good["_good"], "left_semi").join(shared, F.col("_key") == F.col("_shared_key"), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~(x.rlike(r"[^\x20\x09-\x0D]") & F.array_contains("_lines", _line_hash(x)))), "\n")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(left)
    kept = passed.where(F.coalesce("_shared", F.lit(0.0)) <= 1 - MIN_LEFT).withColumn("text", text)
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return kept.select(*documents.columns)
