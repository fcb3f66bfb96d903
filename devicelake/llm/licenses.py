"""Licences of files or pages, by their own notice or by that of a directory above them.

A text's heading, its lines and its paragraphs are compared with known notices as
sparse TF-IDF vectors: words of a block are joined with the notices' words, and the
products summed up to a cosine.  A paragraph ends at an empty line, so a notice that
is wrapped over several lines is compared as a whole.  A file speaks for its directory if its *heading* is a notice,
or if it has a notice and the name of a licence file, such as ``LICENSE`` or ``COPYING``.  Every other file without a notice of its own takes the
licence of its nearest ancestor directory that has one.

Only DataFrame functions are used.  The notices are a fixed list, so their words can
be broadcast; ancestors are joined with spread keys, since one directory may hold a
third of all files.

Defined results: a null text has no notice; a null path has no ancestors; the folder that
relative paths start from is the ancestor of all; an empty table gives no rows; texts of any
length are compared as a whole; other columns, whatever their names, are not read; of several
licences in one text the closest match counts, then the first by name; a directory
takes the licence that most of its licence files state, then the first by name.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from devicelake.operators.spread import join_spread
from devicelake.llm.license_notices import NOTICES

MIN_COSINE = 0.75
_KINDS = "mit|isc|bsd|apache|mpl|[al]?gpl|cc"
#: The end of the path of a licence file: LICENSE, COPYING.LESSER, MIT-LICENSE.txt, license.html, licensing/
LICENSE_FILE = rf"(?i)(^|/)((?:{_KINDS})[-._])?((un)?licen[cs]es?|licensing|copying)([-._](?:{_KINDS}|lesser|txt|md|rst|html?|php)[-._\w]*)?/?$"
#: Function words carry no weight.
IGNORED = "a all an and any are by for from has in into is it its of on or that the this to under with you your we not be can may".split()


def _terms(text: Column) -> Column:
    return F.array_except(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![0-9])"), F.array(*[F.lit(w) for w in ["", *IGNORED]]))


def notice_terms(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``term, notice, license, idf, weight`` of the notices as unit vectors."""
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, text string")
    terms = rows.select("notice", "license", F.explode(_terms(F.col("text"))).alias("term"))
    idf = terms.groupBy("term").agg(F.log(1 + F.lit(len(notices)) / F.count("notice")).alias("idf"))
    weighted = terms.join(idf, "term")
    norms = weighted.groupBy("notice").agg(F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("norm"))
    return weighted.join(norms, "notice").select("term", "notice", "license", "idf", (F.col("idf") / F.col("norm")).alias("weight"))


def telling_terms(entries: list[Row]) -> list[str]:
    """Terms of which a text must have at least one to reach ``MIN_COSINE`` with any notice.

    The terms of a notice that are left out have a norm below ``MIN_COSINE``, so a text
    that shares only those stays below it as well.
    """
    telling, left = set(), {}
    for e in entries:
        left[e.notice] = left.get(e.notice, 0.0) + e.weight ** 2
    for e in sorted(entries, key=lambda e: (-e.weight, e.term)):
        if left[e.notice] >= MIN_COSINE ** 2 - 1e-9:
            telling.add(e.term)
            left[e.notice] -= e.weight ** 2
    return sorted(telling)


def stated_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``file_id, license, cosine, heading_license`` of files with a notice: the best match, and that of the heading alone."""
    index = notice_terms(files.sparkSession, notices)
    entries = index.collect()  # as many as the fixed notices have words
    idf = {r.term: r.idf for r in entries}
    unknown = math.log(1 + len(notices)) ** 2
    text = F.lower(F.coalesce("text", F.lit("")))
    wrapped = F.filter(F.transform(F.split(text, r"\n\s*\n"), lambda p: F.trim(p)), lambda p: p.contains("\n"))
    blocks = F.concat(F.array(F.struct(F.lit(True).alias("heading"), F.lower(F.coalesce("heading", F.lit(""))).alias("block"))),
                      F.transform(F.concat(F.split(text, "\n"), wrapped), lambda b: F.struct(F.lit(False).alias("heading"), b.alias("block"))))
    telling = telling_terms(entries)
    # a search for the plain words spares most blocks the split into terms
    each = files.select("file_id", F.posexplode(blocks).alias("place", "b")).where(reduce(or_, [F.col("b.block").contains(t) for t in telling]))
    near = each.select("file_id", "place", "b.heading", _terms(F.col("b.block")).alias("terms")).where(F.arrays_overlap("terms", F.array(*map(F.lit, telling))))
    known = near.select("file_id", "place", "heading", F.size("terms").alias("n"), F.array_intersect("terms", F.array(*map(F.lit, sorted(idf)))).alias("known"))
    # every term counts as an unknown one first, then the known ones are put right
    excess = F.create_map(*[F.lit(x) for t in sorted(idf) for x in (t, idf[t] ** 2 - unknown)])
    length = F.sqrt(F.aggregate("known", F.col("n") * F.lit(unknown), lambda s, t: s + F.element_at(excess, t)))
    matched = known.select("file_id", "place", "heading", length.alias("length"), F.explode("known").alias("term")).join(F.broadcast(index), "term")
    scored = matched.groupBy("file_id", "place", "heading", "notice", "license").agg((F.sum(F.col("idf") * F.col("weight")) / F.first("length")).alias("cosine"))
    good = scored.where(F.col("cosine") >= MIN_COSINE).withColumn("better", F.struct(F.round("cosine", 9), F.transform(F.split("license", ""), lambda c: -F.ascii(c))))
    return good.groupBy("file_id").agg(F.max_by("license", "better").alias("license"), F.max("cosine").alias("cosine"),
                                       F.max_by(F.when(F.col("heading"), F.col("license")), F.when(F.col("heading"), F.col("better"))).alias("heading_license"))


def scan(files: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licence of each of ``file_id, path, heading, text``: stated by itself, taken from a ``directory``, or none."""
    paths = files.select("file_id", F.split("path", "/").alias("parts"))
    stated = stated_licenses(files, notices)
    own = paths.join(stated, "file_id", "left")
    parent = F.array_join(F.slice("parts", F.lit(1), F.greatest(F.size("parts") - 1, F.lit(0))), "/")
    path = F.array_join("parts", "/")
    named = path.rlike(LICENSE_FILE)
    directory = F.when(named, F.regexp_replace(path, LICENSE_FILE, "")).otherwise(parent)
    # What a heading states goes before a closer match in the text below it.
    speaks = own.where(F.col("license").isNotNull() & F.col("parts").isNotNull() & (F.col("heading_license").isNotNull() | named))
    votes = speaks.groupBy(directory.alias("directory"), F.coalesce("heading_license", "license").alias("license")).agg(F.count(F.lit(1)).alias("n"))
    ranked = votes.groupBy("directory").agg(F.min(F.struct((-F.col("n")).alias("n"), "license")).alias("v")).select("directory", F.col("v.license").alias("inherited"))
    above = F.transform(F.sequence(F.lit(0), F.size("parts") - 1), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice("parts", F.lit(1), i), "/").alias("directory")))
    silent = own.where("license is null and size(parts) > 0").select("file_id", F.explode(above).alias("a")).select("file_id", "a.*")
    nearest = join_spread(silent, ranked, ["directory"]).groupBy("file_id").agg(F.max(F.struct("depth", "directory", "inherited")).alias("up"))
    return own.join(nearest, "file_id", "left").select(
        "file_id", F.coalesce("license", "up.inherited").alias("license"), F.when(F.col("license").isNotNull(), "own").when(F.col("up").isNotNull(), "directory").alias("stated_by"),
        F.col("up.directory").alias("directory"), "cosine")
