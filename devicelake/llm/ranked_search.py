"""Ranked lexical search with posting lists whose blocks can be skipped.

A document's score for a query is the sum over the query's terms of the term's weight,
which is greater the fewer documents hold it, times its impact, which grows with its
occurrences in the document and falls with the document's length.  All of it is integer
arithmetic, so that every plan gives the same ranks.

``write_index`` sorts documents by similarity (the signs of random projections of their
weighted terms) and stores them in segments.  In a segment, each term's posting list is cut
into blocks of similar documents, and each block of ``LEAST_SUMMARY`` documents or more keeps,
for every term, the greatest impact among its documents.  Weights times these maxima bound
the score of every document in the block.

``search`` reads each segment once for all queries.  It goes through a query's lists from
the most to the least promising.  It skips a block only if its bound is below the lowest
score that is still among the best, and stops when all remaining lists together are.  So
the result is exactly that of scoring every document.

Terms are runs of ASCII letters and digits and all other characters beyond ASCII, with only
A-Z lower-cased.  Null and empty texts have none and match nothing, as queries too; each row
of a repeated query gets its own ranks; equal scores are ordered by ``doc_id``, null ids
last; texts may have any length; columns other than the named ones are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

#: Queries, and their terms, for which documents are indexed and searched at once.
QUERIES_AT_ONCE = 5_000
TERMS_AT_ONCE = 200_000

#: Documents of a segment, blocks of a posting list at most, and documents of a block with a summary at least.
SEGMENT_DOCUMENTS = 4096
LIST_BLOCKS = 8
LEAST_SUMMARY = 256

#: Random projections that tell how similar documents are.
PROJECTIONS = 24

_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included, in UTF-8."""
    return (text or "").encode().translate(_TABLE).split()


@dataclass
class Queries:
    """Some queries: their ids, the terms of all, and each one's terms as sorted positions in these."""

    ids: list
    terms: list[bytes]
    wanted: list[np.ndarray]


def query_groups(queries: DataFrame) -> Iterator[Queries]:
    """The rows of ``item_id, text`` in groups of bounded size."""
    ids, found = [], []
    number: dict[bytes, int] = {}
    for row in queries.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        found.append(np.array(sorted({number.setdefault(t, len(number)) for t in terms_of(row.text)}), np.int64))
        if len(ids) >= QUERIES_AT_ONCE or len(number) >= TERMS_AT_ONCE:
            yield Queries(ids, list(number), found)
            ids, found, number = [], [], {}
    if ids:
        yield Queries(ids, list(number), found)


def count_terms(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document with any term: its id, number of terms, and how often it holds each of the given ones."""
    shared = documents.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            sizes, held, counts = [], [], []
            for text in batch["text"]:
                found = terms_of(text)
                ids = np.fromiter((number(t, -1) for t in found), np.int64, len(found))
                here, times = np.unique(ids[ids >= 0], return_counts=True)
                sizes.append(len(found))
                held.append(here)
                counts.append(times)
            yield pd.DataFrame({"no_id": batch["no_id"], "doc_id": batch["doc_id"], "n": sizes, "terms": held, "counts": counts})

    rows = documents.select(F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), "text")
    return rows.mapInPandas(counted, "no_id boolean, doc_id bigint, n bigint, terms array<int>, counts array<int>").where("n > 0")


def impact(count, length_part):
    """What a term counts in a document that holds it ``count`` times."""
    return 1_000_000_000 * count // (1000 * count + 20 * length_part)


#: Arrays of a segment.  Each is stored compressed, so that many segments fit in memory while one is searched.
ARRAYS = ("no_id", "doc_id", "doc_start", "doc_terms", "doc_impacts", "list_terms", "list_most", "list_start",
          "block_start", "block_docs", "summary_start", "summary_terms", "summary_most")
SEGMENT = ", ".join(f"{name} binary" for name in ARRAYS)


def pack(part: dict[str, np.ndarray]) -> dict[str, bytes]:
    writer = ZstdCompressor(level=3)
    return {name: writer.compress(np.ascontiguousarray(part[name], "<i8" if name == "doc_id" else "<i4").tobytes()) for name in ARRAYS}


def unpack(row: dict[str, bytes]) -> dict[str, np.ndarray]:
    reader = ZstdDecompressor()
    return {name: np.frombuffer(reader.decompress(row[name]), "<i8" if name == "doc_id" else "<i4") for name in ARRAYS}


def _starts(sizes) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(np.asarray(sizes, np.int64)))).astype(np.int32)


def _gather(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all entries of the given rows, and where each row's begin among them."""
    sizes = starts[rows + 1] - starts[rows]
    begins = np.cumsum(sizes) - sizes
    return np.repeat(starts[rows] - begins, sizes) + np.arange(sizes.sum()), begins


def segment(docs: pd.DataFrame) -> dict[str, np.ndarray]:
    """Similar documents with their posting lists, blocks and summaries."""
    starts = _starts(docs["terms"].map(len))
    held, impacts = np.concatenate(docs["terms"].tolist()), np.concatenate(docs["impacts"].tolist())
    owner = np.repeat(np.arange(len(docs)), np.diff(starts))
    order = np.argsort(held, kind="stable")
    names, begins = np.unique(held[order], return_index=True)
    owner, by_term = owner[order], impacts[order]
    lists, most = [0], np.maximum.reduceat(by_term, begins)
    blocks, summaries = [], []
    for docs_of_term in np.split(owner, begins[1:]):
        for block in np.array_split(docs_of_term, max(1, min(LIST_BLOCKS, len(docs_of_term) // LEAST_SUMMARY))):
            blocks.append(block)
            best = np.zeros(len(names), np.int32)
            if len(block) >= LEAST_SUMMARY:
                inside = np.zeros(len(docs), bool)
                inside[block] = True
                best = np.maximum.reduceat(np.where(inside[owner], by_term, 0), begins)
            summaries.append((np.flatnonzero(best).astype(np.int32), best[best > 0].astype(np.int32)))
        lists.append(len(blocks))
    return {
        "no_id": docs["no_id"].to_numpy(), "doc_id": docs["doc_id"].to_numpy(), "doc_start": starts, "doc_terms": held, "doc_impacts": impacts,
        "list_terms": names, "list_most": most, "list_start": np.array(lists), "block_start": _starts([len(b) for b in blocks]),
        "block_docs": np.concatenate(blocks), "summary_start": _starts([len(s) for s, _ in summaries]),
        "summary_terms": names[np.concatenate([s for s, _ in summaries])], "summary_most": np.concatenate([m for _, m in summaries])}


def write_index(documents: DataFrame, path: str, terms: list[bytes]) -> np.ndarray:
    """Index all documents for queries made up of ``terms``, in new folders under ``path``; returns the terms' weights."""
    spark = documents.sparkSession
    count_terms(documents, terms).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    frequency = np.zeros(len(terms), np.int64)
    frequency[holding["term"].to_numpy(int)] = holding["count"].to_numpy(int)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
    shared = spark.sparkContext.broadcast(weights)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signs = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (len(terms), PROJECTIONS))
        for batch in batches:
            length_parts = 50 + 50 * batch["n"] * n_docs // max(n_terms, 1)
            impacts = [impact(c.astype(np.int64), m) for c, m in zip(batch["counts"], length_parts)]
            sides = np.array([(shared.value[t] * i) @ signs[t] > 0 for t, i in zip(batch["terms"], impacts)]).reshape(-1, PROJECTIONS)
            yield pd.DataFrame({"no_id": batch["no_id"], "doc_id": batch["doc_id"], "terms": batch["terms"], "impacts": impacts,
                                "place": sides @ (1 << np.arange(PROJECTIONS))})

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), SEGMENT_DOCUMENTS):
                yield pd.DataFrame([pack(segment(batch.iloc[i:i + SEGMENT_DOCUMENTS]))])

    near = counts.where(F.size("terms") > 0).mapInPandas(placed, "no_id boolean, doc_id bigint, terms array<int>, impacts array<int>, place bigint")
    # The id parts documents that are alike in all projections, such as thousands of copies.
    ordered = near.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    ordered.mapInPandas(segments, SEGMENT).write.option("compression", "none").parquet(f"{path}/segments")
    return weights


class Best:
    """The best documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.rows = k, np.zeros((0, 3), np.int64)  # minus score, whether the id is null, id

    @property
    def least(self) -> int:
        """A document with a lower score than this is not among the best."""
        return -int(self.rows[-1, 0]) if len(self.rows) == self.k else 1

    def add(self, scores: np.ndarray, no_id: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        rows = np.vstack([self.rows, np.column_stack([-scores[good], no_id[good], ids[good]])])
        self.rows = rows[np.lexsort(rows.T[::-1])[:self.k]]


def block_bound(part: dict[str, np.ndarray], weights: np.ndarray, block: int) -> float:
    """No document of the block scores more than this."""
    a, b = part["summary_start"][block], part["summary_start"][block + 1]
    return float("inf") if a == b else int(weights[part["summary_terms"][a:b]] @ part["summary_most"][a:b])


def search_segment(part: dict[str, np.ndarray], wanted: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Bring a query's best documents up to date with those of a segment; ``weights`` is 0 for terms outside the query."""
    here = np.flatnonzero(np.isin(part["list_terms"], wanted, assume_unique=True))
    most = weights[part["list_terms"][here]] * part["list_most"][here]
    order = np.argsort(-most, kind="stable")
    left = np.cumsum(most[order][::-1])[::-1]  # no document outside the lists before scores more
    seen = np.zeros(len(part["doc_id"]), bool)
    for term_list, bound in zip(here[order], left):
        if bound < best.least:
            return
        blocks = range(part["list_start"][term_list], part["list_start"][term_list + 1])
        for limit, block in sorted(((block_bound(part, weights, b), b) for b in blocks), reverse=True):
            if limit < best.least:
                break
            docs = part["block_docs"][part["block_start"][block]:part["block_start"][block + 1]]
            new = docs[~seen[docs]]
            if len(new):
                seen[new] = True
                at, begins = _gather(part["doc_start"], new)
                scores = np.add.reduceat(weights[part["doc_terms"][at]] * part["doc_impacts"][at], begins)
                best.add(scores, part["no_id"][new], part["doc_id"][new])


def search(spark: SparkSession, path: str, queries: Queries, weights: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id, rank, doc_id, score``."""
    shared = spark.sparkContext.broadcast((queries.wanted, weights))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, all_weights = shared.value
        best, mine = [Best(k) for _ in wanted], np.zeros(len(all_weights), np.int64)
        for batch in batches:
            for row in batch.itertuples(index=False):
                part = unpack(row._asdict())
                for terms, top in zip(wanted, best):
                    mine[terms] = all_weights[terms]
                    search_segment(part, terms, mine, top)
                    mine[terms] = 0
        rows = np.vstack([np.column_stack([np.full(len(b.rows), i), b.rows]) for i, b in enumerate(best)])
        yield pd.DataFrame({"item": rows[:, 0], "score": -rows[:, 1], "no_id": rows[:, 2] > 0, "doc_id": rows[:, 3]})

    tops = spark.read.parquet(f"{path}/segments").mapInPandas(found, "item int, score bigint, no_id boolean, doc_id bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "no_id", "doc_id")
    ranked = tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, None if v is None else int(v)) for i, v in enumerate(queries.ids)], "item int, item_id bigint")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "score")


def rank_documents(documents: DataFrame, queries: DataFrame, path: str, k: int = 50) -> DataFrame:
    """The ``k`` best of all documents for each row of ``queries`` (``item_id, text``), as ``search`` returns them.

    Indexes are written to new folders under ``path``, one for each group of queries.
    """
    spark, results = documents.sparkSession, []
    for i, group in enumerate(query_groups(queries)):
        folder = f"{path}/{i}"
        results.append(search(spark, folder, group, write_index(documents, folder, group.terms), k))
    out = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for result in results:
        out = out.unionByName(result)
    return out
