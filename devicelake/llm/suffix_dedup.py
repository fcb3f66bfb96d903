"""Repeated passages by sparse suffix arrays over words.

Of all suffixes of the texts only those are kept that begin at a *minimiser*: a word
whose hash, with the next two, is the least within ``WINDOW`` words.  The choice
depends on the words alone, so a passage keeps the same suffixes wherever it stands,
and one of at least ``MIN_WORDS`` words has a minimiser with ``PREFIX`` more words of
the passage behind it.

The kept suffixes are sorted by the hash of their first ``PREFIX`` words and, among
equal ones, once by the words that follow and once by the words in front.  Only
neighbours in the two orders are compared: their match is extended to the left and
the right, word by word, in the texts.  A group of n copies gives n - 1 neighbours,
never all pairs, and range partitioning splits it between tasks; the two rows at
each border are compared as well.

Defined results: null and short texts have no passages; documents without an id are not
compared; repeated rows are one document, different texts with one ``doc_id`` are
several; repetition inside a document is not reported.  Texts of any length are compared
as a whole; an empty table gives no rows; other columns, whatever their names, are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelake.llm.words import word_hashes
from devicelake.session import new_work_dir

MIN_WORDS = 50
WINDOW = 16
PREFIX = MIN_WORDS - WINDOW
#: Words on either side that order suffixes with equal beginnings.
BESIDE = 8
#: Texts whose suffixes are made at once.
SLICE_TEXTS = 300


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, by doubling."""
    done, width, out, at = words, 1, None, 0
    while length:
        if length & 1:
            part = done[at:]
            out = part if out is None else mix(out[:len(part)] + np.uint64(3) * part[:len(out)])
            at += width
        length >>= 1
        if length:
            done = mix(done[:-width] + np.uint64(5) * done[width:]) if len(done) > width else done[:0]
            width *= 2
    return out


def minimisers(words: np.ndarray) -> np.ndarray:
    """Places whose three-word hash is the least of some window."""
    h = run_hashes(words, 3)
    if len(h) < WINDOW:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(h, WINDOW)
    return np.unique(np.argmin(views, axis=1) + np.arange(len(views)))


def suffixes(texts: DataFrame) -> DataFrame:
    """``key, side, beside, doc_id, node, place`` of every kept suffix of ``doc_id, node, w``, once for each order."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for i in range(0, len(whole), SLICE_TEXTS):
                batch, out = whole.iloc[i:i + SLICE_TEXTS], []
                for doc_id, node, data in zip(batch["doc_id"], batch["node"], batch["w"]):
                    words = np.asarray(data, np.int64).view(np.uint64)
                    if len(words) < MIN_WORDS:
                        continue
                    place = minimisers(words)
                    place = place[place <= len(words) - PREFIX]
                    near = np.concatenate((np.zeros(BESIDE, np.uint64), words, np.zeros(BESIDE, np.uint64)))
                    beside = run_hashes(near, BESIDE)
                    key = run_hashes(words, PREFIX)[place]
                    for side, b in ((0, beside[place]), (1, beside[place + BESIDE + PREFIX])):
                        out.append((key.view(np.int64), np.full(len(place), side, np.int8), b.view(np.int64),
                                    np.full(len(place), doc_id), np.full(len(place), node), place))
                if out:
                    yield pd.DataFrame(dict(zip(("key", "side", "beside", "doc_id", "node", "place"), map(np.concatenate, zip(*out)))))

    return texts.mapInPandas(keep, "key bigint, side tinyint, beside bigint, doc_id bigint, node bigint, place int")


def neighbours(kept: DataFrame, path: str) -> DataFrame:
    """``a, a_node, b, b_node, shift``: texts whose suffixes stand next to each other and begin alike, and how far apart the places are."""
    columns = ["side", "key", "beside", "doc_id", "node", "place"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, begun = None, False
        part = TaskContext.get().partitionId()
        for batch in batches:
            if not len(batch):
                continue
            if not begun:
                yield batch.iloc[:1].assign(part=part, edge=0, b=0, b_node=0, b_place=0)
                begun = True
            rows = batch if last is None else pd.concat([last, batch])
            x, y = rows.iloc[:-1], rows.iloc[1:]
            same = ((x["key"].values == y["key"].values) & (x["side"].values == y["side"].values)
                    & ((x["doc_id"].values != y["doc_id"].values) | (x["node"].values != y["node"].values)))
            pairs = x[same].assign(part=part, edge=2, b=y["doc_id"].values[same], b_node=y["node"].values[same], b_place=y["place"].values[same])
            yield pairs.assign(shift=pairs["b_place"] - pairs["place"]).drop_duplicates(["doc_id", "node", "b", "b_node", "shift"]).drop(columns="shift")
            last = batch.iloc[-1:]
        if last is not None:
            yield last.assign(part=part, edge=1, b=0, b_node=0, b_place=0)

    ordered = kept.select(columns).repartitionByRange(*columns).sortWithinPartitions(*columns)
    ordered.mapInPandas(compare, "side tinyint, key bigint, beside bigint, doc_id bigint, node bigint, place int, part int, edge int, b bigint, b_node bigint, b_place int").write.parquet(path)
    found = kept.sparkSession.read.parquet(path)
    # the last row of a task and the first of the next: two rows for each task
    order = Window.orderBy("part", "edge")
    edges = found.where("edge < 2").select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in ("edge", "side", "key", "doc_id", "node", "place")])
    border = edges.where("edge = 1 AND next_edge = 0 AND side = next_side AND key = next_key AND (doc_id != next_doc_id OR node != next_node)").select(
        "doc_id", "node", "place", F.col("next_doc_id").alias("b"), F.col("next_node").alias("b_node"), F.col("next_place").alias("b_place"))
    pairs = found.where("edge = 2").select("doc_id", "node", "place", "b", "b_node", "b_place").unionByName(border)
    one, two = F.struct(F.col("doc_id").alias("id"), "node"), F.struct(F.col("b").alias("id"), F.col("b_node").alias("node"))
    shift = F.col("b_place") - F.col("place")
    ordered = pairs.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"), F.when(one > two, -shift).otherwise(shift).alias("shift"))
    return ordered.select(F.col("a.id").alias("a"), "a.node", F.col("b.id").alias("b"), F.col("b.node").alias("b_node"), "shift").toDF(
        "a", "a_node", "b", "b_node", "shift").distinct()


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, other_id, start, words``: passages that a document shares with one before it; places and lengths in words."""
    root = new_work_dir(documents.sparkSession, "suffixes")
    # Different texts may share an id: the text's hash tells them apart.
    hashed = documents.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("node"), word_hashes(F.col("text")).alias("w"))
    pairs = neighbours(suffixes(hashed), f"{root}/neighbours")
    listed = pairs.groupBy("a", "a_node", "b", "b_node").agg(F.collect_set("shift").alias("shifts"))

    def short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for i in range(0, len(whole), SLICE_TEXTS):
                batch = whole.iloc[i:i + SLICE_TEXTS]
                yield batch[["doc_id", "node"]].assign(words=[(np.asarray(w, np.int64) & 0xFFFFFFFF).astype("<u4").tobytes() for w in batch["w"]])

    listed.write.parquet(f"{root}/pairs")
    listed = documents.sparkSession.read.parquet(f"{root}/pairs")
    involved = listed.select("a", "a_node").union(listed.select("b", "b_node")).toDF("doc_id", "node").distinct()
    texts = hashed.join(involved, ["doc_id", "node"], "left_semi").mapInPandas(short, "doc_id bigint, node bigint, words binary")
    texts.dropDuplicates(["doc_id", "node"]).write.parquet(f"{root}/texts")
    texts = documents.sparkSession.read.parquet(f"{root}/texts")

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for a, b, shifts, x, y in zip(*(batch[c] for c in ("a", "b", "shifts", "words_a", "words_b"))):
                x, y, spans = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), set()
                for shift in shifts:
                    begin, end = max(0, -shift), min(len(x), len(y) - shift)
                    same = np.concatenate(([False], x[begin:end] == y[begin + shift:end + shift], [False]))
                    edges = np.flatnonzero(same[1:] != same[:-1])
                    spans |= {(begin + s + shift, e - s) for s, e in zip(edges[::2].tolist(), edges[1::2].tolist()) if e - s >= MIN_WORDS}
                out += [(b, a, int(start), int(n)) for start, n in sorted(spans)]
            yield pd.DataFrame(out, columns=["doc_id", "other_id", "start", "words"])

    sides = [texts.select(F.col("doc_id").alias(c), F.col("node").alias(f"{c}_node"), F.col("words").alias(f"words_{c}")) for c in "ab"]
    return listed.join(sides[1], ["b", "b_node"]).join(sides[0], ["a", "a_node"]).drop("a_node", "b_node").mapInPandas(extend, "doc_id bigint, other_id bigint, start int, words int")
