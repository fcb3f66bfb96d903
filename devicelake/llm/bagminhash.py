"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its five-word shingles.  *BagMinHash* gives it a
signature whose components agree between two documents with a probability equal to
their weighted Jaccard similarity.  Each shingle has Poisson processes of points on
a tree of weight intervals [0,1), [1,2), [2,4), [4,8) ...; a point carries a weight
and a component, and counts for the documents in which the shingle is heavier than
that.  A component's value is its first point, so points are only made until every
component has one, whatever the size of the document.

Signatures are banded.  Texts that share a band are not paired with each other: each
is compared with the smallest of the band, and with the smallest of those that share
two bands with it.  That joins most of what belongs together.  Texts of a band that are
still in different groups are compared in blocks: tasks are given texts, never pairs of
texts.  What differs too much by its signature is dropped first; every link is an exact
overlap of the two multisets, and linked documents form a class.

Defined results: null and white-space-only texts have no shingles and equal only their
exact copies; a text of fewer than five words is one shingle; rows with equal texts
are always in one class, and an empty table has none.  A text of any length is
compared as a whole.  Of the table's columns only ``doc_id`` and ``text`` are read,
whatever the others are called.  Texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.llm.words import five_word_shingles
from devicelake.operators.graph import component_labels
from devicelake.operators.spread import join_spread
from devicelake.session import cut_lineage

SIMILARITY = 0.8
#: At similarity 0.8, two documents share no band once in 14,000 cases.
BANDS, ROWS = 24, 5
#: Each band is also combined with the bands so many places on.
STEPS = (1, 5)
#: Texts of a block that are compared with those of another block in one go.
BLOCK = 500


def mix(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(document: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """An ``n x size`` matrix of first points, from rows of (document, shingle, weight >= 1); infinite for documents without rows."""
    nodes = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1  # intervals that begin below the weight
    at = np.repeat(np.arange(len(weight)), nodes)
    node = np.arange(len(at)) - np.repeat(np.cumsum(nodes) - nodes, nodes)
    low = np.where(node == 0, 0.0, 2.0 ** (node - 1))
    width = np.maximum(low, 1.0)
    document, weight = document[at], weight[at]
    seed = mix(shingle[at].astype(np.uint64) + node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    time = np.zeros(len(at))
    first = np.full(n * size, np.inf)
    step = 0
    while len(seed):
        step += 1
        r = mix(seed + np.uint64(step * 0xD1342543DE82EF95 % (1 << 64)))
        time = time - np.log(((r >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width
        r = mix(r)
        inside = low + width * ((r >> np.uint64(32)).astype(np.float64) * 2.0 ** -32) < weight
        place = document * size + ((r & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place[inside], time[inside])
        last = first.reshape(n, size).max(axis=1)
        on = time < last[document]
        document, weight, seed, time, low, width = (x[on] for x in (document, weight, seed, time, low, width))
    return first.reshape(n, size)


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def sketch(documents: DataFrame) -> DataFrame:
    """``node`` (hash of the text), ``bands``, ``signature`` (a byte for each component) and ``bag``: the multiset's elements as sorted 32-bit hashes.

    A task sketches equal texts once.
    """
    rows = documents.select(_text_key(F.col("text")).alias("node"), five_word_shingles(F.col("text")).alias("s"))

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for frame in batches:
            frame = frame[[not (n in seen or seen.add(n)) for n in frame["node"].tolist()]]
            for i in range(0, len(frame), 1000):
                batch = frame.iloc[i:i + 1000]
                counted = [np.unique(np.asarray(s, np.int64).view(np.uint64), return_counts=True) for s in batch["s"]]
                sizes = np.array([len(s) for s, _ in counted])
                shingle = np.concatenate([s for s, _ in counted])
                weight = np.concatenate([c for _, c in counted])
                document = np.repeat(np.arange(len(batch)), sizes)
                points = signatures(document, shingle, weight, len(batch)).view(np.uint64)
                signature = (mix(points) >> np.uint64(56)).astype(np.uint8)
                points = points.reshape(len(batch), BANDS, ROWS)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(batch), BANDS))
                for r in range(ROWS):
                    key = mix(key ^ points[:, :, r]) + np.uint64(1)
                bags = []
                for s, c in counted:  # the second copy of a shingle is an element of its own
                    copy = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
                    bags.append(np.sort((mix(np.repeat(s, c) + copy.astype(np.uint64)) >> np.uint64(32)).astype("<u4")).tobytes())
                bands = [b if n else b[:0] for b, n in zip(key.view(np.int64), sizes)]
                yield pd.DataFrame({"node": batch["node"].values, "bands": bands, "signature": [x.tobytes() for x in signature], "bag": bags})

    return rows.mapInPandas(sketches, "node bigint, bands array<bigint>, signature binary, bag binary")


def _with_both(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """The pairs ``a, b`` with a column of both texts, as ``x`` and ``y``."""
    side = lambda node, name: texts.select(F.col("node").alias(node), F.col(column).alias(name))
    return pairs.join(side("b", "y"), "b").join(side("a", "x"), "a").select("a", "b", "x", "y")


def _least_alike(similarity: float) -> float:
    """Equal components that two signatures have at least: five standard deviations below what a pair of just this similarity has."""
    size = BANDS * ROWS
    return size * similarity - 5 * (size * similarity * (1 - similarity)) ** 0.5


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose multisets overlap enough."""
    size, least = BANDS * ROWS, _least_alike(similarity)

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, size) for c in ("x", "y"))
            yield batch.loc[np.count_nonzero(x == y, axis=1) >= least, ["a", "b"]]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
                if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                    good.append(False)
                    continue
                both = np.sort(np.concatenate((x, y)), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                good.append(shared >= similarity * (len(both) - shared))
            yield batch.loc[good, ["a", "b"]]

    close = _with_both(pairs, texts, "signature").mapInPandas(alike, "a bigint, b bigint")
    return _with_both(close, texts, "bag").mapInPandas(compared, "a bigint, b bigint")


def _places(columns: list[str], batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of each place's rows, from rows in the order of their ``place``."""
    held: list[pd.DataFrame] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            if len(batch):
                held.append(batch)
            if not held or held[0]["place"].iloc[0] == held[-1]["place"].iloc[-1]:
                continue  # a place may go on in the next batch
        if not held:
            return
        frame = pd.concat(held)
        place, values = frame["place"].to_numpy(), [frame[c].to_numpy() for c in columns]
        cuts = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1).tolist(), len(place)]
        held = [] if batch is None else [frame.iloc[cuts[-2]:]]
        for i, j in zip(cuts[:-1] if batch is None else cuts[:-2], cuts[1:]):
            yield tuple(v[i:j] for v in values)


def _overlaps(bags: np.ndarray, asks: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many elements each asking text shares with every text."""
    elements = np.frombuffer(b"".join(bags), "<u4")
    row = np.repeat(np.arange(len(bags)), [len(b) // 4 for b in bags])
    _, at, n = np.unique(elements, return_inverse=True, return_counts=True)
    row, at = row[n[at] > 1], (np.cumsum(n > 1) - 1)[at[n[at] > 1]]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    shared = np.zeros((np.count_nonzero(asks), len(bags)), np.float32)
    for first in range(0, int(at[-1]) + 1 if len(at) else 0, width):
        i, j = np.searchsorted(at, (first, first + width))
        holds = np.zeros((len(bags), min(width, int(at[-1]) + 1 - first)), np.float32)
        holds[row[i:j], at[i:j] - first] = 1
        shared += holds[asks] @ holds.T
    return shared


def _links_between_groups(rows: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of groups with a link between them, from rows of ``band, node, label``.

    In each band, every text outside the largest group is compared with all texts of other
    groups.  Both are dealt in blocks to *places*, and a place compares its texts as a
    whole, so texts are moved and not pairs of them.
    """
    sizes = rows.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("band").agg(F.count(F.lit(1)).alias("groups"), F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most"))
    blocks = mixed.where("groups > 1").select("band", "main", F.ceil(F.col("n") / BLOCK).alias("all"), F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("minor"))
    met = join_spread(rows, blocks, ["band"], salts=4)

    def dealt(some: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        """Each text in its own block, beside every block of the other side."""
        at = some.withColumns({own: F.pmod("node", own), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))})
        return at.select(F.xxhash64("band", "all", "minor").alias("place"), "node", "label", F.lit(asks).alias("asks"))

    placed = dealt(met.where("label != main"), True, "minor", "all").unionByName(dealt(met, False, "all", "minor"))
    at_places = lambda some, column: some.join(texts.select("node", column), "node").repartition("place").sortWithinPartitions("place")
    size, least = BANDS * ROWS, _least_alike(similarity)

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for place, node, label, asks, signature in _places(["place", "node", "label", "asks", "signature"], batches):
            values = np.frombuffer(b"".join(signature), np.uint8).reshape(-1, size)
            near = np.zeros(len(node), bool)
            for i in np.flatnonzero(asks):
                found = (np.count_nonzero(values == values[i], axis=1) >= least) & (label != label[i])
                near |= found
                near[i] |= found.any()
            if near.any():
                yield pd.DataFrame({"place": place[near], "node": node[near], "label": label[near], "asks": asks[near]})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for label, asks, bag in _places(["label", "asks", "bag"], batches):
            shared, length = _overlaps(bag, asks), np.array([len(b) // 4 for b in bag])
            x, y = np.nonzero((shared >= similarity * (length[asks][:, None] + length - shared)) & (label[asks][:, None] != label))
            if len(x):
                yield pd.DataFrame({"a": label[asks][x], "b": label[y]}).drop_duplicates()

    near = at_places(placed, "signature").mapInPandas(alike, "place bigint, node bigint, label bigint, asks boolean")
    return at_places(near, "bag").mapInPandas(linked, "a bigint, b bigint").distinct()


def _classed(documents: DataFrame, similarity: float) -> DataFrame:
    """Per document: ``doc_id``, ``node`` (hash of the text) and its ``class``."""
    sketched = cut_lineage(sketch(documents))
    member = sketched.select("node", F.explode("bands").alias("band")).distinct()
    several = member.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    shared = cut_lineage(join_spread(member, several, ["band"], salts=4))
    # only texts that share a band are ever compared; equal ones become one before they are shuffled
    texts = cut_lineage(sketched.dropDuplicates(["node"]).join(shared.select("node").distinct(), "node", "left_semi"))

    two_bands = [F.xxhash64(F.get("bands", F.lit(i)), F.get("bands", F.lit((i + step) % BANDS))) for step in STEPS for i in range(BANDS)]
    keyed = texts.select("node", F.explode(F.array(*two_bands)).alias("band")).unionByName(shared.select("node", "band"))
    first = keyed.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last").drop("last")
    pairs = join_spread(keyed, first, ["band"], salts=4).where("a != node").select("a", F.col("node").alias("b")).distinct()
    labels = component_labels(cut_lineage(_similar(pairs, texts, similarity)))

    rows = cut_lineage(shared.join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("label")))
    late = cut_lineage(_links_between_groups(rows, texts, similarity))
    if not late.isEmpty():
        labels = component_labels(labels.toDF("a", "b").unionByName(late))

    nodes = documents.select("doc_id", _text_key(F.col("text")).alias("node"))
    return nodes.join(labels, "node", "left").select("doc_id", "node", F.coalesce("label", "node").alias("class"))


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: ``doc_id``, its ``class_id`` (the smallest id in the class) and the class's size."""
    classed = _classed(documents, similarity).select("doc_id", "class")
    heads = classed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return join_spread(classed, heads, ["class"], salts=4).select("doc_id", "class_id", "class_size")


def one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The document with the smallest id of each class; a repeated row stays once.

    Documents are told apart by id and text, so those without an id, or with one that
    other texts share, stay as long as their texts differ.  An id goes before none.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")).alias("first")
    heads = _classed(documents, similarity).groupBy("class").agg(first).select(F.col("first.doc_id").alias("_head"), F.col("first.node").alias("_head_node"))
    keyed = documents.withColumn("_node", _text_key(F.col("text")))
    same = keyed["doc_id"].eqNullSafe(heads["_head"]) & (keyed["_node"] == heads["_head_node"])
    return keyed.join(heads, same, "left_semi").dropDuplicates(["doc_id", "_node"]).drop("_node")
