"""Passages that documents share, found by content-defined chunks.

A gear hash rolls over the bytes of a text; a chunk ends at a word end where the hash
of the last 16 bytes has zeros in its mask.  Cuts follow the content, so text
inserted before a passage does not move the cuts in it.  Chunks are compared by
digest: all but the document with the smallest id hold a copy.  A run of copied
chunks in a row is a repeated passage once it has ``MIN_WORDS`` words; single
common phrases stay.

A passage loses up to a chunk at each end, so the limit of 36 words finds passages of
over 50 and leaves those of up to 35 alone.

Defined results: null and empty texts have no chunks; a document without an id neither
loses text nor counts as the first; rows repeated with one ``doc_id`` are one document;
repetition inside a document is not touched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.operators.spread import join_spread

MIN_WORDS = 36
#: Bytes; text without white space is cut at the longest size.
SHORTEST, LONGEST = 16, 128
#: One word end in four passes.
MASK = np.uint16(0xC000)
GEAR = np.random.RandomState(1).randint(0, 1 << 16, 256).astype(np.uint16)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of a text's bytes end."""
    h = GEAR[data]
    for width in (1, 2, 4, 8):  # after these steps h[i] covers 16 bytes
        h[width:] += h[:-width] << np.uint16(width)
    space = SPACES[data]
    ends, last = [], 0
    for i in (np.flatnonzero(space[:-1] & ~space[1:] & ((h[:-1] & MASK) == 0)) + 1).tolist() + [len(data)]:
        while i - last > LONGEST:
            last += LONGEST
            while data[last] & 0xC0 == 0x80:  # not inside a character
                last -= 1
            ends.append(last)
        if i - last >= SHORTEST or i == len(data):
            ends.append(i)
            last = i
    return ends


def _chunks(text: str | None) -> tuple[bytes, list[int], list[int]]:
    """A text's bytes, where its chunks begin and end, and their digests."""
    data = (text or "").encode()
    ends = chunk_ends(np.frombuffer(data, np.uint8)) if data else []
    return data, [0, *ends], [xxhash.xxh3_64_intdigest(data[a:b]) - (1 << 63) for a, b in zip([0, *ends], ends)]


def chunks(documents: DataFrame) -> DataFrame:
    """``doc_id, no, words, digest`` of every chunk."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for i in range(0, len(frame), 2000):
                ids, numbers, words, digests = [], [], [], []
                for doc_id, text in frame.iloc[i:i + 2000].itertuples(index=False):
                    data, edges, found = _chunks(text)
                    if found:
                        space = SPACES[np.frombuffer(data, np.uint8)]
                        begins = np.concatenate(([0], np.cumsum(np.concatenate(([~space[0]], space[:-1] & ~space[1:])))))
                        words.append(np.diff(begins[edges]))
                        ids.append(np.full(len(found), doc_id))
                        numbers.append(np.arange(len(found)))
                        digests += found
                if digests:
                    yield pd.DataFrame({"doc_id": np.concatenate(ids), "no": np.concatenate(numbers), "words": np.concatenate(words), "digest": np.array(digests, np.int64)})

    return documents.where("doc_id is not null").select("doc_id", "text").mapInPandas(cut, "doc_id bigint, no int, words int, digest bigint")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document with repeated passages: how many, their words, the ``chunks`` to remove and the documents they are ``copied_from``."""
    every = chunks(documents)
    first = every.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    copies = join_spread(every, first, ["digest"], salts=2).where("doc_id > first")
    listed = copies.groupBy("doc_id").agg(F.collect_set(F.struct("no", "words", "digest", "first")).alias("c"))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, found in zip(batch["doc_id"], batch["c"]):
                rows = sorted((c["no"], c["words"], c["digest"], c["first"]) for c in found)
                passages, run = [], []
                for row in [*rows, (-1, 0, 0, 0)]:
                    if run and row[0] > run[-1][0] + 1 or row[0] < 0:
                        if sum(r[1] for r in run) >= MIN_WORDS:
                            passages.append(run)
                        run = []
                    run.append(row)
                if passages:
                    source = [max((f := [r[3] for r in p]), key=f.count) for p in passages]
                    gone = [r for p in passages for r in p]
                    out.append((doc_id, len(passages), sum(r[1] for r in gone), [{"no": r[0], "digest": r[2]} for r in gone], sorted(set(source))))
            yield pd.DataFrame(out, columns=["doc_id", "passages", "words", "chunks", "copied_from"])

    return listed.mapInPandas(runs, "doc_id bigint, passages int, words bigint, chunks array<struct<no:int,digest:bigint>>, copied_from array<bigint>")


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents without repeated passages; those of which nothing is left are dropped."""
    gone = repeated_passages(documents).select(F.col("doc_id").alias("_id"), F.col("chunks").alias("_gone"))
    joined = documents.join(gone, documents["doc_id"] == gone["_id"], "left").drop("_id")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.Series:
        def rest(text: str | None, found) -> str | None:
            if found is None:
                return text
            data, edges, digests = _chunks(text)
            drop = {c["no"] for c in found if c["no"] < len(digests) and digests[c["no"]] == c["digest"]}
            return b"".join(data[edges[i]:edges[i + 1]] for i in range(len(digests)) if i not in drop).decode().strip()
        return pd.Series([rest(t, g) for t, g in zip(texts, gone)], dtype=object)

    # Spark would repeat a deterministic function for the filter below, in a second Python worker
    result = joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(cut.asNondeterministic()("text", "_gone")))
    result = result.where("_gone is null or text != ''").select(*documents.columns)
    return result.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else result
