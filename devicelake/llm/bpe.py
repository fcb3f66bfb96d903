"""Byte-level BPE encoding and decoding, exact for texts of any length.

A long text is not encoded in one go.  It is cut into leaves of equal length,
wherever that falls, which executors encode in parallel.  Neighbouring pieces
are then joined in a tree: the text around each join is encoded again in a
window that grows until its first token is the left piece's token at that place
and its last tokens are followed by one that the right piece has at that place.

Why this is exact: the split into words looks only ahead, so from a token that
both sides share on, their words are the same; and inside a word, tokens are the
BPE result if every two neighbours are what BPE makes of their joined text.  All
neighbours in a joined sequence come from one of three encodings, so all are.

Defined results: a null text is encoded as an empty one; equal rows give equal
results; the input's other columns are not read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a leaf; longer texts are encoded in parts.
LEAF = 1 << 15
#: First width, in bytes, of the window on each side of a join; over twice the longest special token.
WINDOW = 64
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, as a map back to bytes."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """A byte-level BPE vocabulary from a tokenizers file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(self.encoding.n_vocab, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.sizes[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace").encode()

    def join(self, text: bytes, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of ``text`` from those of its two parts."""
        left_ends, right_ends = np.cumsum(self.sizes[left]), np.cumsum(self.sizes[right])
        cut = int(left_ends[-1]) if len(left) else 0
        left_starts, right_starts = left_ends - self.sizes[left], right_ends - self.sizes[right] + cut
        whole = lambda at: at >= len(text) or text[at] & 0xC0 != 0x80  # a character starts here
        before = after = WINDOW
        while True:
            a = int(np.searchsorted(left_starts, cut - before, "right")) - 1 if before < cut else 0
            while a > 0 and not whole(int(left_starts[a])):
                a -= 1
            begin = int(left_starts[a]) if len(left) else 0
            end = min(cut + after, len(text))
            while not whole(end):
                end += 1
            ids = self.encode(text[begin:end].decode())
            starts = np.cumsum(self.sizes[ids]) - self.sizes[ids] + begin
            if a > 0 and (not len(ids) or ids[0] != left[a]):
                before *= 2
                continue
            if end == len(text):
                return np.concatenate((left[:a], ids))
            # tokens in the second half of the right side that both have: the window's cut end has no say there
            near = np.flatnonzero((starts >= cut) & (starts < end - after // 2))
            at = np.searchsorted(right_starts, starts[near])
            same = (at < len(right)) & (right_starts[np.minimum(at, len(right) - 1)] == starts[near]) & (right[np.minimum(at, len(right) - 1)] == ids[near])
            if same.any():
                k = int(np.argmax(same))
                return np.concatenate((left[:a], ids[:near[k]], right[at[k]:]))
            after *= 2

    def concatenate(self, parts: list[tuple[bytes, np.ndarray]]) -> np.ndarray:
        """Join neighbours, then neighbours of the results, until one sequence is left."""
        while len(parts) > 1:
            pairs = [(a + b, self.join(a + b, x, y)) for (a, x), (b, y) in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(pairs) * 2:]
        return parts[0][1]


_vocabularies: dict[str, ByteBpe] = {}


def vocabulary(path: str) -> ByteBpe:
    """One vocabulary for each worker process."""
    if path not in _vocabularies:
        _vocabularies[path] = ByteBpe(path)
    return _vocabularies[path]


def encode_documents(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > LEAF

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(vocabulary_path)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [bpe.encode(t).astype("<u4").tobytes() for t in batch["text"]]})

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(vocabulary_path)
        for batch in batches:
            yield batch.assign(ids=[bpe.encode(t).astype("<u4").tobytes() for t in batch["leaf"]])

    def joined(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        parts = [(t.encode(), np.frombuffer(i, "<u4")) for t, i in group.sort_values("k")[["leaf", "ids"]].itertuples(index=False)]
        ids = vocabulary(vocabulary_path).concatenate(parts)
        return pd.DataFrame({"doc_id": group["doc_id"].iloc[:1], "ids": [ids.astype("<u4").tobytes()]})

    short = rows.where(~is_long).mapInPandas(whole, "doc_id bigint, ids binary")
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(LEAF))
    cut = (rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
           .select("doc_id", "row", F.posexplode(F.transform(starts, lambda s: F.substring("text", s + 1, F.lit(LEAF)))).alias("k", "leaf")))
    coded = cut.repartition("row", "k").mapInPandas(leaves, "doc_id bigint, row bigint, k int, leaf string, ids binary")
    return short.unionByName(coded.groupBy("row").applyInPandas(joined, "doc_id bigint, ids binary"))


def with_decoded(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """The encoded documents with ``n_tokens`` and the ``text`` that their ids decode to.

    The ids are dealt anew, so that encoding has ended before a task decodes: in one
    task, the two would hold a Python worker and a vocabulary each.
    """
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(vocabulary_path)
        for batch in batches:
            yield batch.assign(n_tokens=batch["ids"].map(len) // 4, text=[bpe.decode(np.frombuffer(i, "<u4")).decode() for i in batch["ids"]])

    dealt = encoded.repartition(F.xxhash64("doc_id", "ids"))
    return dealt.mapInPandas(decoded, "doc_id bigint, ids binary, n_tokens bigint, text string")


def digests(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per encoded document: number of ids, and digests of the ids and of the decoded text."""
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(vocabulary_path)
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_tokens": batch["ids"].map(len) // 4,
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in batch["ids"]],
                "decoded_sha256": [hashlib.sha256(bpe.decode(np.frombuffer(i, "<u4"))).hexdigest() for i in batch["ids"]]})

    return encoded.mapInPandas(decoded, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
