"""Token ids of a corpus, entropy-coded in blocks that decode in parallel.

Texts are put in ``doc_id`` order, encoded with a tokenizer and stored as
*segments* of some millions of ids.  A segment holds one static frequency table
shared by its blocks.  Every block is coded on its own with a range asymmetric
numeral system: ``LANES`` interleaved coders write 32-bit words into one stream,
so that one step codes a whole vector of ids.  A block carries the coders' states
at regular checkpoints, from which a reader can start in its middle, and a
CRC-32 of its ids.

A segment is one row of a Parquet table, so a lost task is simply run again and
only committed files are ever read.

Defined results: a null text has no ids but the end id; an empty table gives an
empty store; rows with equal ``doc_id`` keep their order by text; other columns of
the input, whatever their names, are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, filterfalse, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: log2 of the sum of a table's frequencies; a table can hold that many different ids at most.
PRECISION = 20
#: The coders' states stay in [LOW, LOW << 32).
LOW = np.uint64(1 << 31)
LANES = 8192
BLOCK_IDS = 1 << 20
SEGMENT_IDS = 1 << 22
CHECKPOINT_STEPS = 64
#: Words whose ids a worker remembers; when the memory is full, the half learnt first stays, which has the most frequent words.
REMEMBERED_WORDS = 700_000
#: Letters whose lower case is one letter wherever they stand, and which never join with their neighbours; marks that may follow them.
LETTERS, MARKS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff", "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

SEGMENT_SCHEMA = (
    "part int, segment int, n_ids bigint, doc_ids array<bigint>, lengths array<int>, symbols binary, frequencies binary, "
    "blocks array<struct<n_ids:int,crc32:bigint,words:binary,states:binary,marks:binary>>")


# ---------------------------------------------------------------- entropy coding

def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids and their frequencies, each at least 1, with the sum 2**PRECISION."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << PRECISION
    if len(symbols) > total // 2:
        raise ValueError(f"{len(symbols)} different ids do not fit a table of {total} slots")
    if not len(symbols):
        return symbols.astype(np.uint32), counts.astype(np.uint64)
    share = counts.astype(np.float64) / counts.sum()
    frequencies = np.floor(share * (total - len(symbols))).astype(np.uint64) + np.uint64(1)
    frequencies[np.argmax(counts)] += np.uint64(total) - frequencies.sum()
    return symbols.astype(np.uint32), frequencies


def encode_block(ids: np.ndarray, symbols: np.ndarray, frequencies: np.ndarray) -> dict:
    """Code a block's ids, last first, so that a reader goes forwards."""
    starts = np.cumsum(frequencies) - frequencies
    if len(symbols) and symbols[-1] < 1 << 22:
        places = np.zeros(int(symbols[-1]) + 1, np.int32)
        places[symbols] = np.arange(len(symbols))
        index = places[ids]
    else:
        index = np.searchsorted(symbols, ids)
    freq, start = frequencies[index], starts[index]
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, LOW, np.uint64)
    shift, low32 = np.uint64(PRECISION), np.uint64(0xFFFFFFFF)
    words, states, sizes = [], [], np.zeros(steps, np.int64)
    for step in range(steps - 1, -1, -1):
        f, c = freq[step * LANES:(step + 1) * LANES], start[step * LANES:(step + 1) * LANES]
        x = state[:len(f)]
        full = x >= (f << np.uint64(63 - PRECISION))
        out = (x[full] & low32).astype(np.uint32)
        x[full] >>= np.uint64(32)
        whole, rest = np.divmod(x, f)
        x[:] = (whole << shift) + rest + c
        words.append(out)
        sizes[step] = len(out)
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
    before = np.concatenate(([0], np.cumsum(sizes)))
    return {
        "n_ids": len(ids), "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
        "words": np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b"",
        "states": np.concatenate(states[::-1]).astype("<u8").tobytes() if states else b"",
        "marks": before[:steps:CHECKPOINT_STEPS].astype("<i8").tobytes(),
    }


class BlockReader:
    """Decodes blocks of one segment, whole or from a checkpoint on."""

    def __init__(self, symbols: bytes, frequencies: bytes):
        self.symbols = np.frombuffer(symbols, "<u4")
        self.frequencies = np.frombuffer(frequencies, "<u4").astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.slots = np.repeat(np.arange(len(self.symbols), dtype=np.int32), self.frequencies.astype(np.int64))

    def read(self, block: dict, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids ``first`` to ``last`` (exclusive) of a block, starting at the checkpoint before them."""
        n = block["n_ids"]
        last = n if last is None else min(last, n)
        mark = first // (LANES * CHECKPOINT_STEPS)
        words = np.frombuffer(block["words"], "<u4")
        if first >= last:
            return np.empty(0, np.uint32)
        at = int(np.frombuffer(block["marks"], "<i8")[mark])
        state = np.frombuffer(block["states"], "<u8")[mark * LANES:(mark + 1) * LANES].astype(np.uint64)
        origin = mark * LANES * CHECKPOINT_STEPS
        out = np.empty(last - origin, np.int32)
        mask, shift = np.uint64((1 << PRECISION) - 1), np.uint64(PRECISION)
        for i in range(origin, last, LANES):
            x = state[:min(LANES, n - i)]
            slot = x & mask
            index = self.slots[slot]
            x[:] = self.frequencies[index] * (x >> shift) + slot - self.starts[index]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << np.uint64(32)) | words[at:at + len(low)]
            at += len(low)
            out[i - origin:i - origin + LANES] = index[:last - i]
        ids = self.symbols[out[first - origin:]]
        if first == 0 and last == n and zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError("a block's ids do not match its checksum")
        return ids


# ---------------------------------------------------------------- tokenizer

class WordEncoder:
    """Ids of texts from a tokenizer that drops white space and never joins words across it.

    Each different word is encoded once and remembered.  Words of letters only need
    no search for a split: they are put in lower case here and encoded together, and
    the tokenizer marks the last id of each by its word end.  Words of Latin letters
    are remembered without the punctuation marks that may follow them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for t in (self.tokenizer, self.letters):
            t.no_truncation()
            t.no_padding()
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    @staticmethod
    def _pieces(word: str) -> tuple[str, str]:
        """A word without a single closing mark after a letter, in lower case if it is all letters; the mark."""
        # The lower case of some letters ends in a combining mark, which stays with what follows.
        body, mark = (word[:-1], word[-1]) if word[-1] in ".," and word[-2:-1].lower()[-1:].isalpha() else (word, "")
        if body.isascii():
            return (body.lower() if body.isalpha() else body), mark
        plain = body.isalpha() and "\u03a3" not in body and is_normalized("NFC", body)  # a capital sigma's lower case depends on its place
        return (low if plain and (low := body.lower()).isalpha() else body), mark

    def _learn(self, letters: list[str], words: list[str]) -> None:
        """Remember the ids of new words; ``letters`` are those of lower-case Latin letters only."""
        pieces = [self._pieces(w) for w in words]
        new = {p for pair in pieces for p in pair}.difference(self.known, letters)
        more = [w for w in new if w.isalpha() and w == w.lower() and (w.isascii() or is_normalized("NFC", w))]
        letters = letters + more
        for i in range(0, len(letters), 500):
            some = letters[i:i + 500]
            ids = np.array(self.letters.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            stops = (np.flatnonzero(self.ends[ids]) * 4 + 4).tolist()
            data = ids.tobytes()
            self.known.update(zip(some, [data[a:b] for a, b in zip([0, *stops], stops)], strict=True))
        other = list(new.difference(more))
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)))
        self.known.update((w, self.known[body] + self.known[mark]) for w, (body, mark) in zip(words, pieces))

    def _ids(self, letters: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these words in order, and the number of ids of each."""
        missing = lambda: [list(filterfalse(self.known.__contains__, some)) for some in (letters, words)]
        new = missing()
        if any(new):
            if len(self.known) + sum(map(len, new)) > REMEMBERED_WORDS:
                self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
                new = missing()
            self._learn(new[0], [w for w in new[1] if w])
        blobs = list(map(self.known.__getitem__, chain(letters, words)))
        return np.frombuffer(b"".join(blobs), "<u4"), np.fromiter(map(len, blobs), np.int64, len(blobs)) // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text; a null text has none."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary
        plain = pc.match_substring_regex(words, rf"^[{LETTERS}]+[[:punct:]]*$")
        latin = words.filter(plain)
        bodies = pc.utf8_lower(pc.ascii_rtrim(latin, characters=MARKS)).dictionary_encode()
        marks = pc.replace_substring_regex(latin, f"^[{LETTERS}]+", "").dictionary_encode()
        other = _strings(words.filter(pc.invert(plain)))
        ids, sizes = self._ids(_strings(bodies.dictionary), [*_strings(marks.dictionary), *other, ""])
        # each word is a body and the marks after it
        plain, first = plain.to_numpy(zero_copy_only=False), len(bodies.dictionary)
        pieces = np.full((len(words), 2), len(sizes) - 1)
        pieces[plain, 0] = bodies.indices.to_numpy(zero_copy_only=False)
        pieces[plain, 1] = first + marks.indices.to_numpy(zero_copy_only=False)
        pieces[~plain, 0] = first + len(marks.dictionary) + np.arange(len(other))
        ids, sizes = _taken(ids, sizes, pieces.ravel()), sizes[pieces].sum(axis=1)
        at = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(sizes[at])))
        return _taken(ids, sizes, at), np.diff(ends[np.concatenate(([0], np.cumsum(lengths)))])


def _strings(array: pa.Array) -> list[str]:
    """The values as Python strings; NumPy makes them several times as fast as ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def _taken(flat: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The runs at these positions, one after another, from runs of these sizes."""
    counts, begins = sizes[at], np.cumsum(sizes) - sizes
    ends = np.cumsum(counts)
    return flat[np.repeat(begins[at] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32)


# ---------------------------------------------------------------- writing and reading

def _segment(part: int, number: int, docs: list[pa.Array], lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    flat, sizes = np.concatenate(ids), np.concatenate(lengths)
    symbols, frequencies = frequency_table(flat)
    row = {
        "part": part, "segment": number, "n_ids": len(flat), "doc_ids": pa.concat_arrays(docs).to_pylist(),
        "lengths": sizes.tolist(), "symbols": symbols.astype("<u4").tobytes(), "frequencies": frequencies.astype("<u4").tobytes(),
        "blocks": [encode_block(flat[i:i + BLOCK_IDS], symbols, frequencies) for i in range(0, len(flat), BLOCK_IDS)],
    }
    block = pa.struct([("n_ids", pa.int32()), ("crc32", pa.int64()), ("words", pa.binary()), ("states", pa.binary()), ("marks", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int32())), ("symbols", pa.binary()), ("frequencies", pa.binary()), ("blocks", pa.list_(block))])
    return pa.RecordBatch.from_pylist([row], schema)


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``doc_id, text`` and write the ids in ``doc_id`` order as a new token store at ``path``."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, 0
        docs, lengths, ids = [], [], []
        for batch in batches:
            for i in range(0, batch.num_rows, 4000):
                some = batch.slice(i, 4000)
                flat, counts = encoder(tokenizer_path).encode(some.column("text"))
                docs.append(some.column("doc_id"))  # as integers: with a null among them, NumPy would make them floats
                lengths.append(counts + 1)
                ids.append(_with_end(flat, counts, end_id))
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield _segment(part, number, docs, lengths, ids)
                    number, held, docs, lengths, ids = number + 1, 0, [], [], []
        if held:
            yield _segment(part, number, docs, lengths, ids)

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token store: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32``.

    Segments decode in parallel; only the number of ids of each part and segment
    is summed up over the whole store.
    """
    stored = spark.read.parquet(path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                reader = BlockReader(row["symbols"], row["frequencies"])
                ids = np.concatenate([reader.read(b) for b in row["blocks"]]).astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = memoryview(ids.tobytes())
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(ends), row["part"], np.int32)),
                    pa.array(np.full(len(ends), row["segment"], np.int32)), pa.array(ends - lengths), pa.array(lengths),
                    pa.array([zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())], pa.int64()),
                ], names=["doc_id", "part", "segment", "offset", "n_tokens", "ids_crc32"])

    documents = stored.mapInArrow(decoded, "doc_id bigint, part int, segment int, offset bigint, n_tokens bigint, ids_crc32 bigint")
    sizes = stored.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = sizes.withColumn("inside", inside).join(before, "part").select("part", "segment", (F.col("part_start") + F.col("inside")).alias("base"))
    return documents.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
