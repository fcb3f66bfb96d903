"""Fill-in-the-middle training texts, made from text that is kept as seekable compressed frames.

A stored text is a list of independent zstandard frames and, for each, the number of
units (code points) up to its end.  Whatever needs a part of the text finds the frames
that hold it by binary search and decompresses no others:

* ``write_frames`` stores the texts of a corpus;
* ``rearrange`` cuts each text at two places and moves its middle to the end.  Only
  frames with a cut in them are decompressed, all others are copied as they are;
* ``digests`` streams the frames of the result in order, rebuilds the text from it and
  streams that too, so that no more than one frame of text is held at a time.

A result is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle (psm), ``<S>`` suffix ``<P>`` prefix
``<M>`` middle (spm), or the text itself (plain).  A text that is empty or holds one of the
marks stays plain.  The cuts and the form follow from a hash of ``doc_id``, so that
repeated runs and repeated rows give the same result.

Null texts count as empty, a null ``doc_id`` as one without digits; texts of any length are
cut as a whole; an empty table gives no rows; columns other than ``doc_id`` and ``text``
are ignored.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

#: Code points in a full frame.
FRAME_UNITS = 1 << 16

#: Rows that are turned into Python objects at once.
SLICE_ROWS = 500

FRAMES = "ends array<bigint>, frames array<binary>"
_FRAMES = [("ends", pa.list_(pa.int64())), ("frames", pa.list_(pa.binary()))]


class FramedText:
    """A text read from its frames."""

    def __init__(self, ends: list[int], frames: list[bytes]):
        self.ends, self.frames, self.units = ends, frames, ends[-1] if ends else 0
        self._reader, self._last = zstandard.ZstdDecompressor(), (-1, "")

    def frame(self, i: int) -> str:
        if self._last[0] != i:
            self._last = i, self._reader.decompress(self.frames[i]).decode()
        return self._last[1]

    def spans(self, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """Frames that hold units ``start`` to ``stop``, with the part of each that lies between them."""
        i = bisect_right(self.ends, start)
        while start < stop:
            begin = self.ends[i - 1] if i else 0
            yield i, start - begin, min(stop, self.ends[i]) - begin
            start, i = self.ends[i], i + 1

    def pieces(self, start: int = 0, stop: int | None = None) -> Iterator[str]:
        """The text from ``start`` to ``stop``, frame by frame."""
        for i, a, b in self.spans(start, self.units if stop is None else stop):
            yield self.frame(i)[a:b]

    def find(self, mark: str, start: int = 0) -> int:
        """Position of the first ``mark`` at or after ``start``, also where two frames meet; -1 if there is none."""
        held = ""
        for piece in self.pieces(start):
            held += piece
            if (at := held.find(mark)) >= 0:
                return start + at
            keep = min(len(mark) - 1, len(held))
            start, held = start + len(held) - keep, held[len(held) - keep:]
        return -1

    def digest(self, *spans: tuple[int, int]) -> str:
        """SHA-256 of the given parts, one after the other."""
        sha = hashlib.sha256()
        for start, stop in spans:
            for piece in self.pieces(start, stop):
                sha.update(piece.encode())
        return sha.hexdigest()


class FrameWriter:
    """Collects text, and whole frames of other texts, as frames."""

    def __init__(self) -> None:
        self._writer = zstandard.ZstdCompressor(level=6)
        self.start()

    def start(self) -> None:
        self.ends: list[int] = []
        self.frames: list[bytes] = []
        self._held, self._size = [], 0

    def add(self, text: str) -> None:
        for i in range(0, len(text), FRAME_UNITS):
            part = text[i:i + FRAME_UNITS]
            if self._size + len(part) > FRAME_UNITS:
                self._flush()
            self._held.append(part)
            self._size += len(part)

    def copy(self, source: FramedText, start: int, stop: int) -> None:
        """Add a part of another text; frames that lie in it as a whole are not decompressed."""
        for i, a, b in source.spans(start, stop):
            units = source.ends[i] - (source.ends[i - 1] if i else 0)
            if b - a == units and (units == FRAME_UNITS or stop - start == source.units):
                self._flush()
                self._append(source.frames[i], units)
            else:
                self.add(source.frame(i)[a:b])

    def _append(self, frame: bytes, units: int) -> None:
        self.ends.append(units + (self.ends[-1] if self.ends else 0))
        self.frames.append(frame)

    def _flush(self) -> None:
        if self._size:
            self._append(self._writer.compress("".join(self._held).encode()), self._size)
            self._held, self._size = [], 0

    def finish(self) -> dict[str, list]:
        """The frames collected so far; the writer starts anew."""
        self._flush()
        out = {"ends": self.ends, "frames": self.frames}
        self.start()
        return out


def _by_row(work, fields: list[tuple]):
    """An Arrow map that applies ``work()``, a function from a row to a row, to a few hundred rows at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, schema = work(), pa.schema(fields)
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE_ROWS):
                yield pa.RecordBatch.from_pylist([one(row) for row in batch.slice(i, SLICE_ROWS).to_pylist()], schema)
    return run


def framed(documents: DataFrame) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id``, ``marked`` (the text holds one of the marks), ``ends`` and ``frames``."""
    def work():
        writer = FrameWriter()

        def one(row: dict) -> dict:
            text = row["text"] or ""
            writer.add(text)
            return {"doc_id": row["doc_id"], "marked": any(m in text for m in MARKS), **writer.finish()}
        return one

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_by_row(work, [("doc_id", pa.int64()), ("marked", pa.bool_()), *_FRAMES]), f"doc_id bigint, marked boolean, {FRAMES}")


def write_frames(documents: DataFrame, path: str) -> None:
    """Store the texts of ``doc_id, text`` as frames in a new folder; Parquet does not compress them again."""
    framed(documents).write.option("compression", "none").parquet(path)


def rearrange(stored: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Move the middle of each stored text to its end.

    Returns ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars``
    (null if plain), and the result as ``ends`` and ``frames``.
    """
    def work():
        writer = FrameWriter()

        def one(row: dict) -> dict:
            source = FramedText(row["ends"], row["frames"])
            name = "" if row["doc_id"] is None else row["doc_id"]
            digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
            first, second, plain, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
            n = source.units
            a, b = sorted((first % (n + 1), second % (n + 1)))
            out = {"doc_id": row["doc_id"], "n": n, "form": "plain"}
            if n == 0 or row["marked"] or plain % 100 >= 100 - plain_percent:
                writer.copy(source, 0, n)
                return out | writer.finish()
            prefix, suffix = (PREFIX, 0, a), (SUFFIX, b, n)
            spm = order % 100 < spm_percent
            for mark, start, stop in (suffix, prefix) if spm else (prefix, suffix):
                writer.add(mark)
                writer.copy(source, start, stop)
            writer.add(MIDDLE)
            writer.copy(source, a, b)
            return out | {"form": "spm" if spm else "psm", "prefix_chars": a, "middle_chars": b - a} | writer.finish()
        return one

    long = pa.int64()
    fields = [("doc_id", long), ("n", long), ("form", pa.string()), ("prefix_chars", long), ("middle_chars", long), *_FRAMES]
    return stored.select("doc_id", "marked", "ends", "frames").mapInArrow(
        _by_row(work, fields), f"doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, {FRAMES}")


def original_spans(text: FramedText, form: str) -> list[tuple[int, int]]:
    """The parts of a rearranged text that make up the original one, in its order, found by the marks."""
    if form == "plain":
        return [(0, text.units)]
    second = text.find(SUFFIX if form == "psm" else PREFIX, 3)
    middle = text.find(MIDDLE, second + 3)
    parts = [(3, second), (second + 3, middle)]
    prefix, suffix = parts if form == "psm" else parts[::-1]
    return [prefix, (middle + 3, text.units), suffix]


def digests(rearranged: DataFrame) -> DataFrame:
    """Per row of ``rearrange``: its first columns, and digests of the result and of the text rebuilt from it."""
    def work():
        def one(row: dict) -> dict:
            text = FramedText(row.pop("ends"), row.pop("frames"))
            return row | {"output_sha256": text.digest((0, text.units)), "restored_sha256": text.digest(*original_spans(text, row["form"]))}
        return one

    long, string = pa.int64(), pa.string()
    fields = [("doc_id", long), ("n", long), ("form", string), ("prefix_chars", long), ("middle_chars", long),
              ("output_sha256", string), ("restored_sha256", string)]
    return rearranged.mapInArrow(_by_row(work, fields), "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
                                                        "output_sha256 string, restored_sha256 string")
