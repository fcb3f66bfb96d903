"""Fill-in-the-middle texts against whole strings, and frames that are read in part."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from devicelake.llm import fill_middle
from devicelake.llm.fill_middle import FRAME_UNITS, FramedText, FrameWriter


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    x, y, plain, order = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((x % (len(text) + 1), y % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return doc_id, len(text), "plain", None, None, sha(text), sha(text)
    spm = order % 100 < 20
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(text), "spm" if spm else "psm", a, b - a, sha(out), sha(text)


def test_whole_corpus(spark, scratch):
    # Made-up texts: marks, parts of marks at every cut, several bytes a letter, several frames.
    texts = [None, "", "x", "<", "<P", "P>", "a<P>b", "a<S>", "<M>", "<S<M<P" * 40, "é🙂日本 " * 50, "ab\n" * FRAME_UNITS, "🙂z" * (FRAME_UNITS // 2)]
    rows = [(i, texts[i % len(texts)], "x") for i in range(300)] + [(None, "no id", "y"), (5, "P>", "again"), (5, "P>", "again")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, ends string").repartition(3)
    fill_middle.write_frames(df, f"{scratch}/texts")
    out = fill_middle.digests(fill_middle.rearrange(spark.read.parquet(f"{scratch}/texts")))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, out.collect()), key=key) == sorted((expected(i, t) for i, t, _ in rows), key=key)
    assert fill_middle.rearrange(fill_middle.framed(df.where(F.lit(False)))).count() == 0


def frames(text: str) -> FramedText:
    writer = FrameWriter()
    writer.add(text)
    return FramedText(**writer.finish())


def test_parts_touch_their_frames_only():
    text = "".join(chr(97 + i % 26) for i in range(5 * FRAME_UNITS // 2)) + "é"
    framed = frames(text)
    assert len(framed.frames) == 3 and framed.units == len(text)
    framed.frames[0] = framed.frames[2] = b"damaged"
    a, b = FRAME_UNITS + 5, 2 * FRAME_UNITS
    assert "".join(framed.pieces(a, b)) == text[a:b]
    writer = FrameWriter()
    writer.copy(framed, 0, b)  # whole frames are not decompressed
    assert writer.finish()["frames"] == framed.frames[:2]


@pytest.mark.parametrize("at", [0, 7, FRAME_UNITS - 2, FRAME_UNITS - 1, FRAME_UNITS, 2 * FRAME_UNITS - 2])
def test_marks_where_frames_meet(at):
    text = "<" * at + "<S>" + "S>" * 9
    assert frames(text).find("<S>") == at
    assert frames(text).find("<M>") == -1
