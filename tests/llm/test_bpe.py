"""Tree concatenation against the tokenizers library, on made-up texts that are hard to cut."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from devicelake.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ALPHABETS = ["ab", "aeinrst", "' strelvdm", " \n\t a", "'!?.s ", "é日本🙂 a", "the and ing ", "0123 ", "   a", "<|endoftext|>"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(PATH)


def texts(n: int, longest: int) -> list[str]:
    rng = random.Random(5)
    out = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(1, 5)):
            alphabet = rng.choice(ALPHABETS)
            parts.append(alphabet * rng.randint(1, 3) if alphabet[0] == "<" else "".join(rng.choices(alphabet, k=rng.randint(1, longest))))
        out.append("".join(parts))
    return out


def test_whole_texts_as_the_library(reference):
    b = bpe.vocabulary(PATH)
    for text in texts(500, 60):
        assert b.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("window", [32, 64])
def test_joined_parts_as_the_library(reference, monkeypatch, window):
    monkeypatch.setattr(bpe, "WINDOW", window)
    b, rng = bpe.vocabulary(PATH), random.Random(window)
    for text in texts(600, 400):
        leaf = rng.randint(max(window, 16), 300)
        parts = [text[i:i + leaf] for i in range(0, len(text), leaf)]
        got = b.concatenate([(p.encode(), b.encode(p)) for p in parts])
        assert got.tolist() == reference.encode(text, add_special_tokens=False).ids, (text, leaf)


def test_documents(spark, reference, monkeypatch):
    # one text without any white space, one of repeated characters, one of several leaves
    rng = random.Random(1)
    odd = ["", None, "plain text", "plain text", "".join(rng.choices("abcdeinrst", k=70_000)), "a" * 66_000, " ".join(rng.choices(["the", "and", "it's", "naïve"], k=30_000))]
    df = spark.createDataFrame([(i, t, b"x", 0) for i, t in enumerate(odd)], "doc_id long, text string, ids binary, k int")
    got = {r.doc_id: r for r in bpe.digests(bpe.encode_documents(df, PATH), PATH).collect()}
    for i, text in enumerate(odd):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(reference.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_encoding_ends_before_decoding(spark):
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    plan = bpe.with_decoded(bpe.encode_documents(df, PATH), PATH)._jdf.queryExecution().executedPlan().toString()
    first = plan.index("MapInPandas")
    assert "Exchange" in plan[first:plan.index("MapInPandas", first + 1)]  # or a task would hold two vocabularies


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.digests(bpe.encode_documents(df, PATH), PATH).collect() == []
