"""Base scores against plain Python, the model against held-out text, and probabilities that sum to one."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from devicelake.llm import pitman_yor
from devicelake.session import cut_lineage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus():
    rng = random.Random(9)
    follow = {w: rng.choices([f"w{i}" for i in range(60)], k=3) for w in [f"w{i}" for i in range(60)]}
    texts = []
    for i in range(400):
        w, out = "w0", []
        for _ in range(rng.randint(0, 60)):
            w = rng.choice(follow[w]) if rng.random() < 0.8 else rng.choice([f"W{rng.randrange(60)}", f"rare{rng.randrange(2000)}", "É"])
            out.append(w)
            w = w.lower() if w.lower() in follow else "w0"
        texts.append(rng.choice([" ", "\n", "\x0b\t"]).join(out))
    return texts + [None, "", " \t"]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "KNOWN_SHARE", 3000)  # so that some words are looked up by the join
    texts = corpus()
    rows = [(i, t, 1, "w") for i, t in enumerate(texts)] + [(None, texts[3], 1, "w")]
    got = pitman_yor.score(spark.createDataFrame(rows, "doc_id long, text string, n_known int, word string").repartition(5)).collect()
    lower = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + [None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    c = Counter(w for i, t, *_ in rows if not held(i) for w in lower(t))
    n, v = c.total(), len(c)
    assert len(got) == len(rows)
    for r in got:
        words = lower(texts[3 if r.doc_id is None else r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(words), sum(w in c for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
    out = [r for r in got if r.held_out]
    per_token = lambda name: sum(r[name] for r in out) / sum(r.n_tokens for r in out)
    assert per_token("score") > per_token("base_score") + 0.2  # bigrams are worth over a third of the perplexity here


def test_probabilities_sum_to_one(spark, scratch):
    texts = [t for t in corpus() if t]
    vocabulary = sorted({w.lower() for t in texts for w in WORD.findall(t)})
    # after the same word, every known word, the end and an unknown word
    asked = [f"w1 {w}" for w in vocabulary if w != "É".lower()] + ["w1 É", "w1", "w1 unheard"]
    rows = [(t, False) for t in texts] + [(t, True) for t in asked]
    pairs = cut_lineage(pitman_yor.pair_counts(spark.createDataFrame(rows, "text string, held_out boolean")))
    scores = {r.pair: r.s for r in pitman_yor.pair_scores(pairs, scratch).collect()}
    word = pitman_yor.tokens(pa.array(["w1"]))[0][:1]
    after = np.array([r.word for r in pairs.where(F.col("before") == int(word[0])).collect()])
    assert sum(10 ** scores[int(p)] for p in pitman_yor._pair(np.repeat(word, len(after)), after)) == pytest.approx(1, abs=1e-5)


def test_rare_words_know_their_context(spark):
    rng = random.Random(4)
    texts = [" ".join(f"a{i} b{i}" for i in rng.choices(range(3000), k=20)) for _ in range(900)]
    got = pitman_yor.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("held_out").collect()
    gain = sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got)
    assert gain > 1  # every second word follows from the one before it


def test_seating_follows_the_process():
    # with discount 0 the number of tables is a sum of independent draws
    keys = np.random.default_rng(3).integers(0, 1 << 63, 4000).astype(np.uint64)
    n = np.full(4000, 40)
    tables, _ = pitman_yor.seat(n, np.ones(4000), np.zeros(4000), 0.0, 2.0, keys)
    assert tables.mean() == pytest.approx(sum(2 / (2 + i) for i in range(40)), rel=0.03)


def test_scores_do_not_depend_on_the_layout(spark):
    df = spark.createDataFrame(list(enumerate(corpus())), "doc_id long, text string")
    one, other = ({r.doc_id: r.score for r in pitman_yor.score(rows).collect()} for rows in (df.coalesce(1), df.repartition(7, "text")))
    assert one == pytest.approx(other, rel=1e-9)


def test_stores_less_than_the_texts(spark, scratch, monkeypatch):
    monkeypatch.setattr(pitman_yor, "new_work_dir", lambda *_: scratch)
    rng = random.Random(6)
    texts = [" ".join(f"word{int(20000 * rng.random() ** 3)}" for _ in range(400)) for _ in range(600)]  # most pairs occur once
    assert pitman_yor.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).count() == len(texts)
    assert sum(f.stat().st_size for f in Path(scratch).rglob("*.parquet")) < sum(map(len, texts)) / 2


def test_packed_numbers():
    for values in ([], [0], [5, 0, 300], [-1, 1 << 62], [1 << 31, 7]):
        assert pitman_yor.unpack(pitman_yor.pack(np.array(values, np.int64))).tolist() == values


def test_empty_table(spark):
    assert pitman_yor.score(spark.createDataFrame([], "doc_id long, text string")).collect() == []
