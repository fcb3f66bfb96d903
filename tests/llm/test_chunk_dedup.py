"""Chunks follow content; repeated passages are cut once, short ones stay."""

from __future__ import annotations

import random

import numpy as np

from devicelake.llm import chunk_dedup


def test_chunks_join_to_the_text_and_resist_shifts():
    rng = random.Random(1)
    for text in ["x", " ", "a b", "é" * 400, "日本語" * 90 + " end", " ".join(rng.choices(["the", "naïve", "🙂", "word\n\n"], k=900))]:
        data, edges, digests = chunk_dedup._chunks(text)
        assert edges[0] == 0 and edges[-1] == len(data) and len(digests) == len(edges) - 1 and max(np.diff(edges)) <= chunk_dedup.LONGEST
        for a, b in zip(edges, edges[1:]):
            data[a:b].decode()
    words = " ".join(rng.choices([f"word{i}" for i in range(500)], k=400))
    plain, moved = set(chunk_dedup._chunks(words)[2]), set(chunk_dedup._chunks("something before. " + words)[2])
    assert len(plain & moved) >= len(plain) - 2


def test_passages(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choices([f"w{i}é" for i in range(5000)], k=n))
    passages = [prose(60) for _ in range(20)]
    phrase = prose(25)
    rows = [(i, prose(100) + f" {phrase} " + prose(30)) for i in range(30)]  # clean but for a common phrase
    rows += [(100 + i, f"{prose(50)} {p} {prose(50)}") for i, p in enumerate(passages)]
    rows += [(200 + i, f"{prose(33)} {p} {prose(20)}") for i, p in enumerate(passages)]
    rows += [(300, passages[0] + "\n" + prose(10)), (301, rows[5][1]), (400, None), (401, ""), (402, (prose(12) + " ") * 30), (None, rows[6][1]), (301, rows[5][1])]
    df = spark.createDataFrame([(i, t, 3, "c") for i, t in rows], "doc_id long, text string, no int, chunks string").repartition(5)
    got = {r.doc_id: r for r in chunk_dedup.repeated_passages(df).collect()}
    assert set(got) == {200 + i for i in range(20)} | {300, 301}
    assert all(got[200 + i].copied_from == [100 + i] and 36 <= got[200 + i].words <= 60 for i in range(20))
    left = {r.doc_id: r.text for r in chunk_dedup.without_repeats(df).collect()}
    texts = dict(rows)
    assert set(left) == set(texts) - {301}
    assert all(left[i] == texts[i] for i in left if i not in got)
    assert all(left[i][:80] == texts[i][:80] and len(left[i]) < len(texts[i]) - 150 for i in range(200, 220))


def test_passages_are_cut_once(spark):
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    plan = chunk_dedup.without_repeats(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1  # each such step of a task has a Python worker of its own


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert chunk_dedup.repeated_passages(df).collect() == [] and chunk_dedup.without_repeats(df).collect() == []
