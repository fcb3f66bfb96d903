"""The whole pipeline on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, scratch):
    rng = random.Random(12)
    prose = lambda n: " ".join(rng.choices([f"word{i}" for i in range(5000)], k=n))
    passage, item = prose(70), prose(30)
    docs = {i: prose(150) for i in range(40)}
    docs |= {50: docs[1], 51: docs[2] + " more", 52: "too short", 53: "again " * 90, 54: None, 60: f"{prose(90)} {passage} {prose(9)}",
             61: f"{prose(80)} {passage} {prose(40)}", 62: f"{prose(50)} {item} {prose(60)}"}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, prose(25))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == {*range(40), 60, 61}
    assert all(got[i].text == docs[i] for i in [*range(40), 60])
    assert got[61].text[:300] == docs[61][:300] and len(got[61].text) < len(docs[61]) - 300
