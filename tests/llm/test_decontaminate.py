"""Leaks against brute-force containment of shingle sets."""

from __future__ import annotations

import random

from devicelake.llm import decontaminate


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def test_leaks_as_brute_force(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choices([f"v{i}" for i in range(300)], k=n))
    items = [(i, prose(n)) for i, n in enumerate([5, 6, 12, 30, 60, 200] * 3)] + [(90, None), (91, ""), (92, "two words"), (3, None)]
    docs = [(0, None), (1, ""), (2, "two words"), (3, "two words more"), (4, prose(3000))]
    for k, (_, text) in enumerate(items[:18]):
        w = text.split()
        docs.append((100 + k, f"{prose(900)} {text.upper()} {prose(900)}"))
        edited = list(w)
        edited[len(w) // 2] = "edited"
        docs.append((200 + k, f"{prose(40)} {' '.join(edited)} {prose(40)}"))
        docs.append((300 + k, f"{prose(40)} {' '.join(w[:len(w) // 2])} {prose(40)}"))
    docs += [docs[5], (None, items[4][1])]
    df = spark.createDataFrame([(i, t, 1, "s") for i, t in docs], "doc_id long, text string, item_id long, s string").repartition(5)
    bench = spark.createDataFrame([(i, t, 7) for i, t in items], "item_id long, text string, doc_id int")
    want = {(d, i) for d, t in docs for i, u in items if shingles(u) and len(shingles(t) & shingles(u)) >= 0.8 * len(shingles(u))}
    got = decontaminate.leaks(df, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) > 20
    clean = decontaminate.without_leaks(df, bench)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(d for d, _ in docs if d not in {x for x, _ in want})
    assert clean.columns == df.columns


def test_only_the_leaking_text_of_an_id_goes(spark):
    item = "one two three four five six seven eight"
    rows = [(None, f"before {item} after"), (None, "a clean text of more than five words"), (3, item), (3, "another clean text of more than five words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = decontaminate.without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {tuple(r) for r in clean.collect()} == {rows[1], rows[3]}


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.leaks(docs, none).collect() == [] and decontaminate.without_leaks(docs, none).count() == 1
