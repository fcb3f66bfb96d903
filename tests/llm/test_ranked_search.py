"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from devicelake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def every_score(docs, items, k):
    counted = [(i, c, sum(c.values())) for i, c in ((i, Counter(terms(t))) for i, t in docs) if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    for item_id, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in set(terms(text))}
        scores = []
        for doc_id, c, n in counted:
            m = 50 + 50 * n * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    names = [f"w{i}" for i in range(300)] + ["É", "é", "日本", "İ"]
    weights = [1 / (i + 1) for i in range(len(names))]
    text = lambda n: rng.choice([" ", ", ", "_", "\x7f"]).join(rng.choices(names, weights, k=n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(900)]
    docs += [(1000 + i, docs[3][1].upper()) for i in range(200)]  # many copies, equal scores
    docs += [(2000, None), (2001, ""), (2002, "?! _"), (None, "w7 w250 É"), (1 << 60, "w7 w250"), ((1 << 60) + 1, "w7 w250"), (2003, "w1 w250 " * 50_000)]
    items = [(i, text(rng.randint(1, 12))) for i in range(40)] + [(100, docs[3][1]), (101, None), (102, "unheard of"), (103, "w0"), (104, "w250 W7 w7")]
    return docs, items


@pytest.mark.parametrize("sizes", [{}, {"SEGMENT_DOCUMENTS": 50, "LEAST_SUMMARY": 2, "QUERIES_AT_ONCE": 17}])
def test_equals_scoring_all(spark, scratch, monkeypatch, corpus, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(ranked_search, name, value)
    docs, items = corpus
    documents = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, score int").repartition(4)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    got = ranked_search.rank_documents(documents, queries, scratch, k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(every_score(docs, items, 10))


def test_blocks_are_skipped(monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAST_SUMMARY", 16)
    held = [np.array([0, 1 + i % 2]) for i in range(400)]
    part = ranked_search.segment(pd.DataFrame({"no_id": False, "doc_id": range(400), "terms": held, "impacts": [np.array([5, 9 if i < 40 else 1]) for i in range(400)]}))
    part = ranked_search.unpack(ranked_search.pack(part))
    best, scored = ranked_search.Best(10), []
    add = best.add
    best.add = lambda s, n, ids: (scored.extend(ids), add(s, n, ids))
    ranked_search.search_segment(part, np.array([1, 2]), np.array([0, 10, 10]), best)
    assert best.rows[:, 2].tolist() == list(range(10)) and best.least == 90
    assert len(scored) < 100


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.rank_documents(docs, items.where("false"), f"{scratch}/a").count() == 0
    assert ranked_search.rank_documents(docs.where("false"), items, f"{scratch}/b").count() == 0
