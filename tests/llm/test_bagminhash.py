"""Signatures estimate weighted Jaccard; classes equal brute-force components."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from devicelake.llm import bagminhash


def test_signature_is_unbiased():
    rng = np.random.default_rng(1)
    shingle = rng.integers(0, 1 << 62, 60).astype(np.uint64)
    a, b = rng.integers(0, 9, 60), rng.integers(0, 9, 60)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    doc = np.repeat([0, 1], 60)
    weight = np.concatenate((a, b))
    on = weight > 0
    got = bagminhash.signatures(doc[on], np.tile(shingle, 2)[on], weight[on], 3, size=4000)
    assert abs((got[0] == got[1]).mean() - want) < 0.03
    assert np.isinf(got[2]).all()


def bag(text):
    w = (text or "").lower().split()
    return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) if len(w) > 4 else Counter([tuple(w)] if w else [])


def test_classes_as_brute_force(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " ", "one two", "one two", "One Two", "x " * 300, "x " * 280, "x " * 100]
    for n in (12, 60, 400):
        for _ in range(12):
            chain = rng.choices(vocabulary, k=n)
            for _ in range(rng.randint(1, 9)):  # each a few words off the one before, so the ends may differ by much
                texts.append(" ".join(chain))
                for _ in range(max(1, n // 70)):
                    chain[rng.randrange(n)] = rng.choice(vocabulary)
    texts += texts[20:40]
    bags = [bag(t) for t in texts]
    up = list(range(len(texts)))

    def root(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, x in enumerate(bags):
        for j in range(i):
            shared = (x & bags[j]).total()
            if (texts[i] or "") == (texts[j] or "") or shared and shared >= 0.8 * (x | bags[j]).total():
                a, b = root(i), root(j)
                up[max(a, b)] = min(a, b)
    df = spark.createDataFrame([(i, t, 5, "n") for i, t in enumerate(texts)], "doc_id long, text string, class long, node string").repartition(6)
    got = {r.doc_id: r for r in bagminhash.near_duplicate_classes(df).collect()}
    wrong = [i for i in range(len(texts)) if got[i].class_id != root(i)]
    assert len(got) == len(texts) and not wrong
    sizes = Counter(root(i) for i in range(len(texts)))
    assert all(got[i].class_size == sizes[root(i)] for i in got)
    kept = bagminhash.one_of_each(df)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(sizes) and kept.columns == df.columns


def test_ids_that_are_absent_or_shared(spark):
    texts = [" ".join(f"{w}{i}" for i in range(40)) for w in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[4]), (8, texts[4])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in bagminhash.one_of_each(df).collect()]
    assert len(kept) == 5 and set(kept) == {(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])}


def test_empty_table(spark):
    assert bagminhash.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_many_variants_of_a_text_are_not_compared_in_pairs(spark, monkeypatch):
    """Made-up variants of one text, most of them too far from each other for a link."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(300):
        words = list(base)
        for i in rng.sample(range(120), 3):
            words[i] = f"v{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    bags, up = [set(bag(t)) for t in texts], list(range(300))
    for i, x in enumerate(bags):
        for j in range(i):
            if len(x & bags[j]) >= 0.8 * len(x | bags[j]):
                up = [min(up[i], up[j]) if c in (up[i], up[j]) else c for c in up]
    compared, similar = [], bagminhash._similar
    monkeypatch.setattr(bagminhash, "BLOCK", 40)
    monkeypatch.setattr(bagminhash, "_similar", lambda pairs, *given: compared.append(pairs.count()) or similar(pairs, *given))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in bagminhash.near_duplicate_classes(df).collect()} == dict(enumerate(up))
    assert sum(compared) < 300 * 60
