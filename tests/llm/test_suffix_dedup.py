"""Shared passages against a brute-force search over all word runs."""

from __future__ import annotations

import random

import numpy as np

from devicelake.llm import suffix_dedup


def test_run_hashes_depend_on_the_run_only():
    words = np.random.default_rng(1).integers(0, 1 << 62, 90).astype(np.uint64)
    for n in (1, 2, 3, 8, 34, 50):
        h = suffix_dedup.run_hashes(words, n)
        assert len(h) == 91 - n and h[7] == suffix_dedup.run_hashes(words[7:7 + n], n)[0] and len(set(h.tolist())) == len(h)
        assert len(suffix_dedup.run_hashes(words[:n - 1], n)) == 0


def test_passages_as_brute_force(spark):
    rng = random.Random(3)
    prose = lambda n: rng.choices([f"w{i}" for i in range(4000)], k=n)
    passages = [prose(n) for n in (49, 50, 51, 70, 200)] + [prose(40)]
    docs = {}
    for i in range(60):
        docs[i] = prose(rng.randint(0, 40)) + (passages[i % 6] if i < 48 else []) + prose(rng.randint(0, 300))
    docs[100], docs[101], docs[102] = docs[3], docs[3][:120], ["same"] * 400
    rows = [(i, " ".join(w), 1, "k") for i, w in docs.items()] + [(3, " ".join(docs[3]), 1, "k"), (None, " ".join(docs[3]), 1, "k"), (200, None, 1, "k"), (201, "", 1, "k")]
    seen: dict[tuple, set] = {}
    for i, w in docs.items():
        for k in range(len(w) - 49):
            seen.setdefault(tuple(w[k:k + 50]), set()).add(i)
    got = suffix_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, place int, key string").repartition(6)).collect()
    for r in got:  # every reported passage is there, as long as said, and cannot be longer
        w, other = docs[r.doc_id], " " + " ".join(docs[r.other_id]) + " "
        assert r.other_id < r.doc_id and r.words >= 50 and " " + " ".join(w[r.start:r.start + r.words]) + " " in other
    later = {i for ids in seen.values() if len(ids) > 1 for i in ids - {min(ids)}}
    assert {r.doc_id for r in got} == later and len(later) > 20
    covered = {i: {k for r in got if r.doc_id == i for k in range(r.start, r.start + r.words)} for i in later}
    for run, ids in seen.items():
        for i in ids - {min(ids)}:
            k = next(k for k in range(len(docs[i])) if tuple(docs[i][k:k + 50]) == run)
            assert set(range(k, k + 50)) <= covered[i]


def test_texts_that_share_an_id(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choices([f"w{i}" for i in range(4000)], k=n))
    one, two = prose(60), prose(60)
    rows = [(1, f"{one} {prose(9)}"), (1, f"{two} {prose(9)}"), (2, f"{prose(5)} {one}"), (3, f"{prose(7)} {two}")]
    got = suffix_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(2, 1, 5, 60), (3, 1, 7, 60)]


def test_empty_table(spark):
    assert suffix_dedup.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
