"""Components of made-up graphs against a union-find in plain Python."""

from __future__ import annotations

import random

from devicelake.operators import graph


def labels_of(edges):
    up = {}

    def root(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in edges:
        x, y = root(a), root(b)
        up[max(x, y)] = min(x, y)
    return {x: root(x) for x in up}


def test_chain_star_and_random_links(spark):
    rng = random.Random(4)
    chain = list(range(0, 300))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(1000, i) for i in range(1001, 1200)] + [(rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(230)]
    df = spark.createDataFrame(edges + edges[:5] + [(None, 3)], "a long, b long")
    got = {r.node: r.label for r in graph.component_labels(df).collect()}
    want = labels_of([(a, b) for a, b in edges if a != b])
    assert got == want


def test_long_chain_of_devices(spark):
    rows = [(f"d{i:04}", f"{i + k}") for i in range(150) for k in (0, 1)] + [("x", "own")]
    got = {tuple(r) for r in graph.components(spark.createDataFrame(rows, "deviceId string, ident string")).collect()}
    assert got == {(f"d{i:04}", "d0000", 150) for i in range(150)} | {("x", "x", 1)}
