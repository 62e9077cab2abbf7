"""Connected components against a small union-find, and over a long chain."""

from __future__ import annotations

import random

from cardledger.operators.components import connected_components, link_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_random_links_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    got = link_components(spark.createDataFrame(links + [(None, 4), (5, 5)], "a bigint, b bigint"))
    assert {r.node: r.component for r in got.collect()} == \
        union_find([(a, b) for a, b in links if a != b])


def test_chain_of_several_thousand_links(spark):
    order = list(range(4000))
    random.Random(5).shuffle(order)
    rows = [(node, f"g{i // 2 if k else (i + 1) // 2 + 10000}") for i, node in enumerate(order) for k in (0, 1)]
    got = connected_components(spark.createDataFrame(rows, "node bigint, group string"))
    assert {tuple(r) for r in got.collect()} == {(n, 0) for n in order}


def test_empty_and_lonely_nodes(spark):
    assert connected_components(spark.createDataFrame([], "node bigint, group string")).count() == 0
    one = connected_components(spark.createDataFrame([(7, "x")], "node bigint, group string"))
    assert [tuple(r) for r in one.collect()] == [(7, 7)]
