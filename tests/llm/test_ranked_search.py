"""Ranked search against scores of every document. The texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cardledger.llm import ranked_search

RUN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(RUN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ranks(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scored = []
        for i, c in counts:
            m, score = 100 - 50 + 50 * sum(c.values()) * n_docs // total, 0
            for t in set(terms(text)) & set(c):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                score += w * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score:
                scored.append((-score, i is None, i or 0, i))
        out |= {(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("entries", [3_000_000, 500])
def test_ranks_equal_those_of_scoring_every_document(spark, monkeypatch, entries):
    monkeypatch.setattr(ranked_search, "ENTRIES_AT_ONCE", entries)
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for i in range(400)]
    docs += [(i + 1000, docs[i % 3][1]) for i in range(60)]  # ties beyond the last rank
    docs += [(2000, None), (2001, ""), (2002, "É x y! É-W1"), (2003, "..."), (None, "w1 w2 w3"), (7, docs[7][1])]
    items = [(i, " ".join(rng.choices(words, k=12)).upper()) for i in range(20)] + [(90, docs[0][1]), (91, "é"), (92, "?")]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id bigint, text string, score int, item_id int")
    asked = spark.createDataFrame([*items, (93, None), items[0]], "item_id int, text string")
    got = [tuple(r) for r in ranked_search.search_documents(table.repartition(3), asked).collect()]
    expected = expected_ranks(docs, items, 50)
    assert set(got) == expected and len(got) == len(expected)


def test_tasks_with_more_documents_than_are_split_at_once(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ROWS_AT_ONCE", 3)
    docs = [(i, f"Number{i} word{i % 3} and Number{i % 4}") for i in range(11)]
    items = [(1, "number2 word1"), (2, "number10 and")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1)
    asked = spark.createDataFrame(items, "item_id int, text string")
    assert {tuple(r) for r in ranked_search.search_documents(table, asked).collect()} == expected_ranks(docs, items, 50)


def test_empty_tables_and_blocks_of_queries(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "c c a")], "doc_id bigint, text string")
    items = [(i, t) for i, t in enumerate(["a", "b", "c", "a c"])]
    asked = spark.createDataFrame(items, "item_id int, text string")
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 2)
    assert {tuple(r) for r in ranked_search.search_documents(docs, asked).collect()} == expected_ranks(
        [(1, "a b"), (2, "b c"), (3, "c c a")], items, 50)
    assert ranked_search.search_documents(docs.limit(0), asked).count() == 0
    assert ranked_search.search_documents(docs, asked.limit(0)).count() == 0
